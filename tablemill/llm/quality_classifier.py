"""A quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the transformed statistics, with its own mean and covariance. This suits
quality data, since good texts cluster tightly while bad texts deviate in many directions. As in Friedman's regularised
discriminant analysis (1989), each covariance is shrunk towards the pooled covariance and then towards its diagonal.
The score is derived from the difference of the two log densities, whose Mahalanobis distances use precomputed Cholesky
factors. Scoring is then a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.functions.numeric import ratio_or_zero, weighted_sum
from tablemill.llm.frames import PassthroughColumns, doc_id_column, save_table
from tablemill.llm.quality import measure
from tablemill.primitives.moments import ScatterStats, compute_scatter_by_group
from tablemill.sources.artifacts import Savable

# Lengths are skewed, so they are log-transformed. Ratios use the variance-stabilising arcsine square root transform.
_LENGTH_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper_case": ("n_upper_words", "n_words"),
    "letterless": ("n_letterless_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
}
FEATURES = ("text_length", *_LENGTH_FEATURES, *_RATIO_FEATURES)


@dataclass(frozen=True)
class Shrinkage:
    """Coefficients for shrinking a class covariance towards the ``pooled`` covariance and towards its ``diagonal``.

    ``floor`` is added to every variance, so that a feature that is constant in training can't dominate the score.
    """

    pooled: float = 0.1
    diagonal: float = 0.1
    floor: float = 1e-4

    def __post_init__(self) -> None:
        if not (0 <= self.pooled <= 1 and 0 <= self.diagonal <= 1 and self.floor > 0):
            raise ConfigError(
                "shrinkage takes two shares from 0 to 1 and a floor above 0"
            )

    def covariance(
        self, class_stats: ScatterStats, all_stats: Sequence[ScatterStats]
    ) -> np.ndarray:
        """Return the regularised covariance. Blending scatter matrices before normalising shrinks small classes more."""
        scatter = (1 - self.pooled) * class_stats.matrix + self.pooled * sum(
            stats.matrix for stats in all_stats
        )
        blended = scatter / (
            (1 - self.pooled) * class_stats.count
            + self.pooled * sum(stats.count for stats in all_stats)
        )
        return (1 - self.diagonal) * blended + np.diag(
            self.diagonal * np.diag(blended) + self.floor
        )


@dataclass(frozen=True)
class ClassDensity(Savable):
    mean: Sequence[float]
    covariance: Sequence[Sequence[float]]

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(np.array(self.covariance))

    def log_density(self) -> Column:
        """Return the log density of the :data:`FEATURES`, up to a constant shared by all classes."""
        whitened = [
            weighted_sum(FEATURES, row, centre=self.mean)
            for row in np.linalg.inv(self.cholesky)
        ]
        return -sum(value * value for value in whitened) / 2 - float(
            np.log(np.diag(self.cholesky)).sum()
        )


@dataclass(frozen=True)
class QualityModel(Savable):
    """The prior log odds of good quality, plus the class densities if the training data contained both classes."""

    prior_log_odds: float
    bad: ClassDensity | None = None
    good: ClassDensity | None = None

    def probability(self) -> Column:
        log_odds = F.lit(self.prior_log_odds)
        if self.good and self.bad:
            log_odds += self.good.log_density() - self.bad.log_density()
        return 1 / (1 + F.exp(-log_odds))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column, replacing any existing one. Requires no shuffle."""
        passthrough = PassthroughColumns(documents)
        return passthrough.unload(
            with_features(passthrough.load("text")).withColumn(
                "score", self.probability()
            ),
            "score",
        )


def with_features(documents: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES`, which depend only on the full text and are all 0 for a null or empty text."""
    lengths = {
        name: F.log1p(ratio_or_zero(*map(F.col, pair)))
        for name, pair in _LENGTH_FEATURES.items()
    }
    ratios = {
        name: F.asin(F.sqrt(ratio_or_zero(*map(F.col, pair))))
        for name, pair in _RATIO_FEATURES.items()
    }
    return measure(documents).withColumns(
        {"text_length": F.log1p("n_words"), **lengths, **ratios}
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit a model on the rows of :func:`with_features` whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Duplicate documents are each counted, duplicate labels are deduplicated, and conflicting labels count for both
    classes. The prior uses add-one smoothing. If either class is missing, the model contains only the prior.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        doc_id_column(), (F.col("quality") == 1).alias("is_good")
    )
    examples = save_table(
        features.select(doc_id_column(), *FEATURES).join(
            valid_labels.distinct(), "doc_id"
        )
    )
    scatters = compute_scatter_by_group(examples, FEATURES, F.col("is_good"))
    n_bad, n_good = (
        scatters[is_good].count if is_good in scatters else 0
        for is_good in (False, True)
    )
    all_stats = [scatters[False], scatters[True]] if n_bad and n_good else []
    densities = [
        ClassDensity(
            stats.mean.tolist(), shrinkage.covariance(stats, all_stats).tolist()
        )
        for stats in all_stats
    ]
    return QualityModel(math.log((n_good + 1) / (n_bad + 1)), *densities)


def classify_quality(
    documents: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Fit on the labelled documents and return ``doc_id`` and ``score`` for every row, reading each text once.

    The score is the probability of good quality, from 0 to 1. It depends only on the full text, so identical texts get
    identical scores. A null text is treated as empty. Rows with null ids are scored but excluded from training. Other
    columns are ignored, and empty input gives empty output. See :func:`fit_quality_model` for duplicate and missing
    labels.
    """
    features = save_table(
        with_features(documents.select(doc_id_column(), "text")).select(
            "doc_id", *FEATURES
        )
    )
    return features.select(
        "doc_id",
        fit_quality_model(features, labels, shrinkage).probability().alias("score"),
    )
