"""Feature derivation, vector assembly, PCA and feature selection."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError, FitError
from tablemill.execution import create_local_df, union_all
from tablemill.functions.numeric import (
    all_finite,
    feature_vector,
    ratio_or_zero,
    weighted_sum,
)
from tablemill.operators.preparation import Stage, Step, build_state_table
from tablemill.primitives.counts import VALUE, compute_modes, unpivot_as_text
from tablemill.primitives.moments import compute_scatter
from tablemill.primitives.subspace import (
    PrincipalAxes,
    is_complete,
    compute_principal_axes,
)

# A single scan with one sum per column pair is fastest up to about this width. Beyond it, the query plan is too large.
MAX_SCATTER_WIDTH = 24
_GAIN_DECIMALS = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeriveFeatures(Step):
    """Add named features from Spark SQL expressions. The expressions are strings, so they are saved with the model."""

    expressions: Mapping[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in self.expressions.items()}
        )


@dataclass(frozen=True)
class AssembleVector(Step):
    """Add the columns as one ``array<double>``, which is null if any of them is missing."""

    columns: Sequence[str]
    output: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, feature_vector(self.columns))


@dataclass(frozen=True)
class ProjectColumns(Step):
    """Project the centred columns onto each named axis. The result is null for incomplete rows or a missing axis."""

    columns: Sequence[str]
    centre: Sequence[float] | None
    axes: Mapping[str, Sequence[float] | None]

    def transform(self, df: DataFrame) -> DataFrame:
        is_valid = all_finite(self.columns)
        null_double = F.lit(None).cast("double")
        return df.withColumns(
            {
                name: (
                    F.when(
                        is_valid, weighted_sum(self.columns, axis, centre=self.centre)
                    )
                    if axis
                    else null_double
                )
                for name, axis in self.axes.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        vectors = {"mean": self.centre, **self.axes}
        entries = [
            (column, item, value)
            for item, vector in vectors.items()
            for column, value in zip(self.columns, vector or ())
        ]
        return build_state_table(spark, entries)


@dataclass(frozen=True)
class PrincipalComponents(Stage):
    """Fit PCA on the complete training rows, producing the top components ``pc1``, ``pc2``, ...

    Narrow inputs need a single scan. Wide inputs need a few passes of :mod:`~tablemill.primitives.subspace`, which
    gives the same result. Each component's largest loading is made positive so that signs are deterministic.
    """

    columns: Sequence[str]
    components: int

    @property
    def outputs(self) -> list[str]:
        return [f"pc{i}" for i in range(1, self.components + 1)]

    def fit(self, train_df: DataFrame) -> ProjectColumns:
        if not 1 <= self.components <= len(self.columns):
            raise ConfigError(
                f"{len(self.columns)} columns don't have {self.components} components"
            )
        mean = axes = None
        if len(self.columns) > MAX_SCATTER_WIDTH:
            if pca := _compute_principal_axes(
                train_df,
                feature_vector(self.columns),
                len(self.columns),
                self.components,
            ):
                mean, axes = pca.mean, pca.axes
        elif (scatter := compute_scatter(train_df, self.columns)) and scatter.count > 1:
            mean = scatter.mean
            axes = np.linalg.eigh(scatter.matrix).eigenvectors.T[::-1]
        if axes is None:
            return ProjectColumns(self.columns, None, dict.fromkeys(self.outputs))
        return ProjectColumns(
            self.columns, mean.tolist(), dict(zip(self.outputs, _normalize_signs(axes)))
        )


def _normalize_signs(axes: np.ndarray) -> list[list[float]]:
    return [(axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes]


def _compute_principal_axes(
    train_df: DataFrame, vector: Column, width: int, n_components: int
) -> PrincipalAxes | None:
    pca = compute_principal_axes(train_df, vector, width, n_components)
    if pca and not pca.converged:
        _log.warning("the principal axes haven't converged after %d passes", pca.passes)
    return pca


@dataclass(frozen=True)
class ProjectVector(Step):
    """Project the centred vector onto the axes and add the scores as an array. Incomplete vectors produce null."""

    column: str
    output: str
    centre: Sequence[float]
    axes: Sequence[Sequence[float]]
    variances: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        centre = np.array(self.centre)
        axes = np.array(self.axes)
        vector = F.col(self.column)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            scores = (
                np.asarray(vectors.flatten(), dtype=float).reshape(-1, len(centre))
                - centre
            ) @ axes.T
            offsets = np.cumsum(np.append(0, vectors.is_valid()), dtype=np.int32) * len(
                axes
            )
            return pa.ListArray.from_arrays(
                offsets, scores.ravel(), mask=vectors.is_null()
            )

        return df.withColumn(
            self.output, project(F.when(is_complete(vector, len(centre)), vector))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        entries = [
            (self.column, f"variance:pc{i}", variance)
            for i, variance in enumerate(self.variances, start=1)
        ]
        return build_state_table(spark, entries)


@dataclass(frozen=True)
class VectorComponents(Stage):
    """Fit PCA on an array column of any width, using the sign convention of :class:`PrincipalComponents`.

    A vector is complete if it has the most frequent length (the shorter on a tie) and all its elements are finite.
    Raises ``FitError`` if there are fewer than two complete vectors.
    """

    column: str
    components: int
    output: str = "components"

    def fit(self, train_df: DataFrame) -> ProjectVector:
        width = compute_modes(
            train_df.select(F.array_size(self.column).alias("width")), ["width"]
        )["width"]
        if width is not None and not 1 <= self.components <= width:
            raise ConfigError(
                f"vectors of length {width} don't have {self.components} components"
            )
        pca = width and _compute_principal_axes(
            train_df, F.col(self.column), width, self.components
        )
        if not pca:
            raise FitError("principal components need at least two complete vectors")
        fitted_params = (
            pca.mean.tolist(),
            _normalize_signs(pca.axes),
            pca.variances.tolist(),
        )
        return ProjectVector(self.column, self.output, *fitted_params)


@dataclass(frozen=True)
class SelectFeatures(Step):
    """Copy the selected ``columns`` to ``outputs`` in rank order. The label column is not required."""

    columns: Sequence[str]
    outputs: Sequence[str]
    gains: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {output: F.col(name) for output, name in zip(self.outputs, self.columns)}
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        selected = [
            (name, "selected_as", output)
            for name, output in zip(self.columns, self.outputs)
        ]
        return build_state_table(
            spark,
            [*((name, "gain", gain) for name, gain in self.gains.items()), *selected],
        )


@dataclass(frozen=True)
class FeatureSelector(Stage):
    """Select the top ``keep`` discrete columns using :func:`rank_by_information_gain`.

    Outputs are named ``selected_1``, ``selected_2``, ..., so later stages and models can reference them before fitting.
    """

    columns: Sequence[str]
    label: str
    keep: int

    @property
    def outputs(self) -> list[str]:
        return [
            f"selected_{i}" for i in range(1, min(self.keep, len(self.columns)) + 1)
        ]

    def fit(self, train_df: DataFrame) -> SelectFeatures:
        if train_df.dropna(subset=self.label).isEmpty():
            raise FitError(
                "there are no labelled training rows by which to select features"
            )
        ranked_rows = rank_by_information_gain(
            train_df, self.columns, self.label, self.keep
        ).collect()
        gains = {
            row.field_name: row.gain
            for row in sorted(ranked_rows, key=lambda row: row.feature_rank)
        }
        return SelectFeatures(list(gains)[: self.keep], self.outputs, gains)


def rank_by_information_gain(
    df: DataFrame, columns: Sequence[str], label: str, keep: int
) -> DataFrame:
    """Return ``field_name``, information ``gain`` in bits, ``feature_rank`` and ``selected`` per discrete column.

    Null is treated as a separate category, and unlabelled rows are excluded. With ``S`` as the sum of ``n * log2(n)``
    over the counts of a grouping set, the gain is ``(S(all) - S(value) - S(label) + S(value, label)) / n``. All
    four grouping sets are computed from one table of counts, so there is no limit on column cardinality.
    """
    labelled_df = df.where(F.col(label).isNotNull()).withColumn("_class", F.col(label))
    counts_df = (
        unpivot_as_text(labelled_df, columns, ["_class"])
        .groupBy("field_name", VALUE, "_class")
        .count()
    )
    grouping_sets = [
        ["field_name", *extra_cols]
        for extra_cols in ([], [VALUE], ["_class"], [VALUE, "_class"])
    ]
    n = F.sum("count")
    n_rolled_up = F.grouping(VALUE) + F.grouping("_class")
    terms_df = counts_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (F.when(n_rolled_up == 1, -1).otherwise(1) * n * F.log2(n)).alias("term"),
        F.when(n_rolled_up == 2, n).alias("total"),
    )

    all_fields_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "field_name string"
    )
    gain = F.greatest(ratio_or_zero(F.sum("term"), F.sum("total")), F.lit(0.0))
    gains_df = (
        union_all([terms_df, all_fields_df])
        .groupBy("field_name")
        .agg(gain.alias("gain"))
    )
    rank_window = Window.orderBy(F.round("gain", _GAIN_DECIMALS).desc(), "field_name")
    ranked_df = gains_df.withColumn("feature_rank", F.row_number().over(rank_window))
    return ranked_df.withColumn("selected", F.col("feature_rank") <= keep)
