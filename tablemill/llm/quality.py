"""Quality filtering with adaptive thresholds per language and source.

A few quality signals are computed for every document. Each signal has a quantile sketch per language and source: a
histogram with logarithmic buckets, as in DDSketch. Sketches merge by adding counts in any order, so they can be
aggregated across tasks, across days, or from sources up to languages. Each source's sketch is smoothed with a
fixed-weight prior from its language, and each language's with a prior from the corpus. Small groups therefore shrink
towards their parent, while large groups are dominated by their own data. Two quantiles of the smoothed sketch set the
location and width of the group's outlier thresholds. A document is rejected only if a signal is significantly outside
them, so a group without outliers loses no documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import materialize
from tablemill.llm.arrays import (
    mark_group_starts,
    combine,
    mark_duplicates,
    slice_batches,
    offsets_to_row_indices,
    row_sums,
    to_ragged,
)
from tablemill.llm.frames import (
    PassthroughColumns,
    doc_id_column,
    save_table,
    text_or_empty,
)
from tablemill.llm.words import TokenizedWords
from tablemill.primitives.lookup import lookup_join

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)
SKETCH_RELATIVE_ERROR = 0.005

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_BUCKET_RATIO = (1 + SKETCH_RELATIVE_ERROR) / (1 - SKETCH_RELATIVE_ERROR)


@dataclass(frozen=True)
class Signal:
    """The square root of the ratio of two counts. High values are flagged, and low values too if ``two_sided``.

    Both counts use add-one smoothing, so a signal whose count is zero in most documents still has a spread: that of
    the rates indistinguishable from zero at those text lengths. The square root stabilises the variance across rates.
    For a count that grows superlinearly with text length even in good prose, the denominator is raised to ``power``.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False
    power: float = 1.0

    @property
    def value(self) -> Column:
        return F.sqrt((F.col(self.count) + 1) / (F.col(self.per) + 1) ** self.power)

    @property
    def standard_error(self) -> Column:
        return 0.5 / F.sqrt((F.col(self.per) + 1) ** self.power)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "word_chars"),
    Signal("upper_case", "n_upper_words", "n_words"),
    Signal("letterless", "n_letterless_words", "n_words"),
    Signal("duplicate_lines", "n_dup_lines", "n_words"),
    Signal("repetition", "n_repeat_words", "n_words", power=1.5),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    The base rules reject a text with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them
    in repeated trigrams. Ratios are unreliable for such texts, so they are excluded from the sketches.
    ``parent_documents`` is the weight of the parent prior in each group's sketch, in documents. Thresholds lie outside
    the two ``quantiles`` by ``reach`` times the interquantile range. Low-quality texts fall in the upper tail, so the
    upper quantile is set well below it. A signal fails only if it is beyond a threshold by more than
    ``standard_errors`` times its standard error.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    quantiles: tuple[float, float] = (0.05, 0.75)
    reach: float = 6.0
    standard_errors: float = 3.0
    parent_documents: int = 100


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``failed_signals`` and ``kept`` per document.

    Statistics cover the full text. A null or empty text has no words and fails the base rules. A null language or
    source forms its own group. Duplicate rows are each counted and get the same result, and a value equal to a
    threshold passes. Other columns are ignored, and empty input gives empty output.
    """
    stats = save_table(
        measure(documents.select(doc_id_column(), *_group(), "text"), rules).drop(
            "text"
        )
    )
    assessed = _apply_thresholds(
        stats,
        compute_thresholds(save_table(sketch_signals(stats, rules)), rules),
        rules,
    )
    return assessed.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "failed_signals", "kept"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged.

    Statistics are computed twice, once for the sketches and once for filtering, to avoid shuffling the texts.
    """
    passthrough = PassthroughColumns(documents)
    stats = measure(passthrough.load(*_group(), "text"), rules)
    sketches = save_table(sketch_signals(stats, rules))
    return passthrough.unload(
        _apply_thresholds(stats, compute_thresholds(sketches, rules), rules).where(
            "kept"
        )
    )


def measure(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the :data:`COUNT_COLUMNS` and ``base_failed``, replacing existing columns with those names."""
    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    stats_udf = F.arrow_udf(
        _compute_text_stats, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    ).asNondeterministic()
    passthrough = PassthroughColumns(documents)
    stats = passthrough.load(stats_udf(text_or_empty()).alias("counts")).select(
        "*", "counts.*"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return passthrough.unload(
        stats.withColumn("base_failed", base_failed), *COUNT_COLUMNS, "base_failed"
    )


def sketch_signals(stats: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Build sketches as ``count`` by ``lang``, ``source``, ``signal`` and ``bucket``. Union sketches to merge them."""
    values = [
        F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    ]
    long_form = stats.where(~F.col("base_failed")).select(
        "lang", "source", F.inline(F.array(*values))
    )
    bucket = F.ceil(F.log("value") / math.log(_BUCKET_RATIO))
    return long_form.groupBy("lang", "source", "signal", bucket.alias("bucket")).count()


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: tuple[float, float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return ``n``, ``lower`` and ``upper``, within :data:`SKETCH_RELATIVE_ERROR`."""

    def quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("so_far") / F.col("n") >= probability, F.col("bucket"))
        )
        return F.pow(_BUCKET_RATIO, bucket) * (1 - SKETCH_RELATIVE_ERROR)

    lower, upper = map(quantile, probabilities)
    return (
        _merged(sketches, keys)
        .groupBy(*keys, "signal", "n")
        .agg(lower.alias("lower"), upper.alias("upper"))
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``lang``, ``source`` and ``signal``."""
    lang_sketches = _with_parent_prior(
        sketches, ["lang"], sketches, rules.parent_documents
    )
    source_sketches = _with_parent_prior(
        sketches, ["lang", "source"], lang_sketches, rules.parent_documents
    )
    margin = rules.reach * (F.col("upper") - F.col("lower"))
    bounds = (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias(
        "high"
    )
    return estimate_quantiles(
        source_sketches, ["lang", "source"], rules.quantiles
    ).select("lang", "source", "signal", *bounds)


def _merged(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches per group and signal, adding the cumulative count ``so_far`` and the total count ``n``."""
    window = Window.partitionBy(*keys, "signal")
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    cumulative = F.sum("count").over(window.orderBy("bucket"))
    total = F.sum("count").over(window)
    return merged.withColumns({"so_far": cumulative, "n": total})


def _with_parent_prior(
    sketches: DataFrame, keys: list[str], parent_sketches: DataFrame, weight: int
) -> DataFrame:
    """Add ``weight`` pseudo-counts to each group's sketch, at evenly spaced quantiles of its parent's sketch."""
    # A struct key makes the join null-safe.
    parent_key = F.struct(*keys[:-1], "signal").alias("parent")
    n_points = F.expr(
        f"(so_far * {weight:d} + n div 2) div n - ((so_far - count) * {weight:d} + n div 2) div n"
    )
    points = (
        _merged(parent_sketches, keys[:-1])
        .withColumn("count", n_points)
        .where(F.col("count") > 0)
    )
    priors = materialize(
        points.groupBy(parent_key).agg(
            F.collect_list(F.struct("bucket", "count")).alias("points")
        )
    )
    groups = lookup_join(
        sketches.select(*keys, "signal", parent_key).distinct(), priors, ["parent"]
    )
    pseudo_counts = groups.select(*keys, "signal", F.inline("points"))
    return sketches.select(pseudo_counts.columns).union(pseudo_counts)


def _group() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in ("lang", "source")]


def _apply_thresholds(
    stats: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    # A struct key makes the join null-safe.
    group_key = F.struct("lang", "source")
    bounds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    lookup = materialize(
        thresholds.groupBy(group_key.alias("group")).agg(
            bounds_by_signal.alias("fences")
        )
    )

    def name_if_failed(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        tolerance = rules.standard_errors * signal.standard_error
        too_low = (signal.value + tolerance < bounds["low"]) & F.lit(signal.two_sided)
        return F.when(
            too_low | (signal.value - tolerance > bounds["high"]), signal.name
        )

    return (
        lookup_join(stats.withColumn("group", group_key), lookup, ["group"])
        .withColumn(
            "failed_signals",
            F.array_compact(F.array(*map(name_if_failed, rules.signals))),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
    )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    slice_stats = [
        _compute_slice_stats(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    return pa.StructArray.from_arrays(
        [
            np.concatenate([counts[name] for counts in slice_stats])
            for name in COUNT_COLUMNS
        ],
        COUNT_COLUMNS,
    )


def _compute_slice_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedWords.of(texts)
    vocab_bytes, vocab_offsets = to_ragged(words.vocabulary)
    word_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": row_sums(
            np.isin(np.arange(256), list(_SYMBOLS))[vocab_bytes], vocab_offsets
        ),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": row_sums(_mark_repeated_windows(words), words.offsets),
        **{
            name: row_sums(np.asarray(values)[words.codes], words.offsets)
            for name, values in word_stats.items()
        },
    }


def _mark_repeated_windows(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their text. Hash matches are verified word by word."""
    starts, offsets = words.window_starts(_REPEAT_WINDOW)
    keys = [
        offsets_to_row_indices(offsets),
        *(words.codes[starts + shift] for shift in range(_REPEAT_WINDOW)),
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for key in keys:
        hashes = combine(hashes, key.astype(np.uint64))
    hash_order = np.argsort(hashes)
    candidates = hash_order[mark_duplicates(mark_group_starts(hashes[hash_order]))]
    candidates = candidates[np.lexsort([key[candidates] for key in keys])]
    repeat_starts = starts[
        candidates[
            mark_duplicates(
                np.logical_or.reduce(
                    [mark_group_starts(key[candidates]) for key in keys]
                )
            )
        ]
    ]
    mask = np.zeros(len(words.codes), bool)
    mask[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
