"""Mix sources to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded order and treated as a ring of blocks with a fixed word count.
Each block of the mix is a seat, allocated to the source with the highest quotient ``target / (2 * seats + 1)``.
The method is house-monotone (a source never loses a seat as the total grows), so splitting the seat sequence into
shards gives every shard integer quotas, and every prefix of shards matches the target mix. Each source fills its
quotas with consecutive blocks from a seeded start offset. As a result, every document is sampled once before any is
repeated, and only the two documents at the selection boundaries are truncated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import (
    checkpoint,
    collect_at_most,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)
from tablemill.functions.hashing import DEFAULT_SEED, hash_uniform
from tablemill.llm.frames import (
    PassthroughColumns,
    doc_id_column,
    text_or_empty,
    with_conditional_window,
)
from tablemill.llm.words import WORD_PATTERN

MAX_SOURCES = 100_000

_BUCKETS_PER_PARTITION = 8
_BUCKET_KEY = ["origin", "bucket"]
_ROUNDING_TOLERANCE = 1e-13

SourceWeights = (
    Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a function that receives
    all source names sorted by code point, nulls last. A budget of ``volume`` times the corpus word count is split by
    weight. Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed.
    """

    weights: SourceWeights
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 32
    shard_blocks: int = 1 << 19
    seed: int = DEFAULT_SEED


class CorpusMix:
    """A corpus sampled according to a :class:`MixConfig`. Sizes are word counts of the full text.

    Null or empty texts have size 0 and are never sampled. A null source is treated as a regular source. Duplicate rows
    and rows with null ids count as separate documents. Empty input produces an empty mix. The selection depends only on
    the rows and the config, not on partitioning. More than :data:`MAX_SOURCES` sources raises an error.
    """

    def __init__(self, documents: DataFrame, config: MixConfig):
        spark = documents.sparkSession
        self._recipe = config
        self._carrier = PassthroughColumns(documents)
        sort_key = hash_uniform(["doc_id", text_or_empty()], "mix", config.seed)
        docs_df = self._carrier.load(
            doc_id_column(),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("name")).alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            sort_key.alias("draw"),
            F.floor(
                sort_key * _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
            ).alias("bucket"),
        )
        buckets_df = checkpoint(
            docs_df.groupBy(_BUCKET_KEY).agg(F.sum("size").alias("size"))
        )
        sources_df, self._quotas = _plan_quotas(spark, buckets_df, config)

        # Compute running totals per bucket and add bucket offsets, to avoid sorting a whole source in one task.
        bucket_start = _words_before(["origin"], ["bucket"]).alias("bucket_start")
        offsets_df = buckets_df.select(
            *_BUCKET_KEY, bucket_start, F.col("size").alias("bucket_size")
        )
        self._buckets = materialize(
            offsets_df.join(materialize(sources_df).for_join(), "origin")
        )
        self._in_buckets = docs_df.join(self._buckets.for_join(), _BUCKET_KEY)
        self._within_bucket = _words_before(_BUCKET_KEY, ["draw", "doc_id"])
        self._rows = self._in_buckets.withColumn(
            "start", _ring_position(self._within_bucket)
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``, omitting zero quotas."""
        return self._quotas.select(
            "shard", F.col("origin.name").alias("source"), "blocks"
        )

    def shares(self) -> DataFrame:
        """Return the documents with ``size``, ``source_size``, the source's ``target`` and the number of words ``taken``.

        Words sampled twice are counted twice. These four columns replace input columns of the same name.
        """
        shares_df = self._rows.withColumn("taken", self._taken())
        return self._carrier.unload(shares_df, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return the mix as unmodified rows, one per time sampled. A document at least half selected is included.

        Each source's selection has only two boundaries. In a bucket containing neither, all documents are sampled
        equally often regardless of position, so the bucket does not need to be sorted.
        """
        contains_start, contains_end = (
            _ring_position(-boundary) + F.col("bucket_size") > F.col("source_size")
            for boundary in (F.lit(0), F.col("selected"))
        )
        windowed_df = with_conditional_window(
            self._in_buckets,
            self._buckets,
            contains_start | contains_end,
            "start",
            self._within_bucket,
        )
        positioned_df = windowed_df.withColumn("start", _ring_position(F.col("start")))
        n_copies = F.round(F.try_divide(self._taken(), "size")).cast("int")
        return self._carrier.unload(
            positioned_df.withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), n_copies))
            )
        )

    def excerpts(self) -> DataFrame:
        """Return the mix as exact word ranges: each ``shard`` takes ``n_words`` of a document, from ``first_word``."""
        block_words = self._recipe.block_words
        bin_width = F.col("largest_quota") * block_words

        def explode_bins(begin: Column, end: Column) -> Column:
            """Explode a range into the range-join bins it overlaps. The bin width is the source's largest quota."""
            return F.explode(
                F.sequence(F.floor(begin / bin_width), F.floor((end - 1) / bin_width))
            ).alias("cell")

        doc_ranges_df = self._rows.select(
            "doc_id", "origin", "largest_quota", F.inline(self._passes())
        )
        doc_ranges_df = doc_ranges_df.select(
            "*", explode_bins(F.col("begin"), F.col("end"))
        )
        low = F.col("first_block") * block_words
        high = (F.col("first_block") + F.col("blocks")) * block_words
        shard_ranges_df = self._quotas.select(
            "origin",
            "shard",
            low.alias("low"),
            high.alias("high"),
            explode_bins(low, high),
        )
        begin = F.greatest("begin", "low")
        end = F.least("end", "high")
        overlap_starts_in_bin = (end > begin) & (
            F.col("cell") == F.floor(begin / bin_width)
        )
        overlaps_df = doc_ranges_df.join(
            shard_ranges_df.hint("merge"), ["origin", "cell"]
        ).where(overlap_starts_in_bin)
        excerpt_cols = (begin - F.col("at")).alias("first_word"), (end - begin).alias(
            "n_words"
        )
        return overlaps_df.select(
            "shard", F.col("origin.name").alias("source"), "doc_id", *excerpt_cols
        )

    def _passes(self) -> Column:
        """Return an array with the document's offset and selected word range for each epoch that samples it."""

        def epoch_range(epoch: Column) -> Column:
            offset = F.col("start") + epoch * F.col("source_size")
            begin = F.greatest(offset, F.lit(0))
            end = F.least(offset + F.col("size"), "selected")
            return F.struct(offset.alias("at"), begin.alias("begin"), end.alias("end"))

        epoch_ranges = F.transform(
            F.sequence(F.lit(-1), F.lit(math.ceil(self._recipe.max_epochs) - 1)),
            epoch_range,
        )
        return F.filter(epoch_ranges, lambda span: span["end"] > span["begin"])

    def _taken(self) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            self._passes(), zero, lambda acc, span: acc + span["end"] - span["begin"]
        )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a total in proportion to weights, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def apportion_sainte_lague(
    votes: np.ndarray, caps: np.ndarray, house: int
) -> np.ndarray:
    """Return seats per party, allocating ``house`` seats to the highest quotients ``votes / (2 * seats + 1)``.

    No party exceeds its cap, and ties go to the lower index. Instead of allocating seats one at a time, this uses
    binary search to find the lowest winning quotient. Seats within rounding error of it are then compared exactly.
    """

    def seats_at_threshold(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), caps).astype(np.int64)

    low = votes[votes > 0].min(initial=1) / (2 * house + 2)
    high = 2 * votes.max(initial=1)
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if seats_at_threshold(mid).sum() > house else (low, mid)
    seats = seats_at_threshold(high * (1 + _ROUNDING_TOLERANCE))
    max_seats = seats_at_threshold(low * (1 - _ROUNDING_TOLERANCE))
    candidates = sorted(
        (-Fraction(votes[party]) / (2 * seat + 1), party)
        for party in np.flatnonzero(max_seats > seats)
        for seat in range(seats[party], max_seats[party])
    )
    for _, party in candidates[: house - seats.sum()]:
        seats[party] += 1
    return seats


def _ring_position(bucket_offset: Column) -> Column:
    """Convert a word offset within a bucket to a position on the source's ring, relative to the selection start."""
    return F.pmod(
        F.col("bucket_start") + bucket_offset - F.col("first_word"),
        F.greatest("source_size", F.lit(1)),
    )


def _words_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _plan_quotas(
    spark: SparkSession, buckets_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the target and selection per source, and the quota per shard and source."""
    totals = collect_at_most(
        buckets_df.groupBy("origin.name").agg(F.sum("size")), MAX_SOURCES, "sources"
    )
    totals.sort(key=lambda row: (row.name is None, row.name or ""))
    names = [name for name, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    weights = np.array(weights, float)
    if len(weights) != len(names) or not (np.isfinite(weights) & (weights >= 0)).all():
        raise ConfigError("every source needs a finite weight that isn't negative")

    targets = allocate_capped_shares(
        config.volume * sizes.sum(), weights, config.max_epochs * sizes
    )
    caps = np.where(targets > 0, config.max_epochs * sizes // config.block_words, 0)
    total_blocks = int(min(round(targets.sum() / config.block_words), caps.sum()))
    shards_df = spark.range(math.ceil(total_blocks / config.shard_blocks))
    apportion_fn = partial(
        _apportion_shards, names, targets, caps, total_blocks, config.shard_blocks
    )
    quotas_df = shards_df.mapInArrow(
        apportion_fn, "shard bigint, name string, first_block bigint, blocks bigint"
    )
    quotas_df = checkpoint(quotas_df.withColumn("origin", F.struct("name")))

    selected_words = (F.sum("blocks") * config.block_words).alias("selected")
    quota_stats_df = materialize(
        quotas_df.groupBy("origin").agg(
            selected_words, F.max("blocks").alias("largest_quota")
        )
    ).for_join()
    schema = "name string, source_size bigint, target double"
    sources_df = create_local_df(
        spark, zip(names, sizes.tolist(), targets.tolist()), schema
    )
    first_block = F.floor(
        hash_uniform(["name"], "first block", config.seed)
        * F.col("source_size")
        / config.block_words
    )
    sources_df = sources_df.withColumns(
        {"origin": F.struct("name"), "first_word": first_block * config.block_words}
    )
    return sources_df.join(quota_stats_df, "origin", "left").fillna(
        {"selected": 0}
    ), quotas_df.join(quota_stats_df, "origin")


def _apportion_shards(
    names: list[str | None],
    votes: np.ndarray,
    caps: np.ndarray,
    house: int,
    shard_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            start_blocks, end_blocks = (
                apportion_sainte_lague(votes, caps, min(boundary * shard_blocks, house))
                for boundary in (shard, shard + 1)
            )
            columns = {
                "shard": np.full(len(names), shard),
                "name": pa.array(names, pa.string()),
                "first_block": start_blocks,
                "blocks": end_blocks - start_blocks,
            }
            yield pa.record_batch(columns).filter(end_blocks > start_blocks)
