"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match in a band share a bucket.
Each bucket member is verified against the bucket's hub, the member with the most collisions across all bands, so a
cluster of near-duplicates needs only one comparison per member. If a bucket's non-hub members still span multiple
components, they fall back to the exact search in :mod:`set_search`. This avoids both capping bucket sizes and
generating all pairs within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import Materialized, checkpoint, materialize
from tablemill.llm.arrays import slice_batches
from tablemill.llm.components import connected_components, with_component
from tablemill.llm.frames import (
    ROW_KEY,
    PassthroughColumns,
    doc_id_column,
    row_key,
    save_table,
    stage,
    text_or_empty,
    with_conditional_window,
)
from tablemill.llm.set_groups import is_similar
from tablemill.llm.set_search import find_missing_links
from tablemill.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from tablemill.primitives.lookup import lookup_join

_SKETCHES_SCHEMA = "doc_id bigint, key_id bigint, key_tag bigint, n_shingles bigint, digest binary, buckets array<bigint>"
_SHINGLE_SETS_SCHEMA = "node bigint, shingles array<bigint>"
_MAX_BAND_ROWS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The number of rows per band is the largest for which a pair exactly at the threshold shares no
    bucket with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or not self.band_rows:
            raise ConfigError(
                "shingles need a word, the threshold must be in (0, 1], and low ones need more bands"
            )

    @property
    def band_rows(self) -> int:
        miss_rates = (
            (1 - self.threshold**n_rows) ** self.bands
            for n_rows in range(1, _MAX_BAND_ROWS + 1)
        )
        return sum(rate <= self.miss_rate for rate in miss_rates)

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it equals
    ``doc_id``. Texts are not truncated. A text that is null or has no words matches nothing. Duplicate rows get the
    same result, while rows that share only an id are treated as separate documents. Null ids sort last. Other columns
    are ignored, and empty input produces empty output.
    """
    return _group(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their columns and without exact duplicates.

    Documents are joined only to the keys that need handling: rows to drop, and kept rows that occur more than once.
    """
    key_counts = _group(documents, similarity).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    passthrough = PassthroughColumns(documents)
    retained = (
        passthrough.load(*row_key())
        .join(duplicate_keys.for_join(), ROW_KEY, "left")
        .where("kept IS NOT FALSE")
    )
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return passthrough.unload(
        with_conditional_window(
            retained, duplicate_keys, F.col("kept").isNotNull(), "turn", row_number
        ).where("turn <= 1")
    )


def _group(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(doc_id_column(), *row_key(), text_or_empty())
    sketch_fn = partial(
        _compute_sketches,
        similarity.shingle_words,
        similarity.bands,
        similarity.band_rows,
    )
    sketches = save_table(texts.mapInArrow(sketch_fn, _SKETCHES_SCHEMA))
    nodes = save_table(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first(F.struct(*ROW_KEY, "buckets")).alias("example"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "copies",
            "example.*",
        )
    )

    node_components = with_component(
        nodes.drop("buckets"),
        _find_similar_components(nodes, texts, similarity),
        "component",
    )
    groups = node_components.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("size")
    )
    labeled_nodes = lookup_join(
        node_components, materialize(groups.where(F.col("size") > 1)), ["component"]
    )
    group_ids = materialize(
        labeled_nodes.where(F.col("group_id").isNotNull()).select("digest", "group_id")
    )
    return (
        lookup_join(sketches.drop("buckets"), group_ids, ["digest"])
        .withColumn("component_id", F.coalesce("group_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_similar_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Materialized:
    """Return the connected components of the graph of verified matches between nodes."""
    threshold = similarity.exact_threshold
    members = _bucket_members(nodes)
    representatives = materialize(
        nodes.join(members, "node", "left_semi").select("node", *ROW_KEY)
    )
    candidates = (
        texts.join(representatives.for_join(), ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = stage(
        candidates.mapInArrow(
            partial(_compute_shingles, similarity.shingle_words), _SHINGLE_SETS_SCHEMA
        )
    )

    non_hubs = members.where(F.col("node") != F.col("hub"))
    hub_sets = stage(
        shingle_sets.rows.toDF("hub", "hub_shingles").join(
            non_hubs.select("hub").distinct(), "hub", "left_semi"
        )
    )
    pairs = lookup_join(
        non_hubs.select("node", "hub")
        .distinct()
        .join(shingle_sets.rows.hint("merge"), "node"),
        hub_sets,
        ["hub"],
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    sizes = [
        size.cast("bigint")
        for size in (overlap, F.size("shingles"), F.size("hub_shingles"))
    ]
    components = connected_components(
        pairs.where(is_similar(*sizes, threshold)).selectExpr("node", "hub AS root")
    )

    non_hubs = with_component(non_hubs, components, "component")
    split_buckets = non_hubs.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    if not (split_buckets := materialize(split_buckets.where("divided"))).count:
        return components
    unresolved_nodes = (
        lookup_join(non_hubs, split_buckets, ["bucket"])
        .where("divided")
        .select("node", "component")
        .distinct()
    )
    missing_links = find_missing_links(
        unresolved_nodes.join(shingle_sets.rows.hint("merge"), "node"), threshold
    )
    return connected_components(components.rows.unionByName(missing_links))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for buckets that contain more than one node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    collision_score = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = checkpoint(
        lookup_join(node_buckets, bucket_sizes, ["bucket"])
        .where(F.col("count") > 1)
        .select("bucket", "node", collision_score)
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return checkpoint(
        lookup_join(members, materialize(hubs), ["bucket"]).drop("company")
    )


def _compute_sketches(
    width: int, n_bands: int, band_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        band_keys = compute_band_keys(
            compute_signatures(shingles, offsets, n_bands * band_rows), n_bands
        )
        columns = {
            **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ],
            "buckets": _to_list_array(
                band_keys.reshape(-1), np.arange(len(band_keys) + 1) * n_bands
            ),
        }
        yield pa.record_batch(columns)


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": _to_list_array(*compute_shingle_sets(batch["text"], width)),
            }
        )


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
