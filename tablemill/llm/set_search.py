"""An exact set similarity join that finds the missing edges between connected components.

The groups from :mod:`set_groups` are partitioned into blocks of bounded load, and each task joins a pair of blocks (a
tile). It probes an inverted index with each set's prefix features, and verifies only the pairs that pass the prefix,
size and positional filters of Xiao, Wang, Lin and Yu (2008). Only edges that merge components are emitted. A large
component is never joined with itself, so the cost of a huge duplicate cluster is proportional to its size times the
number of other sets in its group. A group's tile count grows quadratically only when no feature is selective enough
to make splitting worthwhile.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import materialize, get_shuffle_partitions
from tablemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    stable_argsort,
)
from tablemill.llm.components import LINKS_SCHEMA
from tablemill.llm.set_groups import group_sets, is_similar
from tablemill.primitives.lookup import lookup_join

BLOCK_LOAD = 1 << 18

_POOLED_PART = -1
_TILE_KEY = ["group", "probe_block", "target_block"]
# Splitting a component more finely only replicates the sets outside it, so its blocks are smaller by this factor.
_COMPONENT_GRANULARITY = 4


def find_missing_links(
    sets: DataFrame, threshold: Fraction, block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Return edges between components that connect all similar sets, given ``node``, ``component`` and ``shingles``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _merge_components(tile, threshold)

    tiles = replicate_to_tiles(group_sets(sets, threshold, block_load), block_load)
    # Tiles are small but CPU-heavy, so repartition explicitly to stop AQE from coalescing them into a few tasks.
    return (
        tiles.repartition(get_shuffle_partitions(sets.sparkSession), *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInArrow(compare_tile, LINKS_SCHEMA)
    )


def replicate_to_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate each member to its block's tiles. Each large component gets its own ``part``; the rest are pooled."""
    load, part, n_blocks, first_block = map(
        F.col, ("load", "part", "n_blocks", "first_block")
    )
    component_block_load = block_load / _COMPONENT_GRANULARITY
    loads = members.groupBy("group", "component").agg(F.sum(load).alias("load"))
    component_parts = materialize(
        loads.withColumn(
            "part",
            F.when(load > component_block_load, F.col("component")).otherwise(
                _POOLED_PART
            ),
        )
    )
    blocks_needed = F.ceil(
        F.sum(load)
        / F.when(part == _POOLED_PART, block_load).otherwise(component_block_load)
    )
    parts = component_parts.rows.groupBy("group", "part").agg(
        blocks_needed.alias("n_blocks"), F.count("*").alias("n_components")
    )

    # Number each group's blocks in part order. Pair all blocks, except those within the same single-component part.
    group_window = Window.partitionBy("group")
    n_skipped = F.when(F.col("n_components") == 1, n_blocks).otherwise(0)
    layout_columns = {
        "first_block": F.sum(n_blocks).over(group_window.orderBy(part)) - n_blocks,
        "n_rivals": F.sum(n_blocks).over(group_window) - n_skipped,
        "skipped": n_skipped,
    }
    block_layout = materialize(parts.withColumns(layout_columns).where("n_rivals > 0"))
    assigned = lookup_join(
        lookup_join(members.drop("load"), component_parts, ["group", "component"]),
        block_layout,
        ["group", "part"],
    )
    replicas = assigned.where("n_rivals > 0").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("n_rivals") - 1))
    )
    own_block = first_block + F.pmod(F.xxhash64("node"), n_blocks)
    other_block = F.col("turn") + F.when(
        F.col("turn") >= first_block, F.col("skipped")
    ).otherwise(0)
    block_pair = F.least(own_block, other_block).alias("probe_block"), F.greatest(
        own_block, other_block
    ).alias("target_block")
    side_flags = (own_block <= other_block).alias("is_probe"), (
        own_block >= other_block
    ).alias("is_target")
    return replicas.select(
        "group", *block_pair, *side_flags, "component", "size", "traits", "weights"
    )


class _TileIndex:
    """The features of a tile's sets as a flat array, with an inverted index over the targets' prefix features."""

    def __init__(self, tile: pa.Table, threshold: Fraction):
        features = tile["traits"].combine_chunks()
        encoded = features.flatten().dictionary_encode()
        self._threshold = threshold
        self._sizes = tile["size"].to_numpy()
        self._codes = encoded.indices.to_numpy().astype(np.int64)
        self._weights = tile["weights"].combine_chunks().flatten().to_numpy()
        self._lengths = features.value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._owners, cumulative_weights = offsets_to_row_indices(
            self._offsets
        ), lengths_to_offsets(self._weights)
        self._onward = (
            cumulative_weights[self._offsets[self._owners + 1]]
            - cumulative_weights[:-1]
        )
        self._is_rare = is_similar(
            self._onward, self._sizes[self._owners], self._onward, threshold
        )

        postings = np.flatnonzero(
            self._is_rare & tile["is_target"].to_numpy()[self._owners]
        )
        self._listed = postings[stable_argsort(self._codes[postings])]
        self._n_listed = np.bincount(
            self._codes[postings], minlength=len(encoded.dictionary)
        )
        self._first_listed = lengths_to_offsets(self._n_listed)
        self._probe_weights = np.zeros(len(encoded.dictionary), np.int64)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the targets that share a prefix feature with the probe and pass the size and positional filters."""
        positions = np.arange(self._offsets[probe], self._offsets[probe + 1])
        prefix = positions[self._is_rare[positions]]
        counts = self._n_listed[self._codes[prefix]]
        matches = self._listed[ranges(self._first_listed[self._codes[prefix]], counts)]
        max_overlap = np.minimum(
            self._onward[matches], np.repeat(self._onward[prefix], counts)
        )
        targets = self._owners[matches]
        is_candidate = is_similar(
            max_overlap, self._sizes[probe], self._sizes[targets], self._threshold
        )
        return np.flatnonzero(np.bincount(targets[is_candidate]))

    def verified(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the targets whose exact similarity to the probe, over all features, meets the threshold."""
        probe_slice = slice(self._offsets[probe], self._offsets[probe + 1])
        lengths = self._lengths[targets]
        self._probe_weights[self._codes[probe_slice]] = self._weights[probe_slice]
        shared_weights = self._probe_weights[
            self._codes[ranges(self._offsets[targets], lengths)]
        ]
        self._probe_weights[self._codes[probe_slice]] = 0
        overlaps = row_sums(shared_weights, lengths_to_offsets(lengths))
        return targets[
            is_similar(
                overlaps, self._sizes[probe], self._sizes[targets], self._threshold
            )
        ]


def _merge_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify each probe's candidates from other components, merging components as matches are found."""
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    index = _TileIndex(tile, threshold)
    roots = np.arange(len(components))
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        root = roots[labels[probe]]
        candidates = index.candidates(probe)
        unmerged = candidates[roots[labels[candidates]] != root]
        if unmerged.size and (matches := index.verified(probe, unmerged)).size:
            roots[np.isin(roots, roots[labels[matches]])] = root
    return pa.table({"node": components, "root": components[roots]}).filter(
        components != components[roots]
    )
