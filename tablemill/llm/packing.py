"""Pack documents into as few fixed-length training sequences as possible, using a grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to bounded-size shards ("districts"), so each district has the
same length distribution as the corpus. Each district is optimized with an island model, one task per island. Crossover
injects well-filled bins from one parent into the other, removes the existing bins that contain the injected pieces,
and reinserts the displaced pieces using best fit. Between epochs, a shuffle migrates each island's best packing to the
next island in a ring topology.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import (
    TASK_COLUMN,
    group_by_task,
    checkpoint,
    materialize,
    get_shuffle_partitions,
)
from tablemill.functions.hashing import DEFAULT_SEED
from tablemill.llm.arrays import (
    mark_group_starts,
    slice_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    to_binary_array,
)
from tablemill.llm.frames import (
    PassthroughColumns,
    doc_id_column,
    save_table,
    text_or_empty,
)
from tablemill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tablemill.primitives.ranking import POSITION_COL, add_global_row_numbers

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ISLANDS_SCHEMA = (
    f"{TASK_COLUMN} int, lengths array<int>, packings array<binary>, n_bins bigint"
)
_PLACEMENTS_SCHEMA = f"{POSITION_COL} bigint, sequence_id bigint, offset bigint"

_PIECE_SORT_KEY = ["length", "doc_id", "piece"]
_BIN_DTYPE = np.dtype(np.uint16)
_MAX_INJECTED_BINS = 24
_MAX_MUTATED_BINS = 12
_INITIAL_POPULATION_NOISE = 0.03


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each district. ``offspring`` is the number of children per island and epoch."""

    district_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    offspring: int = 40
    seed: int = DEFAULT_SEED


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity`` into pieces.

    Every piece of a document except the first has exactly ``capacity`` tokens. The result has ``doc_id``, a zero-based
    ``piece`` index, the ``start`` offset in the document, ``length``, and ``ids`` as unsigned little-endian 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Every row is processed regardless of
    its id; other columns are ignored.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_file, end_id)
    return documents.select(doc_id_column(), text_or_empty()).mapInArrow(
        partial(_split_batches, encoder, capacity), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, replacing columns with those names.

    The input must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ConfigError``. Pieces are laid out contiguously from offset 0. Duplicate rows and rows with null ids each get
    their own placement, and empty input produces empty output. No district uses more sequences than best-fit decreasing
    would. Results are deterministic: pieces of equal length are ordered by ``doc_id`` and then ``piece``, and ties
    between packings go to the first island.
    """
    if not 0 < evolution.district_size <= np.iinfo(_BIN_DTYPE).max:
        raise ConfigError(
            f"a district holds from 1 to {np.iinfo(_BIN_DTYPE).max} pieces"
        )
    passthrough = PassthroughColumns(pieces)
    rows = save_table(
        passthrough.load(*_PIECE_SORT_KEY, F.monotonically_increasing_id().alias("row"))
    )
    length = F.coalesce("length", F.lit(0))
    n_short, n_invalid = rows.agg(
        F.count_if(length < capacity), F.count_if(~length.between(1, capacity))
    ).first()
    if n_invalid:
        raise ConfigError(
            f"{n_invalid} pieces don't have a length from 1 to {capacity}"
        )

    # The search only needs lengths, so token ids and other columns are shuffled at most once, in the final join.
    numbered = add_global_row_numbers(
        rows.select("row", *_PIECE_SORT_KEY), _PIECE_SORT_KEY
    ).rows
    n_districts = max(1, math.ceil(n_short / evolution.district_size))
    short_placements = _place_short_pieces(
        numbered.where(length < capacity), n_districts, capacity, evolution
    )
    placement_cols = {
        "sequence_id": F.coalesce("sequence_id", POSITION_COL),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    placements = (
        numbered.join(short_placements.hint("merge"), POSITION_COL, "left")
        .withColumns(placement_cols)
        .select("row", *placement_cols)
    )
    return passthrough.unload(
        rows.join(materialize(placements).for_join(), "row"), *placement_cols
    )


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``n_tokens`` and ``ids``.

    Each row also lists its pieces in order, for building attention masks: their ``doc_ids``, their ``starts`` in those
    documents and their ``offsets`` in the sequence.

    A full-length piece is already a complete sequence, so only the token ids of shorter pieces are shuffled.
    """
    piece = F.struct("offset", "doc_id", "start", "ids")
    is_full = F.col("length") == capacity
    full_pieces = packed.where(is_full).select(
        "sequence_id", F.array(piece).alias("pieces")
    )
    short_pieces = packed.where(~is_full).repartition(
        get_shuffle_partitions(packed.sparkSession), "sequence_id"
    )
    sequences = full_pieces.union(
        short_pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    metadata_cols = [
        F.col(f"pieces.{name}").alias(f"{name}s")
        for name in ("doc_id", "start", "offset")
    ]
    n_tokens = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    return sequences.select("sequence_id", ids.alias("ids"), *metadata_cols).withColumn(
        "n_tokens", n_tokens
    )


def _place_short_pieces(
    pieces: DataFrame, n_districts: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    lengths = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths")
    districts = pieces.groupBy(
        ((F.col(POSITION_COL) - 1) % n_districts).cast("int").alias("district")
    ).agg(lengths)
    first_island = F.col("district") * evolution.islands
    islands = districts.select(
        F.explode(F.sequence(first_island, first_island + evolution.islands - 1)).alias(
            TASK_COLUMN
        ),
        "lengths",
        F.array().cast("array<binary>").alias("packings"),
    )
    for epoch in range(evolution.epochs):
        islands = _run_epoch(
            group_by_task(islands, n_districts * evolution.islands),
            capacity,
            evolution,
            epoch,
        )

    candidate = F.struct("lengths", F.col("packings")[0].alias("bins"))
    best_packings = (
        islands.where(F.col("lengths").isNotNull())
        .groupBy(F.floor(F.col(TASK_COLUMN) / evolution.islands).alias("district"))
        .agg(F.min_by(candidate, F.struct("n_bins", TASK_COLUMN)).alias("winner"))
    )
    return checkpoint(
        best_packings.select("district", "winner.*").mapInArrow(
            partial(_assign_placements, n_districts), _PLACEMENTS_SCHEMA
        )
    )


def _run_epoch(
    islands: GroupedData, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve(rows: pa.Table) -> pa.Table:
        return evolve_island(capacity, evolution, epoch, rows)

    return islands.applyInArrow(evolve, _ISLANDS_SCHEMA)


def _split_batches(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_index = offsets_to_row_indices(lengths_to_offsets(n_pieces))
        piece_index = ranges(0, n_pieces)
        starts = np.maximum(
            doc_lengths[doc_index] - (n_pieces[doc_index] - piece_index) * capacity, 0
        )
        piece_offsets = np.append(offsets[doc_index] + starts, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }
        yield pa.record_batch(columns)


class Packing:
    """An assignment of a district's pieces to consecutively numbered bins."""

    def __init__(self, bins: np.ndarray, lengths: np.ndarray):
        fills = np.bincount(bins, lengths).astype(np.int64)
        self.bins = (np.cumsum(fills > 0) - 1)[bins]
        self.fills = fills[fills > 0]
        # Break ties on bin count in favor of uneven fills, which are closer to eliminating a bin.
        self.cost = (len(self.fills), -int(self.fills @ self.fills))


class Island:
    """Runs the genetic algorithm on one population of packings for a district."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def found(self, population_size: int) -> list[Packing]:
        """Create the initial population: best-fit decreasing, plus variants that reorder pieces of similar length."""
        unassigned = np.full(len(self._lengths), -1)
        return [
            self._best_fit(unassigned, _INITIAL_POPULATION_NOISE * i)
            for i in range(population_size)
        ]

    def evolve(
        self, packings: list[Packing], population_size: int, n_offspring: int
    ) -> list[Packing]:
        """Generate offspring and return the fittest packings, best first and deduplicated by cost."""
        for _ in range(n_offspring):
            packings = _select_fittest(packings, population_size)
            donor_index, *tournament = self._random.integers(len(packings), size=3)
            packings.append(
                self._breed(packings[min(tournament)], packings[donor_index])
            )
        return _select_fittest(packings, population_size)

    def _breed(self, recipient: Packing, donor: Packing) -> Packing:
        child = self.cross(recipient, donor)
        return min(child, self._mutate(child), key=lambda packing: packing.cost)

    def cross(self, recipient: Packing, donor: Packing) -> Packing:
        well_filled_bins = np.flatnonzero(donor.fills >= np.median(donor.fills))
        is_injected = np.isin(
            donor.bins,
            self._random.choice(
                well_filled_bins, 1 + self._random.integers(_MAX_INJECTED_BINS)
            ),
        )
        bins = np.where(
            np.isin(recipient.bins, recipient.bins[is_injected]), -1, recipient.bins
        )
        bins[is_injected] = len(recipient.fills) + donor.bins[is_injected]
        return self._best_fit(bins, 0)

    def _mutate(self, packing: Packing) -> Packing:
        """Remove a few random bins, favoring emptier ones, and reinsert their pieces in a perturbed order."""
        weights = np.sqrt(self._capacity + 1 - packing.fills)
        removed_bins = self._random.choice(
            len(weights), _MAX_MUTATED_BINS, p=weights / weights.sum()
        )
        return self._best_fit(
            np.where(np.isin(packing.bins, removed_bins), -1, packing.bins),
            self._random.random() / 2,
        )

    def _best_fit(self, bins: np.ndarray, noise: float) -> Packing:
        """Place unassigned pieces using best-fit decreasing, with the sort order perturbed by ``noise``."""
        is_assigned = bins >= 0
        unassigned = np.flatnonzero(bins < 0)
        unassigned = unassigned[
            np.argsort(
                -self._lengths[unassigned]
                * self._random.normal(1, noise, len(unassigned)),
                kind="stable",
            )
        ]
        remaining = self._capacity - np.bincount(
            bins[is_assigned], self._lengths[is_assigned]
        ).astype(np.int64)
        usable_bins = np.flatnonzero(
            (remaining >= self._lengths[unassigned].min(initial=self._capacity))
            & (remaining < self._capacity)
        )
        open_bins = sorted(zip(remaining[usable_bins].tolist(), usable_bins.tolist()))
        assignments = []
        for new_bin, length in enumerate(
            self._lengths[unassigned].tolist(), len(remaining)
        ):
            best_index = bisect_left(open_bins, (length, 0))
            free_space, target_bin = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (self._capacity, new_bin)
            )
            if free_space > length:
                insort(open_bins, (free_space - length, target_bin))
            assignments.append(target_bin)
        bins = bins.copy()
        bins[unassigned] = assignments
        return Packing(bins, self._lengths)


def _select_fittest(packings: list[Packing], population_size: int) -> list[Packing]:
    by_cost = {packing.cost: packing for packing in packings}
    return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]


def evolve_island(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> pa.Table:
    """Run one epoch on an island.

    The island's state row holds the district's ``lengths``. A row with null ``lengths`` holds the best packing
    migrated from a neighboring island.
    """
    state, *migrants = sorted(rows.to_pylist(), key=lambda row: row["lengths"] is None)
    task_id = state[TASK_COLUMN]
    lengths = np.array(state["lengths"])
    island = Island(
        lengths, capacity, np.random.default_rng([evolution.seed, task_id, epoch])
    )
    packings = [
        Packing(np.frombuffer(bins, _BIN_DTYPE), lengths)
        for row in (state, *migrants)
        for bins in row["packings"]
    ]
    packings = island.evolve(
        packings or island.found(evolution.population),
        evolution.population,
        evolution.offspring,
    )

    encoded = [packing.bins.astype(_BIN_DTYPE).tobytes() for packing in packings]
    next_task_id = (
        task_id - task_id % evolution.islands + (task_id + 1) % evolution.islands
    )
    columns = {
        TASK_COLUMN: pa.array([task_id, next_task_id], pa.int32()),
        "lengths": pa.array([state["lengths"], None], pa.list_(pa.int32())),
        "packings": [encoded, encoded[:1]],
        "n_bins": [len(packings[0].fills)] * 2,
    }
    return pa.table(columns)


def _assign_placements(
    n_districts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each district's best packing to placements. A sequence's id is the global position of its first piece."""
    for batch in batches:
        for district, lengths, bins in zip(
            batch["district"].to_pylist(), batch["lengths"], batch["bins"]
        ):
            bins = np.frombuffer(bins.as_buffer(), _BIN_DTYPE)
            order = np.argsort(bins, kind="stable")
            first_in_bin = np.flatnonzero(mark_group_starts(bins[order]))[bins[order]]
            positions = 1 + district + n_districts * order
            starts = lengths_to_offsets(lengths.values.to_numpy()[order])[:-1]
            columns = {
                POSITION_COL: positions,
                "sequence_id": positions[first_in_bin],
                "offset": starts - starts[first_in_bin],
            }
            yield pa.record_batch(columns)
