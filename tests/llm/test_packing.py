"""Tests that sequence packing is lossless and that the genetic algorithm outperforms best-fit decreasing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablemill.errors import ConfigError
from tablemill.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    tokenize_and_split,
    evolve_island,
    pack_pieces,
)
from tablemill.llm.tokenizing import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, make_document_rows
from tests.llm.test_tokens import BYTES, reference_token_ids
from tests.support import to_sorted_rows

LENGTH_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


def expected_pieces(doc_id, token_ids, capacity):
    starts = sorted({0, *range(len(token_ids) % capacity, len(token_ids), capacity)})
    for piece_index, (start, end) in enumerate(
        zip(starts, [*starts[1:], len(token_ids)])
    ):
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def test_sequences_contain_each_piece_once_without_gaps(documents):
    boundary_texts = [" a" * n for n in (126, 127, 128, 255)]
    rows = (
        make_document_rows(
            [generate_text(i, i % 70) for i in range(200)] + boundary_texts
        )
        + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_and_split(
        documents(rows), tokenizer_path(BYTES), end_id=2, capacity=128
    )
    packed_df = pack_pieces(pieces_df, 128, EvolutionConfig(district_size=60))
    packed_rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df, 128).select("sequence_id", "ids").collect()
    )

    expected = [
        piece
        for row in rows
        for piece in expected_pieces(row[0], reference_token_ids(BYTES, row[1], 2), 128)
    ]
    assert Counter(tuple(row)[:5] for row in packed_rows) == Counter(expected)
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) == 4 * sum(
        row.length for row in packed_rows
    )


def test_packing_outperforms_best_fit_decreasing_and_is_deterministic(frame):
    lengths = np.random.default_rng(0).integers(200, 500, 240).tolist()
    pieces_df = frame(
        LENGTH_SCHEMA, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS offset", "0 AS row_position"), 1000
    )
    sequence_lengths = [
        total for _, total in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 1000 and len(
        sequence_lengths
    ) < best_fit_decreasing(lengths, 1000)
    assert to_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 1000)
    ) == to_sorted_rows(packed_df.drop("row_position"))


def test_crossover_inherits_whole_donor_bins_and_assigns_each_piece_once():
    lengths = np.sort(np.random.default_rng(1).integers(100, 600, 300))
    island = Island(lengths, 1000, np.random.default_rng(2))
    recipient, *_, donor = island.found(8)
    child = island.cross(recipient, donor)
    bins = [
        {tuple(np.flatnonzero(packing.bins == bin_id)) for bin_id in packing.bins}
        for packing in (child, donor, recipient)
    ]
    assert bins[0] & bins[1] - bins[2]
    assert child.fills.sum() == lengths.sum() and child.fills.max() <= 1000


def test_elite_joins_population_and_migrates_to_next_island():
    suboptimal, elite = (
        np.array(bins, np.uint16).tobytes() for bins in ([0, 1, 2, 3], [0, 1, 1, 0])
    )
    input_table = pa.table(
        {
            "task": [5, 5],
            "lengths": [None, [3, 4, 6, 7]],
            "packings": [[elite], [suboptimal]],
        }
    )
    island_row, migrant_row = evolve_island(
        10, EvolutionConfig(islands=3, offspring=0), 1, input_table
    ).to_pylist()
    assert (island_row["task"], island_row["packings"], island_row["n_bins"]) == (
        5,
        [elite, suboptimal],
        2,
    )
    assert (migrant_row["task"], migrant_row["packings"]) == (3, [elite])


@pytest.mark.parametrize("length", [0, None, 1001])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ConfigError):
        pack_pieces(frame(LENGTH_SCHEMA, [(1, 0, length)]), 1000)


def test_empty_input_returns_no_rows(documents):
    assert (
        pack_pieces(
            tokenize_and_split(documents([]), tokenizer_path(BYTES), 2, 128), 128
        ).collect()
        == []
    )
