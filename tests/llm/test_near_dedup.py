"""Tests for SuperMinHash against the published algorithm, and for near-duplicate groups against all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablemill.errors import ConfigError
from tablemill.llm.arrays import combine, lengths_to_offsets
from tablemill.llm.components import LINKS_SCHEMA, connected_components
from tablemill.llm.frames import save_table
from tablemill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablemill.llm.set_search import find_missing_links
from tablemill.llm.superminhash import compute_shingle_sets, compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    make_document_rows,
    split_words,
)
from tests.llm.shuffles import count_shuffled_rows
from tests.support import assert_rows, to_sorted_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def get_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    candidates = (
        (i, a, j, b)
        for (i, a), (j, b) in pairs
        if 0 < 0.5 * len(a) <= len(b) <= 2 * len(a)
    )
    return [
        (i, j)
        for i, a, j, b in candidates
        if (overlap := len(a & b)) and overlap >= threshold * len(a | b)
    ]


def expected_groups(rows, config):
    shingle_sets = [get_shingles(row[1], config.shingle_words) for row in rows]
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, config.exact_threshold)
    )
    keep_ids = [
        min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in range(len(rows))
    ]
    return [
        (row[0], len(shingles), keep_id, row[0] == keep_id)
        for row, shingles, keep_id in zip(rows, shingle_sets, keep_ids)
    ]


def reference_signature(elements, size):
    """Compute a SuperMinHash signature with a full Fisher-Yates shuffle per element and no early termination."""
    signature = [2**64] * size
    hashes = np.array([combine(elements, rank) for rank in range(size)]).T.tolist()
    for element_hashes in hashes:
        permutation = list(range(size))
        for rank, hash_value in enumerate(element_hashes):
            swap_index = rank + (hash_value % 2**32 * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | hash_value >> 16
            )
    return signature


def test_early_termination_preserves_signatures():
    sizes = [1, 2, 7, 0, 60, 900]
    elements = np.random.default_rng(0).integers(
        2**63, size=sum(sizes), dtype=np.uint64
    )
    offsets = lengths_to_offsets(sizes)
    signatures = compute_signatures(elements, offsets, 32)
    for set_elements, signature in zip(np.split(elements, offsets[1:-1]), signatures):
        assert not len(set_elements) or signature.tolist() == reference_signature(
            set_elements, 32
        )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(2000, 40), dtype=np.uint64)
    offsets = np.arange(len(unions) + 1) * 30
    left, right = (
        compute_signatures(subsets.reshape(-1), offsets, 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_shingle_set_sizes_match_reference():
    texts = [
        "",
        "a",
        "a b",
        "A b c a B c",
        "a a a a",
        " ",
        "É é É é",
        generate_text(0, 500),
    ]
    _, offsets = compute_shingle_sets(pa.array(texts), 3)
    assert np.diff(offsets).tolist() == [len(get_shingles(text, 3)) for text in texts]


def make_edge_case_clusters():
    original = generate_text("original", 140)
    shared_prefix = generate_text("passage", 90)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    words = [f"w{i}" for i in range(22)]
    return make_document_rows(
        [replace_random_words(original, seed, 1 + seed % 5) for seed in range(80)]
        + [f"{shared_prefix} {generate_text(seed, 5 + seed)}" for seed in range(40)]
        + random.Random(0).sample(chain, len(chain))
        + [generate_text("copies", 60)] * 30
        + [
            generate_text("copies", 60).replace("k", "K"),
            "one two",
            "One  TWO",
            "one",
            "É",
            "é",
        ]
        # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
        + [
            " ".join(words),
            " ".join(words[:19]),
            " x".join(words[:21]),
            " x".join(words[:18]),
        ]
    )


def test_groups_match_all_pairs_comparison(documents):
    rows = make_edge_case_clusters() + EDGE_CASE_ROWS
    assert_rows(
        find_near_duplicates(documents(rows), TRIGRAM_SIMILARITY),
        expected_groups(rows, TRIGRAM_SIMILARITY),
    )


def test_dedup_retains_one_unchanged_row_per_group_without_broadcasts(
    documents, without_broadcasts
):
    rows = make_edge_case_clusters() + EDGE_CASE_ROWS
    expected_rows = {
        row
        for row, group_info in zip(rows, expected_groups(rows, SimilarityConfig()))
        if group_info[-1]
    }
    assert to_sorted_rows(drop_near_duplicates(documents(rows))) == to_sorted_rows(
        documents(list(expected_rows))
    )


def test_dedup_shuffles_only_repeated_rows(documents):
    rows = (
        make_document_rows(
            [
                replace_random_words(generate_text("original", 200), seed, 1)
                for seed in range(20)
            ]
        )
        * 2
        + EDGE_CASE_ROWS
    )
    expected_rows = {
        row
        for row, group_info in zip(rows, expected_groups(rows, SimilarityConfig()))
        if group_info[-1]
    }
    deduped_df = drop_near_duplicates(save_table(documents(rows)))
    assert to_sorted_rows(deduped_df) == to_sorted_rows(documents(list(expected_rows)))
    assert (
        0
        < count_shuffled_rows(deduped_df)
        <= sum(row in expected_rows and rows.count(row) > 1 for row in rows)
        == 4
    )


def test_exact_search_finds_missing_links_across_small_blocks(frame):
    texts = [
        replace_random_words(generate_text("family", 100), seed, 1 + seed % 4)
        for seed in range(60)
    ] + [generate_text(1, 50), generate_text(2, 50)]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 3)
    shingle_sets = [
        set(shingles.tolist())
        for shingles in np.split(hashes.view(np.int64), offsets[1:-1])
    ]
    edges = find_similar_pairs(shingle_sets, Fraction(4, 5))
    initial_components = find_connected_components(range(len(shingle_sets)), edges[:8])
    rows = [
        (node, min(initial_components[node]), list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    missing_edges_df = find_missing_links(
        frame("node bigint, component bigint, shingles array<bigint>", rows),
        Fraction(4, 5),
        500,
    )
    assert find_connected_components(
        initial_components, edges[:8] + to_sorted_rows(missing_edges_df)
    ) == find_connected_components(initial_components, edges)


def test_connected_components_on_long_path_and_large_star_graphs(frame):
    path = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 5000) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in (*range(1001, 3000), 5000)
    ]
    assert_rows(connected_components(frame(LINKS_SCHEMA, edges)).rows, expected)


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ConfigError):
        SimilarityConfig(threshold=0.1)
