"""Test that exact set similarity search on templated pages matches all-pairs comparison at much lower cost."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablemill.llm.set_groups import group_sets
from tablemill.llm.set_search import BLOCK_LOAD, replicate_to_tiles, find_missing_links
from tests.llm.test_near_dedup import find_connected_components, find_similar_pairs
from tests.support import to_sorted_rows

JACCARD_THRESHOLD = Fraction(85, 100)
NUM_SLOTS = 15


def make_templated_shingle_sets(n_pages, n_values, n_template_shingles=60):
    """Build page sets of shared template shingles plus three per slot. Every fifth copies an earlier page, resampling a few slots."""
    rng, pages = random.Random(n_pages), []
    for page_index in range(n_pages):
        values = [rng.randrange(n_values) for _ in range(NUM_SLOTS)]
        if page_index % 5 == 4:
            resampled_slots = rng.sample(range(NUM_SLOTS), rng.randint(1, 4))
            values = [
                values[slot] if slot in resampled_slots else old_value
                for slot, old_value in enumerate(rng.choice(pages))
            ]
        pages.append(values)
    value_ids_by_page = [
        [value * NUM_SLOTS + slot for slot, value in enumerate(values)]
        for values in pages
    ]
    return [
        {
            *range(-n_template_shingles, 0),
            *(3 * value_id + offset for value_id in value_ids for offset in range(3)),
        }
        for value_ids in value_ids_by_page
    ]


@pytest.fixture
def table_of(frame):
    """Return a DataFrame factory that assigns each set to its own connected component."""
    schema = "node bigint, component bigint, shingles array<bigint>"
    return lambda shingle_sets: frame(
        schema,
        [(node, node, list(shingles)) for node, shingles in enumerate(shingle_sets)],
    )


def assert_same_components(edges_df, shingle_sets):
    nodes = range(len(shingle_sets))
    expected_edges = find_similar_pairs(shingle_sets, JACCARD_THRESHOLD)
    assert expected_edges
    assert find_connected_components(
        nodes, to_sorted_rows(edges_df)
    ) == find_connected_components(nodes, expected_edges)


def test_compression_to_one_feature_per_slot_preserves_intersection_sizes(table_of):
    shingle_sets = make_templated_shingle_sets(60, 4)
    members = group_sets(
        table_of(shingle_sets), JACCARD_THRESHOLD, BLOCK_LOAD
    ).collect()
    weights = {row.node: dict(zip(row.traits, row.weights)) for row in members}
    assert [len(row.traits) for row in members] == [NUM_SLOTS + 1] * len(shingle_sets)
    for node in range(1, len(shingle_sets)):
        assert sum(weights[0].get(feature, 0) for feature in weights[node]) == len(
            shingle_sets[0] & shingle_sets[node]
        )


def test_splitting_oversized_group_of_mixed_size_sets_preserves_components(table_of):
    shingle_sets = [
        shingles - set(range(-(node % 7), 0))
        for node, shingles in enumerate(make_templated_shingle_sets(900, 12))
    ]
    assert_same_components(
        find_missing_links(table_of(shingle_sets), JACCARD_THRESHOLD, 400), shingle_sets
    )


def test_links_similar_sets_with_no_remaining_overlap_after_split(
    table_of, without_broadcasts
):
    """Shared core shingles alone meet the Jaccard threshold; each set's last shingle merges all cores into one group."""
    shingle_sets = [
        {*range(100 * core, 100 * core + 20), -1 - variant}
        for core in range(12)
        for variant in range(10)
    ]
    shingle_sets += [
        {-1 - variant for variant in range(10)}
        | {100 * core + offset for core in range(12) for offset in range(20)}
    ]
    assert_same_components(
        find_missing_links(table_of(shingle_sets[::-1]), JACCARD_THRESHOLD, 100),
        shingle_sets[::-1],
    )


def test_shuffle_size_grows_subquadratically_for_templated_pages(table_of):
    def measure_shuffle_size(n_pages):
        tiles_df = replicate_to_tiles(
            group_sets(
                table_of(make_templated_shingle_sets(n_pages, 20)),
                JACCARD_THRESHOLD,
                4096,
            ),
            4096,
        )
        return tiles_df.agg(F.sum(F.size("traits"))).first()[0]

    assert math.log(measure_shuffle_size(16_000) / measure_shuffle_size(1000), 16) < 1.5


def test_disjoint_sets_produce_no_links(table_of):
    assert (
        find_missing_links(table_of([{1, 2}, {3, 4}]), JACCARD_THRESHOLD).collect()
        == []
    )
