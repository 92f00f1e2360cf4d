"""Check that neighbour search tasks bound their memory use, e.g. by batching queries, without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tablemill.operators.neighbours import kdtree, kernels
from tablemill.queries import validation
from tests.test_neighbours import pairwise_distances


@pytest.fixture
def batch_rows(spark):
    """Reduce the Arrow batch size so that blocks and their queries span multiple batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 37)
    yield 37
    spark.conf.set(conf_key, original_value)


def test_search_block_retains_single_copy_of_points():
    rng = np.random.default_rng(23)
    points = rng.normal(size=(20_000, 16))
    queries = rng.normal(size=(30, 16))
    table = pa.table(
        {
            "point": points.tolist(),
            "id": np.arange(len(points)),
            "weight": np.ones(len(points), int),
        }
    )
    shuffled_table = pa.Table.from_batches(
        table.take(rng.permutation(len(points))).to_batches(3000)
    )
    tracemalloc.start()
    try:
        block = kernels.Block(shuffled_table, kernels.Rule(5))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 1.5 * points.nbytes
    neighbours, _ = block.nearest(queries.T.copy())
    expected = np.argsort(pairwise_distances(queries, points), axis=1)[:, :5]
    assert [
        [entry["id"] for entry in entries] for entries in neighbours.to_pylist()
    ] == expected.tolist()


@pytest.mark.parametrize("n_cells", [64, 256])
def test_outlier_queries_find_nearest_blocks_in_bounded_memory(n_cells):
    rng = np.random.default_rng(24)
    centres = rng.normal(size=(n_cells, 3))
    queries = rng.normal(size=(8000, 3)) * 50
    tree = kdtree.build_kd_tree(centres.T, 1, 1)
    cells = tree.leaf_of(centres.T)
    first_block, n_blocks = np.zeros((2, tree.axis.size), dtype=np.int32)
    first_block[cells], n_blocks[cells] = np.arange(n_cells), 1
    block_map = kernels.BlockMap(
        tuple(tree.with_boxes(cells, centres, centres)), first_block, n_blocks
    )
    has_infinite_radius = rng.random(len(queries)) < 0.9
    tracemalloc.start()
    try:
        candidate_blocks, has_more = block_map.in_reach(
            queries.T.copy(),
            np.where(has_infinite_radius, np.inf, 0),
            kernels.Rule(5),
            8,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6
    distances = pairwise_distances(queries, centres)
    distances[np.arange(len(queries)), block_map.home_of(queries.T)] = np.inf
    nearest = np.argsort(distances, axis=1)[:, :8].tolist()
    assert candidate_blocks.to_pylist() == [
        block_ids if is_infinite else []
        for block_ids, is_infinite in zip(nearest, has_infinite_radius)
    ]
    assert has_more.tolist() == has_infinite_radius.tolist()
