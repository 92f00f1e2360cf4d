"""Distributed array sums, for fitting algorithms that compute a few matrix products per batch on each pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemill.errors import SizeLimitError

MAX_SUMS = 1 << 22


def sum_over_batches(
    rows: DataFrame,
    part_of: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``part_of`` to each Arrow batch and sum the resulting arrays. Return zeros for empty input.

    Each task emits one partial sum, and Spark aggregates them element-wise. The driver therefore receives a single
    array regardless of the task count, and the query plan is the same for any shape. ``part_of`` is serialized to
    the executors, so it should be a local function that depends only on NumPy and Arrow.
    """
    if np.prod(shape) > MAX_SUMS:
        raise SizeLimitError(
            f"a pass would have to add up more than {MAX_SUMS} numbers"
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(part_of, filter(len, batches)), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"place": nonzero_indices, "part": partial_sum[nonzero_indices]}
        )

    indices, sums = (
        rows.mapInArrow(sum_partition, "place bigint, part double")
        .groupBy("place")
        .sum("part")
        .toArrow()
        .columns
    )
    totals = np.zeros(shape)
    totals.put(indices.to_numpy(), sums.to_numpy())
    return totals
