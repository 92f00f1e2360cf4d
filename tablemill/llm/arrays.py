"""Executor-side ragged array and hashing utilities. A ragged array is stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, several times faster than NumPy's.

    NumPy's ``sort`` is much faster than its ``argsort``, so each index is packed into the low bits of its value. The
    few values that tie because packing truncated them are re-sorted afterwards.
    """
    index_bits = len(values).bit_length()
    value_bits = int(values.max(initial=0)).bit_length()
    packed = (
        values.astype(np.uint64) >> max(0, value_bits + index_bits - 64) << index_bits
    )
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    tied = (
        np.flatnonzero(mark_duplicates(mark_group_starts(packed >> index_bits)))
        if value_bits + index_bits > 64
        else []
    )
    order[tied] = order[tied][np.argsort(values[order[tied]], kind="stable")]
    return order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mark_duplicates(is_group_start: np.ndarray) -> np.ndarray:
    """Given a mask of group starts, return a mask of all elements in groups of two or more."""
    mask = ~is_group_start
    mask[:-1] |= ~is_group_start[1:]
    return mask


def to_ragged(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each row as an Arrow binary array without copying them."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(weights)[:-1] // limit)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices by the byte size of ``text``, to bound memory use per slice."""
    for batch in batches:
        for chunk in chunks(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[chunk]
