"""Vectorized computation of shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.llm.arrays import (
    mark_group_starts,
    combine,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from tablemill.llm.words import TokenizedWords

_RANK_SHIFT = 48
_ELEMENTS_PER_CHUNK = 1 << 17


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    word_hashes = words.vocabulary_hashes()[words.codes]
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], n_shingles)
    ends = np.repeat(words.offsets[1:], n_shingles)
    shingles = word_hashes[starts]
    for step in range(1, width):
        shingles = combine(
            shingles,
            word_hashes.take(starts + step, mode="clip") * (starts + step < ends),
        )

    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = mark_group_starts(shingles) | mark_group_starts(ends)
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size``-slot signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element seeds a random permutation of the slots and gives the j-th slot the candidate value j plus a uniform
    fraction; each slot keeps its minimum. An element therefore produces exactly one candidate per rank, which gives
    lower variance than independent hashes. The permutation stops early once the rank exceeds every value in the set's
    signature, so each element of a large set costs a single step.
    """
    signatures = np.full((len(offsets) - 1, size), np.iinfo(np.uint64).max, np.uint64)
    set_indices = offsets_to_row_indices(offsets)
    for chunk_start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _ELEMENTS_PER_CHUNK)
        _update_signatures(signatures, elements[chunk], set_indices[chunk])
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Keys of different bands match only on a hash collision."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(bands.shape[2]):
        keys = combine(keys, bands[:, :, row])
    return keys


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update the signatures in place, running a vectorized Fisher-Yates shuffle for all elements one rank at a time."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * size
    active_sets = set_indices[mark_group_starts(set_indices)]
    is_active = np.ones(len(signatures), bool)
    for rank in range(size):
        random_bits = combine(elements, rank)
        swap_indices = (
            row_offsets
            + rank
            + ((random_bits & 0xFFFFFFFF) * (size - rank) >> 32).astype(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * size + slots,
            rank << _RANK_SHIFT | random_bits >> 64 - _RANK_SHIFT,
        )

        can_improve = signatures[active_sets].max(axis=1) >> _RANK_SHIFT > rank
        if not can_improve.any():
            return
        if not can_improve.all():
            is_active[active_sets], active_sets = can_improve, active_sets[can_improve]
            in_active_set = is_active[set_indices]
            elements = elements[in_active_set]
            set_indices = set_indices[in_active_set]
            row_offsets = row_offsets[in_active_set]
