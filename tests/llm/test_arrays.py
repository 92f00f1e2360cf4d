"""Property-based tests for the array helpers, using NumPy as a reference."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm.arrays import chunks, stable_argsort


@given(st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)))
def test_stable_argsort_matches_numpy(numbers):
    values = np.array(numbers, np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunks_cover_all_items_and_respect_limit(weights, limit):
    parts = [weights[chunk] for chunk in chunks(np.array(weights, int), limit)]
    assert sum(parts, []) == weights and all(
        part and sum(part[:-1]) < limit for part in parts
    )
