"""Test substring deduplication against a brute-force count of every byte window."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm.suffix_dedup import find_duplicate_windows, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, make_document_rows
from tests.support import assert_rows


def expected_removals(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield row[0], len(text), int(removal_mask.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], retained_bytes


@given(st.text("ab\x00é", max_size=90), st.integers(1, 20))
def test_suffix_sort_groups_duplicate_windows_in_order(text, window_size):
    data = (text + text[:40]).encode()
    windows = [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
    suffixes, is_group_start = find_duplicate_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), window_size
    )
    duplicates = [windows[suffix] for suffix in suffixes]
    assert duplicates == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(duplicates, [None, *duplicates])
    ]


def make_repeated_passage_rows(window_size):
    shared_passage = generate_text("common", 70)
    digits = "".join(map(str, range(1000, 1200)))
    return make_document_rows(
        [
            f"{generate_text(i, i)}{shared_passage}{generate_text(-i, 40 - i)}"
            for i in range(40)
        ]
        + [
            f"<{digits[:window_size]}>",
            f"[{digits[:window_size]}]",
            f"<{digits[1 - window_size :]}>",
            f"[{digits[1 - window_size :]}]",
        ]
        + [
            "a" * window_size,
            "b" * (window_size + 1),
            "xy" * 3000,
            generate_text("self", 60) + "|" + generate_text("self", 60),
        ]
        + [
            digits[300:400],
            digits[400:500],
            digits[300:500],
            "é" + generate_text("cut", 50),
            "ũ" + generate_text("cut", 50),
        ]
        + [generate_text("long", 40_000)[65_000:66_000]]
    )


@pytest.mark.parametrize("window, bucket_size", [(200, 1024), (200, 3), (21, 8)])
def test_removes_exactly_the_duplicate_windows(
    documents, uncoalesced, window, bucket_size
):
    rows = make_repeated_passage_rows(window) + EDGE_CASE_ROWS
    assert_rows(
        remove_repeated_passages(documents(rows), window, bucket_size),
        expected_removals(rows, window),
    )


def test_handles_multi_megabyte_periodic_text(documents):
    result_df = remove_repeated_passages(
        documents(make_document_rows(["<" + "a" * 2_000_000 + ">", "word " * 400_000]))
    )
    assert_rows(
        result_df.select("spans", "kept"),
        [([(1, 2_000_001)], b"<>"), ([(0, 2_000_000)], b"")],
    )


@pytest.mark.parametrize("rows", [[], make_document_rows([None, "short"])])
def test_handles_input_with_no_full_window(documents, rows):
    assert_rows(remove_repeated_passages(documents(rows)), expected_removals(rows, 200))
