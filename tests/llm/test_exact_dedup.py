"""Tests for tree-merge exact deduplication against grouping directly by text."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablemill.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tablemill.llm.frames import save_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows
from tests.llm.shuffles import count_shuffled_rows
from tests.support import assert_rows, to_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
ROWS = (
    make_document_rows(
        [f"text {i % 170}" if i % 3 else "hot" for i in range(900)] + ["Hot", "hot "]
    )
    + EDGE_CASE_ROWS
)


def expected_groups(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(set(ids) - {None}, default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), sha256(
                text.encode()
            ).digest()


@pytest.mark.parametrize(
    "keep, best, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_groups_documents_with_identical_text(documents, keep, best, fan_in):
    result_df = find_exact_duplicates(documents(ROWS), keep, fan_in)
    assert_rows(
        result_df.select(*RESULT_COLUMNS, "digest"), expected_groups(ROWS, best)
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_secondary_hash_resolves_digest_collisions(documents):
    result_df = find_exact_duplicates(
        documents(ROWS), fingerprint=lambda text: (F.lit(b"same"), F.xxhash64(text))
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [row[:-1] for row in expected_groups(ROWS, min)],
    )


def test_raises_when_different_texts_share_a_fingerprint(documents):
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(
            documents(ROWS), fingerprint=lambda text: (F.lit(b"same"), F.length(text))
        )


def test_dedup_preserves_retained_rows_without_broadcasts(
    documents, without_broadcasts
):
    rows = (
        make_document_rows(["a", "b", "a", None, ""]) + make_document_rows(["c"], 7) * 2
    )
    assert to_sorted_rows(drop_exact_duplicates(documents(rows))) == to_sorted_rows(
        documents([rows[i] for i in (0, 1, 3, 5)])
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_dedup_shuffles_only_retained_rows_of_duplicate_groups(documents, keep):
    stored_df = save_table(
        documents(ROWS + make_document_rows([f"single {i}" for i in range(1000)], 2000))
    )
    retained_df = find_exact_duplicates(stored_df.select("doc_id", "text"), keep).where(
        "kept"
    )
    deduped_df = drop_exact_duplicates(stored_df, keep)
    assert (
        to_sorted_rows(deduped_df, "doc_id", "text")
        == to_sorted_rows(retained_df, "doc_id", "text")
        and deduped_df.columns == stored_df.columns
    )
    assert (
        0
        < count_shuffled_rows(deduped_df)
        <= retained_df.where("group_size > 1").count() + 1
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        find_exact_duplicates(documents([])).collect()
        == drop_exact_duplicates(documents([])).collect()
        == []
    )
