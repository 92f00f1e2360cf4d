"""Tests for conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import get_shared_dir
from tablemill.llm.conversations import FAULTS, repair_conversations, report_repairs
from tablemill.llm.role_edits import MOVES, START, EditCosts, ViterbiSearch, backtrack
from tests.support import assert_rows, to_sorted_rows

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(messages, costs):
    """Return (cost, audit, repaired messages) using uniform-cost search, breaking ties by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_read, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for role, _ in repaired)
        if n_read == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if not re.fullmatch("s?(ua)*u?", initials) or (n_read, initials) in visited:
            continue
        visited.add((n_read, initials))
        candidate_edits = [
            ("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, fault in messages[n_read : n_read + 1]:
            candidate_edits.append(("D", costs.delete, 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                candidate_edits.append(("K", penalty, 1, [(role, text)]))
                candidate_edits += [
                    ("R", costs.rerole + penalty, 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, n_consumed, added in candidate_edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_read + n_consumed,
                    (*repaired, *added),
                ),
            )


def expected_report(rows, costs=EditCosts(), expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    report = []
    for conv_id, conv_rows in conversations.items():
        messages = []
        for _, _, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            fault_flags = (
                not stripped,
                (role, text) in [m[:2] for m in messages],
                not stripped.endswith(tuple(".!?")),
            )
            messages.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, flag in zip(FAULTS, fault_flags) if flag),
                        None,
                    ),
                )
            )
        turns = {turn for has_turn, turn, _, _ in conv_rows if has_turn}
        n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = [
            sum(message[2] == fault for message in messages) for fault in FAULTS
        ]
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages, costs)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
    return report


def generate_messages(conv_id, count):
    rng = random.Random(str(conv_id))
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "", None]
    texts = ["Why?", "So.\n", "é😀!", "cut off", "cut. off", "", " \t", " ", None]
    texts += [f"No. {i}." for i in range(3 * count)]
    turns = [None, *range(-2, 2 * count)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(count)
    ]


ROWS = [
    row
    for conv_id in (*range(150), None, 2**62 + 1)
    for row in generate_messages(conv_id, 1 + (conv_id or 5) % 9)
]
ROWS += ROWS[:20] + [
    (200, 2**60 + 1, "user", "Long " * 500_000 + "."),
    (200, None, "system", "Be brief."),
]


@pytest.fixture
def tiny_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1k")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=9, insert=2, truncated=5)]
)
def test_viterbi_finds_lexicographically_first_min_cost_repair(costs):
    message_types = [
        *product("suax", [None]),
        *product("sua", ["truncated"]),
        ("u", "blank"),
    ]
    search = ViterbiSearch(costs)
    for conversation in (
        sequence
        for length in range(1, 5)
        for sequence in product(message_types, repeat=length)
    ):
        last_flags = [i == len(conversation) - 1 for i in range(len(conversation))]
        observations = [
            (role, fault == "blank", fault == "truncated", is_last)
            for (role, fault), is_last in zip(conversation, last_flags)
        ]
        moves, _ = backtrack(search.advance(observations), START)
        audit = "".join(
            edit
            for move, is_last in zip(moves, last_flags)
            for edit, _ in MOVES[move].edits(is_last)
        )
        assert (
            audit
            == find_min_cost_repair(
                [(role, "", fault) for role, fault in conversation], costs
            )[1]
        )


def test_report_matches_exhaustive_search(frame):
    conflicting_columns = [
        F.lit("mine").alias(name)
        for name in ("copy", "fault", "is_last", "audit", "odd.name")
    ]
    messages_df = (
        frame(MESSAGE_SCHEMA, ROWS).repartition(3).select("*", *conflicting_columns)
    )
    expected_ids_df = frame("conv_id bigint", [(3,), (777,), (777,), (None,)])
    assert_rows(
        report_repairs(messages_df, expected_ids_df),
        expected_report(ROWS, expected_ids=[777]),
    )


def test_edits_reconstruct_repaired_conversations(frame, tiny_batches):
    edits_by_conversation = defaultdict(list)
    for row in sorted(
        repair_conversations(frame(MESSAGE_SCHEMA, ROWS)).collect(),
        key=lambda row: row.step,
    ):
        edits_by_conversation[row.conv_id].append(row)
    for conv_id, *_, cost, audit, digest in expected_report(ROWS):
        edits = edits_by_conversation[conv_id]
        lines = [f"{row.role}:{row.text}" for row in edits if row.edit != "D"]
        assert [(row.step, row.edit) for row in edits] == list(enumerate(audit))
        assert (
            sum(row.cost for row in edits),
            sha256("\n".join(lines).encode()).hexdigest(),
        ) == (cost, digest)
    assert [row.turn for row in edits_by_conversation[200]] == [None, 2**60 + 1, None]


def test_large_conversation_spills_to_disk_and_is_repaired(spark, frame, tiny_batches):
    def list_spill_files():
        return set(
            Path(get_shared_dir(spark).removeprefix("file:")).glob(
                "backlog-*/*.parquet"
            )
        )

    rows = generate_messages(1, 150) + generate_messages(2, 100) + ROWS[100:200]
    existing_files = list_spill_files()
    assert_rows(
        report_repairs(frame(MESSAGE_SCHEMA, rows), backlog_bytes=3000),
        expected_report(rows),
    )
    assert len(list_spill_files() - existing_files) > 4


def test_valid_conversation_is_unchanged(frame):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because."),
    ]
    edits_df = repair_conversations(frame(MESSAGE_SCHEMA, rows))
    assert to_sorted_rows(
        edits_df, "conv_id", "turn", "role", "text", "edit", "fault"
    ) == [(*row, "K", None) for row in rows]


def test_empty_input_returns_no_rows(frame):
    empty_df = frame(MESSAGE_SCHEMA, [])
    assert (
        repair_conversations(empty_df).collect()
        == report_repairs(empty_df, empty_df).collect()
        == []
    )


def test_rejects_zero_insert_cost(frame):
    with pytest.raises(ConfigError):
        report_repairs(frame(MESSAGE_SCHEMA, []), costs=EditCosts(insert=0))
