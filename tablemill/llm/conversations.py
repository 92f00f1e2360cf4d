"""Repair the structure of chat conversations with minimum-cost edits, in one pass over a secondary-sorted stream.

Messages are shuffled once, by conversation, and sorted by turn. Each task streams its conversations as Arrow batches
and carries the search state from :mod:`tablemill.llm.role_edits` across batches. A message's edit is only known once
its conversation ends, so messages are buffered with their backpointers until then. Very large conversations spill to
the shared directory, which bounds task memory regardless of conversation length.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import get_shuffle_partitions
from tablemill.llm.frames import resolve_filesystem
from tablemill.llm.role_edits import (
    DELETE,
    INSERT,
    MOVES,
    START,
    EditCosts,
    MessageFeatures,
    ViterbiSearch,
    backtrack,
)
from tablemill.sources.storage import Location

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SPILL_THRESHOLD_BYTES = 32 * 1024 * 1024

_WHITESPACE = " \t\n\x0b\x0c\r"
_EDITS_SCHEMA = "conv_id string, step bigint, turn string, edit string, fault string, cost bigint, role string, text string"
_REPORT_SCHEMA = f"conv_id string, {' bigint, '.join(COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string"


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    backlog_bytes: int = SPILL_THRESHOLD_BYTES,
) -> DataFrame:
    """Repair conversations and return one row per edit: ``conv_id, step, turn, edit, fault, cost, role, text``.

    The input has ``conv_id, turn, role, text``. The non-deleted output rows, ordered by ``step``, form the repaired
    conversation, which is either empty or an optional system message followed by user/assistant pairs. ``edit`` is the
    first letter of Keep, Rerole, Delete or Insert, and ties between equal-cost repairs are broken alphabetically.
    Inserted messages have empty text and a null turn.

    ``fault`` is the first of these that applies: ``blank`` if the text is empty or all whitespace, ``duplicate`` if the
    same role and text occurred earlier in the conversation, or ``truncated`` if the text doesn't end in ``.``, ``!`` or
    ``?``. Blank and duplicate messages are always deleted, which also removes duplicate rows. Roles are identified by
    their first letter, and texts are read in full.

    A null role or text is treated as empty. Null turns sort first, and ties within a turn are broken by role and then
    text. Messages with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    edits_df = _flag_and_sort_messages(messages).mapInPandas(
        partial(_assign_step_numbers, _create_repairer(messages, costs, backlog_bytes)),
        _EDITS_SCHEMA,
    )
    return edits_df.withColumns(
        {
            name: F.col(name).cast(messages.schema[name].dataType)
            for name in ("conv_id", "turn")
        }
    )


def report_repairs(
    messages: DataFrame,
    expected_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    backlog_bytes: int = SPILL_THRESHOLD_BYTES,
) -> DataFrame:
    """Summarize the faults and edits from :func:`repair_conversations` in one row per ``conv_id``.

    ``gaps`` counts the missing turns between the first and the last, and ``illegal`` counts invalid role transitions.
    The report also includes a count of each fault, the total ``cost``, the edit sequence as an ``audit`` string, and
    ``repaired_sha256``, the hash of the repaired ``role:text`` lines. Any ``conv_id`` in ``expected_df`` that has no
    messages is reported as an empty conversation.
    """
    report_df = _flag_and_sort_messages(messages).mapInPandas(
        partial(_summarize_repairs, _create_repairer(messages, costs, backlog_bytes)),
        _REPORT_SCHEMA,
    )
    report_df = report_df.withColumn(
        "conv_id", F.col("conv_id").cast(messages.schema["conv_id"].dataType)
    )
    if expected_df is None:
        return report_df
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return report_df.join(
        expected_df.select("conv_id").dropna().distinct(), "conv_id", "full"
    ).fillna(defaults)


def _flag_and_sort_messages(messages: DataFrame) -> DataFrame:
    """Flag each message's faults and sort within partitions by conversation and turn."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    df = messages.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *string_cols
    )
    df = df.repartition(get_shuffle_partitions(messages.sparkSession), "conv_id")
    df = df.withColumn(
        "copy",
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        ),
    )

    sort_cols = "turn", "role", "text", "copy"
    conv_window = Window.partitionBy("conv_id").orderBy(*sort_cols)
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    role_initial = F.rpad("role", 1, " ")
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    skipped_turns = F.try_subtract("turn", F.lag("turn").over(conv_window)) - 1
    is_valid_transition = F.concat(
        F.lag(role_initial).over(conv_window), role_initial
    ).isin("su", "ua", "au")
    flag_cols = {
        "fault": fault,
        "gaps": F.greatest(skipped_turns, F.lit(0)),
        "illegal": is_valid_transition.eqNullSafe(False),
        "is_last": F.lead("copy").over(conv_window).isNull(),
    }
    return (
        df.withColumns(flag_cols)
        .sortWithinPartitions("conv_id", *sort_cols)
        .select(
            # Cast to string because pandas converts integer columns that contain nulls to float.
            *[F.col(name).cast("string").alias(name) for name in ("conv_id", "turn")],
            "role",
            "text",
            *flag_cols,
            F.when(role_initial.isin(*"sua"), role_initial)
            .otherwise("")
            .alias("initial"),
            F.col("fault").isin(BLANK, DUPLICATE).eqNullSafe(True).alias("must_go"),
            F.col("fault").eqNullSafe(TRUNCATED).alias("is_truncated"),
        )
    )


def _create_repairer(
    messages: DataFrame, costs: EditCosts, backlog_bytes: int
) -> _ConversationRepairer:
    if min(astuple(costs)) < 0 or not costs.insert:
        raise ConfigError("no cost can be negative, and insertions can't be free")
    return _ConversationRepairer(
        costs, Location.scratch(messages.sparkSession, "backlog").uri, backlog_bytes
    )


@dataclass(frozen=True)
class _ConversationRepairer:
    """Converts a partition's stream of messages into a stream of edits."""

    costs: EditCosts
    spill_uri: str
    backlog_bytes: int

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = ViterbiSearch(self.costs)
        buffer = _SpillBuffer(self.spill_uri, self.backlog_bytes)
        edit_scripts = [(move.edits(False), move.edits(True)) for move in MOVES]
        for batch in batches:
            batch = batch.assign(
                pointers=search.advance(
                    zip(*(batch[name].tolist() for name in MessageFeatures._fields))
                )
            )
            n_complete_rows = np.flatnonzero(batch["is_last"]).max(initial=-1) + 1
            if n_complete_rows:
                for chunk, moves in buffer.resolve(batch[:n_complete_rows]):
                    yield self._apply(
                        chunk,
                        [
                            edit_scripts[move][is_last]
                            for move, is_last in zip(moves, chunk["is_last"])
                        ],
                    )
            if n_complete_rows < len(batch):
                buffer.add(batch[n_complete_rows:])

    def _apply(
        self, messages: pd.DataFrame, edit_scripts: list[list[tuple[str, str | None]]]
    ) -> pd.DataFrame:
        """Expand messages to one row per edit, moving ``is_last`` to the last edit of each conversation."""
        message_indices = np.repeat(
            np.arange(len(messages)), list(map(len, edit_scripts))
        )
        rows = messages.take(message_indices).reset_index(drop=True)
        edit, role = (
            pd.Series(column)
            for column in zip(*(step for script in edit_scripts for step in script))
        )
        is_original = edit != INSERT
        is_kept_truncated = rows["is_truncated"] & is_original & (edit != DELETE)
        return rows.assign(
            edit=edit,
            cost=edit.map(self.costs.by_edit)
            + is_kept_truncated * self.costs.truncated,
            role=rows["role"].where(role.isna(), role),
            text=rows["text"].where(is_original, ""),
            turn=rows["turn"].where(is_original, None),
            fault=rows["fault"].where(is_original, None),
            gaps=rows["gaps"] * is_original,
            illegal=rows["illegal"] & is_original,
            is_last=rows["is_last"]
            & (np.diff(message_indices, append=len(messages)) > 0),
        )


class _SpillBuffer:
    """Buffers the chunks of an unfinished conversation, spilling older ones to files and keeping newer ones in memory.

    File names are unique to each task attempt, so files left behind by a lost executor are never read.
    """

    def __init__(self, spill_uri: str, max_bytes: int):
        self._spill_uri = spill_uri
        self._limit = max_bytes
        self._spilled: list[str] = []
        self._held: list[pd.DataFrame] = []
        self._held_bytes = 0

    def add(self, chunk: pd.DataFrame) -> None:
        self._held.append(chunk)
        self._held_bytes += chunk.memory_usage(deep=True).sum()
        if self._held_bytes > self._limit:
            fs, spill_dir = resolve_filesystem(self._spill_uri)
            fs.create_dir(spill_dir)
            self._spilled.append(f"{spill_dir}/{uuid.uuid4().hex}.parquet")
            self._take_held().to_parquet(
                self._spilled[-1], filesystem=fs, compression="zstd"
            )

    def resolve(
        self, final_chunk: pd.DataFrame
    ) -> Iterator[tuple[pd.DataFrame, list[int]]]:
        """Yield all chunks in order with their moves. ``final_chunk`` must end at a conversation boundary.

        The backward pass reads only the backpointers from the spill files and stores one state per file.
        """
        self._held.append(final_chunk)
        in_memory_chunk, paths, self._spilled = self._take_held(), self._spilled, []
        in_memory_moves, state = backtrack(in_memory_chunk["pointers"], START)
        end_states = {}
        for path in reversed(paths):
            end_states[path] = state
            _, state = backtrack(self._read(path, ["pointers"])["pointers"], state)
        for path in paths:
            chunk = self._read(path)
            yield chunk, backtrack(chunk["pointers"], end_states[path])[0]
        yield in_memory_chunk, in_memory_moves

    def _take_held(self) -> pd.DataFrame:
        chunks, self._held, self._held_bytes = self._held, [], 0
        return pd.concat(chunks, ignore_index=True)

    def _read(self, path: str, columns: list[str] | None = None) -> pd.DataFrame:
        return pd.read_parquet(
            path, columns=columns, filesystem=resolve_filesystem(self._spill_uri)[0]
        )


def _assign_step_numbers(
    repair: _ConversationRepairer, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    step_offset = 0
    for edits in repair(batches):
        conv_index = edits["is_last"].shift(fill_value=False).cumsum()
        step = conv_index.groupby(conv_index).cumcount() + step_offset * (
            conv_index == 0
        )
        step_offset = 0 if edits["is_last"].iloc[-1] else step.iloc[-1] + 1
        yield edits.assign(step=step)[
            [column.split()[0] for column in _EDITS_SCHEMA.split(",")]
        ]


@dataclass
class _RepairSummary:
    """Accumulates the report for one conversation as its edits arrive."""

    counts: np.ndarray = field(
        default_factory=lambda: np.zeros(len(COUNT_COLUMNS), np.int64)
    )
    audit: list[str] = field(default_factory=list)
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)
    separator: str = ""

    def add(self, counts: np.ndarray, edits: str, lines: list[str]) -> None:
        self.counts += counts
        self.audit.append(edits)
        if kept_lines := [line for edit, line in zip(edits, lines) if edit != DELETE]:
            self.digest.update((self.separator + "\n".join(kept_lines)).encode())
            self.separator = "\n"


def _summarize_repairs(
    repair: _ConversationRepairer, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    summary = _RepairSummary()
    for edits in repair(batches):
        conv_ids = edits["conv_id"].tolist()
        is_last = edits["is_last"].tolist()
        audit = "".join(edits["edit"].tolist())
        lines = (edits["role"] + ":" + edits["text"]).tolist()
        conv_starts = np.flatnonzero([True, *is_last[:-1]]).tolist()
        edit_metrics = edits.assign(
            **{fault: edits["fault"] == fault for fault in FAULTS}
        )[list(COUNT_COLUMNS)]
        counts = np.add.reduceat(edit_metrics.to_numpy(np.int64), conv_starts)
        report_rows = []
        for conv_counts, (start, end) in zip(
            counts, pairwise([*conv_starts, len(edits)])
        ):
            summary.add(conv_counts, audit[start:end], lines[start:end])
            if is_last[end - 1]:
                report_rows.append(
                    (
                        conv_ids[start],
                        *summary.counts,
                        "".join(summary.audit),
                        summary.digest.hexdigest(),
                    )
                )
                summary = _RepairSummary()
        if report_rows:
            yield pd.DataFrame(
                report_rows,
                columns=["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"],
            )
