"""Streaming Viterbi search for the minimum-cost edits that make a conversation's roles alternate.

A conversation is well formed if its role initials match ``(s?(ua)+)?``, which a four-state automaton can check. The
search tracks the best edit sequence for each automaton state. It needs only each sequence's cost relative to the
minimum and its lexicographic rank, so there are only a few dozen distinct search states and transitions between them
are memoised. A one-byte backpointer is stored per message and state, and backtracking recovers the optimal edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np

KEEP, REROLE, DELETE, INSERT = "KRDI"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_INSERTIONS_AT_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class Move(NamedTuple):
    """A transition from ``before`` to ``after``: insert ``n_inserted`` messages, then edit the next input message."""

    before: int
    n_inserted: int
    edit: str
    after: int

    def edits(self, is_last: bool) -> list[tuple[str, str | None]]:
        """Return each edit with the role it assigns, if any. Missing turns are appended after the last message."""
        leading_inserts, state = _insert_expected_roles(self.before, self.n_inserted)
        trailing_inserts, _ = _insert_expected_roles(
            self.after, _INSERTIONS_AT_END[self.after] if is_last else 0
        )
        return [
            *leading_inserts,
            (self.edit, _expected_role(state) if self.edit == REROLE else None),
            *trailing_inserts,
        ]


# A backpointer is an index into this list.
MOVES = [
    Move(*fields)
    for fields in product(_STATES, range(3), (KEEP, REROLE, DELETE), _STATES)
]

# (state, cost relative to the minimum) for each unpruned state, sorted lexicographically by edit sequence.
SearchState = tuple[tuple[int, int], ...]
INITIAL_SEARCH_STATE: SearchState = ((START, 0),)


class MessageFeatures(NamedTuple):
    """The attributes of a message that the search depends on."""

    initial: str
    must_go: bool
    is_truncated: bool
    is_last: bool


@dataclass(frozen=True)
class EditCosts:
    """Non-negative integer edit costs. Keeping is free, but the ``truncated`` penalty applies unless deleting."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @cached_property
    def by_edit(self) -> dict[str, int]:
        return {KEEP: 0, REROLE: self.rerole, DELETE: self.delete, INSERT: self.insert}


class ViterbiSearch:
    """Processes conversations sequentially, preserving the search state between calls."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._position = INITIAL_SEARCH_STATE
        self._known: dict[tuple[SearchState, tuple], tuple[SearchState, bytes]] = {}

    def advance(self, messages: Iterator[tuple]) -> np.ndarray:
        """Return, for each :class:`MessageFeatures` tuple, the backpointer to the best move into each state."""
        backpointers = bytearray()
        for message in messages:
            if (key := (self._position, message)) not in self._known:
                self._known[key] = self._step(MessageFeatures(*message))
            self._position, step_backpointers = self._known[key]
            backpointers += step_backpointers
        return np.frombuffer(backpointers, "<u4")

    def _step(self, message: MessageFeatures) -> tuple[SearchState, bytes]:
        """Return the next search state and the backpointers for one message.

        Edit sequences that consume the same number of messages are never prefixes of each other, so later edits can't
        change their lexicographic order.
        """
        costs, candidates = self._costs, []
        for rank, (state, path_cost) in enumerate(self._position):
            for move in _iter_moves(state, message):
                edits = "".join(edit for edit, _ in move.edits(message.is_last))
                penalty = (
                    costs.truncated
                    if message.is_truncated and move.edit != DELETE
                    else 0
                )
                candidates.append(
                    (
                        path_cost + sum(map(costs.by_edit.get, edits)) + penalty,
                        rank,
                        edits,
                        move,
                    )
                )
        min_cost, *_, best_move = min(candidates)
        if message.is_last:
            return INITIAL_SEARCH_STATE, bytes([MOVES.index(best_move)] * len(_STATES))

        best_by_state = {
            candidate[-1].after: candidate
            for candidate in sorted(candidates, reverse=True)
        }
        # Any state can emulate any other with two insertions and a deletion, so paths with a larger gap can be pruned.
        max_cost = min_cost + 2 * costs.insert + costs.delete
        ranked = sorted(best_by_state.values(), key=lambda candidate: candidate[1:3])
        search_state = tuple(
            (move.after, cost - min_cost)
            for cost, _, _, move in ranked
            if cost <= max_cost
        )
        return search_state, bytes(
            MOVES.index(
                best_by_state[state][-1] if state in best_by_state else best_move
            )
            for state in _STATES
        )


def backtrack(backpointers: np.ndarray, state: int) -> tuple[list[int], int]:
    """Return each message's move index on the best path to ``state``, and the start state of that path."""
    moves = []
    for packed_pointers in reversed(backpointers.tolist()):
        moves.append(packed_pointers >> 8 * state & 0xFF)
        state = MOVES[moves[-1]].before
    return moves[::-1], state


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _insert_expected_roles(state: int, count: int) -> tuple[list[tuple[str, str]], int]:
    """Return ``count`` insertions, each of the next expected role, and the resulting state."""
    insertions = []
    for _ in range(count):
        insertions.append((INSERT, _expected_role(state)))
        state = _TRANSITIONS[state, _expected_role(state)[0]]
    return insertions, state


def _iter_moves(from_state: int, message: MessageFeatures) -> Iterator[Move]:
    for n_inserted in range(3):
        _, state = _insert_expected_roles(from_state, n_inserted)
        yield Move(from_state, n_inserted, DELETE, state)
        for edit, initial in (
            (KEEP, message.initial),
            (REROLE, _expected_role(state)[0]),
        ):
            if not message.must_go and (state, initial) in _TRANSITIONS:
                yield Move(from_state, n_inserted, edit, _TRANSITIONS[state, initial])
