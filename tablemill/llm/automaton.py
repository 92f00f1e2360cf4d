"""An n-gram model represented as a weighted automaton with failure arcs.

Each state is a context seen in training, and the root is the empty context. Each n-gram is an arc from its context,
weighted by its smoothed log-probability. If a state has no arc for the next word, its failure arc leads to the
context without its first word, at the cost of the backoff weight.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994). The lowest order interpolates with the
uniform distribution over the vocabulary plus one out-of-vocabulary class, so every state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablemill.llm.arrays import stable_argsort

ROOT = 0

_TOKENS_PER_LANE = 24


@dataclass(frozen=True)
class NGrams:
    """The n-grams of one order. ``contexts`` and ``suffixes`` index into the n-grams of the next lower order."""

    words: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class SmoothingParams:
    """The training token count, the vocabulary size, and the discount for each order."""

    n_tokens: int
    n_words: int
    discounts: Sequence[float]


class BackoffAutomaton:
    """The states and arcs for a set of n-grams, weighted by their counts in the full training corpus.

    ``counts`` holds the count of each n-gram, by order. ``follower_counts`` holds the number of distinct words that
    follow each n-gram below the highest order. ``end`` is the end-of-text token, whose state is also the start state.
    """

    def __init__(
        self,
        ngrams_by_order: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        follower_counts: Sequence[np.ndarray],
        smoothing: SmoothingParams,
        end: int,
    ):
        self._order = len(ngrams_by_order)
        self._end = end
        self._n_words = len(ngrams_by_order[0].words)
        state_offsets = np.cumsum(
            [0, 1, *(len(ngrams.words) for ngrams in ngrams_by_order[:-1])]
        )
        start_state = state_offsets[1] + end if self._order > 1 else ROOT
        context_counts = [np.array([smoothing.n_tokens]), *counts]
        context_followers = [np.array([smoothing.n_words]), *follower_counts]

        probs = np.array([1 / (smoothing.n_words + 1)])
        arcs, backoffs = [], []
        for level, (ngrams, count, discount) in enumerate(
            zip(ngrams_by_order, counts, smoothing.discounts)
        ):
            totals = np.maximum(context_counts[level], 1)
            backoff = np.where(
                context_followers[level] > 0,
                discount * context_followers[level] / totals,
                1,
            )
            probs = (
                np.maximum(count - discount, 0) / totals[ngrams.contexts]
                + backoff[ngrams.contexts] * probs[ngrams.suffixes]
            )
            seen = np.flatnonzero(count)
            is_state = level + 1 < self._order
            targets = (
                state_offsets[level + 1] + seen
                if is_state
                else state_offsets[level] + ngrams.suffixes[seen]
            )
            labels = self._label(
                state_offsets[level] + ngrams.contexts[seen], ngrams.words[seen]
            )
            sort_order = stable_argsort(labels)
            targets = np.where(ngrams.words[seen] == end, start_state, targets).astype(
                np.int32
            )
            arcs.append(
                (
                    labels[sort_order],
                    targets[sort_order],
                    np.log10(probs[seen])[sort_order],
                )
            )
            backoffs.append(np.log10(backoff))

        # A final sentinel arc keeps binary searches in bounds and handles unknown words at the root.
        unknown_arc = (
            [np.iinfo(np.int64).max],
            np.int32([ROOT]),
            backoffs[0] - np.log10(smoothing.n_words + 1),
        )
        self._labels, self._targets, self._weights = map(
            np.concatenate, zip(*arcs, unknown_arc)
        )
        self._failure_weights = np.concatenate(backoffs)
        self._failures = np.concatenate(
            [
                [ROOT],
                *(
                    offset + ngrams.suffixes
                    for offset, ngrams in zip(state_offsets, ngrams_by_order[:-1])
                ),
            ]
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a sequence of concatenated texts.

        A state depends only on the last ``order - 1`` words, so the tokens are split into lanes that overlap by that
        many words. All lanes advance in vectorized steps, each carrying its own state from left to right.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens,
            (overlap, -len(tokens) % _TOKENS_PER_LANE),
            constant_values=self._end,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _TOKENS_PER_LANE
        )[::_TOKENS_PER_LANE]
        states = np.full(len(lanes), ROOT)
        weights = [self._advance(states, words) for words in lanes.T]
        return np.column_stack(weights[overlap:]).reshape(-1)[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Look up labels in sorted order for better cache locality.
            labels = self._label(states[pending], words[pending])
            sort_order = stable_argsort(labels)
            pending = pending[sort_order]
            labels = labels[sort_order]
            arcs = np.searchsorted(self._labels, labels)
            arcs[self._labels[arcs] != labels] = -1
            needs_backoff = (arcs < 0) & (states[pending] != ROOT)
            matched = pending[~needs_backoff]
            arcs = arcs[~needs_backoff]
            pending = pending[needs_backoff]
            weights[matched] += self._weights[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[matched], states[pending] = (
                self._targets[arcs],
                self._failures[states[pending]],
            )
        return weights

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self._n_words + words
