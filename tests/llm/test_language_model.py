"""Tests for n-gram language model scores against a reference implementation of the smoothing formula."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.llm import language_model, tallies
from tablemill.llm.language_model import score_documents
from tablemill.llm.tallies import compress_ints, unpack
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_document_rows,
    split_words,
)
from tests.support import assert_rows

END = None


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][word] += 1
        self.totals = {
            context: word_counts.total() for context, word_counts in self.after.items()
        }
        count_of_counts = Counter(
            (len(context), n)
            for context, word_counts in self.after.items()
            for n in word_counts.values()
        )
        self.discounts = [
            (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 3)
            for n in range(order)
        ]

    def events(self, text):
        tokens = [END, *split_words(text, lower=True), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        word_counts = self.after[context]
        discount = self.discounts[len(context)]
        return (
            max(word_counts[word] - discount, 0)
            + discount * len(word_counts) * lower_order_prob
        ) / self.totals[context]

    def report(self, text):
        events = self.events(text)
        word_counts = self.after[()]
        total = self.totals.get((), 0)
        unigram_score = sum(
            math.log10(
                (word_counts[word] + 0.1) / (total + 0.1 * (len(word_counts) + 1))
            )
            for _, word in events
        )
        score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            len(events),
            sum(word in word_counts for _, word in events),
            unigram_score,
            score,
            total,
        )


def expected_scores(rows, is_training, order):
    model = ReferenceModel([row[1] for row in rows if is_training(row[0])], order)
    return [(row[0], is_training(row[0]), *model.report(row[1])) for row in rows]


ROWS = (
    make_document_rows(
        [
            f"The {generate_text(i % 90, i % 50)} of THE {generate_text(i, 5)}"
            for i in range(150)
        ]
    )
    + EDGE_CASE_ROWS
)


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 4000), (2, 4000), (3, 2000), (4, 1 << 22)]
)
def test_scores_match_reference_across_orders_and_block_sizes(
    documents, order, block_bytes
):
    scores_df = score_documents(
        documents(ROWS), F.col("doc_id") % 4 != 0, order, block_bytes
    )
    assert_rows(
        scores_df,
        expected_scores(ROWS, lambda doc_id: bool(doc_id and doc_id % 4), order),
    )


def test_relay_layers_preserve_scores_and_limit_fan_in_and_fan_out(
    documents, monkeypatch
):
    routes, original_answer = [], tallies.answer

    def spy_answer(requests, route):
        request_counts = Counter(requests.select("topic", "block", "shard").collect())
        n_ranges = (
            1
            if not routes or route.n_senders > routes[-1].n_senders
            else routes[-1].n_shards
        )
        fan_out = Counter(
            (topic, block, shard * n_ranges // route.n_shards)
            for topic, block, shard in request_counts
        )
        assert max(request_counts.values()) == 1 and max(fan_out.values()) <= route.fan
        assert len({block for _, block, _ in request_counts}) <= route.n_senders
        routes.append(route)
        return original_answer(requests, route)

    for module in (tallies, language_model):
        monkeypatch.setattr(module, "answer", spy_answer)
    scores_df = score_documents(
        documents(ROWS[:150]), F.col("doc_id") % 4 != 0, 2, block_bytes=1000, fan=4
    )
    assert_rows(
        scores_df, expected_scores(ROWS[:150], lambda doc_id: doc_id % 4 != 0, 2)
    )
    assert (
        routes[0].n_senders > 16 >= routes[1].n_senders > 4 >= routes[2].n_senders
        and len(routes) == 9
    )


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    model = ReferenceModel([row[1] for row in ROWS[:150]], 3)
    for context in [
        (END,),
        (END, "the"),
        ("of", "the"),
        ("unseen", "of"),
        ("of", "unseen"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.after[()], "unseen"]
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_scrambled_text(documents):
    rng = random.Random(0)
    phrases = [generate_text(i, 6) for i in range(30)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(60)]
    scrambled_text = " ".join(rng.sample(texts[0].split(), 60))
    scores_df = score_documents(
        documents(make_document_rows([scrambled_text, *texts])), F.col("doc_id") > 1
    )
    scrambled_row, original_row = (
        scores_df.where("NOT training").orderBy("doc_id").collect()
    )
    assert (
        scrambled_row.score
        < scrambled_row.unigram_score
        == pytest.approx(original_row.unigram_score)
    )
    assert original_row.score > original_row.unigram_score / 2


@pytest.mark.parametrize("rows", [[], ROWS[:3]])
def test_scores_match_reference_without_training_rows(documents, rows):
    assert_rows(
        score_documents(documents(rows), F.lit(False)),
        expected_scores(rows, lambda _: False, 3),
    )


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    assert (
        unpack(compress_ints(np.array(numbers, np.uint64)), np.uint64).tolist()
        == numbers
    )
