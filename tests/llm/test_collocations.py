"""Tests for collocation mining against a brute-force n-gram count."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.llm import collocations, phrase_counts
from tablemill.llm.collocations import CollocationConfig, mine_collocations
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, split_words
from tests.support import assert_rows, to_sorted_rows


def expected_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = split_words(segment, lower=True)
            for size in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )

    expected = []
    for lang, counts in counts_by_lang.items():
        n = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: a
            for words, a in counts.items()
            if len(words) > 1 and a >= config.min_count
        }
        absorbed = {
            phrase[start:end]
            for phrase, count in candidates.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + (start > 0))
            if 100 * count >= config.absorb_percent * counts[phrase[start:end]]
        }
        scored = []
        for words in candidates.keys() - absorbed:
            a, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [1000 * a * n // (left * right) for left, right in split_counts]
            scored.append(
                (
                    " ".join(words),
                    a,
                    *split_counts[scores.index(min(scores))],
                    n,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], start=1)
        ]
    return expected


def corpus(seed, lang):
    """Generate document rows with Zipf-distributed words and a few fixed phrases."""
    rng = random.Random(seed)
    terms = [f"w{i}" for i in range(40)] + [",", ".\n", "É", "a b"]
    terms += [
        "New\tYork",
        "w0 rare pair",
        "one w0 w1 four five six",
        "la la la",
        "w1 ad hoc",
        "ad hoc",
    ]
    weights = [1 / (1 + rank) for rank in range(len(terms))]
    return make_document_rows(
        [" ".join(rng.choices(terms, weights, k=150)) for _ in range(25)], lang=lang
    )


ROWS = corpus(1, "en") + corpus(2, "de") + corpus(3, None) + corpus(4, "und")


@pytest.mark.parametrize(
    "wanted",
    [
        CollocationConfig(top=10_000, min_count=4),
        CollocationConfig(top=12, min_count=3, first_band=1),
        CollocationConfig(top=40, min_count=5, max_words=3, absorb_percent=60),
    ],
)
def test_top_collocations_match_brute_force(documents, wanted):
    assert_rows(
        mine_collocations(documents(ROWS + EDGE_CASE_ROWS), wanted),
        expected_collocations(ROWS + EDGE_CASE_ROWS, wanted),
    )


def test_result_is_unchanged_with_saturated_filter_and_no_broadcasts(
    documents, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_SLOTS", 16)
    config = CollocationConfig(top=30, min_count=4, max_words=3)
    assert_rows(
        mine_collocations(documents(ROWS), config), expected_collocations(ROWS, config)
    )


def test_phrases_with_common_words_are_pruned_but_still_absorb_subphrases(
    documents, monkeypatch
):
    expanded_phrases = []
    original_around = phrase_counts.PhraseCounter.around

    def spy_around(counter, phrases, max_words):
        expanded_phrases.extend(row.phrase for row in phrases.rows.collect())
        return original_around(counter, phrases, max_words)

    monkeypatch.setattr(phrase_counts.PhraseCounter, "around", spy_around)
    rows = make_document_rows(
        ["the hong kong. status quo. vice versa"] * 3 + ["the " * 500]
    )
    result_df = mine_collocations(
        documents(rows), CollocationConfig(top=2, min_count=3, first_band=1)
    )
    assert to_sorted_rows(result_df, "rank", "phrase") == [
        (1, "status quo"),
        (2, "vice versa"),
    ]
    assert "hong kong" in expanded_phrases and not any(
        phrase.startswith("the") for phrase in expanded_phrases
    )


def test_candidate_is_not_pruned_when_its_bound_equals_top_k_cutoff(documents):
    rows = make_document_rows(["a b"] * 2 + ["b"] * 6 + ["c d"] * 8)
    config = CollocationConfig(top=1, min_count=2, first_band=1)
    first, second = expected_collocations(rows, replace(config, top=2))
    assert first[2] == "c d" and first[-1] == second[-1]
    assert_rows(mine_collocations(documents(rows), config), [first])


def test_scores_are_exact_when_products_exceed_64_bits(frame):
    a = 10**15 + 7
    left = 3 * 10**15 + 1
    right = 2 * 10**15 + 3
    n = 10**17 - 1
    counts_df = frame("a bigint, l bigint, r bigint, n bigint", [(a, left, right, n)])
    assert_rows(
        counts_df.select(collocations._association_score(*map(F.col, "alr"))),
        [(1000 * a * n // (left * right),)],
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]])
def test_returns_no_rows_without_candidates(documents, texts):
    result_df = mine_collocations(documents(make_document_rows(texts)))
    assert result_df.collect() == [] and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_rejects_max_words_below_two():
    with pytest.raises(ConfigError):
        CollocationConfig(max_words=1)
