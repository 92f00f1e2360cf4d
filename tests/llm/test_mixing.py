"""Tests for apportionment against sequential seat allocation, and for corpus mixes against their configs."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tablemill.errors import ConfigError
from tablemill.functions.hashing import hash_uniform
from tablemill.llm.frames import save_table, text_or_empty
from tablemill.llm.mixing import (
    CorpusMix,
    MixConfig,
    allocate_capped_shares,
    apportion_sainte_lague,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split_words
from tests.llm.shuffles import count_shuffled_rows
from tests.support import to_sorted_rows

SOURCES = ["web", "web", "web", "books", "code", None]
ROWS = [
    (i, generate_text(i, 10 + i % 90), "en", SOURCES[i % 6]) for i in range(600)
] + EDGE_CASE_ROWS
RECIPE = MixConfig(
    {"web": 1, "books": 2, "code": 9, None: 1},
    volume=1.0,
    max_epochs=2,
    block_words=8,
    shard_blocks=1000,
)


@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 30)), min_size=1, max_size=6),
    st.integers(0, 100),
)
@example([(9, 2), (3, 1)], 2)
@example([(3, 1), (9, 2)], 2)
def test_sainte_lague_assigns_seats_to_highest_quotients(parties, total_seats):
    seats = [0] * len(parties)
    for _ in range(min(total_seats, sum(cap for _, cap in parties))):
        eligible_parties = [i for i, (_, cap) in enumerate(parties) if seats[i] < cap]
        seats[
            max(
                eligible_parties,
                key=lambda i: Fraction(parties[i][0], 2 * seats[i] + 1),
            )
        ] += 1
    votes, caps = np.array(parties, float).T
    assert apportion_sainte_lague(votes, caps, total_seats).tolist() == seats


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([20.0, 50, 90, 9])
    ).tolist() == [20, 50, 30, 0]
    assert allocate_capped_shares(
        100, np.array([1.0, 1]), np.array([10.0, 0])
    ).tolist() == [10, 0]


@pytest.fixture(scope="module")
def mix(documents):
    return CorpusMix(documents(ROWS), RECIPE)


def test_each_source_is_within_one_block_of_its_target(mix):
    shares = mix.shares().collect()
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    targets = {row.source: row.target for row in shares}
    assert (
        sum(targets.values()) == pytest.approx(sum(row.size for row in shares))
        and targets["Web"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in shares if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= RECIPE.block_words
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 2


def test_sampled_word_counts_match_word_by_word_ring_traversal(mix):
    hash_columns = hash_uniform(["doc_id", text_or_empty()], "mix").alias(
        "draw"
    ), hash_uniform(["source"], "first block").alias("begin")
    shares = mix.shares().select("*", *hash_columns).collect()
    blocks_by_source = Counter()
    for _, source, quota in mix.quotas().collect():
        blocks_by_source[source] += quota
    for source, n_blocks in blocks_by_source.items():
        source_rows = sorted(
            (row for row in shares if row.source == source), key=lambda row: row.draw
        )
        ring = [row.draw for row in source_rows for _ in range(row.size)]
        start = (
            int(source_rows[0].begin * len(ring) / RECIPE.block_words)
            * RECIPE.block_words
        )
        expected_counts = Counter(
            ring[(start + offset) % len(ring)]
            for offset in range(n_blocks * RECIPE.block_words)
        )
        assert expected_counts == sum(
            (Counter({row.draw: row.taken}) for row in source_rows), Counter()
        )


def test_shards_are_full_and_match_their_quotas(mix):
    quotas = {
        (shard, source): n_blocks for shard, source, n_blocks in mix.quotas().collect()
    }
    excerpts = mix.excerpts().collect()
    words_by_shard_source = Counter()
    words_by_doc = Counter()
    for row in excerpts:
        words_by_shard_source[row.shard, row.source] += row.n_words
        words_by_doc[row.doc_id] += row.n_words
    assert words_by_shard_source == {
        key: n_blocks * RECIPE.block_words for key, n_blocks in quotas.items()
    }
    assert words_by_doc == Counter(
        dict(mix.shares().groupBy("doc_id").sum("taken").collect())
    )
    blocks_per_shard = [
        total
        for _, total in to_sorted_rows(mix.quotas().groupBy("shard").sum("blocks"))
    ]
    assert len(blocks_per_shard) > 5 and set(blocks_per_shard[:-1]) == {
        RECIPE.shard_blocks
    }


def test_mix_repeats_unchanged_rows_by_rounded_epoch_count(mix, documents):
    expected = Counter()
    for row in mix.shares().where("size > 0").collect():
        expected[row.text] += int(row.taken / row.size + 0.5)
    mixed_rows = mix.documents().collect()
    assert Counter(row.text for row in mixed_rows) == expected and set(
        mixed_rows
    ) <= set(documents(ROWS).collect())


@pytest.mark.parametrize(("volume", "seed"), [(0.01, 1), (0.6, 2), (1.7, 3), (5.0, 4)])
def test_shuffles_only_buckets_at_sample_boundaries(documents, volume, seed):
    mix = CorpusMix(
        save_table(documents(ROWS)), replace(RECIPE, volume=volume, seed=seed)
    )
    shares = mix.shares().where("size > 0").collect()
    expected = Counter(
        row.text for row in shares for _ in range(int(row.taken / row.size + 0.5))
    )
    assert Counter(row.text for row in mix.documents().collect()) == expected
    assert 0 < count_shuffled_rows(mix.documents()) < len(ROWS) / 10


def test_mix_is_unchanged_without_broadcasts(mix, documents, monkeypatch):
    expected = to_sorted_rows(mix.documents())
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", -1)
    assert to_sorted_rows(CorpusMix(documents(ROWS), RECIPE).documents()) == expected


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(
    mix, documents, without_broadcasts
):
    baseline = to_sorted_rows(mix.shares(), "doc_id", "taken")
    assert (
        to_sorted_rows(
            CorpusMix(documents(ROWS[::-1], 5), RECIPE).shares(), "doc_id", "taken"
        )
        == baseline
    )
    assert (
        to_sorted_rows(
            CorpusMix(documents(ROWS), replace(RECIPE, seed=7)).shares(),
            "doc_id",
            "taken",
        )
        != baseline
    )


def test_empty_input_returns_no_rows(documents):
    assert CorpusMix(documents([]), RECIPE).shares().collect() == []


def test_rejects_negative_weight(documents):
    with pytest.raises(ConfigError):
        CorpusMix(documents(ROWS[:3]), MixConfig({"web": -1}))
