"""Train an n-gram language model on a corpus and use it to score that corpus.

The model is unpruned, so it grows with the corpus and is never collected on one node. The corpus is split into blocks
of a few megabytes. Using :mod:`tallies`, each block submits its local n-gram counts and receives the global totals,
then does the same for the number of distinct followers of each context. This is enough to build the part of the
:mod:`automaton` reachable from the block's texts and score them locally. N-grams are keyed by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import get_task_slots, union_all
from tablemill.llm.arrays import (
    mark_group_starts,
    combine,
    slice_batches,
    lengths_to_offsets,
    ranges,
    row_sums,
    stable_argsort,
)
from tablemill.llm.automaton import BackoffAutomaton, NGrams, SmoothingParams
from tablemill.llm.frames import doc_id_column, save_table, text_or_empty
from tablemill.llm.tallies import (
    REQUEST_SCHEMA,
    ShardRouting,
    answer,
    compress_ints,
    read_key_totals,
    build_requests,
    unpack,
)
from tablemill.llm.words import TokenizedWords

BLOCK_BYTES = 4 * 1024 * 1024
FAN_IN = 512
UNIGRAM_PSEUDOCOUNT = 0.1

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, training binary, lengths binary, vocabulary binary, tokens binary, "
    "n_tokens bigint, n_training_tokens bigint"
)
_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"
_TOKENS_PER_SHARD = 2_000_000
# The end-of-text token has the smallest hash, so it is at index 0 in every block's sorted vocabulary.
_END_TOKEN = 0


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan: int = FAN_IN,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score all rows.

    Each full text is tokenized into ASCII-lowercased words followed by an end token. The result has one row per
    document: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total training tokens), ``score`` (the log10 probability of the text) and ``unigram_score`` (a unigram baseline
    with additive smoothing by :data:`UNIGRAM_PSEUDOCOUNT`).

    A null or empty text has only the end token, and a null ``training`` is treated as false. Duplicate rows are each
    counted and scored, regardless of id. With no training rows, every word is unknown and every score is 0. Other
    columns are ignored, and empty input produces empty output. ``block_bytes`` limits memory use and ``fan`` limits
    the number of messages per block or shard; neither affects the result.
    """
    if order < 1 or fan < 2:
        raise ConfigError(
            "the order of a language model is at least 1, and its fan at least 2"
        )
    texts_df = documents.select(
        doc_id_column(),
        text_or_empty(),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode_blocks, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = save_table(encoded_df.withColumn("block", F.monotonically_increasing_id()))
    sizes = blocks.agg(
        F.count("*"), F.sum("n_tokens"), F.sum("n_training_tokens")
    ).first()
    n_blocks, n_tokens, n_training_tokens = (size or 0 for size in sizes)
    n_shards = min(
        fan,
        max(
            get_task_slots(documents.sparkSession),
            math.ceil(n_tokens / _TOKENS_PER_SHARD),
        ),
    )
    routing = ShardRouting(n_blocks, n_shards, fan)

    request_dfs = (
        blocks.mapInArrow(partial(_count_ngrams, n, n_shards), REQUEST_SCHEMA)
        for n in range(1, order + 1)
    )
    counts = union_all(
        [save_table(answer(requests_df, routing)) for requests_df in request_dfs]
    )
    count_followers_fn = partial(_count_followers, order, n_shards)
    follower_counts = save_table(
        answer(
            _join_replies_to_blocks(counts, blocks).mapInArrow(
                count_followers_fn, REQUEST_SCHEMA
            ),
            routing,
        )
    )

    score_fn = partial(
        _score_blocks, _estimate_smoothing(counts, order, n_training_tokens)
    )
    scores_df = _join_replies_to_blocks(
        counts.unionByName(follower_counts), blocks
    ).mapInArrow(score_fn, _SCORES_SCHEMA)
    return scores_df.withColumn("train_tokens", F.lit(n_training_tokens).cast("bigint"))


def _join_replies_to_blocks(replies: DataFrame, blocks: DataFrame) -> DataFrame:
    grouped = replies.repartition("block").groupBy("block")
    replies_by_block = grouped.agg(
        F.collect_list(F.struct("topic", "shard", "totals")).alias("replies")
    )
    return blocks.join(replies_by_block.hint("merge"), "block")


def _estimate_smoothing(
    counts: DataFrame, order: int, n_training_tokens: int
) -> SmoothingParams:
    """Estimate each order's discount from its singleton and doubleton counts, adding 1 to each to keep it in (0, 1)."""
    totals = counts.groupBy("topic").sum("n_distinct", "n_once", "n_twice").collect()
    stats_by_order = {n: (0, 0, 0) for n in range(1, order + 1)} | {
        n: stats for n, *stats in totals
    }
    discounts = [
        (n_once + 1) / (n_once + 1 + 2 * (n_twice + 1))
        for _, n_once, n_twice in stats_by_order.values()
    ]
    return SmoothingParams(n_training_tokens, stats_by_order[1][0], discounts)


class _TokenBlock:
    """Concatenated texts encoded as indices into a sorted vocabulary.

    Replies use topic ``n`` for n-gram counts and topic ``-n`` for follower counts.
    """

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.replies = row.get("replies")
        self.training = unpack(row["training"], bool)
        self.lengths = unpack(row["lengths"])
        self.vocabulary = np.cumsum(unpack(row["vocabulary"], np.uint64))
        self.tokens = unpack(row["tokens"], np.int32)

    def occurrences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash of each n-gram occurrence. The lowest bit of each hash is cleared.

        A context extends back no further than the previous text's end token, which doubles as the start token.
        """
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(n - 1):
            hashes = combine(np.roll(hashes, 1), word_hashes)
        end_positions = ranges(
            lengths_to_offsets(self.lengths)[:-1] + max(n - 2, 0),
            np.maximum(self.lengths - max(n - 2, 0), 0),
        )
        return end_positions, hashes[end_positions] >> 1 << 1

    def counts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and their counts in this block's training texts."""
        end_positions, hashes = self.occurrences(n)
        flagged_hashes = np.sort(
            hashes | np.repeat(self.training, self.lengths)[end_positions]
        )
        group_starts = np.flatnonzero(mark_group_starts(flagged_hashes >> 1))
        return flagged_hashes[group_starts] >> 1 << 1, row_sums(
            flagged_hashes & 1 == 1, np.append(group_starts, len(flagged_hashes))
        )

    def grams(self, order: int) -> tuple[list[np.ndarray], list[NGrams]]:
        """Return, for each order, the same hashes as :meth:`counts` and the corresponding :class:`NGrams`."""
        root = np.zeros(len(self.vocabulary), np.int32)
        keys = [self.vocabulary]
        ngrams = [NGrams(np.arange(len(root)), root, root)]
        ngram_ids = self.tokens
        for n in range(2, order + 1):
            end_positions, hashes = self.occurrences(n)
            sort_indices = stable_argsort(hashes)
            end_positions = end_positions[sort_indices]
            hashes = hashes[sort_indices]
            is_first = mark_group_starts(hashes)
            first_positions = end_positions[is_first]
            keys.append(hashes[is_first])
            ngrams.append(
                NGrams(
                    self.tokens[first_positions],
                    ngram_ids[first_positions - 1],
                    ngram_ids[first_positions],
                )
            )
            ngram_ids = np.zeros(len(self.tokens), np.int32)
            ngram_ids[end_positions] = np.cumsum(is_first) - 1
        return keys, ngrams


def _mark_branching_contexts(
    context_counts: np.ndarray, ngrams: NGrams, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of contexts that may have multiple followers. Those seen in only one n-gram need no lookup."""
    mask = context_counts > 1
    mask[ngrams.contexts[counts == context_counts[ngrams.contexts]]] = False
    return mask


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    for batch in batches:
        for index in range(len(batch)):
            yield _TokenBlock(*batch[index : index + 1].to_pylist())


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, block_bytes):
        words = TokenizedWords.of(pc.ascii_lower(batch["text"]))
        hashes = words.vocabulary_hashes() >> 1 << 1
        vocabulary, codes = np.unique(
            np.append(hashes, np.uint64(_END_TOKEN)), return_inverse=True
        )
        training = np.asarray(batch["training"])
        lengths = words.counts + 1
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": [compress_ints(training.astype(np.uint8))],
            "lengths": [compress_ints(lengths)],
            "vocabulary": [compress_ints(np.diff(vocabulary, prepend=np.uint64(0)))],
            "tokens": [
                compress_ints(
                    np.insert(codes[words.codes], words.offsets[1:], _END_TOKEN)
                )
            ],
            "n_tokens": [lengths.sum()],
            "n_training_tokens": [lengths[training].sum()],
        }
        yield pa.record_batch(columns)


def _count_ngrams(
    n: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield build_requests(block.number, n, *block.counts(n), n_shards)


def _count_followers(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count distinct followers per context. Only the block that owns an n-gram counts it, to avoid double counting."""
    for block in _blocks(batches):
        (keys, ngrams), key_totals = block.grams(order), [
            read_key_totals(block.replies, n) for n in range(1, order + 1)
        ]
        for n in range(1, order):
            follower_counts = np.bincount(
                ngrams[n].contexts[key_totals[n].is_steward], minlength=len(keys[n - 1])
            )
            is_branching = _mark_branching_contexts(
                key_totals[n - 1].totals, ngrams[n], key_totals[n].totals
            )
            yield build_requests(
                block.number,
                -n,
                keys[n - 1][is_branching],
                follower_counts[is_branching],
                n_shards,
            )


def _score_blocks(
    smoothing: SmoothingParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    order = len(smoothing.discounts)
    for block in _blocks(batches):
        counts = [read_key_totals(block.replies, n).totals for n in range(1, order + 1)]
        _, ngrams = block.grams(order)
        follower_counts = [
            np.minimum(context_counts, 1) for context_counts in counts[:-1]
        ]
        for n, n_followers in enumerate(follower_counts, start=1):
            n_followers[
                _mark_branching_contexts(counts[n - 1], ngrams[n], counts[n])
            ] = np.maximum(read_key_totals(block.replies, -n).totals, 1)
        log_probs = BackoffAutomaton(
            ngrams, counts, follower_counts, smoothing, _END_TOKEN
        ).traverse(block.tokens)

        offsets = lengths_to_offsets(block.lengths)
        smoothed_total = smoothing.n_tokens + UNIGRAM_PSEUDOCOUNT * (
            smoothing.n_words + 1
        )
        unigram_log_probs = np.log10(
            (counts[0] + UNIGRAM_PSEUDOCOUNT) / smoothed_total
        )[block.tokens]
        columns = {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": row_sums(counts[0][block.tokens] > 0, offsets),
            "unigram_score": np.add.reduceat(unigram_log_probs, offsets[:-1]),
            "score": np.add.reduceat(log_probs, offsets[:-1]),
        }
        yield pa.record_batch(columns)
