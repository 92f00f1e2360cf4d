"""Compute exact counts of selected phrases using repeated cheap passes over a compact encoding of the corpus.

A frequent phrase cannot contain a rare word, so after the word count the corpus is saved as dictionary-encoded blocks
that retain only frequent words. Each pass uses a bounded-size Bloom filter to select the phrases to count. The filter
only decides what is retained or counted. Counts are aggregated by phrase text, so false positives do not affect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import Materialized
from tablemill.llm.arrays import (
    mark_group_starts,
    combine,
    slice_batches,
    to_binary_array,
    to_ragged,
)
from tablemill.llm.frames import save_table
from tablemill.llm.words import hash_texts

BLOCK_BYTES = 4 * 1024 * 1024
MAX_FILTER_SLOTS = 1 << 22

_COUNTS = "lang string, phrase string, count bigint"
_FILTER_SLOTS_SCHEMA = "slot bigint, bits bigint"
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_PHRASE_DELIMITERS + b" \t"))
# Sentinel code placed before, between and after the runs of words in a block.
_SEPARATOR_CODE = 0
# Bloom filter flags for a phrase: count it, count it with the next word, count it with the previous word, and keep
# extending it because it is a prefix of a longer phrase.
_ITSELF, _WITH_NEXT, _WITH_PREVIOUS, _GOES_ON = _ROLES = range(4)


def count_words(texts: DataFrame) -> DataFrame:
    """Count words per language, returning ``lang``, ``phrase`` and ``count``. ``lang`` and ``text`` must be non-null."""
    return _sum_partial_counts(texts.mapInArrow(_count_partition_words, _COUNTS))


class PhraseCounter:
    """Counts phrases made up of the given ``words``. Phrases never span punctuation or line breaks."""

    def __init__(self, texts: DataFrame, words: Materialized):
        self._blocks = save_table(
            texts.mapInArrow(
                partial(_encode_blocks, _broadcast_phrase_filter(words, 2)),
                "block binary",
            )
        )

    def around(self, phrases: Materialized, max_words: int) -> DataFrame:
        """Count the proper suffixes and one-word extensions of each ``phrase``, in the schema of :func:`count_words`.

        All phrases are extended to the right, and multi-word phrases also to the left. The result may include
        additional phrases.
        """
        count_fn = partial(
            _count_candidate_phrases,
            _broadcast_phrase_filter(phrases, max_words),
            max_words,
        )
        return _sum_partial_counts(self._blocks.mapInArrow(count_fn, _COUNTS))


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _broadcast_phrase_filter(phrases: Materialized, max_words: int) -> Broadcast:
    slots = np.zeros(
        min(1 << (2 * phrases.count).bit_length(), MAX_FILTER_SLOTS), np.uint64
    )
    slot_bits = phrases.rows.select("lang", "phrase").mapInArrow(
        partial(_build_filter_slots, len(slots), max_words), _FILTER_SLOTS_SCHEMA
    )
    merged = slot_bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    slots[merged["slot"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return phrases.rows.sparkSession.sparkContext.broadcast(slots)


@dataclass(frozen=True)
class _TokenBlock:
    """A batch of texts, dictionary-encoded as ``codes``.

    Each code identifies a (language, word) pair and indexes ``words``, ``lang_codes`` and ``hashes``.
    """

    langs: pa.Array
    words: pa.Array
    lang_codes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray | None = None

    @classmethod
    def of(cls, langs: pa.Array, texts: pa.Array) -> _TokenBlock:
        data, text_offsets = to_ragged(pc.ascii_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        prev_in_word = np.insert(in_word, 0, False)
        prev_in_word[text_offsets] = False
        is_start = in_word & ~prev_in_word[:-1]
        word_bytes = data[in_word]
        starts = np.flatnonzero(is_start)
        encoded_words = to_binary_array(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ).dictionary_encode()

        encoded_langs = langs.cast(pa.string()).dictionary_encode()
        vocab_size = len(encoded_words.dictionary) + 1
        word_offsets = np.searchsorted(starts, text_offsets)
        word_langs = np.repeat(
            encoded_langs.indices.to_numpy().astype(np.int64), np.diff(word_offsets)
        )
        needs_separator = np.zeros(len(starts) + 1, bool)
        needs_separator[word_offsets] = needs_separator[
            np.searchsorted(starts, np.flatnonzero(_IS_DELIMITER_BYTE[data]))
        ] = True
        lang_word_keys = np.insert(
            word_langs * vocab_size + encoded_words.indices.to_numpy() + 1,
            np.flatnonzero(needs_separator),
            _SEPARATOR_CODE,
        )
        encoded_keys = pa.array(lang_word_keys).dictionary_encode()

        lang_codes, word_indices = np.divmod(
            encoded_keys.dictionary.to_numpy(), vocab_size
        )
        words = (
            pa.concat_arrays([pa.array([b""]), encoded_words.dictionary])
            .view(pa.string())
            .take(word_indices)
        )
        return cls(
            encoded_langs.dictionary,
            words,
            _downcast(lang_codes),
            encoded_keys.indices.to_numpy(),
        )

    def hashed(self) -> _TokenBlock:
        hashes = combine(
            hash_texts(self.langs)[self.lang_codes], hash_texts(self.words)
        )
        return replace(self, hashes=hashes.astype(np.uint32))

    def keeping(self, keep_mask: np.ndarray) -> _TokenBlock:
        """Return a block with only the words in ``keep_mask``, replacing each run of other words with a separator."""
        keep_mask[_SEPARATOR_CODE] = True
        codes = _downcast((np.cumsum(keep_mask) - 1) * keep_mask)[self.codes]
        codes = codes[mark_group_starts(codes) | (codes != _SEPARATOR_CODE)]
        return _TokenBlock(
            self.langs,
            self.words.filter(keep_mask),
            self.lang_codes[keep_mask],
            codes,
            self.hashes[keep_mask],
        )

    def to_bytes(self) -> bytes:
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in vars(self).items()
            }
        )
        return row.schema.serialize().to_pybytes() + row.serialize().to_pybytes()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> _TokenBlock:
        langs, words, *numeric_arrays = (
            column.values
            for column in pa.ipc.open_stream(serialized).read_next_batch().columns
        )
        return cls(langs, words, *(array.to_numpy() for array in numeric_arrays))

    def extended(
        self, starts: np.ndarray, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend n-grams of ``size`` words by one word and return their starts and hashes.

        N-grams followed by a separator are dropped.
        """
        next_codes = self.codes[starts + size]
        can_extend = next_codes != _SEPARATOR_CODE
        return starts[can_extend], combine(
            hashes[can_extend].astype(np.uint64), self.hashes[next_codes[can_extend]]
        )

    def tally(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Count the n-grams of ``size`` words at ``starts``, excluding those that begin or end with a separator."""
        if size == 1:
            counts = np.bincount(self.codes[starts])
            codes, counts = [np.flatnonzero(counts)], counts[counts > 0]
        else:
            ngrams = pa.table(
                {str(offset): self.codes[starts + offset] for offset in range(size)}
            )
            ngram_counts = ngrams.group_by(
                ngrams.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            *codes, counts = (
                ngram_counts[name].to_numpy()
                for name in (*ngrams.column_names, "count_all")
            )
        is_phrase = (codes[0] != _SEPARATOR_CODE) & (codes[-1] != _SEPARATOR_CODE)
        columns = {
            "lang": self.langs.take(self.lang_codes[codes[0][is_phrase]]),
            "phrase": pc.binary_join_element_wise(
                *(self.words.take(word_codes[is_phrase]) for word_codes in codes), " "
            ),
            "count": counts[is_phrase],
        }
        return pa.record_batch(columns)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return (
        _TokenBlock.of(batch["lang"], batch["text"])
        for batch in slice_batches(batches, BLOCK_BYTES)
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield block.tally(np.arange(len(block.codes)), 1)


def _encode_blocks(
    words: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in map(_TokenBlock.hashed, _iter_blocks(batches)):
        yield pa.record_batch(
            {
                "block": [
                    block.keeping(
                        _probe_filter(words.value, block.hashes)[_WITH_NEXT]
                    ).to_bytes()
                ]
            }
        )


def _place(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot and four-bit mask for each phrase hash. Each role shifts the mask by one more bit."""
    mixed = combine(hashes.astype(np.uint64), 0)
    bits = [
        np.uint64(1) << ((mixed >> shift & 0xFF) * (65 - len(_ROLES)) >> 8)
        for shift in (32, 40, 48, 56)
    ]
    return (mixed & n_slots - 1).view(np.int64), np.bitwise_or.reduce(bits)


def _probe_filter(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of Bloom filter membership, indexed by role and then phrase."""
    slot_indices, bits = _place(hashes, len(slots))
    slot_values = slots[slot_indices]
    return np.array([slot_values >> role & bits == bits for role in _ROLES])


def _build_filter_slots(
    n_slots: int, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = _TokenBlock.of(batch["lang"], batch["phrase"]).hashed()
        starts = np.flatnonzero(block.codes != _SEPARATOR_CODE)
        hashes = block.hashes[block.codes[starts]]
        for size in range(1, max_words + 1):
            is_prefix = block.codes[starts - 1] == _SEPARATOR_CODE
            is_suffix = block.codes[starts + size] == _SEPARATOR_CODE
            can_extend = is_prefix & is_suffix & (size < max_words)
            roles = (
                is_suffix & ~is_prefix,
                can_extend,
                can_extend & (size > 1),
                ~is_suffix,
            )
            slots, bits = _place(hashes, n_slots)
            bits = np.bitwise_or.reduce([bits * roles[role] << role for role in _ROLES])
            yield pa.record_batch({"slot": slots, "bits": bits.view(np.int64)})
            starts, hashes = block.extended(starts, hashes, size)


def _count_candidate_phrases(
    wanted: Broadcast, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        _TokenBlock.from_bytes(serialized.as_py())
        for batch in batches
        for serialized in batch["block"]
    ):
        word_roles = _probe_filter(wanted.value, block.hashes)
        word_roles[:, _SEPARATOR_CODE] = False
        starts = np.flatnonzero(word_roles.any(axis=0)[block.codes])
        hashes = block.hashes[block.codes[starts]]
        roles = word_roles.take(block.codes[starts], axis=1)
        should_count = np.zeros(len(block.codes), bool)
        for size in range(1, max_words + 1):
            should_count[starts[roles[_ITSELF]]] = True
            if should_count.any():
                yield block.tally(np.flatnonzero(should_count), size)
            should_count[:] = False
            should_count[starts[roles[_WITH_NEXT]]] = should_count[
                starts[roles[_WITH_PREVIOUS]] - 1
            ] = True
            starts, hashes = block.extended(
                starts[roles[_GOES_ON]], hashes[roles[_GOES_ON]], size
            )
            roles = _probe_filter(wanted.value, hashes)
