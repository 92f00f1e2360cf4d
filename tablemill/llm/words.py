"""Split texts into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablemill.llm.arrays import lengths_to_offsets, ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def hash_texts(texts: pa.Array) -> np.ndarray:
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(text_bytes)
    )


@dataclass(frozen=True)
class TokenizedWords:
    """The words of a batch of texts, dictionary-encoded as a ragged array of indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are deterministic across tasks."""
        return hash_texts(self.vocabulary)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions in ``codes`` of each text's ``width``-word windows, as a ragged array."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], n_windows), lengths_to_offsets(n_windows)
