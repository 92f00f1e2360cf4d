"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at boundaries where the tokenizer is guaranteed to split too,
and each worker caches the encoded pieces. The resulting ids are identical to those from encoding each text whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from tablemill.llm.arrays import to_binary_array, to_ragged

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
# The Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x500

# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_WIDE_SPACE_PENULTIMATE_BYTES = (0xC2, 0x9A, 0x80, 0x81)

# Normalizers and pre-tokenizers for which no token crosses the boundaries from _find_safe_boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as token ids and appends ``end_id`` to each.

    As in ``tokenizers``, a special token string in a text maps to that token's id, unless ``names_as_text`` is set.

    The tokenizer is loaded once and broadcast, so executors don't need the file; its size depends on the vocabulary.
    The piece cache is also a broadcast variable, because workers retain broadcast values across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | Path,
        end_id: int,
        names_as_text: bool = False,
    ):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._shared = spark.sparkContext.broadcast(tokenizer)
        self._memory = spark.sparkContext.broadcast({})
        self._may_cut = _supports_piecewise_encoding(json.loads(tokenizer_json))
        self._spelling = _build_letter_mapping(tokenizer) if self._may_cut else {}
        self._end_id = end_id
        self._names_as_text = names_as_text
        added_tokens = (
            () if names_as_text else tokenizer.get_added_tokens_decoder().values()
        )
        self._any_name = "|".join(re.escape(token.content) for token in added_tokens)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())

    @cached_property
    def _plain_word(self) -> re.Pattern:
        return re.compile(
            f" ?[{''.join(filter(str.isalpha, map(chr, self._spelling)))}]+"
        )

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._shared.value
        tokenizer.encode_special_tokens = self._names_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array."""
        data, text_offsets = to_ragged(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[2:-1] = _find_safe_boundaries(data)
        if self._may_cut and self._any_name:
            # Special tokens may span a boundary or strip adjacent whitespace, so don't split the rare texts with one.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, self._any_name, ignore_case=True)
            ):
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, piece_offsets = to_ragged(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], self._end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        cache = self._memory.value
        ids = np.fromiter(map(cache.get, pieces), object, len(pieces))
        for index in np.flatnonzero(np.equal(ids, None)).tolist():
            piece = pieces[index]
            ids[index] = encoded = array("I", self._tokenize(piece.decode())).tobytes()
            if (
                len(piece) <= _MAX_CACHED_PIECE_LENGTH
                and len(cache) < _MAX_CACHED_PIECES
            ):
                cache[piece] = encoded
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, piece: str) -> list[int]:
        """Tokenize one piece. Plain words skip normalization and pre-tokenization, which dominate the runtime."""
        if self._may_cut and self._plain_word.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spelling))
            ]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space and each context-independent letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = {
        letter: pre_tokenize(letter)[0]
        for letter in map(chr, range(_ALPHABET_CODE_POINT_LIMIT))
        if letter.isalpha()
    }
    mapping = {
        ord(letter): mapped
        for letter, mapped in letters.items()
        if pre_tokenize(f"a{letter}a") == [f"a{mapped}a"]
    }
    return mapping | {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the positions where whitespace starts or a run of letters has just ended."""
    prev_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    maybe_wide_space = np.logical_or.reduce(
        [prev_prev_byte == value for value in _WIDE_SPACE_PENULTIMATE_BYTES]
    ) & (prev_byte >= 0x80)
    is_space_start = (
        ((byte == ord(" ")) | (byte == ord("\n")))
        & (prev_byte > ord(" "))
        & ~maybe_wide_space
    )
    is_letter = (data | 0x20) - ord("a") < 26
    return is_space_start | (is_letter[1:-1] & ~is_letter[2:] & (byte < 0x80))


def _supports_piecewise_encoding(config: dict) -> bool:
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(normalizer in _LOCAL_NORMALIZERS for normalizer in normalizers)
        and pre_tokenizers in _LOCAL_PRE_TOKENIZERS
        and all(
            token["special"] and not token["content"].strip().isalpha()
            for token in config["added_tokens"]
        )
    )


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []
