"""Test token IDs against whole-text encoding, and token files with a write/read round trip."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tablemill.errors import ConfigError
from tablemill.llm.token_files import read_manifest, read_token_files, write_token_files
from tablemill.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, make_document_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
WHITESPACE_CHARS = " \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ7.'<=éàΣİ字😀\u0301\u0338",
    "'s",
    "the",
    "<|endoftext|>",
    "<|StartOfText|>",
]


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_path(name)))


def reference_token_ids(name, text, eos_id):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids + [
        eos_id
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_chunked_encoding_matches_whole_text_encoding(spark, name):
    encoder = Encoder(spark, tokenizer_path(name), 2)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(name, text, 2) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_unicode_word_encoding_matches_reference(spark, name):
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    text = " ".join(map("".join, np.random.default_rng(0).choice(letters, (20_000, 3))))
    ids, _ = Encoder(spark, tokenizer_path(name), 2).encode(pa.array([text]))
    assert ids.tolist() == reference_token_ids(name, text, 2)


def test_special_token_can_be_encoded_as_plain_text(spark):
    texts = pa.array(["so<|endoftext|>"])
    as_token, as_text = (
        Encoder(spark, tokenizer_path(BYTES), 2, special_as_text).encode(texts)[0]
        for special_as_text in (False, True)
    )
    assert as_token.tolist() == [*reference_token_ids(BYTES, "so", 50256), 2]
    assert (
        50256 not in as_text
        and plain_tokenizer(BYTES).decode(as_text[:-1].tolist()) == "so<|endoftext|>"
    )


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTES)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = Encoder(spark, tmp_path / "other.json", 0).encode(
        pa.array(["one, two.\nthree"])
    )
    assert ids[:-1].tolist() == tokenizer.encode("one, two.\nthree").ids


@pytest.mark.parametrize("end_id, token_type", [(1, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_ids_in_document_order(
    documents, location, end_id, token_type
):
    rows = (
        make_document_rows([generate_text(i, i) for i in range(120)])[::-1]
        + EDGE_CASE_ROWS
    )
    write_token_files(documents(rows), location, tokenizer_path(WORDS), end_id)
    Path(location.path, "000000-left-by-a-lost-executor.tokens").write_bytes(b"junk")

    loaded_rows = sorted(
        read_token_files(location).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((row[0], reference_token_ids(WORDS, row[1], end_id)) for row in rows), key=str
    )
    assert [row.doc_id for row in loaded_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0, *(row.n_tokens for row in loaded_rows[:-1])]
    ).tolist()

    parts = read_manifest(location).orderBy("position").collect()
    assert len(parts) > 1
    for part in parts:
        tokens = np.memmap(f"{location.path}/{part.part}.tokens", token_type, "r")
        offsets = np.memmap(f"{location.path}/{part.part}.offsets", "<u8", "r")
        assert (
            tokens[offsets[1] : offsets[2]].tolist()
            == actual[part.first_document + 1][1]
        )
        assert (part.first_token, len(tokens)) == (
            loaded_rows[part.first_document].start,
            offsets[-1],
        )


def test_empty_input_writes_no_parts_and_overwrite_is_rejected(documents, location):
    write_token_files(documents([]), location, tokenizer_path(WORDS), 1)
    assert read_token_files(location).collect() == []
    with pytest.raises(ConfigError):
        write_token_files(documents([]), location, tokenizer_path(WORDS), 1)
