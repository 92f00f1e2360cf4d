"""Test the built-in corpus queries and the pipeline on stored tables against brute-force reference implementations."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablemill.llm import queries, queries_sql
from tablemill.llm.collocations import CollocationConfig
from tablemill.llm.frames import save_table
from tablemill.llm.near_dedup import SimilarityConfig
from tests.llm import (
    test_language_model,
    test_near_dedup,
    test_packing,
    test_quality,
    test_suffix_dedup,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    make_document_rows,
    split_words,
)
from tests.llm.test_collocations import expected_collocations
from tests.llm.test_personal_data import REFERENCE_PATTERNS, expected_seeds
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids
from tests.support import assert_rows, to_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return sorted(tuple(row.values()) for row in table.to_pylist())


def test_near_duplicate_groups(spark, folder, rows):
    expected = test_near_dedup.expected_groups(rows, SimilarityConfig(3, 0.85))
    assert_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_quality_verdicts(spark, folder, rows):
    expected = [(row[0], *test_quality.expected_counts(row[1])) for row in rows]
    assert_rows(
        queries.quality_verdicts(spark, folder).drop("kept", "failed_signals"), expected
    )


def test_packed_sequences(spark, folder, rows):
    chunks = [
        chunk
        for row in rows
        for chunk in test_packing.expected_pieces(
            row[0], reference_token_ids(BYTES, row[1], 2), 1024
        )
    ]
    packed_df = queries.packed_sequences(spark, folder)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], crc32(chunk[4])) for chunk in chunks],
    )
    max_sequences = test_packing.best_fit_decreasing(
        [chunk[3] for chunk in chunks], 1024
    )
    assert packed_df.select("sequence_id").distinct().count() <= max_sequences


def test_main_texts(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, folder), expected)


def test_exact_duplicate_groups(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.IDENTICAL_TEXT_GROUPS).fetchall()
    assert_rows(queries.exact_duplicate_groups(spark, folder), expected)


def test_repeated_passages(spark, folder, rows):
    removals = test_suffix_dedup.expected_removals(rows, 200)
    expected = [
        (*id_and_sizes, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in removals
    ]
    assert_rows(queries.repeated_passages(spark, folder), expected)


def test_language_model_scores(spark, folder, rows):
    expected = test_language_model.expected_scores(
        rows, lambda doc_id: crc32(b"%d" % doc_id) % 10 != 0, 3
    )
    columns = (
        "doc_id",
        "NOT held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    assert_rows(
        queries.language_model_scores(spark, folder).selectExpr(*columns), expected
    )


def test_token_file_round_trip(spark, folder, rows):
    token_arrays = [
        np.array(reference_token_ids(WORDS, row[1], 1), "<u4") for row in rows
    ]
    starts = np.cumsum([0, *map(len, token_arrays)]).tolist()
    expected = [
        (row[0], start, len(token_ids), crc32(token_ids))
        for row, start, token_ids in zip(rows, starts, token_arrays)
    ]
    assert_rows(queries.token_file_round_trip(spark, folder), expected)


def test_source_mix(spark, folder, rows):
    mix_rows = sorted(queries.source_mix(spark, folder).collect())
    assert [mix_row.size for mix_row in mix_rows] == [
        len(split_words(row[1])) for row in rows
    ]
    mix_by_source = {row[3]: mix_row for row, mix_row in zip(rows, mix_rows)}
    sampled_words = Counter()
    for row, mix_row in zip(rows, mix_rows):
        sampled_words[row[3]] += mix_row.taken
    assert sum(mix_row.target for mix_row in mix_by_source.values()) == pytest.approx(
        1.5 * sum(mix_row.size for mix_row in mix_rows)
    )
    weights = dict(zip(sorted(mix_by_source), [5, 2, 1] * len(mix_by_source)))
    target_per_weight = max(
        mix_row.target / weights[source] for source, mix_row in mix_by_source.items()
    )
    for source, mix_row in mix_by_source.items():
        assert mix_row.target == pytest.approx(
            min(target_per_weight * weights[source], 2 * mix_row.source_size)
        )
        assert sampled_words[source] == pytest.approx(
            mix_row.target, abs=1.5 * queries.MIX_CONFIG.block_words
        )


def test_strongest_collocations(spark, sf_dir):
    table = pq.read_table(
        f"{sf_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    expected = expected_collocations(
        [tuple(row.values()) for row in table.to_pylist()], CollocationConfig()
    )
    assert len(expected) > 20
    assert_rows(queries.strongest_collocations(spark, sf_dir), expected)


def test_personal_data_spans(spark, folder, rows):
    expected = []
    for doc_id, text, *_ in rows:
        seeds = expected_seeds(text)
        kind_counts = Counter(seed[0] for seed in seeds)
        serialized_spans = ",".join("%s:%d:%d" % seed for seed in seeds)
        expected.append(
            (
                doc_id,
                *map(kind_counts.__getitem__, REFERENCE_PATTERNS),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows(queries.personal_data_spans(spark, folder).drop("spans"), expected)


@pytest.mark.parametrize(
    "query",
    [queries.packed_sequences, queries.language_model_scores, queries.source_mix],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, folder, query):
    result_df = query(spark, folder)
    initial_rows = to_sorted_rows(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_rows(result_df) == initial_rows


def test_each_pipeline_stage_consumes_previous_stage_output(spark, documents):
    clean_texts = [generate_text(seed, 200) for seed in range(110)]
    injected_texts = [
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 1),
        clean_texts[2].upper(),
        "too short",
    ]
    input_df = documents(
        make_document_rows(clean_texts + injected_texts) + EDGE_CASE_ROWS
    )
    outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        outputs.append(
            save_table(apply_stage(spark, outputs[-1] if outputs else input_df, ""))
        )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in stage_df.collect()) for stage_df in outputs[:4]
    )

    assert filtered == Counter([*range(112), None, 9003, 9003, 9004, 9004, 9006])
    assert filtered - exact_deduped == Counter(
        [0, 9003]
    ) and exact_deduped - near_deduped == Counter([111])
    assert set(mixed) <= set(near_deduped) and mixed != near_deduped
    assert all(
        set(to_sorted_rows(stage_df)) <= set(to_sorted_rows(input_df))
        for stage_df in outputs[:4]
    )

    unpacked = Counter()
    for sequence in outputs[4].collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        unpacked.update(zip(sequence.doc_ids, sequence.starts, map(bytes, chunks)))
        assert sequence.n_tokens == sum(map(len, chunks)) <= 1024
    assert unpacked == Counter(
        (doc_id, start, ids)
        for row in outputs[3].collect()
        for doc_id, _, start, _, ids in test_packing.expected_pieces(
            row.doc_id, reference_token_ids(BYTES, row.text, 2), 1024
        )
    )


def test_multi_megabyte_document_is_not_truncated(spark, documents, tmp_path):
    large_text = generate_text("huge", 570_000)
    rows = make_document_rows(
        [generate_text(0, 60), large_text, f"{large_text} and more"]
    )
    folder = str(tmp_path)
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    assert len(large_text.encode()) > 4_000_000

    n_shingles = [len(test_near_dedup.get_shingles(row[1], 3)) for row in rows]
    assert_rows(
        queries.near_duplicate_groups(spark, folder).drop("kept"),
        zip(range(3), n_shingles, [0, 1, 1]),
    )
    test_quality_verdicts(spark, folder, rows)
    test_packed_sequences(spark, folder, rows)
    test_token_file_round_trip(spark, folder, rows)


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
