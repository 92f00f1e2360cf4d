"""Queries that run the corpus operators with production settings on the ``documents`` and ``pages`` tables.

Each query returns one compact row per document, page or chunk, with hashes in place of texts and token ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.collocations import mine_collocations
from tablemill.llm.exact_dedup import find_exact_duplicates
from tablemill.llm.frames import prepare_for_python_workers
from tablemill.llm.html_text import extract_main_text, learn_weights
from tablemill.llm.language_model import score_documents
from tablemill.llm.mixing import CorpusMix, MixConfig
from tablemill.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tablemill.llm.packing import tokenize_and_split, pack_pieces
from tablemill.llm.personal_data import SEED_REGEXES, find_personal_data
from tablemill.llm.quality import assess_quality
from tablemill.llm.quality_classifier import classify_quality
from tablemill.llm.suffix_dedup import remove_repeated_passages
from tablemill.llm.token_files import read_token_files, write_token_files
from tablemill.llm.tokenizing import tokenizer_path
from tablemill.sources.storage import Location

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def weights_in_turn(sources: Sequence[str | None]) -> list[float]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


MIX_CONFIG = MixConfig(weights_in_turn, volume=1.5, max_epochs=2)


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 0.85 on three-word shingles, keeping the smallest id."""
    documents = prepare_for_python_workers(stored_documents(spark, sf_dir))
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's statistics and check them against the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(
        prepare_for_python_workers(stored_documents(spark, sf_dir))
    )
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_signals"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin-pack the chunks of all documents into as few training sequences as the search can find."""
    chunks = split_into_sequence_pieces(
        prepare_for_python_workers(stored_documents(spark, sf_dir))
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def split_into_sequence_pieces(documents: DataFrame) -> DataFrame:
    return tokenize_and_split(
        documents,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = prepare_for_python_workers(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    extracted = extract_main_text(pages, learn_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    groups = find_exact_duplicates(stored_documents(spark, sf_dir), keep="largest")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and summarise the remaining text of each document."""
    cleaned = remove_repeated_passages(
        prepare_for_python_workers(stored_documents(spark, sf_dir)), window=200
    )
    summary_columns = F.size("spans").cast("bigint").alias("n_spans"), F.sha2(
        "kept", 256
    ).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split. Documents with a null id are held out."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = score_documents(
        prepare_for_python_workers(stored_documents(spark, sf_dir)),
        is_training,
        order=3,
    )
    held_out = (~F.col("training")).alias("held_out")
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as flat token files to the shared scratch directory, then read them back and summarise."""
    documents = prepare_for_python_workers(stored_documents(spark, sf_dir))
    output_dir = Location.scratch(spark, "tokens")
    write_token_files(
        documents, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to 150% of the corpus size, with round-robin weights of 5, 2 and 1 and at most two epochs."""
    mix = CorpusMix(stored_documents(spark, sf_dir), MIX_CONFIG)
    return mix.shares().select("doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the regex-matched PII spans in every document, and list them along with the spans found from context."""
    seed_spans = F.filter("spans", lambda span: span["is_seed"])

    def count_seed_spans(kind: str) -> Column:
        return (
            F.size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    span_columns = F.sha2(format_spans(seed_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col("spans")).alias("spans")
    return find_personal_data(stored_documents(spark, sf_dir)).select(
        "doc_id", *map(count_seed_spans, SEED_REGEXES), *span_columns
    )


def strongest_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, among those with at least 100 occurrences."""
    return mine_collocations(
        prepare_for_python_workers(stored_documents(spark, sf_dir))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 80% of the labels, using a decision threshold of 0.3."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scores = classify_quality(
        prepare_for_python_workers(stored_documents(spark, sf_dir)), labels
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
