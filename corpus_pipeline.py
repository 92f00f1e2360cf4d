"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing.

Each stage consumes the output of the previous one. That output is written to Parquet and read back, so losing an
executor recomputes at most part of one stage.

Every stage processes texts without truncation, accepts nulls in any column, and returns empty output for empty input.
All stages except the last return rows unmodified, including any extra columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.llm.exact_dedup import drop_exact_duplicates
from tablemill.llm.frames import prepare_for_python_workers, save_table
from tablemill.llm.mixing import CorpusMix
from tablemill.llm.near_dedup import drop_near_duplicates
from tablemill.llm.packing import assemble_sequences, pack_pieces
from tablemill.llm.quality import drop_low_quality
from tablemill.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    split_into_sequence_pieces,
    stored_documents,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers within their source.

    Null and empty texts count as too short, and there is no maximum length. Duplicate rows get the same result,
    thresholds are inclusive, and extra columns are preserved.
    """
    return drop_low_quality(prepare_for_python_workers(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null text is treated as an empty string, and long texts are compared in full. Duplicate rows are reduced to one,
    and extra columns are preserved.
    """
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity >= 80%, transitively).

    Null, empty and blank texts never match and are kept. Long texts are compared on all their shingles. Duplicate rows
    are reduced to one, and extra columns are preserved.
    """
    return drop_near_duplicates(prepare_for_python_workers(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document is emitted with its original id each time it is sampled.

    Null and empty texts have no words and are never sampled. Long texts are never truncated: they are emitted in full
    if half of the text is sampled. Duplicate rows are sampled individually, ties for a block go to the earlier source,
    and extra columns are preserved.
    """
    return CorpusMix(docs, MIX_CONFIG).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces, returning one row per sequence with token ids and provenance.

    Null and empty texts encode to just the end token, and long texts span multiple sequences. A document sampled twice
    is packed twice. Pieces of equal length are ordered by id, and extra columns are ignored.
    """
    return assemble_sequences(
        pack_pieces(
            split_into_sequence_pieces(prepare_for_python_workers(docs)),
            SEQUENCE_TOKENS,
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored ``documents`` table. Empty input produces empty output."""
    docs = stored_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = save_table(apply_stage(spark, docs, sf_dir))
    return docs
