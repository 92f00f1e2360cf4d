"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A folder holds parts in ascending ``doc_id`` order. Each part consists of three files of little-endian integers:

``<part>.tokens``   concatenated token ids of the part's documents; 16-bit if the vocabulary fits, otherwise 32-bit
``<part>.offsets``  start offset of each document, followed by the end offset of the last one; unsigned 64-bit
``<part>.docs``     document ids; signed 64-bit

The ``manifest`` Parquet table lists the parts and their base offsets: the document and token counts of all preceding
parts. Each task attempt writes to unique file names and the manifest is committed last, so orphaned files from a lost
executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import checkpoint, get_shuffle_partitions
from tablemill.llm.arrays import chunks, slice_batches, to_binary_array
from tablemill.llm.frames import doc_id_column, resolve_filesystem, text_or_empty
from tablemill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tablemill.sources.storage import Location

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "position int, part string, token_bytes int, n_documents bigint, n_null_ids bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, folder: Location, tokenizer_file: str | Path, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the corpus to a folder shared by all executors.

    Null or empty text is encoded as just ``end_id``, and long text is not truncated. Null ids sort first. Rows with
    duplicate ids are all written, ordered by a hash of their text. Other columns are ignored. Empty input produces a
    manifest with no parts. Raises ``ConfigError`` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    if (folder / _MANIFEST_NAME).exists():
        raise ConfigError(f"{folder.path} already holds token files")
    folder.make_folder()
    texts = documents.select(doc_id_column(), text_or_empty())
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part, folder.uri, Encoder(spark, tokenizer_file, end_id)
    )
    parts = checkpoint(sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA))

    preceding_parts = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "first_document": F.coalesce(
            F.sum("n_documents").over(preceding_parts), F.lit(0)
        ),
        "first_token": F.coalesce(F.sum("n_tokens").over(preceding_parts), F.lit(0)),
    }
    parts.withColumns(base_offsets).write.parquet((folder / _MANIFEST_NAME).path)


def read_manifest(folder: Location) -> DataFrame:
    """Return one row per part with its name, counts, and base offsets ``first_document`` and ``first_token``."""
    return folder.spark.read.parquet((folder / _MANIFEST_NAME).path)


def read_token_files(folder: Location) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus-wide token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned little-endian 32-bit integers. Files on a mounted file system are memory-mapped;
    files in an object store are fetched with range reads.
    """
    parts = read_manifest(folder).repartitionById(
        get_shuffle_partitions(folder.spark), "position"
    )
    return parts.mapInArrow(partial(_read_parts, folder.uri), _DOCUMENT_SCHEMA)


def _write_part(
    uri: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    filesystem, folder = resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    part_name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    token_dtype = np.dtype("<u2") if encoder.largest_id < 1 << 16 else TOKEN_ID_DTYPE
    counts = {"n_documents": 0, "n_null_ids": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{folder}/{part_name}.tokens") as token_file,
        filesystem.open_output_stream(f"{folder}/{part_name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{part_name}.docs") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for batch in chain([first_batch], slices):
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(token_ids.astype(token_dtype))
            offset_file.write((counts["n_tokens"] + offsets[1:]).astype(_OFFSET))
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID))
            counts["n_documents"] += len(batch)
            counts["n_null_ids"] += batch["doc_id"].null_count
            counts["n_tokens"] += len(token_ids)
    manifest_row = {
        "position": np.int32(partition_id),
        "part": part_name,
        "token_bytes": np.int32(token_dtype.itemsize),
        **counts,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_parts(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path_prefix = f"{folder}/{part['part']}"
        token_dtype = np.dtype(f"<u{part['token_bytes']}")
        with (
            open_file(f"{path_prefix}.tokens") as token_file,
            open_file(f"{path_prefix}.offsets") as offset_file,
            open_file(f"{path_prefix}.docs") as doc_id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET).astype(np.int64)
            is_null = np.arange(part["n_documents"]) < part["n_null_ids"]
            doc_ids = pa.array(np.frombuffer(doc_id_file.read(), _DOC_ID), mask=is_null)
            for chunk in chunks(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                token_ids = np.frombuffer(
                    token_file.read_buffer(
                        (bounds[-1] - bounds[0]) * token_dtype.itemsize
                    ),
                    token_dtype,
                )
                columns = {
                    "doc_id": doc_ids[chunk],
                    "start": part["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        token_ids.astype(TOKEN_ID_DTYPE), bounds - bounds[0]
                    ),
                }
                yield pa.record_batch(columns)
