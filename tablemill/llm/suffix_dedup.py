"""Find and remove all repeated passages using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. The groups that are still tied
at that depth are exactly the duplicate windows.

A distributed sort must send equal windows to the same partition. Each window is bucketed by its anchor (minimizer):
the fixed-length substring with the smallest hash. Adjacent windows usually share an anchor, so they are shuffled
together as one text segment, and segments with a globally unique anchor skip the shuffle. Skewed buckets are salted
and sorted in splits; one suffix from each group of equal windows moves on to another round with a longer anchor.
Hashes are used only for partitioning. Equality is always checked on the raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import materialize, union_all
from tablemill.llm.arrays import (
    mark_group_starts,
    combine,
    mark_duplicates,
    slice_batches,
    lengths_to_offsets,
    ranges,
    row_sums,
    to_binary_array,
    to_ragged,
)
from tablemill.llm.frames import (
    ROW_KEY,
    doc_id_column,
    row_key,
    save_table,
    text_or_empty,
)

_ANCHORS_SCHEMA = "key_id bigint, key_tag bigint, bucket bigint, at int"
# Rows with text are segments whose windows still need sorting. Rows with null text are repeated spans.
_SEGMENTS_SCHEMA = (
    "key_id bigint, key_tag bigint, start int, end int, bucket bigint, text binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>, kept binary"

_DIGIT_BYTES = 8
_WINDOWS_PER_CHUNK = 1 << 16
_MAX_RUN_LENGTH = 1 << 12
_POSITION_BITS = 24
_SORT_BYTES = 1 << 20


def remove_repeated_passages(
    documents: DataFrame, window: int = 200, bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte of the UTF-8 texts that is covered by a ``window``-byte substring occurring more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Duplicates are
    detected on the original input and all occurrences are removed. The result has one row per document: ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end-exclusive), and the ``kept`` bytes, which may be cut
    mid-character. A task sorts at most roughly ``bucket_size * window`` bytes of any one bucket.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as repeats of
    each other; ids, null or not, do not affect matching. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < window <= _WINDOWS_PER_CHUNK or bucket_size < 2:
        raise ConfigError(
            f"the window has from 1 to {_WINDOWS_PER_CHUNK} bytes, and a bucket at least 2 segments"
        )
    texts = documents.select(
        doc_id_column(), *row_key(), text_or_empty().cast("binary").alias("text")
    )
    anchoring = _AnchorSelector(window, round=0)
    segments = _segments_with_shared_anchors(texts, anchoring)
    span_dfs = []
    while True:
        n_splits = F.ceil(
            F.sum(F.col("end") - F.col("start")) / (bucket_size * window)
        ).alias("n_shares")
        skewed_buckets = materialize(
            segments.groupBy("bucket").agg(n_splits).where(F.col("n_shares") > 1)
        )
        salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), "n_shares")
        salted_df = segments.join(
            skewed_buckets.for_join(), "bucket", "left"
        ).repartition("bucket", salt)
        anchoring = _AnchorSelector(window, anchoring.round + 1)
        round_df = save_table(
            salted_df.sortWithinPartitions("bucket").mapInArrow(
                partial(_find_repeated_spans, anchoring), _SEGMENTS_SCHEMA
            )
        )
        span_dfs.append(
            round_df.where(F.col("bucket").isNull()).select(*ROW_KEY, "start", "end")
        )
        if not skewed_buckets.count:
            break
        segments = round_df.where(F.col("bucket").isNotNull())

    spans_by_document = (
        union_all(span_dfs)
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    texts_with_spans = texts.join(spans_by_document.hint("merge"), ROW_KEY, "left")
    return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def find_duplicate_windows(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes on their first ``depth`` bytes and return the sorted duplicates and a mask of group starts.

    Each pass sorts every group on its next eight bytes. Suffixes found to be unique are dropped from later passes.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    is_group_start = np.arange(len(suffixes)) == 0
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[byte_offset:][suffixes] >> 8 * max(
            0, byte_offset + _DIGIT_BYTES - depth
        )
        is_split = mark_group_starts(digit) & ~is_group_start
        if byte_offset and not is_split.any():
            continue
        group_ids = np.cumsum(is_group_start)
        unsorted = np.flatnonzero(np.isin(group_ids, group_ids[is_split], kind="table"))
        order = unsorted[np.argsort(digit[unsorted])]
        order = order[np.argsort(group_ids[order], kind="stable")]
        suffixes = suffixes.copy()
        suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
        is_group_start = is_group_start | mark_group_starts(digit)
        is_tied = mark_duplicates(is_group_start)
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, is_group_start


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of adjacent windows that share an anchor: start position, window count, anchor position and bucket."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    def where(self, selection: np.ndarray) -> _AnchorRuns:
        return _AnchorRuns(
            self.starts[selection],
            self.counts[selection],
            self.anchors[selection],
            self.buckets[selection],
        )

    def joined(self) -> _AnchorRuns:
        """Merge adjacent runs in the same bucket. These occur in periodic text, where each period has its own anchor."""
        gaps = self.starts - lengths_to_offsets(self.counts)[:-1]
        group_starts = np.flatnonzero(
            mark_group_starts(self.buckets)
            | mark_group_starts(gaps)
            | mark_group_starts(self.starts // _MAX_RUN_LENGTH)
        )
        return replace(
            self.where(group_starts),
            counts=row_sums(self.counts, np.append(group_starts, len(self.counts))),
        )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects each window's anchor for a given round. From the third round on, the anchor is the whole window."""

    window: int
    round: int

    @property
    def choices(self) -> int:
        initial_choices = math.ceil(self.window * 2 / 3)
        return (initial_choices, math.isqrt(initial_choices), 1)[min(self.round, 2)]

    def windows(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions in a ragged array where a full window starts."""
        starts = offsets[:-1]
        return _ranges_to_mask(
            offsets[-1], starts, np.maximum(offsets[1:] - self.window + 1, starts)
        )

    def runs(self, data: np.ndarray, window_mask: np.ndarray) -> Iterator[_AnchorRuns]:
        """Yield the anchor runs of the selected windows in cache-sized chunks. A long text spans several chunks."""
        for chunk_start in range(0, len(data), _WINDOWS_PER_CHUNK):
            starts = np.flatnonzero(
                window_mask[chunk_start : chunk_start + _WINDOWS_PER_CHUNK]
            )
            if not len(starts):
                continue
            hashes = self._hashes(
                data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1]
            )
            # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
            packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchors = (
                _sliding_reduce(np.minimum, packed_hashes, 1, self.choices)[starts]
                % (1 << _POSITION_BITS)
            ).astype(np.int64)
            run_starts = np.flatnonzero(
                mark_group_starts(anchors)
                | mark_group_starts(starts - np.arange(len(starts)))
            )
            counts = np.diff(run_starts, append=len(starts))
            anchors = anchors[run_starts]
            yield _AnchorRuns(
                chunk_start + starts[run_starts],
                counts,
                chunk_start + anchors,
                hashes[anchors].view(np.int64),
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        anchor_length = self.window - self.choices + 1
        digit_width = _DIGIT_BYTES if anchor_length >= _DIGIT_BYTES else 1
        digits = np.ndarray(
            len(data) - digit_width + 1, f"<u{digit_width}", data, strides=(1,)
        ).astype(np.uint64)
        return _sliding_reduce(
            combine, combine(digits, self.round), digit_width, anchor_length
        )


def _sliding_reduce(
    reduce_fn, values: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Reduce over sliding windows, doubling the span of each value from ``current_width`` up to ``target_width``."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the given ranges."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).reshape(-1), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def _segments_with_shared_anchors(
    texts: DataFrame, anchoring: _AnchorSelector
) -> DataFrame:
    # Finding the unique anchors takes one aggregation and no join, regardless of how frequent the other anchors are.
    anchors = texts.drop("doc_id").mapInArrow(
        partial(_extract_anchors, anchoring), _ANCHORS_SCHEMA
    )
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "at")]
    unique_anchors = (
        anchors.groupBy("bucket")
        .agg(F.count("*").alias("n"), *location_aggs)
        .where(F.col("n") == 1)
        .drop("bucket", "n")
    )
    unique_by_document = (
        unique_anchors.repartition(*ROW_KEY)
        .groupBy(ROW_KEY)
        .agg(F.collect_list("at").alias("alone"))
    )
    joined_df = texts.drop("doc_id").join(
        save_table(unique_by_document).hint("merge"), ROW_KEY, "left"
    )
    return save_table(
        joined_df.mapInArrow(partial(_split_into_segments, anchoring), _SEGMENTS_SCHEMA)
    )


def _extract_anchors(
    anchoring: _AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = to_ragged(batch["text"])
        for runs in anchoring.runs(data, anchoring.windows(offsets)):
            rows = np.searchsorted(offsets, runs.starts, "right") - 1
            anchor_positions = (runs.anchors - offsets[rows]).astype(np.int32)
            yield pa.record_batch(
                {
                    **_take_row_keys(batch, rows),
                    "bucket": runs.buckets,
                    "at": anchor_positions,
                }
            )


def _split_into_segments(
    anchoring: _AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        buffer = _TextBuffer(batch, np.zeros(len(batch), np.int32))
        is_unique_anchor = np.zeros(len(buffer.data), bool)
        is_unique_anchor[
            buffer.offsets[batch["alone"].value_parent_indices()]
            + batch["alone"].flatten().to_numpy()
        ] = True
        for runs in anchoring.runs(buffer.data, anchoring.windows(buffer.offsets)):
            yield buffer.segments(
                runs.where(~is_unique_anchor[runs.anchors]), anchoring.window
            )


def _find_repeated_spans(
    next_anchoring: _AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's repeated spans, plus the distinct windows of skewed buckets for the next round.

    Identical segments are emitted whole as repeated spans and deduplicated before the sort.
    """
    window = next_anchoring.window
    for batch in _rebatch_by_bucket(batches):
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        yield _to_textless_spans(batch.filter(counts[text_codes] > 1))

        batch = batch.take(first_indices)
        buffer = _TextBuffer(batch, batch["start"].to_numpy())
        window_mask = next_anchoring.windows(buffer.offsets)
        duplicates, is_group_start = find_duplicate_windows(
            buffer.data, np.flatnonzero(window_mask), window
        )
        in_unique_segment = np.repeat(counts == 1, np.diff(buffer.offsets))
        yield buffer.spans(np.sort(duplicates[in_unique_segment[duplicates]]), window)

        window_mask &= np.repeat(
            np.asarray(batch["n_shares"].is_valid()), np.diff(buffer.offsets)
        )
        window_mask[duplicates[~is_group_start]] = False
        for runs in next_anchoring.runs(buffer.data, window_mask):
            yield buffer.segments(runs, window)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into small batches. Only skewed buckets may be split across batches."""
    pending = []
    for batch in slice_batches(batches, _SORT_BYTES):
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        split_index = (
            len(batch)
            if batch["n_shares"][-1].is_valid
            else np.searchsorted(buckets, buckets[-1])
        )
        pending = [batch[split_index:]]
        yield batch[:split_index]
    yield from pending


class _TextBuffer:
    """Texts or segments in one contiguous byte buffer, with a mapping from buffer positions to document offsets."""

    def __init__(self, batch: pa.RecordBatch, starts: np.ndarray):
        self._batch = batch
        self._starts = starts
        self.data, self.offsets = to_ragged(batch["text"])

    def segments(self, runs: _AnchorRuns, window: int) -> pa.RecordBatch:
        runs = runs.joined()
        lengths = runs.counts + window - 1
        texts = to_binary_array(
            self.data[ranges(runs.starts, lengths)], lengths_to_offsets(lengths)
        )
        return (
            self._places(runs.starts, lengths)
            .append_column("bucket", runs.buckets)
            .append_column("text", texts)
        )

    def spans(self, window_starts: np.ndarray, window: int) -> pa.RecordBatch:
        """Return the spans covered by the given windows. ``window_starts`` must be in ascending order."""
        rows = np.searchsorted(self.offsets, window_starts, "right")
        run_starts = np.flatnonzero(
            mark_group_starts(window_starts - np.arange(len(window_starts)))
            | mark_group_starts(rows)
        )
        return _to_textless_spans(
            self._places(
                window_starts[run_starts],
                np.diff(run_starts, append=len(window_starts)) + window - 1,
            )
        )

    def _places(self, positions: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        starts = self._starts[rows] + positions - self.offsets[rows]
        bounds = {
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
        }
        return pa.record_batch({**_take_row_keys(self._batch, rows), **bounds})


def _to_textless_spans(locations: pa.RecordBatch) -> pa.RecordBatch:
    spans = locations.select([*ROW_KEY, "start", "end"]).append_column(
        "bucket", pa.nulls(len(locations), pa.int64())
    )
    return spans.append_column("text", pa.nulls(len(locations), pa.binary()))


def _take_row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in ROW_KEY}


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = to_ragged(batch["text"])
        spans = batch["spans"].flatten()
        doc_offsets = offsets[batch["spans"].value_parent_indices()]
        is_removed = _ranges_to_mask(
            len(data),
            doc_offsets + spans.field("start").to_numpy(),
            doc_offsets + spans.field("end").to_numpy(),
        )

        bounds = np.union1d(np.flatnonzero(mark_group_starts(is_removed)), offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(starts, offsets)
        doc_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
        n_removed = row_sums(ends - starts, span_offsets)
        merged_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(span_offsets, merged_spans),
            "kept": to_binary_array(
                data[~is_removed], offsets - lengths_to_offsets(n_removed)
            ),
        }
        yield pa.record_batch(columns)
