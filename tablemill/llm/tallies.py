"""Corpus-wide sums by key, for key sets too large to broadcast or even to shuffle as individual rows.

Each corpus block sends its distinct 64-bit keys and their local amounts to the shards that own them, as one packed
request per shard. The shard sums the amounts and replies to each request with the totals, in the request's key order.
Each block sends a key at most once, so hot keys do not cause skew.

The numbers of blocks and shards both grow with the corpus, so all-to-all messaging does not scale. Beyond a few
hundred blocks, requests are routed through layers of relays, as in a butterfly network. A relay pre-aggregates one key
range for a group of senders, queries the next layer as if it were a block, and returns the replies to its senders.
Three layers support a hundred million blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import mark_group_starts, lengths_to_offsets
from tablemill.llm.frames import save_table

REQUEST_SCHEMA = "shard int, topic int, block bigint, keys binary, amounts binary"

_REPLY_SCHEMA = "shard int, topic int, block bigint, totals binary, n_distinct bigint, n_once bigint, n_twice bigint"


@dataclass(frozen=True)
class KeyTotals:
    """Corpus-wide totals for a block's keys. For each key, ``is_steward`` is set in exactly one contributing block."""

    totals: np.ndarray
    is_steward: np.ndarray

    @classmethod
    def of(cls, replies: Iterable[bytes]) -> KeyTotals:
        values = np.concatenate([np.zeros(0, np.int64), *map(unpack, replies)])
        return cls(values >> 1, values & 1 == 1)


@dataclass(frozen=True)
class ShardRouting:
    """Sender and shard counts for one routing layer. Fan-in and fan-out are limited to roughly ``fan``."""

    n_senders: int
    n_shards: int
    fan: int

    def onward(self) -> ShardRouting:
        """Return the next layer's routing, where each relay aggregates ``fan`` senders and subdivides its shard."""
        n_relays = math.ceil(self.n_senders / self.fan)
        return ShardRouting(n_relays, self.n_shards * min(n_relays, self.fan), self.fan)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that similar bytes are stored together."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    compressed_planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [bytes([downcast.itemsize]), *compressed_planes, compressor.flush()]
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.copy().view(f"<u{packed[0]}").reshape(-1).astype(dtype)


def build_requests(
    block: int, topic: int, keys: np.ndarray, amounts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build per-shard requests for a block's keys, which must be ascending. Each topic is aggregated separately."""
    shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(mark_group_starts(shards))
    shard_slices = [
        slice(start, end)
        for start, end in zip(shard_starts, [*shard_starts[1:], len(keys)])
    ]
    columns = {
        "shard": shards[shard_starts],
        "topic": np.full(len(shard_slices), topic, np.int32),
        "block": np.full(len(shard_slices), block),
        "keys": pa.array(
            [
                compress_ints(np.diff(keys[shard_slice], prepend=np.uint64(0)))
                for shard_slice in shard_slices
            ],
            pa.binary(),
        ),
        "amounts": pa.array(
            [compress_ints(amounts[shard_slice]) for shard_slice in shard_slices],
            pa.binary(),
        ),
    }
    return pa.record_batch(columns)


def answer(requests: DataFrame, route: ShardRouting) -> DataFrame:
    """Aggregate the requests and return one reply per request.

    Each reply also counts the keys for which its block is the steward: overall, and with a total of one or of two.
    """
    if route.n_senders <= route.fan:
        return requests.groupBy("topic", "shard").applyInArrow(
            _aggregate_shard, _REPLY_SCHEMA
        )
    next_route = route.onward()
    relay_key = ["topic", "shard", "relay"]

    def forward_requests(messages: pa.Table) -> pa.Table:
        aggregator, (topic, relay) = _RequestAggregator(messages), (
            messages[name][0].as_py() for name in ("topic", "relay")
        )
        return pa.table(
            build_requests(
                relay, topic, aggregator.keys, aggregator.sums, next_route.n_shards
            )
        )

    relay_requests = save_table(
        requests.withColumn(
            "relay", F.pmod(F.xxhash64("block"), F.lit(next_route.n_senders))
        )
    )
    replies = save_table(
        answer(
            relay_requests.groupBy(relay_key).applyInArrow(
                forward_requests, REQUEST_SCHEMA
            ),
            next_route,
        )
    )
    parent_shard = F.floor(
        F.col("shard") / (next_route.n_shards // route.n_shards)
    ).cast("int")
    relay_replies = replies.select(
        "topic", parent_shard, "block", "shard", "totals"
    ).toDF(*relay_key, "part", "totals")
    return (
        relay_requests.groupBy(relay_key)
        .cogroup(relay_replies.groupBy(relay_key))
        .applyInArrow(_relay_replies, _REPLY_SCHEMA)
    )


def read_key_totals(replies: Iterable[dict], topic: int) -> KeyTotals:
    """Combine a block's replies for one topic, in the order of the keys it sent."""
    sorted_replies = sorted(
        (reply["shard"], reply["totals"])
        for reply in replies
        if reply["topic"] == topic
    )
    return KeyTotals.of(totals for _, totals in sorted_replies)


class _RequestAggregator:
    """Aggregates the requests to one shard or relay into sorted distinct ``keys`` and the ``sums`` of their amounts."""

    def __init__(self, messages: pa.Table):
        # Sort by block so that steward assignment is deterministic across task retries.
        self._messages = messages = messages.sort_by("block")
        keys = [
            np.cumsum(unpack(deltas.as_py(), np.uint64)) for deltas in messages["keys"]
        ]
        self._offsets = lengths_to_offsets(list(map(len, keys)))
        keys = np.concatenate(keys)
        self._order = np.argsort(keys, kind="stable")
        self._firsts = np.flatnonzero(mark_group_starts(keys := keys[self._order]))
        self._amounts = np.concatenate(
            [unpack(packed.as_py()) for packed in messages["amounts"]]
        )[self._order]
        self.keys, self.sums = keys[self._firsts], np.add.reduceat(
            self._amounts, self._firsts
        )

    def reply(self, key_totals: KeyTotals) -> pa.Table:
        """Build each sender's reply, passing each key's ``is_steward`` flag on to its first contributor."""
        n_senders = np.diff(self._firsts, append=len(self._order))
        prefix_sums = lengths_to_offsets(self._amounts)[:-1]
        is_first_contributor = (self._amounts > 0) & (
            prefix_sums == np.repeat(prefix_sums[self._firsts], n_senders)
        )
        values = np.empty(len(self._order), np.int64)
        values[self._order] = np.repeat(
            key_totals.totals, n_senders
        ) << 1 | is_first_contributor & key_totals.is_steward.repeat(n_senders)
        payloads = np.split(values, self._offsets[1:-1])
        columns = {
            **{name: self._messages[name] for name in ("shard", "topic", "block")},
            "totals": [compress_ints(payload) for payload in payloads],
            "n_distinct": [np.count_nonzero(payload & 1) for payload in payloads],
            "n_once": [np.count_nonzero(payload == 1 << 1 | 1) for payload in payloads],
            "n_twice": [
                np.count_nonzero(payload == 2 << 1 | 1) for payload in payloads
            ],
        }
        return pa.table(columns)


def _aggregate_shard(messages: pa.Table) -> pa.Table:
    aggregator = _RequestAggregator(messages)
    return aggregator.reply(KeyTotals(aggregator.sums, aggregator.sums > 0))


def _relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
    return _RequestAggregator(messages).reply(
        KeyTotals.of(replies.sort_by("part")["totals"].to_pylist())
    )
