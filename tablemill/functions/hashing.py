"""Deterministic hash-based randomness and row fingerprints.

``rand()`` depends on partitioning, so its values can change when a task is retried or a table grows.
Hashing the row's key always produces the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def hash_uniform(
    key: Sequence[Column | str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts and seeds give independent values."""
    hashed = F.xxhash64(F.lit(f"{salt}/{seed}"), *key)
    return F.shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def md5_bucket(key_parts: Sequence[Column], n_buckets: int) -> Column:
    """Return a bucket in [0, n_buckets) that any tool with MD5 can reproduce, for use in shared experiments.

    The bucket is the first eight hex digits of the digest of the ``|``-joined key parts, modulo ``n_buckets``.
    """
    digest = F.md5(F.concat_ws("|", *[part.cast("string") for part in key_parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets


def row_fingerprint(fields: Sequence[StructField]) -> Column:
    """Return the SHA-256 of a row's values. Values are length-prefixed so distinct rows never serialize identically."""
    encoded_fields = []
    for field in fields:
        is_tz_aware = isinstance(field.dataType, TimestampType)
        text = (F.unix_micros(field.name) if is_tz_aware else F.col(field.name)).cast(
            "string"
        )
        encoded_fields.append(
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        )
    return F.sha2(F.concat(*encoded_fields), 256)
