"""Value frequencies for multiple columns of mixed types, computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.numeric import nullify_non_finite
from tablemill.functions.sql_text import identifier, string_literal

VALUE = "value"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value: ``field_name``, ``is_missing``, ``value`` and ``n_rows``.

    ``value`` is a struct with one slot per input data type, at most one of which is non-null. This preserves
    numeric types, which are cheaper than strings and sort numerically. Null, NaN and infinities are counted
    together as a single missing value.
    """
    dtypes = dict(df.dtypes)
    null_slots = {
        dtype: F.lit(None).cast(dtype)
        for dtype in sorted({dtypes[name] for name in columns})
    }
    slot_names = [f"slot_{i}" for i in range(len(null_slots))]
    structs = [
        F.struct(
            F.lit(name),
            *{
                **null_slots,
                dtypes[name]: F.coalesce(nullify_non_finite(df, name)),
            }.values(),
        )
        for name in columns
    ]
    unpivoted_df = df.select(F.inline(F.array(structs))).toDF("field_name", *slot_names)
    counts_df = unpivoted_df.groupBy("field_name", *slot_names).agg(
        F.count("*").alias("n_rows")
    )
    is_missing = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_names))
    return counts_df.select(
        "field_name",
        is_missing.alias("is_missing"),
        F.struct(*slot_names).alias(VALUE),
        "n_rows",
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, breaking ties by smallest value, or ``None`` if all values are missing."""
    counts_df = value_counts(df, columns).where(~F.col("is_missing"))
    modes_df = counts_df.groupBy("field_name").agg(
        F.min_by(VALUE, F.struct(-F.col("n_rows"), VALUE))
    )
    modes = {
        name: next(slot for slot in value if slot is not None)
        for name, value in modes_df.collect()
    }
    return {name: modes.get(name) for name in columns}


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``field_name`` and a string ``value``, retaining ``id_columns`` and null values."""
    structs_sql = ", ".join(
        f"struct({string_literal(name)}, string({identifier(name)}))"
        for name in columns
    )
    return df.select(
        *id_columns, F.expr(f"inline(array({structs_sql})) AS (field_name, {VALUE})")
    )
