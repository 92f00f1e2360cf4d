"""Expressions for low-cardinality categorical columns with known levels."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.sql_text import identifier, string_literal


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array. The values are sent to the JVM in one call and constant-folded to a literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Return the zero-based index of a value in ``levels`` by exact string match, or null if it isn't found."""
    position = F.array_position(literal_array(levels, "string"), value.cast("string"))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def level_at(index: Column, levels: Sequence, element_type: str = "string") -> Column:
    """Return the level at ``index``, or null if it is out of range. Inverse of :func:`level_index`."""
    return F.get(literal_array(levels, element_type), index)


def indicator(column: str, level: str) -> Column:
    """Return 1 if the column cast to string equals ``level``, and 0 otherwise, including for null."""
    return F.expr(f"int(string({identifier(column)}) <=> {string_literal(level)})")


def one_hot_vector(index: Column, length: int) -> Column:
    """One-hot encode an index as an array. A null or negative index produces all zeros."""
    zero, int_index = F.lit(0), index.cast("int")
    one_hot = F.concat(
        F.array_repeat(zero, int_index),
        F.array(F.lit(1)),
        F.array_repeat(zero, length - 1 - int_index),
    )
    return F.when(int_index >= 0, one_hot).otherwise(F.array_repeat(zero, length))


def cyclical_angle(value: Column, levels: Sequence[str]) -> Column:
    """Return the level's angle in radians for cyclical encoding, so that the last level is adjacent to the first."""
    return F.try_divide(level_index(value, levels) * (2 * math.pi), F.lit(len(levels)))
