"""Validation of values against the allowed levels and ranges declared in a dataset's config."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.categorical import literal_array
from tablemill.functions.numeric import all_finite, finite
from tablemill.operators.preparation import Step
from tablemill.sources.catalog import Field

_MAX_DOUBLE = sys.float_info.max
_VIOLATION_SCHEMA = (
    "struct<field_name: string, rule: string, text_value: string, number_value: double>"
)


@dataclass(frozen=True)
class NullOutOfRange(Step):
    """Replace sentinels and other out-of-range values with null. Bounds are inclusive; ``None`` means unbounded."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        def null_if_invalid(
            name: str, lower: float | None, upper: float | None
        ) -> Column:
            bounds = -_MAX_DOUBLE if lower is None else lower, (
                _MAX_DOUBLE if upper is None else upper
            )
            return F.when(F.col(name).between(*bounds), F.col(name))

        return df.withColumns(
            {
                name: null_if_invalid(name, *bounds)
                for name, bounds in self.ranges.items()
            }
        )


@dataclass(frozen=True)
class DropViolations(Step):
    """Drop training rows in which any field is outside its allowed levels or range. Nulls are not violations."""

    fields: Sequence[Field]

    def keeps(self, df: DataFrame) -> Column | None:
        checks = [check for field in self.fields for check in _build_rule_checks(field)]
        return F.coalesce(*checks).isNull() if checks else None


def find_violations(df: DataFrame, fields: Sequence[Field], key: str) -> DataFrame:
    """Return one row per invalid value, with the key, ``field_name``, ``rule``, ``text_value`` and ``number_value``.

    ``rule`` is the first violated rule among ``not_finite``, ``below_min``, ``above_max`` and ``unknown_level``.
    Nulls are not violations. Valid rows are filtered out before the remaining rows are unpivoted.
    """
    null_string = F.lit(None).cast("string")
    failed_rules = {
        field: F.coalesce(*checks)
        for field in fields
        if (checks := _build_rule_checks(field))
    }
    violations = []
    for field, rule in failed_rules.items():
        value_cols = (
            (F.col(field.name), F.lit(None))
            if field.type == "string"
            else (null_string, finite(field.name))
        )
        violations.append(
            F.struct(F.lit(field.name), rule, *value_cols).cast(_VIOLATION_SCHEMA)
        )
    invalid_df = df.where(F.coalesce(*failed_rules.values(), null_string).isNotNull())
    return invalid_df.select(
        key, F.inline(F.array(violations).cast(f"array<{_VIOLATION_SCHEMA}>"))
    ).dropna(subset="rule")


def _build_rule_checks(field: Field) -> list[Column]:
    """Build one expression per rule that returns the rule name if the value violates it, and null otherwise."""
    value = F.col(field.name)
    violation_conditions = {}
    if field.type == "double":
        violation_conditions["not_finite"] = ~all_finite([field.name])
    if field.min_value is not None:
        violation_conditions["below_min"] = value.try_cast("double") < field.min_value
    if field.max_value is not None:
        violation_conditions["above_max"] = value.try_cast("double") > field.max_value
    if field.levels is not None:
        violation_conditions["unknown_level"] = ~F.array_contains(
            literal_array(field.levels, "string"), value.cast("string")
        )
    return [F.when(condition, rule) for rule, condition in violation_conditions.items()]
