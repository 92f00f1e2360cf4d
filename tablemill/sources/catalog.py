"""Dataset configs that define each dataset's schema, field roles and valid values."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import collect_at_most
from tablemill.functions.numeric import feature_vector
from tablemill.sources.artifacts import Savable

CLASSIFICATION = "classification"
REGRESSION = "regression"
FIELD_TYPES = ("string", "int", "bigint", "double")
FIELD_ROLES = ("id", "feature", "label", "ignore")
FIELD_KINDS = ("nominal", "ordinal", "cyclic", "numeric")
MAX_DECLARED_FIELDS = 100_000
MAX_LEARNED_LEVELS = 100_000
# Columns that jobs and models add to a dataset. Names with a leading underscore are also reserved.
RESERVED_NAMES = (
    *(
        "line_id",
        "file_name",
        "line_no",
        "recorded_at",
        "batch_id",
        "split",
        "fold",
        "setting_no",
    ),
    *(
        "prediction",
        "confidence",
        "probability",
        "log_odds",
        "neighbour_id",
        "neighbour_radius",
        "n_voters",
        "n_votes",
    ),
    *("probabilities", "leaf_depth"),
)


def validate_choice(value: str, choices: Iterable[str], description: str) -> None:
    sorted_choices = sorted(choices)
    if value not in sorted_choices:
        raise ConfigError(
            f"unknown {description} {value!r}; choose from {', '.join(sorted_choices)}"
        )


@dataclass(frozen=True)
class Field(Savable):
    """A dataset field definition. Levels or range bounds set to ``None`` are unconstrained."""

    name: str
    type: str = "double"
    role: str = "feature"
    kind: str = "numeric"
    levels: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    missing_token: str | None = "?"

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[^\W_][^.`]*", self.name)
            or self.name.lower() in RESERVED_NAMES
        ):
            raise ConfigError(f"{self.name!r} can't be the name of a field")
        validate_choice(self.type, FIELD_TYPES, "field type")
        validate_choice(self.role, FIELD_ROLES, "field role")
        validate_choice(self.kind, FIELD_KINDS, "field kind")


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's task and schema. Fields follow the column order of its text files."""

    name: str
    task: str
    fields: tuple[Field, ...]
    has_header: bool = False

    def __post_init__(self) -> None:
        validate_choice(self.task, (CLASSIFICATION, REGRESSION), "task")
        if len(self.names(role="label")) != 1:
            raise ConfigError(f"dataset {self.name!r} must have exactly one label")

    def names(
        self, role: str | None = None, kind: str | None = None
    ) -> tuple[str, ...]:
        """Return the field names, optionally filtered by role and kind."""
        return tuple(
            f.name
            for f in self.fields
            if role in (None, f.role) and kind in (None, f.kind)
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.names(role="feature")

    @property
    def label(self) -> str:
        return self.names(role="label")[0]

    def field(self, name: str) -> Field:
        validate_choice(name, self.names(), f"field of {self.name}")
        return self.fields[self.names().index(name)]

    def levels(self, names: Iterable[str]) -> dict[str, tuple[str, ...]]:
        """Map each given field name to its declared levels, or to an empty tuple if it has none."""
        return {name: self.field(name).levels or () for name in names}

    def with_features(self, names: Iterable[str]) -> DatasetSpec:
        """Return a copy that keeps the given features and marks all other features as ignored."""
        selected = set(names)
        for name in selected:
            validate_choice(name, self.features, f"feature of {self.name}")
        ignored = set(self.features) - selected
        return replace(
            self,
            fields=tuple(
                replace(f, role="ignore") if f.name in ignored else f
                for f in self.fields
            ),
        )

    def with_categories(self, names: Iterable[str]) -> DatasetSpec:
        """Return a copy with the given nominal fields as features without declared levels, overriding their roles."""
        selected = set(names)
        for name in selected:
            validate_choice(
                name,
                set(self.names(kind="nominal")) - {self.label},
                f"category of {self.name}",
            )
        updated_fields = tuple(
            replace(f, role="feature", levels=None) if f.name in selected else f
            for f in self.fields
        )
        return replace(self, fields=updated_fields)

    def with_classes(self, num_classes: int) -> DatasetSpec:
        """Return the classification spec for a numeric label binned into ``num_classes`` zero-based classes."""
        if self.task != REGRESSION:
            raise ConfigError(f"the label of {self.name!r} has classes already")
        label = Field(
            self.label, "int", "label", "ordinal", tuple(map(str, range(num_classes)))
        )
        return replace(
            self,
            task=CLASSIFICATION,
            fields=tuple(label if f.role == "label" else f for f in self.fields),
        )

    @property
    def open_categories(self) -> tuple[str, ...]:
        """Names of the categorical features that have no declared levels."""
        return tuple(
            f.name
            for f in self.fields
            if f.role == "feature" and f.kind != "numeric" and not f.levels
        )

    def with_learned_levels(self, train_df: DataFrame) -> DatasetSpec:
        """Return a copy with undeclared categorical levels set to the distinct training values, sorted by code point."""

        def infer_levels(field: Field) -> Field:
            if (
                field.levels is not None
                or field.kind == "numeric"
                or field.role not in ("feature", "label")
            ):
                return field
            distinct_df = (
                train_df.select(F.col(field.name).cast("string")).dropna().distinct()
            )
            level_rows = collect_at_most(
                distinct_df, MAX_LEARNED_LEVELS, f"levels of {field.name}"
            )
            return replace(
                field, levels=tuple(sorted(value for (value,) in level_rows))
            )

        return replace(self, fields=tuple(map(infer_levels, self.fields)))

    def ranges(
        self, names: Iterable[str]
    ) -> dict[str, tuple[float | None, float | None]]:
        return {
            name: (self.field(name).min_value, self.field(name).max_value)
            for name in names
        }

    def check(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has every declared field with its declared type, and return it unchanged."""
        actual_types = dict(df.dtypes)
        mismatched_fields = [
            f"{f.name} {f.type}"
            for f in self.fields
            if actual_types.get(f.name) != f.type
        ]
        if mismatched_fields:
            raise ConfigError(
                f"table {self.name!r} lacks the declared fields {', '.join(mismatched_fields)}"
            )
        return df

    def project(self, df: DataFrame, key: str) -> DataFrame:
        """Project ``df`` to ``key, record_name, features, label`` by field role. Features must be numeric."""
        id_cols = self.names(role="id")
        label = F.col(self.label)
        return df.select(
            key,
            (F.col(id_cols[0]) if id_cols else F.lit(None))
            .cast("string")
            .alias("record_name"),
            feature_vector(self.features).alias("features"),
            (label.cast("double") if self.task == REGRESSION else label).alias("label"),
        )


class Catalog:
    """Registry of dataset specs, keyed by name."""

    def __init__(self, specs: Iterable[DatasetSpec]):
        self._specs = {spec.name: spec for spec in specs}

    @classmethod
    def from_table(cls, config_df: DataFrame) -> Catalog:
        """Build a catalog from the config table, which has one row per dataset field."""
        fields_by_dataset = defaultdict(list)
        rows = collect_at_most(config_df, MAX_DECLARED_FIELDS, "declared fields")
        for row in sorted(rows, key=lambda row: (row.dataset, row.field_no)):
            fields_by_dataset[row.dataset, row.task, row.has_header].append(
                Field(
                    name=row.field_name,
                    type=row.field_type,
                    role=row.field_role,
                    kind=row.field_kind,
                    levels=None if row.levels is None else tuple(row.levels),
                    min_value=row.min_value,
                    max_value=row.max_value,
                    missing_token=row.missing_token,
                )
            )
        return cls(
            DatasetSpec(name, task, tuple(fields), has_header)
            for (name, task, has_header), fields in fields_by_dataset.items()
        )

    def __getitem__(self, name: str) -> DatasetSpec:
        validate_choice(name, self._specs, "dataset")
        return self._specs[name]

    def __iter__(self) -> Iterator[DatasetSpec]:
        return iter(self._specs.values())
