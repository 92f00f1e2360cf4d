"""Serialization of fitted state.

Numbers, levels and settings are stored in a JSON manifest, state that grows with the data is stored in Parquet
tables alongside it, and MLlib models use their own writer. Nothing is pickled, so loading runs no untrusted code.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql.types import StructType

from tablemill.errors import ConfigError, NotSavedError
from tablemill.execution import Materialized
from tablemill.sources.storage import Location, Snapshots

_CLASS_REGISTRY: dict[str, type] = {}


class Savable:
    """Base class for serializable dataclasses.

    Fields may hold JSON scalars, sequences, mappings with string keys, other ``Savable`` objects,
    :class:`~tablemill.execution.Materialized` tables and fitted MLlib pipelines.
    """

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        _CLASS_REGISTRY[_qualified_class_name(cls)] = cls


def _qualified_class_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__qualname__}"


def save_state(state: Savable, store: Snapshots) -> int:
    """Save state as a new version and return its number. The previous version stays current until the save completes."""

    def write_snapshot(directory: Location) -> dict:
        return {
            "state": _encode(
                state, directory, (f"part-{index}" for index in itertools.count())
            )
        }

    return store.publish(write_snapshot).number


def load_state(store: Snapshots, version_number: int | None = None) -> Any:
    """Load state from the given version, or the latest complete one. Each version's directory is self-contained."""
    version = (
        store.current() if version_number is None else store.version(version_number)
    )
    return _decode(version.manifest["state"], version.location)


def _encode(value: Any, directory: Location, part_names: Iterator[str]) -> Any:
    if isinstance(value, Savable):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {
            "class": _qualified_class_name(type(value)),
            **_encode(fields, directory, part_names),
        }
    if isinstance(value, Materialized):
        name = next(part_names)
        value.rows.write.parquet((directory / name).path)
        schema = value.rows.schema.jsonValue()
        return {
            "table": name,
            "schema": schema,
            "count": value.count,
            "size": value.size,
        }
    if isinstance(value, PipelineModel):
        name = next(part_names)
        value.save((directory / name).path)
        return {"mllib": name}
    if isinstance(value, Mapping):
        return {
            "fields": {
                key: _encode(item, directory, part_names) for key, item in value.items()
            }
        }
    if isinstance(value, (list, tuple)):
        return [_encode(item, directory, part_names) for item in value]
    return value


def _decode(value: Any, directory: Location) -> Any:
    match value:
        case {"class": name, "fields": fields}:
            if name not in _CLASS_REGISTRY:
                raise ConfigError(
                    f"import the module that defines {name} before loading it"
                )
            return _CLASS_REGISTRY[name](**_decode({"fields": fields}, directory))
        case {"table": name, "schema": schema, "count": count, "size": size}:
            df = directory.spark.read.schema(StructType.fromJson(schema)).parquet(
                (directory / name).path
            )
            if df.count() != count:
                raise NotSavedError(
                    f"{(directory / name).path} no longer has the {count} rows that were saved"
                )
            return Materialized(df, count, size)
        case {"mllib": name}:
            return PipelineModel.load((directory / name).path)
        case {"fields": fields}:
            return {key: _decode(item, directory) for key, item in fields.items()}
        case list():
            return tuple(_decode(item, directory) for item in value)
    return value
