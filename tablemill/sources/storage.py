"""Output tables on any Hadoop-compatible file system, with writes that are safe to retry.

:class:`Snapshots` replaces a whole table by writing a new version alongside the previous one.
:class:`PartitionedTable` is updated incrementally by appending new rows or overwriting individual partitions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemill.errors import ConfigError, NotSavedError
from tablemill.execution import to_struct_type, create_local_df, new_scratch_path
from tablemill.functions.sql_text import identifier

_MANIFEST_FILE = "_manifest.json"
_SAFE_NAME_PATTERN = re.compile(r"\w[\w.=-]*")
_VERSION_PATTERN = re.compile(r"v\d+")
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Per-format options for a lossless round trip of nulls, empty strings, surrounding whitespace and newlines.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
}
# In CSV, null is written as an empty field and an empty string as two quotes. The reader distinguishes them only
# if nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {"nullValue": uuid.uuid4().hex}


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order, since Spark's reader puts partition columns last."""
    return df.selectExpr(*map(identifier, schema.names))


class Location:
    """A path on the cluster's file system. Provides no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Location:
        """Return a new location in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def __truediv__(self, name: str) -> Location:
        """Return a child location. Names may come from configs, so only a single safe path segment is accepted."""
        if not _SAFE_NAME_PATTERN.fullmatch(name):
            raise ConfigError(f"{name!r} can't be used as a folder name")
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for access outside Spark."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def children(self) -> list[str]:
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


@dataclass(frozen=True)
class SnapshotVersion:
    """A committed version in a :class:`Snapshots`."""

    number: int
    location: Location
    manifest: dict

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self.manifest["schema"])
        file_format = self.manifest["format"]
        reader = self.location.spark.read.schema(schema).options(
            **_FORMAT_OPTIONS[file_format], **_READ_OPTIONS
        )
        return _select_schema_columns(
            reader.load(self.location.path, file_format), schema
        )


class Snapshots:
    """Stores full snapshots in versioned directories: ``v000001``, ``v000002`` and so on.

    A version is committed by writing its manifest last. Readers therefore never see partial output, and a new
    version can be computed from the previous one. Old versions remain until the storage system's retention
    policy removes them. Assumes a single writer at a time.
    """

    def __init__(self, location: Location):
        self.location = location

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.location.children()
            if _VERSION_PATTERN.fullmatch(name)
        )

    def _folder(self, version_number: int) -> Location:
        return self.location / f"v{version_number:06d}"

    def publish(self, write_fn: Callable[[Location], dict]) -> SnapshotVersion:
        """Write and commit a new version. ``write_fn`` writes to the version directory and returns the manifest."""
        version_number = max(self._numbers(), default=0) + 1
        version_dir = self._folder(version_number)
        manifest = write_fn(version_dir)
        (version_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))
        return SnapshotVersion(version_number, version_dir, manifest)

    def versions(self) -> Iterator[SnapshotVersion]:
        """Yield committed versions, newest first."""
        for version_number in reversed(self._numbers()):
            if (self._folder(version_number) / _MANIFEST_FILE).exists():
                yield self.version(version_number)

    def version(self, version_number: int) -> SnapshotVersion:
        manifest_file = self._folder(version_number) / _MANIFEST_FILE
        if not manifest_file.exists():
            raise NotSavedError(
                f"{self.location.path} has no complete version {version_number}"
            )
        return SnapshotVersion(
            version_number,
            self._folder(version_number),
            json.loads(manifest_file.read_text()),
        )

    def exists(self) -> bool:
        return any(self.versions())

    def current(self) -> SnapshotVersion:
        for version in self.versions():
            return version
        raise NotSavedError(f"nothing complete has been saved in {self.location.path}")

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Write the DataFrame as the current version and return it read back from storage."""

        def write_snapshot(version_dir: Location) -> dict:
            writer = df.write.options(**_FORMAT_OPTIONS[file_format])
            writer.save(
                version_dir.path, file_format, partitionBy=list(partition_by) or None
            )
            return {
                "format": file_format,
                "schema": df.schema.jsonValue(),
                **(notes or {}),
            }

        return self.publish(write_snapshot).read()

    def read(self) -> DataFrame:
        return self.current().read()


class PartitionedTable:
    """A Parquet table that is updated incrementally, without rewriting unaffected files."""

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.location = location
        self.schema = to_struct_type(schema)
        self.partition_by = list(partition_by) or None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        spark = self.location.spark
        if not self.location.exists():
            return create_local_df(spark, [], self.schema)
        return _select_schema_columns(
            spark.read.schema(self.schema).parquet(self.location.path), self.schema
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ConfigError(
                "only partitions can be replaced; use Snapshots for a whole table"
            )
        writer = _select_schema_columns(df, self.schema).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location.path, "overwrite", self.partition_by)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. The key must be unique and non-null in ``df``.

        The append is idempotent: a retry after a failure adds only the missing rows. The anti join reads only
        existing keys within the input's min/max range for each key column, so with ids or file names that increase
        over time, Parquet statistics let Spark skip most historical data.
        """
        if self.location.exists():
            existing_keys_df = self.read().select(*key)
            for name, bounds in zip(
                key,
                df.agg(*[F.array(F.min(name), F.max(name)) for name in key]).first(),
            ):
                existing_keys_df = existing_keys_df.where(
                    F.col(name).between(*map(F.lit, bounds))
                )
            df = df.join(existing_keys_df, list(key), "left_anti")
        _select_schema_columns(df, self.schema).write.parquet(
            self.location.path, "append", self.partition_by
        )
