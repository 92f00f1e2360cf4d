"""Tables bucketed and sorted by a join key, so joins on that key avoid a shuffle."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablemill.functions.sql_text import identifier
from tablemill.sources.storage import Location, Snapshots


class BucketedTable:
    """A table backed by a :class:`Snapshots`, with versions registered as external tables in the session catalog.

    Spark reads bucketing metadata only from its catalog, which may not outlive the session. The layout is therefore
    stored in each version's manifest and used to register the table when it is missing from the catalog.
    """

    def __init__(self, location: Location):
        self._spark = location.spark
        self._versions = Snapshots(location)

    def n_buckets(self) -> int | None:
        """Return the current version's bucket count, or ``None`` if no version exists."""
        return (
            self._versions.current().manifest["buckets"]
            if self._versions.exists()
            else None
        )

    def write(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Write ``df`` as the new current version, with one file per bucket, and return the saved table."""

        def write_snapshot(directory: Location) -> dict:
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                _table_name(directory), "parquet", path=unquote(directory.uri)
            )
            return {
                "format": "parquet",
                "schema": df.schema.toNullable().jsonValue(),
                "key": key,
                "buckets": num_buckets,
            }

        self._versions.publish(write_snapshot)
        return self.read()

    def read(self) -> DataFrame:
        version = self._versions.current()
        table_name = _table_name(version.location)
        manifest = version.manifest
        schema_ddl = StructType.fromJson(manifest["schema"]).toDDL()
        key = identifier(manifest["key"])
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {manifest['buckets']:d} BUCKETS LOCATION :path",
            {"path": unquote(version.location.uri)},
        )
        return self._spark.table(table_name)


def _table_name(directory: Location) -> str:
    return f"tablemill_{hashlib.sha256(directory.uri.encode()).hexdigest()[:32]}"
