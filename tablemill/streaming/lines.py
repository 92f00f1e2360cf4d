"""Streaming jobs that ingest raw lines or score them with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import cached, create_local_df
from tablemill.jobs.ingest import BATCH_ID, LineStore
from tablemill.plans.model_plan import TrainedModel
from tablemill.sources import delimited
from tablemill.sources.artifacts import load_state
from tablemill.sources.catalog import Catalog, DatasetSpec
from tablemill.sources.storage import Location, PartitionedTable, Snapshots
from tablemill.streaming.feed import ROCKSDB_STATE_CONF, StreamJob, deduplicate_stream


class IngestStream(StreamJob):
    """Loads each incoming line exactly once into its dataset's typed table or the quarantine table."""

    settings = ROCKSDB_STATE_CONF

    def __init__(self, location: Location, catalog: Catalog):
        super().__init__(location)
        self.store = LineStore(location, catalog, streamed=True)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "line_id")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load_batch(batch_df, batch_id)


class InferenceStream(StreamJob):
    """Scores each incoming record of one dataset exactly once. The model is loaded once and never refitted."""

    settings = ROCKSDB_STATE_CONF

    def __init__(self, location: Location, spec: DatasetSpec, model_store: Snapshots):
        super().__init__(location)
        self.spec = spec
        self.model: TrainedModel = load_state(model_store)
        empty_df = create_local_df(location.spark, [], delimited.record_schema(spec))
        scored_schema = self._scored(empty_df, batch_id=0).schema
        self.predictions = PartitionedTable(
            location / "predictions", scored_schema, [BATCH_ID]
        )
        rejected_schema = f"{delimited.REJECT_SCHEMA}, {BATCH_ID} bigint"
        self.quarantine = PartitionedTable(
            location / "quarantine", rejected_schema, [BATCH_ID]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.where(F.col("dataset") == self.spec.name), "line_id"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(delimited.classify_lines(batch_df, [self.spec])) as classified_df:
            rejected_df = delimited.set_aside(classified_df).withColumn(
                BATCH_ID, F.lit(batch_id)
            )
            self.quarantine.replace_partitions(rejected_df)
            self.predictions.replace_partitions(
                self._scored(delimited.records(classified_df, self.spec), batch_id)
            )

    def _scored(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        predictions_df = self.model.predict(records_df).drop(
            *self.spec.features, *self.model.roles.features
        )
        return predictions_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
