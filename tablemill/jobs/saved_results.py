"""Store predictions and labels in bucketed tables for repeated evaluation without a shuffle join.

Results are often re-evaluated with a different metric or grouping, or after label corrections. Joining predictions
to labels is by far the most expensive step of each evaluation. Both tables are bucketed identically on ``row_id``,
so the join needs no shuffle and only the partial aggregates of the metrics are exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablemill.execution import get_shuffle_partitions
from tablemill.jobs.evaluation import LABEL, ROW_ID, RUN_ID, PredictionLog
from tablemill.operators.metrics import PREDICTION, Metric, evaluate, score
from tablemill.sources.bucketed import BucketedTable
from tablemill.sources.storage import Location


class SavedResults:
    """The labels of one dataset and the predictions of any number of runs on it.

    The first write fixes the number of ``buckets``, which defaults to the session's shuffle partition count. Either
    table can then be overwritten independently.
    """

    def __init__(self, location: Location, buckets: int | None = None):
        self._labels = BucketedTable(location / "labels")
        self._predictions = BucketedTable(location / "predictions")
        existing_buckets = self._labels.n_buckets() or self._predictions.n_buckets()
        self._buckets = (
            existing_buckets or buckets or get_shuffle_partitions(location.spark)
        )

    @classmethod
    def from_log(
        cls, log: PredictionLog, dataset: str, location: Location
    ) -> SavedResults:
        """Save a dataset's labels and the latest prediction per run and row."""
        results = cls(location)
        results.save_labels(log.labels[dataset].rows)
        results.save_predictions(log.newest(dataset))
        return results

    def save_labels(self, labels_df: DataFrame) -> None:
        """Save rows with a unique ``row_id``, a ``label``, and any grouping columns needed for evaluation."""
        self._labels.write(labels_df, ROW_ID, self._buckets)

    def save_predictions(self, predictions_df: DataFrame) -> None:
        """Save one ``prediction`` per ``run_id`` and ``row_id``, which limits the rows per join key to the run count."""
        self._predictions.write(
            predictions_df.select(RUN_ID, ROW_ID, PREDICTION), ROW_ID, self._buckets
        )

    def pairs(self) -> DataFrame:
        """Inner join the predictions to the rows with a non-null label."""
        return self._predictions.read().join(
            self._labels.read().dropna(subset=LABEL).hint("merge"), ROW_ID
        )

    def score(
        self, metrics: Mapping[str, Metric], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute metrics per run, optionally grouped by columns of the labels table."""
        return score(self.pairs(), LABEL, metrics, [RUN_ID, *group_cols])

    def evaluate_run(
        self, run_id: int, metrics: Mapping[str, Metric], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute metrics for one run, with counts of unmatched labels and predictions."""
        predictions_df = self._predictions.read()
        run_predictions_df = predictions_df.where(predictions_df[RUN_ID] == run_id)
        return evaluate(
            self._labels.read(), run_predictions_df, ROW_ID, LABEL, metrics, group_cols
        )
