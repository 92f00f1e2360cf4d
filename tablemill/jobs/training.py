"""The stages of a training run, which can be interrupted at any point and resumed from its saved outputs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError, FitError, NotSavedError
from tablemill.execution import parallel_map, run_in_parallel, union_all
from tablemill.jobs.dashboard import export_reports
from tablemill.jobs.features import PREPARATION, PREPARED, feature_job
from tablemill.jobs.validation import (
    SETTING_RANK,
    rank_settings_across_folds,
    score_settings_by_fold,
    tune,
)
from tablemill.jobs.workspace import Run, Workspace
from tablemill.models.base import SETTING, IterativeModel, Model
from tablemill.models.baselines import ConstantModel
from tablemill.operators.metrics import REPORTS, score
from tablemill.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    CalendarSplit,
    in_split,
    filter_split,
)
from tablemill.plans.model_plan import ModelPlan, TrainedModel
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Snapshots

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RunResult:
    """A run's model and its output tables, read back from storage. ``validation`` is set only for training runs."""

    model: TrainedModel
    predictions: DataFrame
    metrics: DataFrame
    log: DataFrame
    validation: DataFrame | None = None
    reports: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def converged(self) -> bool | None:
        """Whether the fit converged, or ``None`` if the learner is not iterative."""
        return getattr(self.model.model, "converged", None)


def save_reports(
    run: Run,
    report_names: Sequence[str],
    predictions_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str],
) -> dict[str, DataFrame]:
    """Save the named per-class reports under the run and return them, read back from storage."""
    report_dfs = parallel_map(
        run.spark,
        lambda name: run.table(name).write(
            REPORTS[name](predictions_df, label_col, group_cols)
        ),
        report_names,
    )
    return dict(zip(report_names, report_dfs))


class TrainingRun:
    """Runs the prepare, train, predict and evaluate stages, each reading only the saved output of earlier stages.

    A stage is complete once its journal entry exists, which is written after its output. Output is committed
    atomically, so partial files are never read or counted. The model is selected and exported before the test split
    is first read. Prediction, the longest stage, saves each split separately, with all prepared columns except the
    features and ``exclude_cols``.

    ``input_metadata`` holds JSON-serializable values that also determine the input rows, such as the dataset and
    split configs. Like the plan, it must not change when a run is resumed. For ``calendar``, see
    :func:`~tablemill.operators.splitting.filter_split`.
    """

    def __init__(
        self,
        workspace: Workspace,
        dataset: str,
        model_name: str,
        plan: ModelPlan,
        run_id: str | None = None,
        exclude_cols: Sequence[str] = (),
        input_metadata: Mapping[str, Any] | None = None,
        calendar: CalendarSplit | None = None,
    ):
        self.workspace = workspace
        self.dataset = dataset
        self.model_name = model_name
        self.plan = plan
        self.omit = exclude_cols
        self.inputs = input_metadata or {}
        self.calendar = calendar
        self.run = workspace.run(run_id or f"{dataset}-{model_name}-training")

    def complete(
        self, load_fn: Callable[[], DataFrame], resume: bool = False
    ) -> RunResult:
        """Run all stages. ``load_fn`` returns the input rows with a ``split`` column and is called only if needed."""
        self.attempt(load_fn, resume)
        return self.result()

    def attempt(
        self,
        load_fn: Callable[[], DataFrame],
        resume: bool = False,
        stop_after: str | None = None,
    ) -> None:
        """Run the stages from the start, or only the incomplete ones if ``resume`` is set.

        ``stop_after`` names a stage, or ``predict-<split>``, after which to pause.
        """
        attempt_no = self._begin(resume)
        for name, step_fn in self._steps(load_fn):
            if not self._entry(name):
                metadata = step_fn() or {}
                self._journal(name).publish(
                    lambda _: {"attempt": attempt_no, **metadata}
                )
            if name == stop_after:
                return

    def result(self) -> RunResult:
        """Return the run's saved outputs. Raises ``NotSavedError`` if the run has not finished."""
        if not self._entry("evaluate"):
            raise NotSavedError(f"the run {self.run.run_id!r} hasn't finished")
        metrics_df, validation_df = (
            self.run.table(name).read() for name in ("metrics", "validation")
        )
        reports = {name: self.run.table(name).read() for name in self.plan.reports}
        return RunResult(
            self._trained,
            self._predictions(),
            metrics_df,
            self.run.log(),
            validation_df,
            reports,
        )

    def stage_log(self) -> DataFrame:
        """Save and return each ``stage`` with the ``attempt`` that completed it, its ``n_rows`` and its ``result``.

        ``result`` is the predicted value of a constant model for ``train``, and the first test metric for ``evaluate``.
        """
        run_result = self.result()
        prepared_df = self.run.table(PREPARED).read()
        model = run_result.model.model
        n_rows = F.count("*")
        null_value = F.lit(None)
        constant_prediction = (
            F.lit(model.value) if isinstance(model, ConstantModel) else null_value
        )
        test_metric_df = run_result.metrics.where(
            in_split(TEST) & (F.col("metric") == next(iter(self.plan.metrics)))
        )

        def build_entry(
            stage: str,
            step: str,
            df: DataFrame,
            count_expr: Column,
            result_expr: Column,
        ) -> DataFrame:
            exprs = (
                F.lit(stage),
                F.lit(self._entry(step)["attempt"]),
                count_expr,
                result_expr.try_cast("double"),
            )
            return df.agg(*exprs).toDF("stage", "attempt", "n_rows", "result")

        entries = [
            build_entry("prepare", "prepare", prepared_df, n_rows, null_value),
            build_entry(
                "train",
                "train",
                self.plan.roles.usable(prepared_df.where(in_split(TRAIN))),
                n_rows,
                constant_prediction,
            ),
            build_entry(
                "predict",
                f"predict-{self.plan.scored_splits[-1]}",
                run_result.predictions,
                n_rows,
                null_value,
            ),
            build_entry(
                "evaluate",
                "evaluate",
                test_metric_df,
                F.coalesce(F.max("n_pairs"), F.lit(0)),
                F.max("metric_value"),
            ),
        ]
        return self.run.table("stage_log").write(union_all(entries))

    def _begin(self, resume: bool) -> int:
        """Register a new attempt and return its number. Also records the first attempt whose stages are still valid."""
        attempts = self.run.table("attempts")
        config = json.loads(json.dumps({**self.inputs, "plan": self.plan.describe()}))
        previous_attempt = attempts.current().manifest if attempts.exists() else None
        saved_config = previous_attempt["terms"] if resume and previous_attempt else {}
        if changed_keys := " and ".join(
            name
            for name in saved_config
            if config.get(name, saved_config[name]) != saved_config[name]
        ):
            raise ConfigError(
                f"the run {self.run.run_id!r} was started with another {changed_keys} and can't be resumed"
            )
        attempt_no = previous_attempt["attempt"] + 1 if previous_attempt else 1
        first_valid_attempt = (
            previous_attempt["first"] if resume and previous_attempt else attempt_no
        )
        attempts.publish(
            lambda _: {
                "attempt": attempt_no,
                "first": first_valid_attempt,
                "terms": saved_config | config,
            }
        )
        return attempt_no

    def _journal(self, step: str) -> Snapshots:
        return Snapshots(self.run.location / "journal" / step)

    def _entry(self, step: str) -> dict | None:
        if not self._journal(step).exists():
            return None
        entry = self._journal(step).current().manifest
        return (
            entry
            if entry["attempt"]
            >= self.run.table("attempts").current().manifest["first"]
            else None
        )

    def _steps(
        self, load_fn: Callable[[], DataFrame]
    ) -> Iterator[tuple[str, Callable[[], dict | None]]]:
        yield "prepare", lambda: self._prepare(load_fn())
        yield "train", self._train
        for split in self.plan.scored_splits:
            yield f"predict-{split}", partial(self._predict, split)
        yield "evaluate", self._evaluate

    def _prepare(self, df: DataFrame) -> None:
        plan = self.plan
        filtered_df = self.plan.admitted(df)
        preparation = feature_job(
            filtered_df, plan.preparation, self.run, calendar=self.calendar
        ).preparation
        if plan.folds:
            self.run.table("unprepared").write(
                filter_split(filtered_df, TRAIN, self.calendar)
            )
        if plan.audited:
            row_count_dfs = [
                stage_df.groupBy(F.lit(stage).alias("stage"), SPLIT).agg(
                    F.count("*").alias("n_rows")
                )
                for stage, stage_df in (("load", df), ("keep", filtered_df))
            ]
            step_audit_dfs = (
                [preparation.audit(filtered_df, ())] if preparation.steps else []
            )
            self.run.table("audit").write(union_all([*row_count_dfs, *step_audit_dfs]))

    def _train(self) -> dict:
        prepared_df = self.run.table(PREPARED).read()
        select_best = (
            self._choose_by_folds if self.plan.folds else self._choose_by_holdout
        )
        setting_no, model = select_best(
            prepared_df.where(in_split(TRAIN)), prepared_df.where(in_split(VALIDATION))
        )
        preparation = load_state(self.run.table(PREPARATION))
        self._trained = self.plan.trained(
            preparation, model, self.plan.settings()[setting_no]
        )
        metadata = {
            "version": save_state(
                self._trained, self.workspace.model(self.dataset, self.model_name)
            )
        }
        if isinstance(model, IterativeModel):
            metadata |= {"iterations": model.iterations, "converged": model.converged}
        return metadata

    def _choose_by_holdout(
        self, train_df: DataFrame, validation_df: DataFrame
    ) -> tuple[int, Model]:
        tuning_result = tune(self.plan, train_df, validation_df)
        setting_no = self._best(
            self.run.table("validation").write(tuning_result.ranking)
        )
        return setting_no, tuning_result.models[setting_no]

    def _choose_by_folds(self, train_df: DataFrame, _: DataFrame) -> tuple[int, Model]:
        plan = self.plan
        scores_df = self.run.table("fold_scores").write(
            score_settings_by_fold(plan, self.run.table("unprepared").read())
        )
        setting_no = self._best(
            self.run.table("validation").write(
                rank_settings_across_folds(plan, scores_df)
            )
        )
        return setting_no, plan.learner.with_setting(plan.settings()[setting_no]).fit(
            train_df, plan.roles
        )

    def _best(self, ranking_df: DataFrame) -> int:
        if len(self.plan.settings()) == 1:
            return 0
        best_row = ranking_df.where(F.col(SETTING_RANK) == 1).first()
        if not best_row["n_validation"]:
            raise FitError("there are no validation rows on which to choose a setting")
        return best_row[SETTING]

    @cached_property
    def _trained(self) -> TrainedModel:
        """The model version exported by this run, even if other runs have since exported newer ones."""
        return load_state(
            self.workspace.model(self.dataset, self.model_name),
            self._entry("train")["version"],
        )

    def _predicted(self, split: str) -> Snapshots:
        return Snapshots(self.run.location / "predictions" / split)

    def _predictions(self) -> DataFrame:
        return union_all(
            self._predicted(split).read() for split in self.plan.scored_splits
        )

    def _predict(self, split: str) -> None:
        predictions_df = self._trained.model.predict(
            self.run.table(PREPARED).read().where(in_split(split))
        )
        self._predicted(split).write(
            predictions_df.drop(*self.omit, *self.plan.roles.features)
        )

    def _evaluate(self) -> None:
        run = self.run
        predictions_df = self._predictions()
        metrics_df = run.table("metrics").write(
            score(predictions_df, self.plan.roles.label, self.plan.metrics, [SPLIT])
        )
        run_metadata = {
            "run_id": run.run_id,
            "dataset": self.dataset,
            "model_name": self.model_name,
        }

        def export_dashboard() -> None:
            reports = save_reports(
                run, self.plan.reports, predictions_df, self.plan.roles.label, [SPLIT]
            )
            export_reports(
                {"metrics": metrics_df, **reports}, run.location / "dashboard"
            )

        run_in_parallel(
            run.spark,
            lambda: self._export_log(predictions_df, metrics_df),
            export_dashboard,
            lambda: self.workspace.metrics.replace_partitions(
                metrics_df.withColumns(
                    {column: F.lit(value) for column, value in run_metadata.items()}
                )
            ),
        )

    def _export_log(self, predictions_df: DataFrame, metrics_df: DataFrame) -> None:
        """Build and export the log from each stage's saved output, so it is independent of which attempt ran the stage."""
        run = self.workspace.run(self.run.run_id)
        if run.table(QUARANTINE).exists():
            run.note(QUARANTINE, run.table(QUARANTINE).read())
        if self.plan.audited:
            audit_df = run.table("audit").read()
            for stage in ("load", "keep", *self.plan.preparation.stages):
                run.note(
                    stage, audit_df.where(F.col("stage") == stage), counted_in="n_rows"
                )
        prepared_df = run.table(PREPARED).read()
        run.note("prepare", prepared_df)
        run.note("train", prepared_df.where(in_split(TRAIN)))
        run.note(
            "validate",
            prepared_df.where(in_split(TRAIN if self.plan.folds else VALIDATION)),
        )
        run.note("export_model")
        run.note("predict", predictions_df)
        run.note("evaluate", metrics_df)
        run.export_log()
