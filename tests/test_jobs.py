"""Tests for batch job outputs, idempotency and resuming after interruption. All input lines are synthetic."""

from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemill import (
    Catalog,
    DatasetSpec,
    Field,
    Learner,
    Model,
    ModelConfig,
    ModelPlan,
    Preparation,
    Roles,
    Tables,
    TrainingRun,
    Workspace,
    inference_job,
    load_state,
    named_metrics,
    register_model,
    run_model,
    select_model,
)
from tablemill.cli import main
from tablemill.errors import ConfigError, FitError, NotSavedError
from tablemill.jobs.dashboard import read_report
from tablemill.jobs.evaluation import (
    ResultArchive,
    run_dashboard_job,
    run_evaluation_job,
)
from tablemill.jobs.features import IncrementalFeatureTable
from tablemill.jobs.ingest import LineStore, ingest_grids
from tablemill.jobs.maintenance import RevisedTable, UpsertedTable
from tablemill.models.baselines import NullRegressor
from tablemill.operators.merging import RevisionRules
from tablemill.operators.missing import MeanImputer
from tablemill.plans.recipes import split_by_year
from tablemill.queries import runs, runs_sql
from tablemill.queries.inputs import load_prediction_log
from tablemill.sources.delimited import get_dataset_lines, read_lines, records
from tablemill.sources.storage import Snapshots
from tablemill.sources.tables import SCHEMAS
from tests.support import assert_rows, connect, to_sorted_rows

TRAIN = datetime(2022, 1, 1)
VALIDATION = datetime(2023, 1, 1)
TEST = datetime(2024, 1, 1)
PLANTS = DatasetSpec(
    "plants",
    "classification",
    (
        Field("height", "double", min_value=0),
        Field("soil", "string", kind="nominal", levels=("sand", "clay")),
        Field("kind", "string", "label", "nominal", levels=("herb", "tree")),
    ),
)
CATALOG = Catalog([PLANTS])


def make_raw_lines(
    timestamp: datetime, texts: list[str], first_id: int = 1, dataset: str = "plants"
) -> list[tuple]:
    return [
        (line_no, dataset, "plants.data", line_no, text, timestamp)
        for line_no, text in enumerate(texts, start=first_id)
    ]


def snapshot_files(directory: str, pattern: str = "**/*") -> dict[Path, int]:
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).glob(pattern)
        if path.is_file()
    }
    assert mtimes
    return mtimes


@pytest.fixture
def workspace(location):
    return Workspace(location)


@pytest.fixture(scope="module")
def plant_lines(frame):
    heights_by_kind = {"herb": range(1, 9), "tree": range(21, 28)}
    train_lines = [
        f"{h},{('sand', 'clay')[h % 2]},{kind}"
        for kind, heights in heights_by_kind.items()
        for h in heights
    ]
    rows = [
        *make_raw_lines(TRAIN, [*train_lines, "tall,sand,tree", "3,sand,Herb"]),
        *make_raw_lines(VALIDATION, ["2,sand,herb", "25,clay,tree"], 100),
        *make_raw_lines(
            TEST, ["3,clay,herb", "22,sand,tree", "24,sand,tree", "26,?,?"], 200
        ),
    ]
    return frame(SCHEMAS["raw_lines"], rows + rows[:3])


def run(model, mode, lines_df, workspace, dataset="plants", **options):
    return run_model(
        model,
        dataset,
        mode,
        lines=lines_df,
        catalog=CATALOG,
        workspace=workspace,
        **options,
    )


def test_training_run_saves_all_artifacts(plant_lines, workspace):
    result = run("null_model", "training", plant_lines, workspace)
    saved_run = workspace.run("plants-null_model-training")
    assert load_state(workspace.model("plants", "null_model")).model.value == "herb"
    assert to_sorted_rows(
        saved_run.table("quarantine").read(), "line_text", "outcome"
    ) == [("tall,sand,tree", "bad_number")]
    assert to_sorted_rows(result.validation, "n_validation", "accuracy") == [(2, 0.5)]
    accuracy_df = result.metrics.where("metric = 'accuracy'").drop("metric")
    assert_rows(
        accuracy_df, [("train", 16, 0.5), ("validation", 2, 0.5), ("test", 3, 1 / 3)]
    )
    for file_format in ("csv", "json"):
        assert to_sorted_rows(
            read_report(saved_run.location / "dashboard", "metrics", file_format)
        ) == to_sorted_rows(result.metrics)
    _, stages, counts = zip(
        *to_sorted_rows(result.log.where("split = 'all'"), "step", "stage", "n_rows")
    )
    assert stages == (
        "quarantine",
        "prepare",
        "train",
        "validate",
        "export_model",
        "predict",
        "evaluate",
    )
    assert counts == (1, 22, 16, 2, 0, 22, 6)


@pytest.mark.parametrize(
    "model_name",
    [
        "knn",
        "typical_knn",
        "condensed_knn",
        "linear",
        "discriminant",
        "tree",
        "network",
    ],
)
def test_builtin_model_predictions_match_in_training_and_inference(
    plant_lines, workspace, model_name
):
    training_result = run(model_name, "training", plant_lines, workspace)
    model_files = snapshot_files(workspace.model("plants", model_name).location.path)
    inference_result = run(
        model_name, "inference", plant_lines.where(F.col("line_id") >= 200), workspace
    )
    expected = [(200, "herb"), (201, "tree"), (202, "tree"), (203, "tree")]
    assert (
        to_sorted_rows(
            training_result.predictions.where("split = 'test'"), "line_id", "prediction"
        )
        == expected
    )
    assert (
        to_sorted_rows(inference_result.predictions, "line_id", "prediction")
        == expected
    )
    assert to_sorted_rows(inference_result.metrics) == [
        ("accuracy", 3, 1.0),
        ("error_rate", 3, 0.0),
    ]
    assert (
        snapshot_files(workspace.model("plants", model_name).location.path)
        == model_files
    )


@pytest.mark.parametrize(
    "model_name",
    ["knn", "typical_knn", "condensed_knn", "linear", "discriminant", "tree"],
)
def test_common_field_names_do_not_collide_with_internal_columns(frame, model_name):
    names = (
        "value",
        "count",
        "weight",
        "point",
        "id",
        "label",
        "radius",
        "shell weight",
    )
    spec = DatasetSpec(
        "plain",
        "classification",
        (*map(Field, names), Field("class", "string", "label", "nominal")),
    )
    texts = [
        ",".join([*(str(i // 6 * 50 + i * k % 7) for k in range(1, 9)), "ab"[i // 6]])
        for i in range(12)
    ]
    df = records(
        get_dataset_lines(
            frame(SCHEMAS["raw_lines"], make_raw_lines(TRAIN, texts, dataset="plain")),
            spec,
        ),
        spec,
    )
    assert (
        select_model(model_name, spec)
        .fit(df)
        .predict(df)
        .where("prediction = class")
        .count()
        == 12
    )


def test_unknown_names_and_missing_models_raise_errors(plant_lines, workspace):
    for args in (
        ("guess", "training", "plants"),
        ("knn", "testing", "plants"),
        ("knn", "training", "cars"),
    ):
        with pytest.raises(ConfigError, match="unknown"):
            run(*args[:2], plant_lines, workspace, args[2])
    with pytest.raises(NotSavedError):
        run("knn", "inference", plant_lines, workspace)
    assert not workspace.root.exists()
    with pytest.raises(FitError, match="validation"):
        run("knn", "training", plant_lines.where(F.col("line_id") < 100), workspace)


def test_config_overrides_settings_grid_and_metrics():
    knn_plan = select_model(
        ModelConfig("knn", {"k": 9, "metric": "manhattan"}, metrics=["error_rate"]),
        PLANTS,
    )
    assert (
        knn_plan.learner.k,
        knn_plan.learner.metric,
        knn_plan.grid,
        list(knn_plan.metrics),
    ) == (9, "manhattan", {}, ["error_rate"])
    tree_plan = select_model(
        ModelConfig("tree", grid={"max_depth": [2, 4]}, prepare=False), PLANTS
    )
    assert tree_plan.settings() == [{"max_depth": 2}, {"max_depth": 4}]
    assert (tree_plan.roles.features, tree_plan.preparation) == (
        PLANTS.features,
        Preparation(),
    )
    for invalid_config in (
        ModelConfig("knn", {"depth": 1}),
        ModelConfig("knn", metrics=["mse"]),
    ):
        with pytest.raises(ConfigError, match="unknown"):
            select_model(invalid_config, PLANTS)


@dataclass(frozen=True)
class ThresholdModel(Learner, Model):
    """Example custom model that classifies plants by a height threshold."""

    height: float = 0.0

    def fit(self, train_df, roles):
        return self

    def predict(self, df):
        return df.withColumn(
            "prediction",
            F.when(F.col("height") > self.height, "tree").otherwise("herb"),
        )


@register_model("threshold")
def threshold(spec):
    roles = Roles(["height"], spec.label)
    return ModelPlan(
        ThresholdModel(),
        roles,
        named_metrics("error_rate"),
        grid={"height": (1.0, 2.5, 10.0, 99.0)},
    )


def test_custom_model_is_tuned_on_validation_split_only(frame, plant_lines, workspace):
    result = run("threshold", "training", plant_lines, workspace)
    assert to_sorted_rows(result.validation, "setting_rank", "height") == [
        (1, 2.5),
        (2, 10.0),
        (3, 1.0),
        (4, 99.0),
    ]
    loaded = load_state(workspace.model("plants", "threshold"))
    assert loaded.model == ThresholdModel(2.5)

    unlabelled_df = frame("name string, height double", [("fern", 1.0)])
    inference_result = inference_job(
        unlabelled_df, loaded, named_metrics("accuracy"), workspace.run("new")
    )
    assert to_sorted_rows(inference_result.predictions, "name", "prediction") == [
        ("fern", "herb")
    ]
    assert to_sorted_rows(inference_result.metrics) == [("accuracy", 0, None)]
    with pytest.raises(ConfigError, match="taken"):
        register_model("threshold")(threshold)


def test_builtin_runs_outperform_baselines_on_test_split(spark, sf_dir):
    def get_test_metric(metrics_df, name):
        return (
            metrics_df.where((F.col("split") == "test") & (F.col("metric") == name))
            .first()
            .metric_value
        )

    baselines = {
        row[:2]: row
        for row in connect(sf_dir).sql(runs_sql.BASELINES_BY_DATASET).fetchall()
    }
    assert (
        get_test_metric(runs.training_job(spark, sf_dir), "accuracy")
        > baselines["cars", "test"][4] + 0.05
    )
    assert (
        get_test_metric(runs.training_run_custom_model(spark, sf_dir), "rmse") ** 2
        < 0.8 * baselines["shellfish", "test"][6]
    )


def test_log_export_overwrites_only_entries_with_same_run_id(spark, workspace):
    for run_id, stage, n_rows in (("1", "old", 3), ("01", "other", 4), ("1", "new", 5)):
        current_run = workspace.run(run_id)
        current_run.note(stage, spark.range(n_rows))
        current_run.export_log()
    assert to_sorted_rows(workspace.logs.read(), "run_id", "stage", "n_rows") == [
        ("01", "other", 4),
        ("1", "new", 5),
    ]


def test_resumed_run_reuses_completed_stages_and_ignores_partial_writes(
    frame, workspace
):
    areas = [
        ("train", 1.0),
        ("train", 3.0),
        ("train", None),
        ("validation", 9.0),
        ("test", 5.0),
    ]
    df = frame(
        "key int, split string, area double",
        [(key, *row) for key, row in enumerate(areas)],
    )
    plan = ModelPlan(NullRegressor(), Roles((), "area"), named_metrics("mse"))
    run_dir = workspace.run("r").location.path

    TrainingRun(workspace, "fires", "mean", plan, "r").attempt(
        lambda: df, stop_after="predict-train"
    )
    completed_files = snapshot_files(run_dir)
    df.withColumn("prediction", F.lit(-1.0)).write.parquet(
        f"{run_dir}/predictions/test/v000001"
    )
    resumed_run = TrainingRun(workspace, "fires", "mean", plan, "r")
    with pytest.raises(NotSavedError):
        resumed_run.result()
    for _ in range(2):
        resumed_run.attempt(
            lambda: pytest.fail("the input was read again"), resume=True
        )

    assert completed_files.items() <= snapshot_files(run_dir).items()
    assert to_sorted_rows(resumed_run.result().predictions, "key", "prediction") == [
        (key, 2.0) for key in range(5)
    ]
    expected_stages = [
        ("prepare", 1, 5, None),
        ("train", 1, 2, 2.0),
        ("predict", 2, 5, None),
        ("evaluate", 2, 1, 9.0),
    ]
    assert_rows(resumed_run.stage_log(), expected_stages)


def test_resumed_grid_search_matches_uninterrupted_run(plant_lines, location):
    expected = run("knn", "training", plant_lines, Workspace(location / "a"))
    workspace = Workspace(location / "b")
    interrupted_run = TrainingRun(
        workspace, "plants", "knn", select_model("knn", PLANTS)
    )
    classified_df = get_dataset_lines(plant_lines, PLANTS)
    interrupted_run.attempt(
        lambda: split_by_year(records(classified_df, PLANTS)), stop_after="prepare"
    )
    interrupted_run.attempt(
        lambda: pytest.fail("the input was read again"), resume=True, stop_after="train"
    )
    run(
        ModelConfig("knn", {"k": 15}),
        "training",
        plant_lines,
        workspace,
        run_id="another",
    )

    with pytest.raises(ConfigError, match="another plan"):
        run(
            ModelConfig("knn", grid={"k": [9]}),
            "training",
            plant_lines,
            workspace,
            resume=True,
        )
    resumed = run("knn", "training", plant_lines.limit(0), workspace, resume=True)
    assert (
        resumed.model.config["setting"] == expected.model.config["setting"] == {"k": 1}
    )
    for table in ("predictions", "metrics", "validation"):
        assert_rows(getattr(resumed, table), getattr(expected, table).collect())


def test_rerun_without_resume_retrains_from_scratch(plant_lines, workspace):
    assert (
        run("null_model", "training", plant_lines, workspace).model.model.value
        == "herb"
    )
    assert (
        run(
            "null_model", "training", plant_lines.where("line_id > 5"), workspace
        ).model.model.value
        == "tree"
    )


def test_incremental_loads_reuse_preparation_and_preserve_existing_files(
    frame, location
):
    schema = "key int, split string, x double"
    preparation = Preparation({"impute": MeanImputer(["x"])})
    IncrementalFeatureTable(location, preparation, "key").load(
        frame(schema, [(1, "train", 4.0), (2, "test", None)]), 1
    )
    existing_files = snapshot_files(location.path, "**/*.parquet")
    incremental_df = frame(
        schema, [(2, "test", 7.0), (3, "test", None), (4, "train", 100.0)]
    )
    for _ in range(2):
        result_df = IncrementalFeatureTable(location, preparation, "key").load(
            incremental_df, 2
        )
    assert_rows(
        result_df,
        [
            (1, "train", 4.0, 1),
            (2, "test", 4.0, 1),
            (3, "test", 4.0, 2),
            (4, "train", 100.0, 2),
        ],
    )
    assert existing_files.items() <= snapshot_files(location.path).items()


def test_reload_appends_only_new_lines(plant_lines, location):
    store = LineStore(location, CATALOG)
    store.load(plant_lines.where(F.col("line_id") < 200))
    store.load(plant_lines)
    assert to_sorted_rows(store.account_by_file(), "outcome", "n_lines") == [
        ("accepted", 22),
        ("bad_number", 1),
    ]
    assert to_sorted_rows(
        store.records("plants").read().where("line_id = 203"), *PLANTS.names()
    ) == [(26.0, None, None)]


def test_every_line_of_replaced_file_is_loaded_or_quarantined(
    spark, tmp_path, location
):
    store = LineStore(location, CATALOG)
    input_file = tmp_path / "in" / "plants" / "plants.data"
    input_file.parent.mkdir(parents=True)
    for text in (
        "1,sand,herb\n2,sand,herb\n3,sand,herb\n",
        "1,sand,herb\n22,clay,tree\nbroken\n",
    ):
        input_file.write_text(text)
        store.load(read_lines(spark, str(tmp_path / "in")))
    assert to_sorted_rows(store.records("plants").read(), "line_no", "height") == [
        (1, 1.0),
        (2, 2.0),
        (2, 22.0),
        (3, 3.0),
    ]
    assert to_sorted_rows(store.quarantine.read(), "line_no", "line_text") == [
        (3, "broken")
    ]


def test_ingest_loads_valid_grids_and_quarantines_invalid_ones(frame, location):
    ingest_grids(
        frame(SCHEMAS["track_files"], [("good", "1,2\nSF"), ("bad", "1,2\nSx")]),
        location,
    )
    assert to_sorted_rows(Snapshots(location / "cells").read()) == [
        ("good", 0, 0, "S"),
        ("good", 0, 1, "F"),
    ]
    assert to_sorted_rows(Snapshots(location / "quarantine").read()) == [
        ("bad", "1,2\nSx", "bad_cell")
    ]


def test_revision_merge_is_independent_of_batching(frame, location):
    samples_df = frame(
        "key int, sample_code bigint, mitoses int",
        [(1, 10, 1), (2, 10, 5), (3, 20, 1), (4, None, 1)],
    )
    effective_revisions = [
        (1, 10, "set", "mitoses", 5, TEST),
        (2, 20, "remove", None, None, TRAIN),
    ]
    superseded_revisions = [
        (4, 10, "set", "mitoses", 9, TRAIN),
        (5, 20, "set", "mitoses", 2, TEST),
    ]
    invalid_revisions = [
        (3, 99, "set", "mitoses", 2, TEST),
        (6, 10, "query", "mitoses", 3, TEST),
        (7, 10, "set", "colour", 3, TEST),
        (8, None, "remove", None, None, TEST),
    ]
    table = RevisedTable(location, RevisionRules("sample_code", ["mitoses"]))
    table.store(samples_df)
    for batch in (
        effective_revisions * 2,
        superseded_revisions + invalid_revisions,
        effective_revisions,
    ):
        merged_df = table.merge(frame(SCHEMAS["biopsy_revisions"], batch))
        assert_rows(merged_df, [(1, 10, 5, 1), (2, 10, 5, 0), (4, None, 1, 0)])
    expected_reasons = [
        (3, "unknown_sample_code"),
        (6, "unknown_kind"),
        (7, "unknown_field"),
        (8, "unknown_sample_code"),
    ]
    assert (
        to_sorted_rows(table.quarantine.read(), "revision_id", "reason")
        == expected_reasons
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_upsert_ignores_stale_and_duplicate_batches(
    frame, location, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", broadcast_bytes)
    existing_rows = [
        (1, 1.0, "sand", "herb", VALIDATION),
        (2, 2.0, "clay", "herb", TEST),
        (3, 3.0, None, "herb", TEST),
    ]
    table = UpsertedTable(location, PLANTS, ["soil"])
    table.store(
        frame(
            "id bigint, height double, soil string, kind string, recorded_at timestamp_ntz",
            existing_rows,
        ),
        "id",
    )
    first_batch = make_raw_lines(
        VALIDATION, ["?,sand,tree", "8,clay,tree", "9,peat,tree", "1,?,tree", "cut"]
    )
    for batch in (first_batch, make_raw_lines(TRAIN, ["5,peat,herb"], 50), first_batch):
        table.deliver(frame(SCHEMAS["raw_lines"], batch))
        current_df = table.read().select("soil", "height", "outcome")
        assert_rows(
            current_df,
            [
                ("sand", None, "updated"),
                ("clay", 2.0, "kept"),
                ("peat", 9.0, "inserted"),
            ],
        )
    assert to_sorted_rows(table.rejected_lines.read(), "line_text") == [("cut",)]
    assert location.spark.read.parquet((location / "without_key").path).count() == 2


def test_reexport_preserves_other_run_partitions(frame, location):
    archive = ResultArchive(location, SCHEMAS["predictions"])
    predictions_df = frame(
        SCHEMAS["predictions"],
        [(i, 1 + i // 2, i, "acc", None, TEST) for i in range(3)],
    )
    archive.export(predictions_df, 1)
    other_run_files = snapshot_files(location.path, "*/run_id=2/*")
    for export_no in (1, 2, 2):
        archive.export(predictions_df.where("entry_id = 0"), export_no)
        assert to_sorted_rows(
            archive.summary.read(), "run_id", "export_no", "n_entries"
        ) == [(1, export_no, 1), (2, 1, 1)]
        assert snapshot_files(location.path, "*/run_id=2/*") == other_run_files


def test_evaluation_reports_unknown_metrics_and_runs(spark, sf_dir, location):
    run_evaluation_job(load_prediction_log(Tables(spark, sf_dir)), location)
    unknown_metrics_df = Snapshots(location / "unknown_metrics").read()
    assert to_sorted_rows(unknown_metrics_df) == [
        (7027, "MAE"),
        (7027, "accuracy"),
        (7029, "lift"),
    ]
    assert to_sorted_rows(Snapshots(location / "unknown_runs").read(), "run_id") == [
        (7999,)
    ]


def test_dashboard_job_overwrites_previous_output_in_all_formats(
    spark, sf_dir, location
):
    run_dashboard_job(
        load_prediction_log(Tables(spark, sf_dir), "training"), "cars", location
    )
    comparison_df = run_dashboard_job(
        load_prediction_log(Tables(spark, sf_dir), "inference"), "cars", location
    )
    for file_format in ("csv", "json"):
        assert to_sorted_rows(
            read_report(location, "comparison", file_format)
        ) == to_sorted_rows(comparison_df)
        assert to_sorted_rows(read_report(location, "runs", file_format), "run_id") == [
            (7001,),
            (7028,),
        ]


def test_cli_trains_then_scores_new_files(spark, data_root, tmp_path, capsys):
    common_args = [
        "--tables",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path / "out"),
    ]
    (tmp_path / "new" / "cars").mkdir(parents=True)
    (tmp_path / "new" / "cars" / "one.data").write_text("low,low,2,2,big,low,unacc\n")
    inference_args = [
        "run",
        "--mode",
        "inference",
        "--files",
        str(tmp_path / "new"),
        *common_args,
    ]
    assert main(inference_args) == 1
    assert "nothing complete has been saved" in capsys.readouterr().err
    assert main(["run", *common_args]) == 0
    assert main(inference_args) == 0
    assert "|accuracy  |1      |1.0 " in capsys.readouterr().out


def test_cli_shows_query_help_and_saves_results(data_root, location, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "target_histogram\n    The number of machines in each range"
        in capsys.readouterr().out
    )
    assert (
        main(
            [
                "query",
                "target_histogram",
                "--tables",
                str(data_root / "sf0.001"),
                "--output",
                location.path,
            ]
        )
        == 0
    )
    assert Snapshots(location / "target_histogram").read().count() == 8
