"""Tests for config-driven and file-based runs, retraining and run comparison. All input lines are synthetic."""

import json
import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tablemill import (
    DataFiles,
    ModelConfig,
    Workspace,
    load_state,
    run_on_files,
    select_model,
    train_on_table,
)
from tablemill.cli import main
from tablemill.errors import ConfigError, FitError
from tablemill.jobs.dashboard import read_report
from tablemill.jobs.retraining import retrain_by_period
from tablemill.queries import runs
from tablemill.queries.shared_sql import COMPLETE_BIOPSIES, SPLIT_EXPR
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    Tables,
)
from tests.support import assert_rows, to_sorted_rows, select
from tests.test_jobs import PLANTS

PLANT_SCHEMA = "key int, height double, soil string, kind string"


@pytest.fixture
def plant_files(spark, tmp_path):
    """Write 20 herbs, one malformed line and 30 trees to a file whose mtime is the Unix epoch."""
    lines = [
        *(f"{1 + i / 10},sand,herb" for i in range(20)),
        "broken",
        *(f"{20 + i},clay,tree" for i in range(30)),
    ]
    (tmp_path / "plants.data").write_text("\n".join(lines))
    os.utime(tmp_path / "plants.data", (0, 0))
    return DataFiles(spark, str(tmp_path / "plants"))


def count_rows_by_split(result):
    return to_sorted_rows(
        result.predictions.groupBy("kind")
        .pivot("split", ["train", "validation", "test"])
        .count()
        .fillna(0)
    )


def test_file_based_run_uses_configured_split(plant_files, location):
    plant_files.describe(PLANTS, {"split": {"method": "stratified"}})
    assert plant_files.read_config()[0] == PLANTS
    workspace = Workspace(location)
    stratified_result = run_on_files("tree", plant_files, "training", workspace)
    assert count_rows_by_split(stratified_result) == [
        ("herb", 12, 4, 4),
        ("tree", 18, 6, 6),
    ]
    assert to_sorted_rows(
        workspace.run("plants-tree-training").table("quarantine").read(), "line_no"
    ) == [(21,)]

    ordered_config = {
        "name": "null_model",
        "split": {"method": "ordered", "weights": [3, 0, 2]},
    }
    assert count_rows_by_split(
        run_on_files(ordered_config, plant_files, "training", workspace)
    ) == [
        ("herb", 20, 0, 0),
        ("tree", 10, 0, 20),
    ]


def test_cli_trains_on_new_files_and_compares_runs(
    plant_files, data_root, tmp_path, capsys
):
    plant_files.describe(PLANTS)
    (tmp_path / "new" / "cars").mkdir(parents=True)
    (tmp_path / "new" / "cars" / "one.data").write_text(
        "low,low,2,2,big,low,unacc\n" * 30
    )
    (tmp_path / "model.json").write_text(
        json.dumps({"name": "tree", "settings": {"max_depth": 1}})
    )
    output_args = ["--output", str(tmp_path / "out")]
    data_args = ["--data", str(tmp_path / "plants"), "--split", "stratified"]
    assert (
        main(
            [
                "run",
                "--tables",
                str(data_root / "sf0.001"),
                "--files",
                str(tmp_path / "new"),
                *output_args,
            ]
        )
        == 0
    )
    assert main(["run", *data_args, *output_args]) == 0
    assert (
        main(
            ["run", "--config", str(tmp_path / "model.json"), *data_args, *output_args]
        )
        == 0
    )
    assert main(["run", "--data", str(tmp_path / "absent"), *output_args]) == 1
    assert main(["dashboard", *output_args]) == 0

    dashboard = (
        Workspace.at(plant_files.data.spark, str(tmp_path / "out")).root / "dashboard"
    )
    ranks = to_sorted_rows(
        read_report(dashboard, "comparison", "csv"),
        "dataset",
        "model_rank",
        "model_name",
    )
    assert ranks == [
        ("cars", 1, "null_model"),
        ("plants", 1, "tree"),
        ("plants", 2, "null_model"),
    ]
    assert (
        read_report(dashboard, "logs", "csv").select("run_id").distinct().count() == 3
    )


@pytest.mark.parametrize("model_name, n_indicators", [("linear", 1), ("knn", 2)])
def test_null_or_unknown_category_is_not_encoded_as_first_level(
    frame, model_name, n_indicators
):
    soils = ["sand", "clay", "clay", "clay", None, "Sand"]
    df = frame(
        PLANT_SCHEMA, [(key, 1.0, soil, "herb") for key, soil in enumerate(soils)]
    )
    plan = select_model(model_name, PLANTS)
    indicator_cols = [name for name in plan.roles.features if name.startswith("soil")]
    sand, clay, _, _, missing, unknown = to_sorted_rows(
        plan.preparation.fit(df).transform(df), "key", *indicator_cols
    )
    assert missing[1:] == unknown[1:] == (0.0,) * n_indicators
    assert sand[-1] == pytest.approx(-3 * clay[-1]) and clay[-1] > 0


def test_configured_stages_update_features_and_log_row_counts(frame, location):
    stages = [
        {"stage": "drop_unlabelled"},
        {"stage": "drop_quartile_outliers", "columns": ["height"]},
        {"stage": "derive", "expressions": {"square": "height * height"}},
        {"stage": "indicators", "levels": {"soil": ["clay"]}},
    ]
    config = ModelConfig(
        "tree", stages=stages, split={"method": "ordered", "weights": [1, 0, 0]}
    )
    rows = [
        (1, 1.0, "sand", "herb"),
        (2, 2.0, None, "herb"),
        (3, 3.0, "clay", "tree"),
        (4, 4.0, "clay", "tree"),
    ]
    rows += [(5, 99.0, "clay", "tree"), (6, 2.0, "sand", None)]
    result = train_on_table(
        config, PLANTS, frame(PLANT_SCHEMA, rows), "key", Workspace(location)
    )
    assert result.model.roles.features == ("height", "square", "soil_0")
    row_counts = dict(
        to_sorted_rows(result.log.where("split = 'all'"), "stage", "n_rows")
    )
    assert [
        row_counts[stage]
        for stage in ("load", "drop_unlabelled", "drop_quartile_outliers", "train")
    ] == [6, 5, 4, 4]


@pytest.mark.parametrize(
    "wrong",
    [
        {"stages": [{"stage": "polish"}]},
        {"stages": [{"stage": "clip", "top": 1}]},
        {"stages": [{"stage": "impute_constant"}]},
        {"features": ["kind"]},
        {"fold": 2},
        {"categories": ["height"]},
        {"class_edges": [1]},
        {"metrics": ["log_loss"]},
        {"halving": {}},
        {"settings": {"prune": True}, "folds": 3},
    ],
)
def test_invalid_config_is_rejected(wrong):
    with pytest.raises(ConfigError):
        select_model(ModelConfig.of({"name": "tree", **wrong}), PLANTS)


def test_resume_requires_same_split_and_dataset(frame, location):
    df = frame(PLANT_SCHEMA, [(key, 1.0, "sand", "herb") for key in range(10)])
    workspace = Workspace(location)

    def train(weights, spec=PLANTS, resume=True):
        config = ModelConfig(
            "null_model", split={"method": "ordered", "weights": weights}
        )
        return count_rows_by_split(
            train_on_table(config, spec, df, "key", workspace, resume=resume)
        )

    assert train([3, 1, 1]) == train((3, 1, 1)) == [("herb", 6, 2, 2)]
    with pytest.raises(ConfigError, match="another split"):
        train([1, 1, 8])
    with pytest.raises(ConfigError, match="another dataset"):
        train([3, 1, 1], replace(PLANTS, has_header=True))
    assert train([1, 1, 8], resume=False) == [("herb", 1, 1, 8)]


def test_dataset_config_applies_feature_selection_to_preparation_and_training(
    plant_files, frame, location
):
    stages = [
        {"stage": "derive", "expressions": {"noise": "int(height * 10) % 3"}},
        {
            "stage": "impute_constant",
            "columns": ["soil"],
            "value": "?",
            "indicators": True,
        },
        {"stage": "index", "columns": ["soil"]},
        {"stage": "bin_by_edges", "columns": ["height"], "edges": [30]},
        {"stage": "select", "keep": 2},
    ]
    plant_files.describe(PLANTS, {"split": {"method": "stratified"}, "stages": stages})
    assert (
        main(
            [
                "prepare",
                "--data",
                plant_files.data.path.removesuffix(".data"),
                "--output",
                location.path,
            ]
        )
        == 0
    )
    feature_run = Workspace(location).run("plants-features")
    assert feature_run.table("prepared").read().columns == [
        "line_id",
        "split",
        "kind",
        "selected_1",
        "selected_2",
    ]

    preparation = load_state(feature_run.table("preparation"))
    unlabelled_df = frame(
        "height double, soil string", [(1.0, "sand"), (40.0, "clay"), (50.0, None)]
    )
    assert preparation.steps["select"].columns == ("soil", "height")
    assert to_sorted_rows(
        preparation.transform(unlabelled_df), "selected_1", "selected_2"
    ) == [(-1, 1), (0, 1), (1, 0)]
    model = run_on_files("tree", plant_files, "training", Workspace(location)).model
    assert to_sorted_rows(
        model.predict(unlabelled_df.dropna()), "selected_2", "prediction"
    ) == [(0, "herb"), (1, "tree")]


def test_cross_validation_saves_all_scores_and_requires_two_folds(frame, location):
    config = ModelConfig(
        "knn",
        grid={"k": [7, 1]},
        folds=4,
        split={"method": "ordered", "weights": [1, 0, 0]},
    )
    df = frame(
        PLANT_SCHEMA,
        [(2 * i, i + 50.0 * (i > 3), "sand", "ht"[i > 3]) for i in range(6)],
    )
    df = df.replace({"h": "herb", "t": "tree"})
    workspace = Workspace(location)
    assert train_on_table(config, PLANTS, df, "key", workspace).model.config[
        "setting"
    ] == {"k": 1}
    scores_df = (
        workspace.run("plants-knn-training")
        .table("fold_scores")
        .read()
        .select("fold", "k", "accuracy")
    )
    assert_rows(scores_df, [(0, 1, 1.0), (0, 7, 2 / 3), (2, 1, 1.0), (2, 7, 2 / 3)])
    with pytest.raises(FitError, match="two folds"):
        train_on_table(config, PLANTS, df.where("key % 4 = 0"), "key", workspace)


def test_retraining_retains_model_version_for_each_period(frame, location):
    rows = [(1, "herb"), (2, "tree"), (2, "tree"), (3, "tree"), (None, "herb")]
    workspace = Workspace(location)
    plan = select_model(ModelConfig("null_model", metrics=["accuracy"]), PLANTS)
    run = workspace.run("retraining")
    model_store = workspace.model("plants", "null_model")
    history_df = retrain_by_period(
        frame("year int, kind string", rows), "year", plan, run, model_store
    )
    assert_rows(
        history_df.drop("model_version"),
        [(1, 0, 1, None), (2, 1, 2, 0.0), (3, 3, 1, 1.0)],
    )
    saved_predictions = set(
        to_sorted_rows(run.table("predictions").read(), "model_version", "prediction")
    )
    assert saved_predictions == {
        (version, load_state(model_store, version).model.value) for version in (1, 2)
    }


def least_squares_predictions(
    features: pd.DataFrame, label: pd.Series, train_mask: pd.Series
) -> np.ndarray:
    design = np.column_stack(
        [
            np.ones(len(features)),
            (features - features[train_mask].mean()) / features[train_mask].std(),
        ]
    )
    return (
        design @ np.linalg.lstsq(design[train_mask], label[train_mask], rcond=1e-10)[0]
    )


def load_dataset_with_split(data_dir: str, dataset: str) -> pd.DataFrame:
    return select(data_dir, f"SELECT *, {SPLIT_EXPR} AS split FROM {dataset}").replace(
        [np.inf, -np.inf], np.nan
    )


def test_configured_runs_match_numpy(spark, sf_dir):
    machines = load_dataset_with_split(sf_dir, "machines")
    shellfish = load_dataset_with_split(sf_dir, "shellfish")
    features, train_mask = (
        machines[list(MACHINE_FEATURES)].astype(float),
        (machines.split == "train") & machines.prp.notna(),
    )
    features = features.fillna(features[train_mask].median())
    q1 = features[train_mask].quantile(0.25)
    q3 = features[train_mask].quantile(0.75)
    train_mask &= (
        (features >= q1 - 1.5 * (q3 - q1)) & (features <= q3 + 1.5 * (q3 - q1))
    ).all(axis=1)
    predicted = least_squares_predictions(
        features.assign(capacity=features.mmax * features.chmax),
        machines.prp.astype(float),
        train_mask,
    )
    expected = [
        ("machines", *row) for row in zip(machines.row_id, train_mask, predicted)
    ]

    features, train_mask = (
        shellfish[list(SHELLFISH_MEASUREMENTS)],
        (shellfish.split == "train") & shellfish.rings.notna(),
    )
    features = features.fillna(features[train_mask].mean())
    features = features.clip(
        features[train_mask].quantile(0.01), features[train_mask].quantile(0.99), axis=1
    )
    features = (features - features[train_mask].mean()) / features[train_mask].std()
    components = (
        features @ np.linalg.eigh(features[train_mask].cov()).eigenvectors[:, -3:]
    )
    features = components.assign(**{sex: (shellfish.sex == sex) * 1.0 for sex in "FIM"})
    predicted = least_squares_predictions(
        features, shellfish.rings.astype(float), train_mask
    )
    expected += [
        ("shellfish", *row) for row in zip(shellfish.row_id, train_mask, predicted)
    ]
    assert_rows(runs.training_run_configured(spark, sf_dir), expected, 1e-7)


def test_workspace_dashboard_matches_numpy(spark, sf_dir):
    expected = []
    for spec in map(
        Tables(spark, sf_dir).catalog.__getitem__, ("shellfish", "machines", "fires")
    ):
        raw_pdf = load_dataset_with_split(sf_dir, spec.name)
        feature_cols = list(spec.names("feature", "numeric"))
        complete_pdf = raw_pdf.dropna(subset=[*feature_cols, spec.label])
        label, train_mask = (
            complete_pdf[spec.label].astype(float),
            complete_pdf.split == "train",
        )
        linear_predictions = least_squares_predictions(
            complete_pdf[feature_cols].astype(float), label, train_mask
        )
        predictions = {
            "null_model": label[train_mask].mean(),
            "linear": linear_predictions,
        }
        rmse = {
            name: ((label - predicted) ** 2).groupby(complete_pdf.split).mean() ** 0.5
            for name, predicted in predictions.items()
        }
        for rank, name in enumerate(
            sorted(rmse, key=lambda name: rmse[name].validation), start=1
        ):
            model_rmse = rmse[name]
            row_counts = (len(raw_pdf), len(complete_pdf), train_mask.sum())
            gain = rmse["null_model"].validation - model_rmse.validation
            expected.append(
                (
                    spec.name,
                    name,
                    *row_counts,
                    model_rmse.validation,
                    model_rmse.test,
                    gain,
                    rank,
                )
            )
    assert_rows(runs.workspace_dashboard(spark, sf_dir), expected, 1e-7)


def test_quarterly_retraining_matches_newtons_method(spark, sf_dir):
    biopsies = select(
        sf_dir,
        f"SELECT *, date_trunc('quarter', recorded_at) AS quarter FROM ({COMPLETE_BIOPSIES})",
    )
    design = np.column_stack(
        [np.ones(len(biopsies)), biopsies[list(BIOPSY_SCORES)].to_numpy(float)]
    )
    signs = np.where(biopsies.diagnosis == 4, 1, -1)
    ridge = np.diag([0] + [0.01] * len(BIOPSY_SCORES))
    expected = []
    for quarter, test_indices in biopsies.groupby("quarter").indices.items():
        train_mask = (biopsies.quarter < quarter).to_numpy()
        weights = np.zeros(len(ridge))
        scores = (None, None)
        if n_train := train_mask.sum():
            for _ in range(30):
                error_probs = 1 / (
                    1 + np.exp(signs[train_mask] * (design[train_mask] @ weights))
                )
                hessian = (
                    design[train_mask].T
                    * (error_probs * (1 - error_probs))
                    @ design[train_mask]
                    / n_train
                    + ridge
                )
                gradient = (
                    ridge @ weights
                    - signs[train_mask] * error_probs @ design[train_mask] / n_train
                )
                weights -= np.linalg.solve(hessian, gradient)
            margins = signs[test_indices] * (design[test_indices] @ weights)
            scores = (margins > 0).mean(), np.logaddexp(0, -margins).mean()
        expected.append(
            (pd.Timestamp(quarter).date(), n_train, len(test_indices), *scores)
        )
    assert_rows(runs.retrain_sample_groups(spark, sf_dir), expected, 1e-6)
