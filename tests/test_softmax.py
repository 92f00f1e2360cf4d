"""Tests for multinomial logistic regression against a Newton's method reference, and for successive halving."""

from dataclasses import replace

import numpy as np
import pytest

from tablemill import (
    ModelConfig,
    ModelPlan,
    Roles,
    Tables,
    Workspace,
    run_model,
    select_model,
)
from tablemill.jobs.dashboard import read_report
from tablemill.jobs.validation import tune
from tablemill.models import logistic
from tablemill.models.logistic import LogisticClassifier
from tablemill.operators.metrics import LOG_LOSS
from tablemill.plans.model_plan import SuccessiveHalving
from tablemill.queries import runs, validation
from tablemill.queries.shared_sql import SPLIT_EXPR, expand_template
from tablemill.queries.transforms_sql import CAR_CODE_TEMPLATE
from tablemill.sources.tables import CAR_FEATURES
from tests.support import assert_rows, to_sorted_rows, select
from tests.test_models import matrix, add_intercept

CLASSES = ["unacc", "acc", "good", "vgood"]
FEATURE_COLUMNS = [f"x{i}" for i in range(10)]


def probabilities(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    logits = design @ coefficients.T
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def fit_reference_softmax(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit coefficients for each observed class using damped Newton steps with the full Hessian."""
    targets = labels[:, None] == np.unique(labels)
    coefficients = np.zeros((targets.shape[1], design.shape[1]))
    ridge = 2 * penalty * (np.indices(coefficients.shape)[1] > 0).ravel()
    for _ in range(80):
        probs = probabilities(design, coefficients)
        gradient = ((probs - targets).T @ design).ravel() / len(
            design
        ) + ridge * coefficients.ravel()
        jacobian = probs[:, :, None] * (np.eye(len(coefficients)) - probs[:, None, :])
        hessian = np.einsum(
            "nkl,ni,nj->kilj", jacobian, design, design, optimize=True
        ).reshape(ridge.size, -1)
        step = np.linalg.lstsq(hessian / len(design) + np.diag(ridge), gradient, 1e-12)[
            0
        ]
        coefficients -= step.reshape(coefficients.shape) / 2
    return coefficients


@pytest.fixture(scope="module")
def overlapping(frame):
    """Three classes that differ in two of ten features. The training set is small enough that regularization helps."""
    rng = np.random.default_rng(21)
    labels = rng.integers(0, 3, 600)
    features = rng.normal(size=(600, len(FEATURE_COLUMNS))) + 1.2 * (
        labels[:, None] == [1, 2, *[9] * 8]
    )
    rows = [
        (*vector, label, i < 90)
        for i, (vector, label) in enumerate(zip(features.tolist(), labels.tolist()))
    ]
    return (
        features,
        labels,
        frame(
            f"{expand_template('@ double', FEATURE_COLUMNS)}, label int, trains boolean",
            rows,
        ).coalesce(2),
    )


def test_cars_training_run_matches_reference_softmax(spark, tables_dir):
    fields = (*CAR_FEATURES, "acceptability")
    cars = select(
        tables_dir,
        f"SELECT {SPLIT_EXPR} AS split, {expand_template(CAR_CODE_TEMPLATE, fields)} FROM cars",
    ).dropna()
    design = add_intercept(matrix(cars, CAR_FEATURES))
    labels = cars.acceptability.to_numpy(int)
    splits = cars.split.values
    classes = np.unique(labels[splits == "train"])
    probs = probabilities(
        design,
        fit_reference_softmax(
            design[splits == "train"], labels[splits == "train"], 0.0005
        ),
    )
    predicted = classes[probs.argmax(axis=1)]
    expected = []
    for split, label in set(zip(splits, labels)):
        class_mask = (splits == split) & (labels == label)
        n_predicted = ((splits == split) & (predicted == label)).sum()
        n_correct = (predicted[class_mask] == label).sum()
        metrics = (
            n_correct / max(n_predicted, 1),
            n_correct / class_mask.sum(),
            2 * n_correct / (n_predicted + class_mask.sum()),
        )
        for pred_label, mean_prob in zip(classes, probs[class_mask].mean(axis=0)):
            expected.append(
                (
                    split,
                    CLASSES[label],
                    CLASSES[pred_label],
                    (predicted[class_mask] == pred_label).sum(),
                    mean_prob,
                    *metrics,
                )
            )
    assert_rows(runs.training_run_multiclass(spark, tables_dir), expected, 1e-7)


def test_linear_model_beats_baseline_on_cars_and_reports_per_class_metrics(
    spark, sf_dir, location
):
    tables = Tables(spark, sf_dir)
    workspace = Workspace(location)
    config = ModelConfig(
        "linear",
        metrics=["accuracy", "macro_recall", "f1", "confusion_matrix"],
        valid_rows=True,
    )
    inputs = {
        "lines": tables["raw_lines"],
        "catalog": tables.catalog,
        "workspace": workspace,
    }
    training_run, inference_run = (
        run_model(config, "cars", mode, **inputs) for mode in ("training", "inference")
    )
    test_metrics = dict(
        to_sorted_rows(
            training_run.metrics.where("split = 'test'"), "metric", "metric_value"
        )
    )
    by_class = (
        training_run.reports["class_metrics"]
        .where("split = 'test' AND scope = 'class'")
        .toPandas()
    )
    assert (
        training_run.converged
        and test_metrics["accuracy"]
        > by_class.support.max() / by_class.support.sum() + 0.03
    )
    assert test_metrics["macro_recall"] == pytest.approx(by_class.recall.mean())
    exported = read_report(
        workspace.run("cars-linear-training").location / "dashboard",
        "confusion_matrix",
        "csv",
    )
    assert to_sorted_rows(exported) == to_sorted_rows(
        training_run.reports["confusion_matrix"]
    )
    assert set(to_sorted_rows(training_run.predictions, "line_id", "confidence")) < set(
        to_sorted_rows(inference_run.predictions, "line_id", "confidence")
    )
    assert set(inference_run.reports) == {"class_metrics", "confusion_matrix"}


def test_two_class_softmax_matches_binary_logistic_with_half_the_penalty(overlapping):
    df = overlapping[2].where("label < 2")
    roles = Roles(FEATURE_COLUMNS, "label")
    param_grid = [{"softmax": True, "penalty": 0.2}, {"penalty": 0.1}]
    softmax_df, binary_df = (
        model.predict(df)
        for model in LogisticClassifier().fit_grid(param_grid, df, roles)
    )
    assert_rows(
        softmax_df.selectExpr("probabilities[1]"),
        binary_df.select("probability").collect(),
        1e-7,
    )


def test_successive_halving_finds_grid_search_optimum_with_fewer_evaluations(
    overlapping, monkeypatch
):
    features, labels, df = overlapping
    eval_counts = []
    loss_fn = logistic._mean_log_losses
    monkeypatch.setattr(
        logistic,
        "_mean_log_losses",
        lambda *args: eval_counts.append(len(args[1])) or loss_fn(*args),
    )
    penalties = [4.0 ** (1 - step) for step in range(9)]
    plan = ModelPlan(
        LogisticClassifier(),
        Roles(FEATURE_COLUMNS, "label"),
        {"log_loss": LOG_LOSS},
        grid={"penalty": penalties},
    )

    grid_result = tune(plan, df.where("trains"), df.where("NOT trains"))
    design, losses = add_intercept(features), []
    for penalty in penalties:
        probs = probabilities(
            design[90:], fit_reference_softmax(design[:90], labels[:90], penalty)
        )
        losses.append(-np.log(probs[range(510), labels[90:]]).mean())
    assert_rows(
        grid_result.ranking.select("setting_no", "log_loss"), enumerate(losses), 1e-6
    )
    assert (
        len(eval_counts) == max(model.iterations for model in grid_result.models)
        and 0 < np.argmin(losses) < 8
    )
    grid_cost, eval_counts[:] = sum(eval_counts), []

    halving_result = tune(
        replace(plan, halving=SuccessiveHalving(3, 3)),
        df.where("trains"),
        df.where("NOT trains"),
    )
    ranking = halving_result.ranking.orderBy("setting_rank").toPandas()
    assert (ranking.setting_no[0], ranking.log_loss[0]) == (
        np.argmin(losses),
        pytest.approx(min(losses)),
    )
    assert (
        list(ranking.rung) == [1] * 3 + [0] * 6
        and halving_result.models[ranking.setting_no[0]].converged
    )
    assert sum(eval_counts) == ranking.iterations.sum() < 0.7 * grid_cost


def test_halving_query_evaluates_all_penalties_and_trains_best_to_convergence(
    spark, awkward_dir
):
    ranking = (
        validation.tune_successive_halving(spark, awkward_dir)
        .orderBy("setting_rank")
        .toPandas()
    )
    assert (
        sorted(ranking.penalty) == sorted(validation.PENALTIES) and ranking.converged[0]
    )
    assert ranking.rung.is_monotonic_decreasing and set(ranking.iterations[6:]) == {3}
    assert ranking.log_loss[0] < np.log(3)


def test_open_vocabulary_feature_is_indicator_encoded_for_dense_model(spark, sf_dir):
    tables = Tables(spark, sf_dir)
    plan = select_model(
        ModelConfig("linear", categories=["vendor"], class_edges=[100]),
        tables.catalog["machines"],
    )
    indicators = [name for name in plan.roles.features if name.startswith("vendor")]
    prepared_df = plan.preparation.fit(tables["machines"]).transform(tables["machines"])
    assert (
        "vendor" not in indicators
        and prepared_df.select(indicators).distinct().count() == len(indicators) + 1
    )
