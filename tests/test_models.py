"""Compare fitted models with NumPy reference implementations."""

import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablemill import Roles, load_state, save_state
from tablemill.errors import FitError, NotSavedError
from tablemill.models.base import ClassLabels
from tablemill.models.linear import LeastSquares, LinearDiscriminant
from tablemill.models.logistic import LogisticClassifier
from tablemill.models.mllib import MllibLearner, to_mllib_examples
from tablemill.models.neighbours import (
    KnnClassifier,
    KnnRegressor,
    TypicalInstanceClassifier,
)
from tablemill.models.network import NetworkModel, NeuralNetwork, unpack_layers
from tablemill.models.ridge import RidgeRegressor
from tablemill.models.tree import DecisionTree
from tablemill.queries import features, models, runs, transforms, validation
from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    CLEAN_SHELLFISH,
    PARSED_LINES_CTES,
    RING_CLASS_EXPR,
    SPLIT_EXPR,
    expand_template,
    typed_records_sql,
)
from tablemill.queries.transforms_sql import CAR_CODE_TEMPLATE
from tablemill.sources.storage import Snapshots
from tablemill.sources.tables import (
    CAR_FEATURES,
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    WEATHER_FEATURES,
)
from tests.support import assert_rows, to_sorted_rows, select

VALID_TRAIN_ROW_FILTER = f"{SPLIT_EXPR} = 'train' AND coalesce(prp >= 1, true)"
XY_ROLES = Roles(["x", "y"], "label", "key")
TOY_SCHEMA = "key bigint, x double, y double, label int"


def matrix(pdf: pd.DataFrame, columns) -> np.ndarray:
    return pdf[list(columns)].to_numpy(float, na_value=np.nan)


def add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def fit_least_squares(values: np.ndarray, target) -> np.ndarray:
    design = add_intercept(values)
    scale = np.abs(design).max(axis=0)
    return np.linalg.lstsq(design / scale, np.asarray(target, dtype=float))[0] / scale


def columns_to_rows(*columns) -> list[tuple]:
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in zip(*columns)
    ]


def load_abalone(data_dir: str) -> pd.DataFrame:
    sql = f"SELECT *, {RING_CLASS_EXPR} AS ring_class FROM ({CLEAN_SHELLFISH}) ORDER BY recorded_at, row_id"
    return select(data_dir, sql)


def nearest_centroid_accuracy(train: pd.DataFrame, test: pd.DataFrame) -> float:
    centroids = (
        train.groupby("ring_class")[list(SHELLFISH_MEASUREMENTS)].mean().to_numpy()
    )
    predictions = (
        np.square(matrix(test, SHELLFISH_MEASUREMENTS)[:, None] - centroids)
        .sum(axis=2)
        .argmin(axis=1)
    )
    return (predictions == test.ring_class).mean()


def test_linear_regressor_coefficients_match_least_squares(spark, tables_dir):
    train = select(
        tables_dir, f"FROM ({CLEAN_FIRES}) WHERE split = 'train' AND area >= 0"
    ).dropna(subset=WEATHER_FEATURES)
    coefficients = fit_least_squares(
        matrix(train, WEATHER_FEATURES), np.log1p(train.area)
    )
    expected = [
        (term, value, len(train))
        for term, value in zip(("intercept", *WEATHER_FEATURES), coefficients)
    ]
    assert_rows(models.linear_regressor(spark, tables_dir), expected)


def test_model_job_error_metrics_match_least_squares(spark, tables_dir):
    machines = select(tables_dir, f"SELECT *, {SPLIT_EXPR} AS split FROM machines")
    machines = machines.dropna(subset=[*MACHINE_FEATURES, "prp"])
    train = machines[machines.split == "train"]
    coefficients = fit_least_squares(matrix(train, MACHINE_FEATURES), train.prp)
    expected = []
    for split, group in machines.groupby("split"):
        labels = group.prp.to_numpy(float)
        abs_errors = np.abs(
            add_intercept(matrix(group, MACHINE_FEATURES)) @ coefficients - labels
        )
        relative_deviation = (
            abs_errors[labels != 0] / np.abs(labels[labels != 0])
        ).mean()
        expected.append(
            (
                split,
                len(group),
                np.sqrt(np.square(abs_errors).mean()),
                abs_errors.mean(),
                relative_deviation,
            )
        )
    assert_rows(runs.model_job(spark, tables_dir), expected, tolerance=1e-7)


def test_inference_uses_saved_means_and_model(spark, tables_dir):
    shellfish = load_abalone(tables_dir)
    means = shellfish[list(SHELLFISH_MEASUREMENTS)].mean()
    train = shellfish.dropna(subset="rings").fillna(means)
    coefficients = fit_least_squares(matrix(train, SHELLFISH_MEASUREMENTS), train.rings)
    column_types = {
        **dict.fromkeys(SHELLFISH_MEASUREMENTS, "DOUBLE"),
        "rings": "INTEGER",
    }
    incoming = select(
        tables_dir,
        f"WITH {PARSED_LINES_CTES} {typed_records_sql('shellfish', column_types)}",
    )
    predictions = (
        add_intercept(matrix(incoming.fillna(means), SHELLFISH_MEASUREMENTS))
        @ coefficients
    )
    expected = columns_to_rows(
        incoming.line_id,
        incoming.rings,
        incoming[list(SHELLFISH_MEASUREMENTS)].isna().sum(axis=1),
        predictions,
    )
    assert_rows(runs.inference_run(spark, tables_dir), expected, tolerance=1e-7)


def test_linear_cross_validation_refits_pipeline_per_fold(spark, tables_dir):
    shellfish = load_abalone(tables_dir).dropna(subset="rings")
    values = matrix(shellfish, SHELLFISH_MEASUREMENTS)
    rings = shellfish.rings.to_numpy(float)
    fold_metrics = []
    for fold in range(5):
        is_test = shellfish.row_id.to_numpy() % 5 == fold
        imputed = np.where(
            np.isnan(values), np.nanmedian(values[~is_test], axis=0), values
        )
        clipped = np.clip(
            imputed, *np.quantile(imputed[~is_test], [0.01, 0.99], axis=0)
        )
        errors = (
            add_intercept(clipped[is_test])
            @ fit_least_squares(clipped[~is_test], rings[~is_test])
            - rings[is_test]
        )
        fold_metrics.append(
            (fold, (~is_test).sum(), is_test.sum(), np.square(errors).mean())
        )
    fold_mses = [row[3] for row in fold_metrics]
    expected = [
        (*row, np.mean(fold_mses), np.std(fold_mses, ddof=1)) for row in fold_metrics
    ]
    assert_rows(
        validation.cross_validate_linear(spark, tables_dir), expected, tolerance=1e-8
    )


def valid_machine_features(machines: pd.DataFrame) -> np.ndarray:
    values = matrix(machines, MACHINE_FEATURES)
    return np.where(values >= [1, 1, 1, 0, 0, 0], values, np.nan)


def test_train_model_reports_all_fitted_parameters(spark, sf_dir):
    train = select(sf_dir, f"FROM machines WHERE {VALID_TRAIN_ROW_FILTER}")
    values = valid_machine_features(train)
    has_label = train.prp.notna().to_numpy()
    means = np.nanmean(values, axis=0)
    centred = np.nan_to_num(values - means)
    stddevs = centred.std(axis=0, ddof=1)
    intercept, *weights = fit_least_squares(
        (centred / stddevs)[has_label], train.prp[has_label]
    )
    fitted_stats = {
        ("impute", "mean"): means,
        ("finish", "mean"): means,
        ("finish", "sd"): stddevs,
    }
    expected = [
        (component, feature, param, value)
        for (component, param), param_values in {
            **fitted_stats,
            ("model", "coefficient"): weights,
        }.items()
        for feature, value in zip(MACHINE_FEATURES, param_values)
    ]
    assert_rows(
        models.train_model(spark, sf_dir),
        [*expected, ("model", "intercept", "coefficient", intercept)],
    )


def test_inference_job_trains_on_incoming_records_and_scores_machines_table(
    spark, sf_dir
):
    records_sql = typed_records_sql(
        "machines", dict.fromkeys((*MACHINE_FEATURES, "prp"), "INTEGER")
    )
    train = select(
        sf_dir,
        f"WITH {PARSED_LINES_CTES} FROM ({records_sql}) WHERE {VALID_TRAIN_ROW_FILTER}",
    )
    means = np.nanmean(valid_machine_features(train), axis=0)
    labelled, machines = train.dropna(subset="prp"), select(sf_dir, "FROM machines")
    coefficients = fit_least_squares(
        np.nan_to_num(valid_machine_features(labelled) - means), labelled.prp
    )
    predictions = (
        add_intercept(np.nan_to_num(valid_machine_features(machines) - means))
        @ coefficients
    )
    assert_rows(
        runs.inference_job(spark, sf_dir),
        columns_to_rows(machines.row_id, machines.prp, predictions),
        1e-8,
    )


def test_feature_job_produces_finite_standardized_vectors(spark, tables_dir):
    prepared = features.feature_job(spark, tables_dir).toPandas()
    expected = select(
        tables_dir,
        f"FROM shellfish WHERE {SPLIT_EXPR} <> 'train' OR coalesce(rings BETWEEN 1 AND 29, true)",
    )
    assert sorted(prepared.row_id) == sorted(expected.row_id)
    assert np.isfinite(np.stack(prepared.features)).all()
    train = np.stack(prepared[prepared.split == "train"].features)
    assert train.mean(axis=0) == pytest.approx(np.zeros(9), abs=1e-9)
    assert train.std(axis=0, ddof=1) == pytest.approx(np.ones(9))


def test_pca_projection_matches_svd(spark, tables_dir):
    shellfish = load_abalone(tables_dir)
    train = matrix(
        shellfish[shellfish.split == "train"].dropna(subset=SHELLFISH_MEASUREMENTS),
        SHELLFISH_MEASUREMENTS,
    )
    components = np.linalg.svd(train - train.mean(axis=0), full_matrices=False).Vh[:3]
    components *= np.sign(components[range(3), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    projected = (
        matrix(shellfish, SHELLFISH_MEASUREMENTS) - train.mean(axis=0)
    ) @ components.T
    assert_rows(
        transforms.project_pca(spark, tables_dir),
        columns_to_rows(shellfish.row_id, *projected.T),
        1e-7,
    )


def test_logistic_probabilities_match_newton_solution(spark, tables_dir):
    biopsies = select(tables_dir, f"SELECT *, {SPLIT_EXPR} AS split FROM biopsies")
    train = biopsies[
        (biopsies.split == "train") & biopsies.diagnosis.isin([2, 4])
    ].dropna(subset=BIOPSY_SCORES)
    design = add_intercept(matrix(train, BIOPSY_SCORES))
    is_malignant = (train.diagnosis == 4).to_numpy(float)
    penalty = np.diag([0] + [0.01] * 9)
    weights = np.zeros(10)
    for _ in range(400):
        p = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (p - is_malignant) / len(p) + penalty @ weights
        weights -= 0.25 * np.linalg.solve(
            (design.T * p * (1 - p)) @ design / len(p) + penalty, gradient
        )
    probability = (
        1 + np.tanh(add_intercept(matrix(biopsies, BIOPSY_SCORES)) @ weights / 2)
    ) / 2
    expected = columns_to_rows(
        biopsies.row_id,
        probability,
        [None if np.isnan(p) else 2 + 2 * (p > 0.5) for p in probability],
    )
    assert_rows(models.linear_classifier(spark, tables_dir), expected, tolerance=1e-5)


def test_discriminant_posteriors_match_gaussian_reference(spark, tables_dir):
    shellfish = load_abalone(tables_dir)
    train = shellfish[shellfish.split == "train"].dropna(
        subset=[*SHELLFISH_MEASUREMENTS, "rings"]
    )
    class_groups = [
        matrix(group, SHELLFISH_MEASUREMENTS)
        for _, group in train.groupby("ring_class")
    ]
    precision = np.linalg.inv(
        sum(np.cov(group.T) * (len(group) - 1) for group in class_groups)
        / (len(train) - 3)
    )
    means = np.array([group.mean(axis=0) for group in class_groups])
    priors = [len(group) for group in class_groups]
    scores = matrix(shellfish, SHELLFISH_MEASUREMENTS) @ precision @ means.T
    scores += np.log(priors) - (means @ precision * means).sum(axis=1) / 2
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = [
        None if np.isnan(p) else label
        for p, label in zip(posterior, scores.argmax(axis=1))
    ]
    assert_rows(
        models.discriminant_classifier(spark, tables_dir),
        columns_to_rows(shellfish.row_id, predictions, posterior),
        1e-8,
    )


def fit_reference_tree(rows: list[tuple], depth: int):
    """Fit a decision tree and return a function mapping feature codes to their leaf's label counts.

    Each row holds its feature codes followed by its label.
    """

    def weighted_entropy(subset: list[tuple]) -> float:
        return -sum(
            n * np.log2(n / len(subset))
            for n in Counter(row[-1] for row in subset).values()
        )

    best_gain, best_split = 1e-12, None
    for feature in range(len(rows[0]) - 1 if depth else 0):
        for threshold in range(3):
            subsets = [
                [row for row in rows if (row[feature] > threshold) == is_above]
                for is_above in (False, True)
            ]
            gain = (weighted_entropy(rows) - sum(map(weighted_entropy, subsets))) / len(
                rows
            )
            if gain > best_gain + (1e-12 if best_split else 0):
                best_gain, best_split = gain, (feature, threshold, subsets)
    if best_split is None:
        counts = Counter(row[-1] for row in rows)
        return lambda codes: counts
    subtrees = [fit_reference_tree(subset, depth - 1) for subset in best_split[2]]
    return lambda codes: subtrees[int(codes[best_split[0]] > best_split[1])](codes)


def test_decision_tree_matches_recursive_reference(spark, tables_dir):
    columns = (*CAR_FEATURES, "acceptability")
    cars = select(
        tables_dir,
        f"SELECT row_id, {SPLIT_EXPR} AS split, {expand_template(CAR_CODE_TEMPLATE, columns)} FROM cars",
    )
    get_leaf_counts = fit_reference_tree(
        matrix(cars[cars.split == "train"].dropna(), columns).tolist(), depth=5
    )
    expected = []
    for key, codes in zip(cars.row_id, matrix(cars, CAR_FEATURES)):
        counts = get_leaf_counts(codes)
        label = min(counts, key=lambda code: (-counts[code], code))
        prediction = ["unacc", "acc", "good", "vgood"][int(label)], counts[
            label
        ] / counts.total()
        expected.append(
            (key, None, None) if np.isnan(codes).any() else (key, *prediction)
        )
    assert_rows(models.tree_classifier(spark, tables_dir), expected)


def test_mlp_is_at_least_as_accurate_as_nearest_centroid(spark, sf_dir):
    shellfish = load_abalone(sf_dir)
    scored = shellfish.merge(
        models.mlp_classifier(spark, sf_dir).drop("ring_class").toPandas(), on="row_id"
    )
    assert len(scored) == len(shellfish)
    assert (
        scored.prediction.isna()
        == scored[list(SHELLFISH_MEASUREMENTS)].isna().any(axis=1)
    ).all()
    assert scored.confidence.dropna().between(1 / 3, 1).all()
    complete_rows = scored.dropna(subset=[*SHELLFISH_MEASUREMENTS, "rings"])
    train = complete_rows[complete_rows.split == "train"]
    holdout = complete_rows[complete_rows.split != "train"]
    assert (
        holdout.prediction == holdout.ring_class
    ).mean() >= nearest_centroid_accuracy(train, holdout)


def test_benchmark_models_are_ranked_and_competitive_with_nearest_centroid(
    spark, sf_dir
):
    complete_rows = load_abalone(sf_dir).dropna(
        subset=[*SHELLFISH_MEASUREMENTS, "rings"]
    )
    n_train = 3133 * len(complete_rows) // 4177
    train = complete_rows[:n_train]
    test = complete_rows[n_train:]
    results = (
        validation.ring_class_benchmark(spark, sf_dir)
        .toPandas()
        .sort_values("model_rank")
    )
    assert set(results.model) == {
        "null_model",
        "knn",
        "tree",
        "discriminant",
        "network",
    }
    assert list(results.model) == list(
        results.sort_values(["accuracy", "model"], ascending=[False, True]).model
    )
    assert set(zip(results.n_train, results.n_test)) == {(len(train), len(test))}
    assert list(results.null_accuracy) == pytest.approx(
        [(test.ring_class == train.ring_class.mode()[0]).mean()] * 5
    )
    assert (
        results[results.model != "null_model"].accuracy.min()
        >= nearest_centroid_accuracy(train, test) - 0.06
    )


def test_predict_classifies_unlabelled_biopsies_accurately(spark, sf_dir):
    biopsies = select(
        sf_dir, f"SELECT row_id, diagnosis, {SPLIT_EXPR} AS split FROM biopsies"
    )
    scored = biopsies.merge(models.predict(spark, sf_dir).toPandas(), on="row_id")
    assert len(scored) == len(biopsies) and scored.prediction.isin([2, 4]).all()
    holdout = scored[scored.split != "train"].dropna()
    assert (holdout.prediction == holdout.diagnosis).mean() > 0.9


def test_stratified_cross_validation_tests_every_biopsy_once(spark, sf_dir):
    n_labelled = len(select(sf_dir, "FROM biopsies WHERE diagnosis IN (2, 4)"))
    folds = validation.cross_validate(spark, sf_dir).toPandas()
    assert folds.n_test.sum() == n_labelled and set(folds.n_train + folds.n_test) == {
        n_labelled
    }
    assert folds.accuracy.min() > 0.9
    assert list(folds.sd_accuracy) == pytest.approx([folds.accuracy.std()] * 5)


@pytest.fixture(scope="module")
def toy(frame):
    points = np.random.default_rng(11).integers(0, 12, (300, 2)).tolist()
    rows = [
        (key, x * 1.0, y * 1.0, 7 if x + y > 11 else 3)
        for key, (x, y) in enumerate(points)
    ]
    return frame(
        TOY_SCHEMA,
        [*rows, (-1, None, 1.0, 3), (-2, float("nan"), 1.0, 7), (-3, 1.0, 1.0, None)],
    )


@pytest.mark.parametrize(
    "learner",
    [
        LeastSquares(),
        LogisticClassifier(),
        LogisticClassifier(softmax=True, max_iterations=3),
        RidgeRegressor(),
        LinearDiscriminant(),
        DecisionTree(max_depth=3),
        NeuralNetwork(max_iterations=5),
        KnnClassifier(),
        KnnRegressor(gamma=0.5),
        TypicalInstanceClassifier(per_class=2),
        MllibLearner(RandomForestClassifier, {"numTrees": 3, "seed": 1}),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_save_load_round_trip_preserves_predictions(spark, toy, location, learner):
    fitted = learner.fit(toy, XY_ROLES)
    save_state(fitted, Snapshots(location))
    loaded = load_state(Snapshots(location))
    predictions = to_sorted_rows(loaded.predict(toy.drop("label")), "key", "prediction")
    assert predictions == to_sorted_rows(fitted.predict(toy), "key", "prediction")
    assert [key for key, prediction in predictions if prediction is None] == [-2, -1]
    assert to_sorted_rows(loaded.describe(spark)) == to_sorted_rows(
        fitted.describe(spark)
    )
    with pytest.raises(FitError):
        learner.fit(toy.where("key < 0"), XY_ROLES)


@pytest.mark.parametrize("left_out", ["_manifest.json", "*.parquet"])
def test_incomplete_export_fails_to_load(toy, location, left_out):
    save_state(KnnClassifier().fit(toy, XY_ROLES), Snapshots(location / "whole"))
    shutil.copytree(
        (location / "whole").path,
        (location / "part").path,
        ignore=shutil.ignore_patterns(left_out),
    )
    with pytest.raises(NotSavedError):
        load_state(Snapshots(location / "part"))


def test_least_squares_handles_constant_and_collinear_features(frame):
    df = frame(
        "a double, twice double, same double, y double",
        [(a, 2 * a, 0.1, 3 * a + 1) for a in (1.0, 2.5, 7.0)],
    )
    model = LeastSquares().fit(df, Roles(["a", "twice", "same"], "y"))
    assert_rows(model.predict(df).select("prediction"), df.select("y").collect())
    single_row_model = LeastSquares().fit(df.where("a = 1"), Roles(["a", "twice"], "y"))
    assert (single_row_model.intercept, single_row_model.weights) == (4.0, [0.0, 0.0])


def test_least_squares_ignores_rounding_error_in_collinear_feature(spark):
    df = spark.range(500).select((F.rand(1) + 1e6).alias("a"), F.randn(2).alias("y"))
    model = LeastSquares().fit(
        df.withColumn("third", F.col("a") / 3), Roles(["a", "third"], "y")
    )
    assert np.abs(model.weights).max() < 5


def test_least_squares_is_numerically_stable_with_extreme_outlier(frame):
    rng = np.random.default_rng(14)
    values = np.vstack([rng.integers(0, 20, (200, 3)), np.full(3, 2**31 - 1)]) * 1.0
    target = values @ [1.0, -3.0, 2.0] + rng.normal(size=201)
    df = frame(
        "a double, b double, c double, y double",
        np.column_stack([values, target]).tolist(),
    )
    model = LeastSquares().fit(df, Roles(["a", "b", "c"], "y"))
    assert [model.intercept, *model.weights] == pytest.approx(
        fit_least_squares(values, target), rel=1e-6
    )


def test_discriminant_rejects_singular_covariance_without_shrinkage(toy):
    with pytest.raises(FitError, match="singular"):
        LinearDiscriminant().fit(toy.withColumn("y", F.col("x") / 3), XY_ROLES)
    with pytest.raises(FitError, match="singular"):
        LinearDiscriminant().fit(toy.withColumn("y", F.col("label") / 7), XY_ROLES)
    one_per_class_df = toy.where("key >= 0").dropDuplicates(["label"])
    assert LinearDiscriminant(shrinkage=1e-9).fit(
        one_per_class_df, XY_ROLES
    ).classes.values == [3, 7]


def test_logistic_classifier_requires_two_classes_and_reports_convergence(toy):
    with pytest.raises(FitError, match="two classes"):
        LogisticClassifier().fit(toy.where("label = 3"), XY_ROLES)
    assert LogisticClassifier().fit(toy, XY_ROLES).converged
    assert not LogisticClassifier(max_iterations=2).fit(toy, XY_ROLES).converged


def test_network_without_training_rows_predicts_uniform_probabilities(toy):
    model = NeuralNetwork(classes=(1, 2)).fit(toy, XY_ROLES)
    assert_rows(
        model.predict(toy).select("prediction", "confidence").distinct(),
        [(1, 0.5), (None, None)],
    )


def test_network_scoring_with_column_expressions_matches_mllib(toy):
    valid_df = XY_ROLES.usable(toy)
    classes = ClassLabels([3, 7], "int")
    layer_sizes = [2, 4, 3, 2]
    examples_df = to_mllib_examples(valid_df, XY_ROLES, classes)
    mllib_model = MultilayerPerceptronClassifier(
        featuresCol="_features", layers=layer_sizes, maxIter=5, seed=1
    ).fit(examples_df)
    model = NetworkModel(
        XY_ROLES.features,
        classes,
        unpack_layers(mllib_model.weights.toArray(), layer_sizes),
    )
    expected_df = mllib_model.transform(examples_df).select(
        F.array_max(vector_to_array("probability"))
    )
    assert_rows(model.predict(valid_df).select("confidence"), expected_df.collect())


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (models.mlp_classifier, "max(confidence)"),
        (models.predict, "min(confidence)"),
        (validation.cross_validate, "min(accuracy)"),
        (validation.ring_class_benchmark, "min(accuracy)"),
        (runs.training_job, "min(metric_value) FILTER (WHERE metric = 'accuracy')"),
        (
            runs.training_run_custom_model,
            "min(metric_value) FILTER (WHERE metric = 'within_one')",
        ),
    ],
)
def test_learners_without_exact_reference_handle_edge_case_tables(
    spark, awkward_dir, query, measure
):
    assert 0 < query(spark, awkward_dir).selectExpr(measure).first()[0] <= 1
