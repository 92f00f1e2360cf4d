"""Holdout validation, cross-validation, hyperparameter tuning and model comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, union_all
from tablemill.functions.hashing import md5_bucket
from tablemill.jobs import validation
from tablemill.jobs.runs import compare_on_holdout, train_on_table
from tablemill.jobs.workspace import Workspace
from tablemill.models.base import Learner, Roles
from tablemill.models.baselines import (
    NullClassifier,
    cross_validate_null_classifier,
    cross_validate_null_regressor,
)
from tablemill.models.linear import LeastSquares, LinearDiscriminant
from tablemill.models.neighbours import KnnClassifier, KnnRegressor
from tablemill.models.network import NeuralNetwork
from tablemill.models.tree import DecisionTree
from tablemill.operators.encoding import EncodeOrdinal
from tablemill.operators.metrics import PREDICTION, named_metrics, with_mean_and_sd
from tablemill.operators.missing import MeanImputer, MedianImputer
from tablemill.operators.outliers import QuantileClipper
from tablemill.operators.preparation import Preparation, Stage
from tablemill.operators.scaling import StandardScaler
from tablemill.operators.splitting import (
    FOLD,
    TRIAL,
    VALIDATION,
    assign_folds,
    fold_by_key,
    filter_split,
    split_ordered,
)
from tablemill.plans import recipes
from tablemill.plans.model_plan import ModelPlan
from tablemill.plans.registry import SLIGHT_SHRINKAGE, ModelConfig
from tablemill.queries.inputs import (
    DIAGNOSIS_ROLES,
    RING_CLASS_ROLES,
    RINGS_ROLES,
    get_complete_biopsies,
    get_diagnosed_biopsies,
    get_training_rows,
)
from tablemill.sources.tables import SHELLFISH_MEASUREMENTS, BIOPSY_SCORES, Tables

NUM_FOLDS = 5
NUM_TRIALS = 10
PENALTIES = tuple(10 ** (-step / 3) for step in range(18))


def validate_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a regression of rings on shell weight on the validation split. The test split is not read."""
    plan = ModelPlan(
        LeastSquares(),
        Roles(["shell_weight"], "rings"),
        named_metrics("mse", "rmse", "mae", "r2"),
    )
    return validation.validate_holdout(
        recipes.split_by_year(Tables(spark, sf_dir)["shellfish"]),
        plan,
        recipes.YEARLY_SPLIT,
    )


def cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return linear discriminant accuracy on biopsies over five stratified random folds, imputing within each fold."""
    biopsies_df = get_diagnosed_biopsies(Tables(spark, sf_dir)).select(
        "row_id", *BIOPSY_SCORES, "diagnosis"
    )
    folds_df = checkpoint(assign_folds(biopsies_df, "row_id", NUM_FOLDS, "diagnosis"))
    preparation = Preparation({"impute": MeanImputer(BIOPSY_SCORES, fallback=0.0)})
    plan = ModelPlan(
        LinearDiscriminant(SLIGHT_SHRINKAGE),
        DIAGNOSIS_ROLES,
        named_metrics("accuracy"),
        preparation,
    )
    return with_mean_and_sd(
        validation.cross_validate(folds_df, plan, NUM_FOLDS), "accuracy"
    )


def cross_validate_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate both baselines over five folds: majority-class accuracy on cars and mean-area MSE on fires."""
    tables = Tables(spark, sf_dir)
    car_scores_df = cross_validate_null_classifier(
        fold_by_key(tables["cars"], "row_id", NUM_FOLDS), "acceptability", NUM_FOLDS
    )
    fire_scores_df = cross_validate_null_regressor(
        fold_by_key(tables["fires"], "row_id", NUM_FOLDS), "area"
    )
    scores_by_dataset = {
        "cars": car_scores_df.withColumnsRenamed(
            {PREDICTION: "predicted_class", "accuracy": "score"}
        ),
        "fires": fire_scores_df.withColumnsRenamed(
            {PREDICTION: "predicted_value", "mse": "score"}
        ),
    }
    combined_df = union_all(
        df.withColumn("dataset", F.lit(name)) for name, df in scores_by_dataset.items()
    )
    scores_df = combined_df.select(
        "dataset",
        FOLD,
        "n_train",
        "n_test",
        "predicted_class",
        "predicted_value",
        "score",
    )
    return with_mean_and_sd(scores_df, "score", ["dataset"])


def cross_validate_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return least-squares MSE for rings over five folds. Median imputation and clipping are fitted within each fold."""
    stages = {
        "impute": MedianImputer(SHELLFISH_MEASUREMENTS, fallback=0.0),
        "clip": QuantileClipper(SHELLFISH_MEASUREMENTS),
    }
    plan = ModelPlan(
        LeastSquares(), RINGS_ROLES, named_metrics("mse"), Preparation(stages)
    )
    shellfish_df = fold_by_key(
        Tables(spark, sf_dir)["shellfish"].dropna(subset="rings"), "row_id", NUM_FOLDS
    )
    return with_mean_and_sd(
        validation.cross_validate(shellfish_df, plan, NUM_FOLDS), "mse"
    )


def cross_validate_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold accuracy gain of 5-NN over the null model on ordinal-encoded cars."""
    tables = Tables(spark, sf_dir)
    spec = tables.catalog["cars"]
    roles = Roles(spec.features, spec.label, "row_id")
    encoded_df = EncodeOrdinal(spec.levels([*spec.features, spec.label])).transform(
        tables["cars"]
    )
    cars_df = checkpoint(fold_by_key(roles.usable(encoded_df), "row_id", NUM_FOLDS))

    plan = ModelPlan(
        KnnClassifier(k=5, metric="manhattan"), roles, named_metrics("accuracy")
    )
    knn_scores_df = validation.cross_validate(
        cars_df, plan, NUM_FOLDS
    ).withColumnRenamed("accuracy", "knn_accuracy")
    baseline_scores_df = cross_validate_null_classifier(
        cars_df, spec.label, NUM_FOLDS
    ).withColumnRenamed("accuracy", "null_accuracy")
    joined_df = knn_scores_df.drop("n_train").join(
        baseline_scores_df.select(FOLD, "null_accuracy"), FOLD
    )
    return joined_df.withColumn("gain", F.col("knn_accuracy") - F.col("null_accuracy"))


def tune_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank twelve weighted k-NN regressor settings for rings on the 2023 validation split, sharing one neighbour search."""
    shellfish_df = RINGS_ROLES.usable(
        recipes.split_by_year(Tables(spark, sf_dir)["shellfish"])
    )
    grid = {"k": (1, 5, 15, 25), "gamma": (0, 100, 1000)}
    plan = ModelPlan(
        KnnRegressor(decimals=10, allow_empty=True),
        RINGS_ROLES,
        named_metrics("mse"),
        grid=grid,
    )
    tuning_result = validation.tune(
        plan,
        get_training_rows(shellfish_df),
        filter_split(shellfish_df, VALIDATION, recipes.YEARLY_SPLIT),
        decimals=8,
    )
    return tuning_result.ranking.select(*grid, "n_validation", "mse", "setting_rank")


def tune_successive_halving(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune a logistic regression for the age classes by successive halving over eighteen penalties.

    Returns each penalty with the last rung it reached, its iteration count and its validation loss at that rung.
    """
    config = ModelConfig(
        "linear",
        grid={"penalty": PENALTIES},
        halving={"iterations": 3, "factor": 3},
        metrics=["log_loss", "accuracy"],
        class_edges=recipes.RING_CLASS_EDGES,
    )
    tables = Tables(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    result = train_on_table(
        config, tables.catalog["shellfish"], tables["shellfish"], "row_id", workspace
    )
    return result.validation.select(
        "penalty", "rung", "iterations", "converged", *config.metrics, "setting_rank"
    )


def repeated_holdout_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 1-NN accuracy on biopsies over ten random holdouts. Splits use MD5 so other tools can reproduce them."""
    train_fraction = recipes.BIOPSY_TRAIN_SHARE

    def is_training_row(trial: int) -> Column:
        return (
            md5_bucket([F.lit(trial), F.col("row_id")], train_fraction.denominator)
            < train_fraction.numerator
        )

    plan = ModelPlan(KnnClassifier(k=1), DIAGNOSIS_ROLES, named_metrics("accuracy"))
    train_filters = {
        trial: is_training_row(trial) for trial in range(1, NUM_TRIALS + 1)
    }
    scores_df = validation.score_holdouts(
        get_complete_biopsies(Tables(spark, sf_dir)), plan, train_filters, TRIAL
    )
    return with_mean_and_sd(scores_df, "accuracy")


def ring_class_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank five classifiers for the three shellfish age classes using the same chronological train/test split."""
    shellfish_df = RING_CLASS_ROLES.usable(
        recipes.RING_CLASS_STEP.transform(Tables(spark, sf_dir)["shellfish"])
    )
    order_cols = [recipes.RECORDED_AT, "row_id"]
    split_df = split_ordered(
        shellfish_df.select(*order_cols, *SHELLFISH_MEASUREMENTS, "ring_class"),
        order_cols,
        recipes.SHELLFISH_TRAIN_SHARE,
    )
    run = Workspace.scratch(spark).run("ring-class-benchmark")

    def build_plan(learner: Learner, **stages: Stage) -> ModelPlan:
        return ModelPlan(
            learner, RING_CLASS_ROLES, named_metrics("accuracy"), Preparation(stages)
        )

    scaler = StandardScaler(SHELLFISH_MEASUREMENTS)
    plans = {
        "null_model": build_plan(NullClassifier()),
        "knn": build_plan(KnnClassifier(k=5, decimals=9), standardize=scaler),
        "tree": build_plan(DecisionTree()),
        "discriminant": build_plan(LinearDiscriminant(SLIGHT_SHRINKAGE)),
        "network": build_plan(NeuralNetwork(hidden=(5,)), standardize=scaler),
    }
    ranked_df = compare_on_holdout(
        run.table("split").write(split_df, ["split"]), plans, run
    )
    baseline_accuracy = F.max(
        F.when(F.col("model") == "null_model", F.col("accuracy"))
    ).over(Window.partitionBy())
    return ranked_df.select(
        "model",
        "n_train",
        "n_test",
        baseline_accuracy.alias("null_accuracy"),
        "accuracy",
        "model_rank",
    )
