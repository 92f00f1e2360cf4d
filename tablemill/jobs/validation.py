"""Model validation and hyperparameter tuning: holdouts, cross-validation, grid search and successive halving."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.execution import parallel_map, create_local_df, union_all
from tablemill.models.base import SETTING, Model, MultiHoldoutLearner
from tablemill.operators.metrics import build_metric_columns, score
from tablemill.operators.preparation import MultiHoldoutStage
from tablemill.operators.splitting import (
    FOLD,
    TRAIN,
    VALIDATION,
    CalendarSplit,
    fold_by_key,
    filter_split,
    stack_holdouts,
)
from tablemill.plans.model_plan import ModelPlan

SETTING_RANK = "setting_rank"


def validate_holdout(
    df: DataFrame, plan: ModelPlan, calendar: CalendarSplit | None = None
) -> DataFrame:
    """Fit on the training split and score on the validation split. Passing ``calendar`` avoids reading test rows."""
    trained_model = plan.fit(filter_split(df, TRAIN, calendar))
    return score(
        trained_model.predict(filter_split(df, VALIDATION, calendar)),
        plan.roles.label,
        plan.metrics,
    )


def score_holdouts(
    df: DataFrame,
    plan: ModelPlan,
    train_filters: Mapping[int, Column],
    holdout_col: str,
) -> DataFrame:
    """Refit the whole plan on each holdout's training rows and score it on the remaining rows.

    ``train_filters`` maps each holdout ID to a non-null predicate that selects its training rows. The result has
    the ID in ``holdout_col``, then ``n_train``, ``n_test`` and the metrics, which are null if either count is 0.
    The fits share scans if the learner and all stages support it; otherwise they run in parallel. All holdouts are
    scored in a single job.
    """
    spark = df.sparkSession
    n_total, *train_counts = df.agg(
        F.count("*"), *map(F.count_if, train_filters.values())
    ).first()
    sizes = [
        (holdout_id, n_train, n_total - n_train)
        for holdout_id, n_train in zip(train_filters, train_counts)
    ]
    sizes_df = create_local_df(
        spark, sizes, f"{holdout_col} int, n_train bigint, n_test bigint"
    )

    valid_filters = {
        holdout_id: train_filters[holdout_id]
        for holdout_id, n_train, n_test in sizes
        if n_train and n_test
    }
    if not valid_filters:
        return sizes_df.withColumns(
            dict.fromkeys(plan.metrics, F.lit(None).cast("double"))
        )
    combined_df = union_all(
        [sizes_df, _predict_holdout(df, plan, valid_filters, holdout_col)]
    )
    count_exprs = [
        F.max(count_col).alias(count_col) for count_col in ("n_train", "n_test")
    ]
    return combined_df.groupBy(holdout_col).agg(
        *count_exprs, *build_metric_columns(plan.metrics, plan.roles.label)
    )


def _predict_holdout(
    df: DataFrame,
    plan: ModelPlan,
    train_filters: Mapping[int, Column],
    holdout_col: str,
) -> DataFrame:
    def fit_and_predict(holdout_id: int) -> DataFrame:
        predictions_df = plan.fit(df.where(train_filters[holdout_id])).predict(
            df.where(~train_filters[holdout_id])
        )
        return predictions_df.select(
            F.lit(holdout_id).alias(holdout_col), *plan.scored_columns
        )

    stages = plan.preparation.stages.values()
    if not (
        isinstance(plan.learner, MultiHoldoutLearner)
        and all(isinstance(stage, MultiHoldoutStage) for stage in stages)
    ):
        return union_all(parallel_map(df.sparkSession, fit_and_predict, train_filters))
    stacked_df, holdouts = stack_holdouts(df, list(train_filters.values()))
    for stage in stages:
        stacked_df = stage.fit_and_apply_each(stacked_df, holdouts)
    predictions_df = plan.learner.fit_and_predict_each(stacked_df, plan.roles, holdouts)
    return predictions_df.select(
        holdouts.own(train_filters).cast("int").alias(holdout_col), *plan.scored_columns
    )


def cross_validate(df: DataFrame, plan: ModelPlan, n_folds: int) -> DataFrame:
    """Score each ``fold`` with :func:`score_holdouts`, omitting folds with an empty training or test set."""
    scores_df = score_holdouts(
        df, plan, {fold: F.col(FOLD) != fold for fold in range(n_folds)}, FOLD
    )
    return scores_df.where((F.col("n_train") > 0) & (F.col("n_test") > 0))


@dataclass(frozen=True)
class TuningResult:
    """The fitted models, indexed by ``setting_no``, and their validation ranking."""

    models: list[Model]
    ranking: DataFrame


def tune(
    plan: ModelPlan, train_df: DataFrame, validation_df: DataFrame, decimals: int = 15
) -> TuningResult:
    """Fit every setting in the plan's hyperparameter grid on prepared rows and rank them by the plan's first metric.

    The ranking has ``setting_no``, one column per hyperparameter, ``n_validation``, the metrics and ``setting_rank``.
    Scores are compared after rounding to ``decimals`` places, and ties go to the earlier setting.
    """
    if plan.halving:
        return _tune_by_successive_halving(plan, train_df, validation_df, decimals)
    settings = plan.settings()
    fitted_models = plan.learner.fit_grid(settings, train_df, plan.roles)
    learners = map(plan.learner.with_setting, settings)
    models = [
        learner.refine(model, validation_df, plan.roles)
        for learner, model in zip(learners, fitted_models)
    ]
    return TuningResult(
        models,
        _score_models(plan, dict(enumerate(models)), validation_df).select(
            "*", _setting_rank(plan, decimals)
        ),
    )


def _score_models(
    plan: ModelPlan, models: Mapping[int, Model], validation_df: DataFrame
) -> DataFrame:
    """Score models keyed by ``setting_no``, returning that key, the hyperparameters, ``n_validation`` and the metrics."""
    predictions_df = plan.learner.predict_grid(
        list(models.values()), validation_df
    ).withColumn("_row", F.lit(True))
    model_indices_df = create_local_df(
        validation_df.sparkSession,
        [(index,) for index in range(len(models))],
        f"{SETTING} int",
    )
    scores_df = (
        union_all(
            [
                predictions_df.select(SETTING, "_row", *plan.scored_columns),
                model_indices_df,
            ]
        )
        .groupBy(F.get(F.lit(list(models)), SETTING).alias(SETTING))
        .agg(
            F.count("_row").alias("n_validation"),
            *build_metric_columns(plan.metrics, plan.roles.label),
        )
    )
    param_cols = [
        F.get(F.lit([setting[name] for setting in plan.settings()]), SETTING).alias(
            name
        )
        for name in plan.grid
    ]
    return scores_df.select(SETTING, *param_cols, "n_validation", *plan.metrics)


def _tune_by_successive_halving(
    plan: ModelPlan, train_df: DataFrame, validation_df: DataFrame, decimals: int
) -> TuningResult:
    """Tune by successive halving (Jamieson and Talwalkar, 2016) over iterations; every fit uses all training rows.

    Settings promoted from a rung resume training where they stopped, and those in the final rung run to convergence.
    The ranking adds each setting's last ``rung``, ``iterations`` and ``converged``, and ranks by rung, then by score.
    """
    settings = plan.settings()
    factor = plan.halving.factor
    fits = plan.learner.begin(
        [plan.learner.with_setting(setting) for setting in settings],
        train_df,
        plan.roles,
    )
    candidates, results = list(range(len(settings))), {}
    for rung in itertools.count():
        is_final = len(candidates) <= factor
        fits.advance(
            candidates, math.inf if is_final else plan.halving.iterations * factor**rung
        )
        models = {setting_no: fits.model(setting_no) for setting_no in candidates}
        scores_df = _score_models(plan, models, validation_df)
        ranked_rows = sorted(
            scores_df.select(_setting_rank(plan, decimals), "*").collect()
        )
        for _, setting_no, *rest in ranked_rows:
            results[setting_no] = (
                setting_no,
                *rest,
                rung,
                models[setting_no].iterations,
                models[setting_no].converged,
            )
        if is_final or all(model.converged for model in models.values()):
            break
        candidates = [
            row[SETTING] for row in ranked_rows[: math.ceil(len(candidates) / factor)]
        ]

    schema = f"{scores_df.schema.toDDL()}, rung int, iterations int, converged boolean"
    ranking_df = create_local_df(
        train_df.sparkSession, results.values(), schema
    ).select("*", _setting_rank(plan, decimals, "rung"))
    return TuningResult(
        [fits.model(setting_no) for setting_no in range(len(settings))], ranking_df
    )


def score_settings_by_fold(plan: ModelPlan, train_df: DataFrame) -> DataFrame:
    """Return the :func:`tune` ranking for each ``fold`` of the raw training rows, refitting preprocessing per fold."""
    folds_df = fold_by_key(train_df, plan.roles.key, plan.folds)
    folds = sorted(fold for (fold,) in folds_df.select(FOLD).distinct().collect())
    if len(folds) < 2:
        raise FitError("tuning needs rows in at least two folds")

    def tune_fold(fold: int) -> DataFrame:
        preparation, prepared_df = plan.preparation.fit_transform(
            folds_df.where(F.col(FOLD) != fold)
        )
        validation_df = preparation.transform(folds_df.where(F.col(FOLD) == fold))
        return tune(plan, prepared_df, validation_df).ranking.withColumn(
            FOLD, F.lit(fold)
        )

    return union_all(parallel_map(train_df.sparkSession, tune_fold, folds))


def rank_settings_across_folds(
    plan: ModelPlan, fold_scores_df: DataFrame, decimals: int = 15
) -> DataFrame:
    """Rank settings as in :func:`tune`, using unweighted metric means across folds, and add ``sd_<metric>`` columns."""
    means = [F.avg(name).alias(name) for name in plan.metrics]
    stddevs = [F.stddev_samp(name).alias(f"sd_{name}") for name in plan.metrics]
    # Use one sorted partition to fix the floating-point summation order, so equal scores give equal means.
    grouped = (
        fold_scores_df.coalesce(1)
        .sortWithinPartitions(FOLD)
        .groupBy(SETTING, *plan.grid)
    )
    summary_df = grouped.agg(
        F.sum("n_validation").alias("n_validation"), *stddevs, *means
    )
    return summary_df.select("*", _setting_rank(plan, decimals))


def _setting_rank(plan: ModelPlan, decimals: int, *leading_cols: str) -> Column:
    """Return a rank column ordered by ``leading_cols`` descending, then by the first metric, then by grid order."""
    metric_name, metric = next(iter(plan.metrics.items()))
    rounded_score = F.round(metric_name, decimals)
    metric_order = (
        rounded_score.desc_nulls_last()
        if metric.higher_is_better
        else rounded_score.asc_nulls_last()
    )
    return (
        F.row_number()
        .over(Window.orderBy(*map(F.desc, leading_cols), metric_order, SETTING))
        .alias(SETTING_RANK)
    )
