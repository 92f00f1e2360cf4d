"""Check the physical plan properties that determine whether a query scales."""

import re

import pytest

from tablemill.queries import (
    cleaning,
    evaluation,
    features,
    models,
    profiles,
    splits,
    transforms,
    validation,
)
from tablemill.queries.inputs import load_prediction_log
from tablemill.sources.tables import Tables


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Provide a function that runs a query and returns the final physical plan of its last job."""

    def get_final_plan(query) -> str:
        result_df = query(spark, str(data_root / "sf0.001"))
        result_df.collect()
        result_df.explain()
        return re.sub(r"(?ms)^\+- == Initial Plan ==.*", "", capsys.readouterr().out)

    return get_final_plan


@pytest.fixture
def scans_of(spark, data_root):
    """Provide a function that runs a query and returns the pushed filters for each scan of a table across its jobs."""

    def get_pushed_filters(query, table: str) -> list[str]:
        status_store = spark._jsparkSession.sharedState().statusStore()

        def list_executions() -> list:
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            executions = status_store.executionsList()
            return [executions.apply(index) for index in range(executions.size())]

        previous_ids = {execution.executionId() for execution in list_executions()}
        query(spark, str(data_root / "sf0.01")).collect()
        plans = [
            execution.physicalPlanDescription()
            for execution in list_executions()
            if execution.executionId() not in previous_ids
        ]
        return re.findall(
            rf"Location: .*/{table}\.parquet\]\n(?:PushedFilters: (.*))?",
            "".join(plans),
        )

    return get_pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        cleaning.impute_median,
        cleaning.outliers_zscore,
        cleaning.domain_violations,
        transforms.bin_equal_frequency,
        transforms.project_pca,
        splits.split_random,
        splits.split_repeated,
        models.tree_classifier,
        models.discriminant_classifier,
    ],
)
def test_applying_fitted_state_avoids_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<row_id:bigint,rings:int>" in plan_of(
        transforms.bin_by_edges
    )
    assert "predicted_value" not in plan_of(evaluation.metric_accuracy)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (splits.with_row_key, 1),
        (profiles.class_conditionals, 1),
        (transforms.select_features, 1),
        (evaluation.metric_relative_deviation, 1),
        (evaluation.confusion_matrix, 3),
        (evaluation.metric_precision_recall, 3),
    ],
)
def test_reused_counts_are_computed_once(plan_of, query, scans):
    assert plan_of(query).count("FileScan") <= scans


@pytest.mark.parametrize(
    ("query", "table", "whole_scans"),
    [
        (features.feature_job_machines, "machines", 1),
        (features.feature_job_fires, "fires", 1),
        (validation.validate_holdout, "shellfish", 0),
        (validation.tune_grid, "shellfish", 0),
    ],
)
def test_fitting_and_validation_push_down_date_filters(
    scans_of, query, table, whole_scans
):
    scans = scans_of(query, table)
    assert (
        len(scans)
        > whole_scans
        == sum("LessThan(recorded_at" not in filters for filters in scans)
    )


def test_cross_validation_folds_share_scans(scans_of):
    assert 0 < len(scans_of(validation.cross_validate_linear, "shellfish")) <= 8


def test_metrics_for_all_datasets_scan_prediction_log_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: load_prediction_log(
            Tables(spark, data_dir)
        ).requested_metrics()
    )
    assert len(re.findall(r"FileScan parquet \[entry_id", plan)) == 1
