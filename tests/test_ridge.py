"""Tests for ridge regression on open-vocabulary categorical features against a dense closed-form solution."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tablemill import (
    DatasetSpec,
    Field,
    ModelConfig,
    Roles,
    load_state,
    save_state,
    select_model,
)
from tablemill.errors import ConfigError
from tablemill.execution import Materialized
from tablemill.models.ridge import RidgeRegressor
from tablemill.operators.sparse import SlotEncoder
from tablemill.queries import runs
from tablemill.queries.shared_sql import TRAINING_FILTER
from tablemill.sources.storage import Snapshots
from tablemill.sources.tables import MACHINE_FEATURES, Tables
from tests.support import assert_rows, to_sorted_rows, select
from tests.test_models import columns_to_rows, matrix, add_intercept

CATEGORICAL_COLUMNS = ["shop", "item", "clerk"]
SALES = DatasetSpec(
    "sales",
    "regression",
    (
        Field("size"),
        *(Field(name, "string", kind="nominal") for name in CATEGORICAL_COLUMNS),
        Field("price", role="label"),
    ),
)


def fit_dense_ridge(
    numeric: np.ndarray,
    categorical: pd.DataFrame,
    label: pd.Series,
    is_train,
    penalty: float,
):
    """Fit ridge on one-hot training categories; return each categorical column's per-row weights, then predictions."""
    blocks = [
        col.to_numpy()[:, None] == col[is_train].dropna().unique().astype(object)
        for _, col in categorical.items()
    ]
    design = np.hstack([add_intercept(numeric), *blocks])
    train_design = design[is_train]
    ridge = np.diag([0] + [penalty] * (design.shape[1] - 1))
    weights = np.linalg.solve(
        train_design.T @ train_design + ridge,
        train_design.T @ label[is_train].to_numpy(float),
    )
    block_weights = np.split(
        weights,
        np.cumsum([1 + numeric.shape[1], *(block.shape[1] for block in blocks)]),
    )[1:]
    return *(block @ w for block, w in zip(blocks, block_weights)), design @ weights


@pytest.fixture(scope="module")
def sales(frame):
    """Sales data with a third of the rows forced to one shop, values shared across categorical columns, and nulls."""
    rng = np.random.default_rng(41)
    codes = rng.integers(0, [6, 60, 3], (240, 3))
    codes[::3, 0] = 0
    pdf = pd.DataFrame(
        np.where(rng.random(codes.shape) < 0.05, None, codes.astype(str)),
        columns=CATEGORICAL_COLUMNS,
    )
    pdf["size"] = rng.normal(size=240) + 1000
    pdf["price"] = 3 * pdf["size"] + np.sin(codes) @ [5, 2, 1] + rng.normal(size=240)
    rows = columns_to_rows(pdf.index, *(pdf[name] for name in pdf))
    return pdf, frame(
        "key bigint, shop string, item string, clerk string, size double, price double",
        rows,
    )


def test_machines_training_run_matches_dense_solution(spark, tables_dir):
    machines = select(tables_dir, f"SELECT *, {TRAINING_FILTER} AS early FROM machines")
    features = matrix(machines, MACHINE_FEATURES)
    is_train = (machines.early & machines.prp.notna()).to_numpy() & ~np.isnan(
        features
    ).any(axis=1)
    standardized = (features - features[is_train].mean(axis=0)) / features[
        is_train
    ].std(axis=0, ddof=1)
    expected = fit_dense_ridge(
        standardized, machines[["vendor", "model_name"]], machines.prp, is_train, 10
    )
    assert_rows(
        runs.training_run_open_categories(spark, tables_dir),
        columns_to_rows(machines.row_id, *expected),
        1e-5,
    )


def test_reloaded_model_with_three_categorical_columns_matches_dense_solution(
    sales, location
):
    pdf, df = sales
    plan = select_model(ModelConfig("linear", {"penalty": 2.0}, prepare=False), SALES)
    save_state(plan.fit(df.where("key < 160")), Snapshots(location))
    loaded = load_state(Snapshots(location))
    expected = fit_dense_ridge(
        matrix(pdf, ["size"]), pdf[CATEGORICAL_COLUMNS], pdf.price, pdf.index < 160, 2.0
    )
    actual = loaded.predict(df.drop("price")).select(
        "key", *[f"{name}_weight" for name in CATEGORICAL_COLUMNS], "prediction"
    )
    assert_rows(actual, columns_to_rows(pdf.index, *expected), 1e-5)
    assert loaded.model.converged


def test_fit_resumes_with_broadcast_disabled(sales, monkeypatch):
    pdf, df = sales
    encoded_df = SlotEncoder(["shop"]).fit(df).transform(df)
    regressor = RidgeRegressor()
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", 0)
    fits = regressor.begin(
        [regressor, replace(regressor, max_iterations=1)],
        encoded_df,
        Roles([], "price", None, ["shop"]),
    )
    fits.advance([0], 1)
    assert (fits.model(0).iterations, fits.model(0).converged) == (1, False)
    fits.advance([0, 1])
    assert fits.model(0).converged and not fits.model(1).converged
    _, expected = fit_dense_ridge(
        matrix(pdf, []), pdf[["shop"]], pdf.price, pdf.index >= 0, 1.0
    )
    assert_rows(
        fits.model(0).predict(encoded_df).select("key", "prediction"),
        enumerate(expected),
        1e-7,
    )


def test_iterations_do_not_broadcast_high_cardinality_weights(spark, monkeypatch):
    item_expr = "IF(id % 8 = 0, 5, NULLIF(5 + id, 6)) AS item"
    shop_expr = "NULLIF(id % 6, 5) AS shop"
    df = spark.range(0, 80_000, 1, 4).selectExpr(
        item_expr, shop_expr, "sin(id) + id % 6 AS price"
    )
    broadcast_row_counts = []
    original_for_join = Materialized.for_join

    def for_join_spy(table: Materialized):
        broadcast_row_counts.append(table.count * table.fits_broadcast)
        return original_for_join(table)

    def fit_weights():
        fits = RidgeRegressor().begin(
            [RidgeRegressor()], df, Roles([], "price", None, ["shop", "item"])
        )
        fits.advance([0], 2)
        return fits.model(0).weights.rows

    monkeypatch.setattr(Materialized, "for_join", for_join_spy)
    shuffle_join_weights = fit_weights()
    assert sum(broadcast_row_counts) < 1000
    monkeypatch.setattr("tablemill.models.ridge._MAX_BROADCAST_SLOTS", 100_000)
    assert_rows(shuffle_join_weights, to_sorted_rows(fit_weights()))


def test_fit_handles_single_row_with_all_null_categorical_column(sales):
    single_row_df = (
        sales[1]
        .where("key = 1")
        .selectExpr("size", "string(NULL) AS shop", "item", "clerk", "7D AS price")
    )
    trained = select_model("ridge", SALES).fit(single_row_df)
    assert trained.model.converged and set(
        to_sorted_rows(trained.predict(sales[1]), "prediction")
    ) == {(7.0,)}


def test_rejects_external_estimate_as_categorical_feature(spark, sf_dir):
    with pytest.raises(ConfigError, match="erp"):
        select_model(
            ModelConfig("ridge", categories=["erp"]),
            Tables(spark, sf_dir).catalog["machines"],
        )
