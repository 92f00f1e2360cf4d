"""Tests for preprocessing stages on small hand-written datasets."""

import math

import pytest
from pyspark.sql import functions as F

from tablemill import Field, Preparation, load_state, save_state
from tablemill.errors import SizeLimitError
from tablemill.operators.binning import (
    BinByEdges,
    EqualFrequencyBinner,
    EqualWidthBinner,
)
from tablemill.operators.domains import DropViolations, NullOutOfRange
from tablemill.operators.encoding import (
    EncodeCyclic,
    EncodeOrdinal,
    IndexEncoder,
    IndicatorEncoder,
    OneHotEncoder,
)
from tablemill.operators.extraction import (
    AssembleVector,
    DeriveFeatures,
    PrincipalComponents,
)
from tablemill.operators.missing import (
    DropMissing,
    GroupMeanImputer,
    MeanImputer,
    MedianImputer,
    ModeImputer,
)
from tablemill.operators.outliers import (
    QuantileClipper,
    QuartileOutliers,
    ZScoreOutliers,
)
from tablemill.operators.scaling import (
    Affine,
    Log1p,
    MinMaxScaler,
    StandardScaler,
    TransformNumeric,
)
from tablemill.sources.storage import Snapshots
from tests.support import assert_rows, to_sorted_rows

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize(
    ("stage", "training", "new", "expected"),
    [
        (
            MeanImputer(["x"]),
            [1, 2, 3, 4, None],
            [None, NAN, -INF, 9],
            [2.5, 2.5, 2.5, 9.0],
        ),
        (MedianImputer(["x"]), [1, 2, 3, 400], [None], [2.5]),
        (MedianImputer(["x"], exact=False), [1, 2, 400, NAN, NAN], [None], [2.0]),
        (QuantileClipper(["x"], exact=False), [], [5], [5.0]),
        (MedianImputer(["x"]), [None], [None, 1], [None, 1.0]),
        (MeanImputer(["x"], fallback=0.0), [NAN], [None], [0.0]),
        (ModeImputer(["x"]), [2, 1, 2, 1], [NAN], [1.0]),
        (
            QuantileClipper(["x"], 0.25, 0.75),
            [0, 1, 2, 3, 4],
            [-9, 2, 9, None, INF],
            [1.0, 2.0, 3.0, None, None],
        ),
        (MinMaxScaler(["x"]), [0, 10], [15, -5, None], [1.5, -0.5, None]),
        (MinMaxScaler(["x"]), [0.1, 0.1, 0.1], [7, None], [0.0, None]),
        (StandardScaler(["x"]), [1, 3, 5], [7, NAN], [2.0, None]),
        (StandardScaler(["x"]), [0.1, 0.1, 0.1], [7, None], [0.0, None]),
        (
            BinByEdges({"x": (8, 10)}),
            [],
            [8, 9, 10, 11, None, NAN],
            [0, 1, 1, 2, None, None],
        ),
        (EqualWidthBinner(["x"]), [4, 4], [0, 4, 9], [0, 0, 0]),
        (EqualWidthBinner(["x"]), [0, 1], [0.1, 0.3, 0.5, -3, 3], [1, 2, 4, 0, 9]),
        (
            EqualFrequencyBinner(["x"], 4),
            [0, 0, 0, 0, 0, 1, 2, 3],
            [0, 0.5, 1, 2],
            [0, 1, 1, 2],
        ),
        (
            TransformNumeric({"x": Log1p()}),
            [],
            [-2, -1, 0, INF],
            [None, None, 0.0, None],
        ),
        (
            NullOutOfRange({"x": (0, None)}),
            [],
            [-1, 0, 1e308, INF, NAN],
            [None, 0.0, 1e308, None, None],
        ),
    ],
)
def test_numeric_stages(frame, stage, training, new, expected):
    fitted = stage.fit(frame("x double", [(value,) for value in training]))
    assert_rows(
        fitted.transform(frame("key int, x double", enumerate(new))),
        enumerate(expected),
    )


def test_constant_column_has_no_outliers(frame):
    detector = ZScoreOutliers(["x"]).fit(frame("x double", [(0.1,)] * 3))
    assert (
        detector.outlying_cells(frame("key int, x double", [(1, 1e9)]), "key").count()
        == 0
    )


def test_encoders_handle_unseen_categories(frame):
    train_df = frame("x string", [("b",), ("b",), ("a",), (None,)])
    test_df = frame("key int, x string", enumerate(["a", "b", "new", None]))
    assert_rows(
        EncodeOrdinal({"x": ("a", "b")}).transform(test_df),
        enumerate([0, 1, None, None]),
    )
    assert_rows(
        IndexEncoder(["x"]).fit(train_df).transform(test_df),
        enumerate([1, 0, -1, None]),
    )
    one_hot_df = OneHotEncoder("x", "hot").fit(train_df).transform(test_df)
    assert_rows(one_hot_df.drop("x"), enumerate([[1, 0], [0, 1], [0, 0], [0, 0]]))
    indicator_df = IndicatorEncoder(["x"]).fit(train_df).transform(test_df)
    assert_rows(
        indicator_df.select("key", "x_0", "x_1"),
        [(0, 1, 0), (1, 0, 1), (2, 0, 0), (3, 0, 0)],
    )
    with pytest.raises(SizeLimitError):
        IndicatorEncoder(["x"], max_levels=1).fit(train_df)


@pytest.mark.parametrize("inline_levels", [2, 100])
def test_index_encoding_round_trips_with_inlined_or_joined_vocabulary(
    frame, inline_levels
):
    train_df = frame(
        "x string", [(text,) for text in ["\U0001f600", "￮", "", "z", "z", "Z"]]
    )
    encoder = IndexEncoder(
        ["x"], outputs={"x": "index"}, inline_levels=inline_levels
    ).fit(train_df)
    indexed_df = encoder.transform(
        train_df.distinct().union(frame("x string", [("new",), (None,)]))
    )
    seen_rows = [
        (text, index, text)
        for index, text in enumerate(["z", "", "Z", "￮", "\U0001f600"])
    ]
    assert_rows(
        encoder.decode(indexed_df, "x", "index", "back"),
        [*seen_rows, ("new", -1, None), (None, None, None)],
    )


def test_cyclic_encoding_places_last_level_next_to_first(frame):
    encoded_df = EncodeCyclic({"x": tuple("nesw")}).transform(
        frame("x string", [("n",), ("w",), ("N",)])
    )
    assert_rows(encoded_df, [("n", 0.0, 1.0), ("w", -1.0, 0.0), ("N", None, None)])


@pytest.fixture(scope="module")
def readings(frame):
    train_rows = [
        (key, "train", f"site{key % 5}", float(key % 7), float(key % 11))
        for key in range(60)
    ]
    edge_cases = [
        (None, None, 1.0),
        ("site1", NAN, 2.0),
        ("site1", 1e6, 3.0),
        ("site9", 1.0, None),
    ]
    edge_rows = [
        (offset + i, split, *row)
        for offset, split in ((100, "train"), (200, "test"))
        for i, row in enumerate(edge_cases)
    ]
    return frame(
        "key int, split string, site string, x double, y double", train_rows + edge_rows
    )


PREPARATION_PIPELINE = Preparation(
    {
        "drop": DropMissing(["y"]),
        "impute": GroupMeanImputer(["x", "y"], by="site"),
        "fences": QuartileOutliers(["x"]),
        "known": DropViolations(
            [Field("site", "string", levels=tuple(f"site{i}" for i in range(5)))]
        ),
        "index": IndexEncoder(["site"], inline_levels=2),
        "shift": TransformNumeric({"y": Affine(2.0, 1.0)}),
        "derive": DeriveFeatures({"product": "x * y"}),
        "scale": StandardScaler(["x", "y"]),
        "pca": PrincipalComponents(["x", "y", "product"], 1),
        "assemble": AssembleVector(["site", "pc1"]),
    }
)


@pytest.fixture(scope="module")
def fitted(readings):
    return PREPARATION_PIPELINE.fit(readings.where("split = 'train'"))


def test_drops_only_training_rows(readings, fitted):
    assert [key for (key,) in to_sorted_rows(fitted.prepare(readings), "key")] == [
        *range(60),
        *range(200, 204),
    ]
    assert fitted.transform(readings).count() == readings.count()


def test_audit_reports_counts_after_each_stage(readings, fitted):
    audit_df = fitted.audit(readings, ["x", "y"]).where(F.col("step") <= 3)
    counts = {
        "train": [(63, 2), (63, 0), (60, 0)],
        "test": [(4, 3), (4, 0), (4, 0)],
        "validation": [(0, 0)] * 3,
    }
    stages = {1: "drop", 2: "impute", 3: "fences"}
    assert_rows(
        audit_df,
        [
            (i, split, name, *counts[split][i - 1])
            for i, name in stages.items()
            for split in counts
        ],
    )


def test_loaded_pipeline_matches_fitted_pipeline(spark, readings, fitted, location):
    save_state(fitted, Snapshots(location))
    loaded = load_state(Snapshots(location))
    assert to_sorted_rows(loaded.transform(readings)) == to_sorted_rows(
        fitted.transform(readings)
    )
    assert to_sorted_rows(loaded.describe(spark)) == to_sorted_rows(
        fitted.describe(spark)
    )
    assert all(
        location.path in path for path in loaded.transform(readings).inputFiles()
    )
