"""Split definitions and preparation pipelines for the six datasets."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame

from tablemill.operators.binning import BinByEdges
from tablemill.operators.domains import NullOutOfRange
from tablemill.operators.encoding import (
    CountUndeclared,
    EncodeCyclic,
    EncodeOrdinal,
    OneHotColumns,
    OneHotVector,
)
from tablemill.operators.extraction import DeriveFeatures
from tablemill.operators.missing import (
    CountMissing,
    DropMissing,
    FillMissing,
    MeanImputer,
    MedianImputer,
    ModeImputer,
)
from tablemill.operators.outliers import QuantileClipper, ZScoreOutliers
from tablemill.operators.preparation import Preparation
from tablemill.operators.scaling import (
    Log1p,
    MinMaxScaler,
    StandardScaler,
    TransformNumeric,
)
from tablemill.operators.splitting import CalendarSplit, before
from tablemill.sources.catalog import DatasetSpec
from tablemill.sources.tables import (
    BENIGN,
    MACHINE_FEATURES,
    MALIGNANT,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    VOTE_COLUMNS,
    WEATHER_FEATURES,
)

RECORDED_AT = "recorded_at"
VALIDATION_FROM = date(2023, 1, 1)
TEST_FROM = date(2024, 1, 1)
YEARLY_SPLIT = CalendarSplit(RECORDED_AT, VALIDATION_FROM, TEST_FROM)

# Constants from the dataset documentation: the biopsy score range, the vote levels, the inclusive upper ring
# counts of the first two age classes, the performance bin edges, and the two published train/test split ratios.
SCORE_RANGE = (1, 10)
VOTE_LEVELS = ("y", "n", "?")
RING_CLASS_EDGES = (8, 10)
PERFORMANCE_EDGES = (20, 100, 200, 300, 400, 500, 600)
SHELLFISH_TRAIN_SHARE = Fraction(3133, 4177)
BIOPSY_TRAIN_SHARE = Fraction(200, 369)

RING_CLASS_STEP = BinByEdges(
    {"rings": RING_CLASS_EDGES}, outputs={"rings": "ring_class"}
)

# Least squares configs for two datasets, each with custom stages, in the JSON config format.
LINEAR_CONFIGS = {
    "machines": {
        "name": "linear",
        "stages": [
            {"stage": "drop_unlabelled"},
            {"stage": "impute_median"},
            {"stage": "drop_quartile_outliers", "reach": 1.5},
            {"stage": "derive", "expressions": {"capacity": "mmax * chmax"}},
        ],
    },
    "shellfish": {
        "name": "linear",
        "stages": [
            {"stage": "drop_unlabelled"},
            {"stage": "impute_mean"},
            {"stage": "clip", "low": 0.01, "high": 0.99},
            {"stage": "standardize"},
            {"stage": "components", "components": 3},
            {"stage": "indicators", "levels": {"sex": ["F", "I", "M"]}},
        ],
    },
}
CAR_SOFTMAX_CONFIG = {
    "name": "linear",
    "settings": {"softmax": True, "penalty": 0.0005},
    "metrics": [
        "accuracy",
        "log_loss",
        "macro_f1",
        "precision",
        "recall",
        "f1",
        "confusion_matrix",
    ],
    "complete_rows": True,
    "valid_rows": True,
    "stages": [{"stage": "ordinal"}],
}
RING_TREE_CONFIG = {
    "name": "tree",
    "settings": {"max_depth": 10, "prune": True},
    "class_edges": RING_CLASS_EDGES,
    "prepare": False,
}
NAMED_MACHINES_CONFIG = {
    "name": "ridge",
    "settings": {"penalty": 10.0},
    "categories": ["vendor", "model_name"],
    "stages": [
        {"stage": "drop_unlabelled"},
        {"stage": "drop_missing"},
        {"stage": "standardize"},
    ],
}
FIRE_SELECTION_CONFIG = {
    "class_edges": [0, 1, 10, 100],
    "stages": [
        {"stage": "drop_unlabelled"},
        {
            "stage": "impute_constant",
            "columns": ["month_name", "day_name"],
            "value": "missing",
        },
        {"stage": "index", "columns": ["month_name", "day_name"]},
        {
            "stage": "bin_equal_frequency",
            "columns": WEATHER_FEATURES,
            "bins": 10,
            "fallback": [],
        },
        {"stage": "impute_constant", "columns": WEATHER_FEATURES, "value": -1},
        {"stage": "select", "keep": 5},
    ],
}


def split_by_year(df: DataFrame) -> DataFrame:
    """Assign the standard split: train before 2023, validation in 2023, test from 2024 on."""
    return YEARLY_SPLIT.assign(df)


def is_training_row() -> Column:
    return before(RECORDED_AT, VALIDATION_FROM)


def cars(spec: DatasetSpec) -> Preparation:
    """Ordinal-encode, then impute the mode, so that ties and all-null columns resolve to the lowest level."""
    return Preparation(
        {
            "encode": EncodeOrdinal(spec.levels([*spec.features, spec.label])),
            "count_missing": CountMissing(spec.features, "n_filled"),
            "impute": ModeImputer(spec.features),
            "first_level": FillMissing(
                {
                    name: 0
                    for name, levels in spec.levels(spec.features).items()
                    if levels
                }
            ),
            "label": DeriveFeatures({"label": spec.label}),
        }
    )


def biopsies() -> Preparation:
    """Scale the scores to [0, 1], treating out-of-range values as missing."""
    return Preparation(
        {
            "ranges": NullOutOfRange(dict.fromkeys(BIOPSY_SCORES, SCORE_RANGE)),
            "impute": MedianImputer(BIOPSY_SCORES),
            "normalize": MinMaxScaler(BIOPSY_SCORES),
            "label": DeriveFeatures(
                {
                    "malignant": f"CASE diagnosis WHEN {MALIGNANT} THEN 1 WHEN {BENIGN} THEN 0 END"
                }
            ),
        }
    )


def ballots() -> Preparation:
    """One-hot encode all votes into a single vector. ``?`` is a valid level, so nothing is imputed."""
    levels = dict.fromkeys(VOTE_COLUMNS, VOTE_LEVELS)
    return Preparation(
        {
            "encode": OneHotVector(levels, "features"),
            "count_invalid": CountUndeclared(levels, "n_invalid"),
        }
    )


def shellfish() -> Preparation:
    """Standardize the measurements, dropping outliers first so that data entry errors don't skew the scaler."""
    return Preparation(
        {
            "drop_unlabelled": DropMissing(["rings"]),
            "impute": MeanImputer(SHELLFISH_MEASUREMENTS, fallback=0.0),
            "drop_outliers": ZScoreOutliers(SHELLFISH_MEASUREMENTS),
            "encode": OneHotColumns(
                {f"sex_{sex.lower()}": ("sex", sex) for sex in ("F", "I", "M")}
            ),
            "discretize": RING_CLASS_STEP,
            "standardize": StandardScaler(SHELLFISH_MEASUREMENTS),
        }
    )


def machines() -> Preparation:
    """Clip and log-transform the features before standardizing, since they span several orders of magnitude."""
    return Preparation(
        {
            "ranges": NullOutOfRange(dict.fromkeys(MACHINE_FEATURES, (0, None))),
            "impute": MedianImputer(MACHINE_FEATURES, fallback=0.0),
            "clip": QuantileClipper(MACHINE_FEATURES),
            "transform": TransformNumeric(dict.fromkeys(MACHINE_FEATURES, Log1p())),
            "standardize": StandardScaler(MACHINE_FEATURES),
        }
    )


def build_cyclic_encoder(spec: DatasetSpec) -> EncodeCyclic:
    prefixes = {"month_name": "month", "day_name": "day"}
    return EncodeCyclic(spec.levels(prefixes), prefixes)


def fires(spec: DatasetSpec) -> Preparation:
    """Encode month and day cyclically, scale weather to [0, 1], and log-transform the long-tailed burned area."""
    return Preparation(
        {
            "encode": build_cyclic_encoder(spec),
            "ranges": NullOutOfRange(
                {**spec.ranges(WEATHER_FEATURES), "area": (0, None)}
            ),
            "impute": MeanImputer(WEATHER_FEATURES),
            "transform": TransformNumeric(
                {"area": Log1p()}, outputs={"area": "log_area"}
            ),
            "normalize": MinMaxScaler(WEATHER_FEATURES),
        }
    )
