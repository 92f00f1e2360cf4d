"""Build preparation stages by name from JSON-serializable config entries.

An entry such as ``{"stage": "clip", "high": 0.95}`` gives a stage name and its parameters. It applies to its
``columns`` if set, and otherwise to all features output by the preceding stages. Some stages add or replace features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from tablemill.errors import ConfigError
from tablemill.operators.binning import (
    BinByEdges,
    EqualFrequencyBinner,
    EqualWidthBinner,
)
from tablemill.operators.domains import NullOutOfRange
from tablemill.operators.encoding import (
    EncodeCyclic,
    EncodeOrdinal,
    IndexEncoder,
    OneHotColumns,
)
from tablemill.operators.extraction import (
    DeriveFeatures,
    FeatureSelector,
    PrincipalComponents,
)
from tablemill.operators.missing import (
    DropMissing,
    FillMissing,
    MeanImputer,
    MedianImputer,
    ModeImputer,
)
from tablemill.operators.outliers import (
    QuantileClipper,
    QuartileOutliers,
    ZScoreOutliers,
)
from tablemill.operators.preparation import Preparation, Stage
from tablemill.operators.scaling import (
    Log1p,
    MinMaxScaler,
    StandardScaler,
    TransformNumeric,
)
from tablemill.sources.catalog import DatasetSpec, validate_choice

# Stages that are constructed directly from their columns and parameters and don't change the feature list.
_IN_PLACE_STAGES = {
    "drop_missing": DropMissing,
    "impute_mean": MeanImputer,
    "impute_median": MedianImputer,
    "impute_mode": ModeImputer,
    "drop_zscore_outliers": ZScoreOutliers,
    "drop_quartile_outliers": QuartileOutliers,
    "clip": QuantileClipper,
    "bin_equal_width": EqualWidthBinner,
    "bin_equal_frequency": EqualFrequencyBinner,
    "index": IndexEncoder,
    "normalize": MinMaxScaler,
    "standardize": StandardScaler,
}
STAGE_NAMES = (
    *_IN_PLACE_STAGES,
    *(
        "drop_unlabelled",
        "null_out_of_range",
        "log1p",
        "ordinal",
        "cyclic",
        "indicators",
        "derive",
        "components",
    ),
    *("impute_constant", "bin_by_edges", "select"),
)


def build_preparation(
    spec: DatasetSpec,
    features: Sequence[str],
    stage_configs: Sequence[Mapping[str, Any]],
) -> tuple[Preparation, list[str]]:
    """Build a preparation pipeline from stage configs and return it with its output feature names."""
    stages, features = {}, list(features)
    for position, stage_config in enumerate(stage_configs, start=1):
        params = dict(stage_config)
        name = params.pop("stage", "")
        columns = list(params.pop("columns", features))
        validate_choice(name, STAGE_NAMES, "stage")
        try:
            stage, removed, added = _build_stage(spec, name, columns, params)
        except (TypeError, KeyError) as error:
            raise ConfigError(
                f"the settings of the stage {name!r} don't fit: {error}"
            ) from error
        stages[f"{name}_{position}" if name in stages else name] = stage
        features = list(
            dict.fromkeys(
                [*(feature for feature in features if feature not in removed), *added]
            )
        )
    return Preparation(stages), features


def _build_stage(
    spec: DatasetSpec, name: str, columns: list[str], params: dict[str, Any]
) -> tuple[Stage, Sequence[str], Sequence[str]]:
    """Build the named stage and return ``(stage, removed_features, added_features)``."""
    match name:
        case "drop_unlabelled":
            return DropMissing([spec.label], **params), (), ()
        case "null_out_of_range":
            return NullOutOfRange(spec.ranges(columns), **params), (), ()
        case "impute_constant":
            imputer = FillMissing(dict.fromkeys(columns, params.pop("value")), **params)
            return (
                imputer,
                (),
                [f"{column}_missing" for column in columns if imputer.indicators],
            )
        case "bin_by_edges":
            return (
                BinByEdges(dict.fromkeys(columns, params.pop("edges")), **params),
                (),
                (),
            )
        case "select":
            selector = FeatureSelector(columns, spec.label, **params)
            return selector, columns, selector.outputs
        case "log1p":
            return TransformNumeric(dict.fromkeys(columns, Log1p()), **params), (), ()
        case "ordinal":
            return EncodeOrdinal(spec.levels(columns), **params), (), columns
        case "cyclic":
            cyclic = EncodeCyclic(spec.levels(columns), **params)
            return cyclic, columns, cyclic.outputs
        case "indicators":
            one_hot = OneHotColumns.numbered(**params)
            return one_hot, list(params["levels"]), list(one_hot.outputs)
        case "derive":
            return DeriveFeatures(**params), (), list(params["expressions"])
        case "components":
            pca = PrincipalComponents(columns, **params)
            return pca, columns, pca.outputs
    return _IN_PLACE_STAGES[name](columns, **params), (), ()
