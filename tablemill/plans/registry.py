"""Model registry. Each name maps to a factory that builds a :class:`ModelPlan` from a dataset spec."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from tablemill.errors import ConfigError
from tablemill.models.base import Learner, Roles
from tablemill.models.baselines import NullClassifier, NullRegressor
from tablemill.models.linear import LeastSquares, LinearDiscriminant
from tablemill.models.logistic import LogisticClassifier
from tablemill.models.neighbours import (
    CondensedClassifier,
    HammingClassifier,
    KnnClassifier,
    KnnRegressor,
    TypicalInstanceClassifier,
)
from tablemill.models.network import NeuralNetwork
from tablemill.models.ridge import RidgeRegressor
from tablemill.models.tree import DecisionTree
from tablemill.operators.binning import BinLabel
from tablemill.operators.domains import DropViolations, NullOutOfRange
from tablemill.operators.encoding import (
    EncodeCyclic,
    EncodeOrdinal,
    IndexEncoder,
    OneHotColumns,
)
from tablemill.operators.metrics import (
    LOG_LOSS,
    METRICS,
    REPORT_BY_METRIC,
    build_macro_metrics,
    named_metrics,
)
from tablemill.operators.missing import MeanImputer
from tablemill.operators.preparation import Preparation, Stage
from tablemill.operators.scaling import StandardScaler
from tablemill.operators.sparse import SlotEncoder
from tablemill.operators.splitting import TEST
from tablemill.plans.model_plan import SuccessiveHalving, ModelPlan
from tablemill.plans.stages import build_preparation
from tablemill.sources.catalog import (
    CLASSIFICATION,
    REGRESSION,
    DatasetSpec,
    validate_choice,
)

PlanFactory = Callable[[DatasetSpec], ModelPlan]

RECORD_KEY = "line_id"
DEFAULT_METRICS = {
    CLASSIFICATION: ("accuracy", "error_rate"),
    REGRESSION: ("mse", "rmse", "mae", "r2"),
}
MARKED_VALUES = 8
SLIGHT_SHRINKAGE = 1e-9

_plan_factories: dict[str, PlanFactory] = {}


def register_model(name: str) -> Callable[[PlanFactory], PlanFactory]:
    """Return a decorator that registers a plan factory under the given model name."""

    def register(factory: PlanFactory) -> PlanFactory:
        if name in _plan_factories:
            raise ConfigError(f"the model name {name!r} is taken")
        _plan_factories[name] = factory
        return factory

    return register


@dataclass(frozen=True)
class ModelConfig:
    """A model name and JSON-serializable overrides for its plan.

    ``settings`` fixes hyperparameters, and ``grid`` and ``metrics`` override the plan's defaults. For classifiers, the
    metrics ``precision``, ``recall``, ``f1`` and ``confusion_matrix`` request per-class reports. To tune the grid, set
    ``folds`` for cross-validation, or ``halving`` to configure :class:`~tablemill.plans.model_plan.SuccessiveHalving`.

    ``features`` selects a subset of the declared features, and ``categories`` adds nominal fields of any cardinality.
    ``class_edges`` bins a numeric label into classes. ``complete_rows`` drops rows with a missing feature or label, and
    ``valid_rows`` drops rows where one is outside its declared levels or range. ``stages`` defines the preparation (see
    :mod:`tablemill.plans.stages`), whereas ``prepare=False`` passes the raw features to the learner. ``split``
    holds the fields of a :class:`~tablemill.plans.splits.SplitConfig`.
    """

    name: str
    settings: Mapping[str, Any] = field(default_factory=dict)
    grid: Mapping[str, Sequence[Any]] | None = None
    metrics: Sequence[str] | None = None
    prepare: bool = True
    features: Sequence[str] | None = None
    complete_rows: bool = False
    stages: Sequence[Mapping[str, Any]] | None = None
    folds: int | None = None
    split: Mapping[str, Any] = field(default_factory=dict)
    categories: Sequence[str] = ()
    class_edges: Sequence[float] | None = None
    valid_rows: bool = False
    halving: Mapping[str, int] | None = None

    @classmethod
    def of(cls, model: str | Mapping[str, Any] | ModelConfig) -> ModelConfig:
        """Build a config from a model name or parsed JSON. An existing config is returned unchanged."""
        if not isinstance(model, Mapping):
            return cls(model) if isinstance(model, str) else model
        for key in model:
            validate_choice(
                key,
                (config_field.name for config_field in fields(cls)),
                "key of a model config",
            )
        return cls(**model)


def select_model(
    model: str | ModelConfig, spec: DatasetSpec, key: str | None = None
) -> ModelPlan:
    """Build the plan for a model name or config on a dataset. ``key`` overrides the default row key column."""
    config = ModelConfig.of(model)
    validate_choice(config.name, _plan_factories, "model")
    spec = (
        spec if config.features is None else spec.with_features(config.features)
    ).with_categories(config.categories)
    training_spec = (
        spec
        if config.class_edges is None
        else spec.with_classes(len(config.class_edges) + 1)
    )
    plan = _with_stages(
        _plan_factories[config.name](training_spec), config, training_spec
    )
    if key is not None:
        plan = replace(plan, roles=replace(plan.roles, key=key))
    if config.class_edges is not None:
        label_binner = BinLabel(
            spec.label, tuple(config.class_edges), spec.ranges([spec.label])[spec.label]
        )
        plan = replace(
            plan,
            preparation=Preparation(
                {"classes": label_binner, **plan.preparation.stages}
            ),
        )
    if config.complete_rows:
        plan = replace(plan, required=(*spec.features, spec.label), audited=True)
    if config.valid_rows:
        plan = replace(
            plan,
            checked=tuple(map(spec.field, (*spec.features, spec.label))),
            audited=True,
        )
    if config.metrics is not None:
        plan = _with_metrics(plan, config.metrics, training_spec)
    tunable_grid = {
        name: values
        for name, values in plan.grid.items()
        if name not in config.settings
    }
    return replace(
        plan,
        learner=plan.learner.with_setting(config.settings),
        grid=tunable_grid if config.grid is None else config.grid,
        folds=plan.folds if config.folds is None else config.folds,
        halving=(
            plan.halving
            if config.halving is None
            else SuccessiveHalving(**config.halving)
        ),
    )


def _with_stages(plan: ModelPlan, config: ModelConfig, spec: DatasetSpec) -> ModelPlan:
    """Apply the config's preparation override, if any, followed by slot encoding of high-cardinality columns."""
    if config.stages is None and config.prepare:
        return plan
    categories = plan.roles.categories
    dense_cols = [name for name in spec.features if name not in categories]
    preparation, features = build_preparation(spec, dense_cols, config.stages or ())
    if categories:
        preparation = Preparation(
            {**preparation.stages, "slots": SlotEncoder(categories)}
        )
    roles = replace(plan.roles, features=tuple(features))
    return replace(
        plan, preparation=preparation, roles=roles, audited=bool(config.stages)
    )


def _with_metrics(
    plan: ModelPlan, names: Sequence[str], spec: DatasetSpec
) -> ModelPlan:
    """Return the plan with the named metrics and reports. If only reports are named, keep its existing metrics."""
    levels = spec.field(spec.label).levels
    probability_metrics = (
        {"log_loss": LOG_LOSS} if isinstance(plan.learner, LogisticClassifier) else {}
    )
    all_metrics = {
        **METRICS,
        **(build_macro_metrics(levels) if levels else {}),
        **probability_metrics,
        **plan.metrics,
    }
    supported = {
        name: metric for name, metric in all_metrics.items() if metric.task == spec.task
    }
    for name in names:
        validate_choice(
            name,
            [*supported, *(REPORT_BY_METRIC if spec.task == CLASSIFICATION else ())],
            f"{spec.task} metric",
        )
    metrics = {name: supported[name] for name in names if name in supported}
    reports = dict.fromkeys(
        REPORT_BY_METRIC[name] for name in names if name not in supported
    )
    return replace(
        plan,
        metrics=metrics or (plan.metrics if reports else {}),
        reports=tuple(reports),
    )


def standard_plan(
    spec: DatasetSpec,
    learner: Learner,
    finish: Callable[[list[str]], Stage] | None = StandardScaler,
    drop_first_level: bool = False,
) -> ModelPlan:
    """Build a plan that encodes each feature numerically according to its declared kind.

    Out-of-range values and undeclared levels are treated as missing, and missing values are imputed with the training
    mean. Rows with an invalid label are excluded from training. ``finish`` builds the last stage from the features.
    Nominal features are one-hot encoded with every level, so that all levels are equidistant. Linear models set
    ``drop_first_level`` to avoid collinearity between the indicators and the intercept.

    High-cardinality categorical columns get one slot per value if the learner supports that. Otherwise only their
    ``MARKED_VALUES`` most frequent values are one-hot encoded.
    """

    def get_levels(kind: str) -> dict[str, tuple[str, ...]]:
        return spec.levels(
            name
            for name in spec.names("feature", kind)
            if name not in spec.open_categories
        )

    sparse_cols, top_k_cols = (
        (spec.open_categories, ())
        if learner.takes_categories
        else ((), spec.open_categories)
    )
    numeric_cols = spec.names("feature", "numeric")
    cyclic = EncodeCyclic(get_levels("cyclic"))
    nominal_levels = get_levels("nominal")
    start = int(drop_first_level)
    encoded_levels = {name: levels[start:] for name, levels in nominal_levels.items()}
    one_hot = OneHotColumns.numbered(
        encoded_levels
        | dict.fromkeys(top_k_cols, tuple(map(str, range(MARKED_VALUES)))),
        nominal_levels,
    )
    features = [
        *numeric_cols,
        *get_levels("ordinal"),
        *cyclic.outputs,
        *one_hot.outputs,
    ]
    stages = {
        "label": DropViolations([spec.field(spec.label)]),
        "ranges": NullOutOfRange(spec.ranges(numeric_cols)),
        "ordinal": EncodeOrdinal(get_levels("ordinal")),
        "index": top_k_cols and IndexEncoder(top_k_cols),
        "cyclic": cyclic,
        "one_hot": one_hot,
        "impute": features and MeanImputer(features, fallback=0.0),
        "finish": features and finish and finish(features),
        "slots": sparse_cols and SlotEncoder(sparse_cols),
    }
    preparation = Preparation({name: stage for name, stage in stages.items() if stage})
    roles = Roles(features, spec.label, RECORD_KEY, sparse_cols)
    return ModelPlan(
        learner, roles, named_metrics(*DEFAULT_METRICS[spec.task]), preparation
    )


def _require_classification(spec: DatasetSpec) -> DatasetSpec:
    if spec.task != CLASSIFICATION:
        raise ConfigError(
            f"this model needs classes, but the task of {spec.name!r} is {spec.task}"
        )
    return spec


@register_model("null_model")
def null_model(spec: DatasetSpec) -> ModelPlan:
    learner = NullClassifier() if spec.task == CLASSIFICATION else NullRegressor()
    return ModelPlan(
        learner,
        Roles((), spec.label, RECORD_KEY),
        named_metrics(*DEFAULT_METRICS[spec.task]),
    )


@register_model("knn")
def nearest_neighbours(spec: DatasetSpec) -> ModelPlan:
    learner = (KnnClassifier if spec.task == CLASSIFICATION else KnnRegressor)(
        decimals=9
    )
    return replace(
        standard_plan(spec, learner), grid={"k": (1, 3, 5, 7)}, scored_splits=(TEST,)
    )


@register_model("hamming_knn")
def hamming_neighbours(spec: DatasetSpec) -> ModelPlan:
    roles = Roles(_require_classification(spec).features, spec.label, RECORD_KEY)
    preparation = Preparation({"label": DropViolations([spec.field(spec.label)])})
    return ModelPlan(
        HammingClassifier(),
        roles,
        named_metrics(*DEFAULT_METRICS[spec.task]),
        preparation,
    )


@register_model("typical_knn")
def typical_neighbours(spec: DatasetSpec) -> ModelPlan:
    return standard_plan(_require_classification(spec), TypicalInstanceClassifier())


@register_model("condensed_knn")
def condensed_neighbours(spec: DatasetSpec) -> ModelPlan:
    return standard_plan(_require_classification(spec), CondensedClassifier())


@register_model("linear")
def linear(spec: DatasetSpec) -> ModelPlan:
    if spec.task == REGRESSION and spec.open_categories:
        return ridge(spec)
    learner = LogisticClassifier() if spec.task == CLASSIFICATION else LeastSquares()
    return standard_plan(spec, learner, drop_first_level=True)


@register_model("ridge")
def ridge(spec: DatasetSpec) -> ModelPlan:
    if spec.task != REGRESSION:
        raise ConfigError(
            f"this model needs a numeric label, but the task of {spec.name!r} is {spec.task}"
        )
    return standard_plan(spec, RidgeRegressor())


@register_model("discriminant")
def discriminant(spec: DatasetSpec) -> ModelPlan:
    return standard_plan(
        _require_classification(spec),
        LinearDiscriminant(SLIGHT_SHRINKAGE),
        drop_first_level=True,
    )


@register_model("tree")
def tree(spec: DatasetSpec) -> ModelPlan:
    return standard_plan(_require_classification(spec), DecisionTree(), finish=None)


@register_model("network")
def network(spec: DatasetSpec) -> ModelPlan:
    return standard_plan(_require_classification(spec), NeuralNetwork())
