"""Tabular data preparation, model training and evaluation on Apache Spark."""

from tablemill.jobs.features import feature_job
from tablemill.jobs.runs import (
    inference_job,
    prepare_files,
    prepare_table,
    run_model,
    run_on_files,
    train_on_table,
)
from tablemill.jobs.saved_results import SavedResults
from tablemill.jobs.training import RunResult, TrainingRun
from tablemill.jobs.workspace import Workspace
from tablemill.models.base import Learner, Model, Roles
from tablemill.operators.metrics import Metric, named_metrics
from tablemill.operators.preparation import Preparation, Stage, Step
from tablemill.plans.model_plan import ModelPlan, TrainedModel
from tablemill.plans.registry import (
    ModelConfig,
    register_model,
    select_model,
    standard_plan,
)
from tablemill.session import build_session
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.catalog import Catalog, DatasetSpec, Field
from tablemill.sources.data_files import DataFiles
from tablemill.sources.tables import Tables

__all__ = [
    "Catalog",
    "DataFiles",
    "DatasetSpec",
    "Field",
    "Learner",
    "Metric",
    "Model",
    "ModelConfig",
    "ModelPlan",
    "Preparation",
    "Roles",
    "RunResult",
    "SavedResults",
    "Stage",
    "Step",
    "Tables",
    "TrainedModel",
    "TrainingRun",
    "Workspace",
    "build_session",
    "feature_job",
    "inference_job",
    "load_state",
    "named_metrics",
    "prepare_files",
    "prepare_table",
    "register_model",
    "run_model",
    "run_on_files",
    "save_state",
    "select_model",
    "standard_plan",
    "train_on_table",
]
