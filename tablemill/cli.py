"""Command-line interface. Run ``python -m tablemill <command>``, or ``spark-submit`` with ``tablemill/__main__.py``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablemill import queries
from tablemill.errors import ConfigError, TablemillError
from tablemill.jobs.dashboard import workspace_dashboard
from tablemill.jobs.ingest import LineStore, ingest_grids
from tablemill.jobs.runs import MODES, TRAINING, prepare_files, run_model, run_on_files
from tablemill.jobs.workspace import Workspace
from tablemill.plans.registry import ModelConfig
from tablemill.plans.splits import SPLIT_METHODS
from tablemill.session import build_session
from tablemill.sources.data_files import DataFiles
from tablemill.sources.delimited import read_lines
from tablemill.sources.grids import read_grid_files
from tablemill.sources.storage import Location, Snapshots
from tablemill.sources.tables import Tables

_MAX_DISPLAY_ROWS = 100


def _load_raw_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_lines(spark, options.files)
        if options.files
        else Tables(spark, options.tables)["raw_lines"]
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    for module in options.plugin:
        try:
            importlib.import_module(module)
        except ModuleNotFoundError as error:
            raise ConfigError(
                f"the plugin {module!r} can't be imported: {error}"
            ) from error
    config = {"name": options.model} | (
        json.loads(options.config.read_text()) if options.config else {}
    )
    if options.split:
        config["split"] = {**config.get("split", {}), "method": options.split}
    workspace = Workspace.at(spark, options.output)
    run_kwargs = {"run_id": options.run_id, "resume": options.resume}
    if options.data:
        return run_on_files(
            config,
            DataFiles(spark, options.data),
            options.mode,
            workspace,
            **run_kwargs,
        ).metrics
    if options.files:
        # Default to a random split: a file's timestamp is its copy time, not the event time of its records.
        config.setdefault("split", {"method": "random"})
    inputs = {
        "lines": _load_raw_lines(spark, options),
        "catalog": Tables(spark, options.tables).catalog,
    }
    model_config = ModelConfig.of(config)
    return run_model(
        model_config,
        options.dataset,
        options.mode,
        workspace=workspace,
        **inputs,
        **run_kwargs,
    ).metrics


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    prepared = prepare_files(
        DataFiles(spark, options.data),
        Workspace.at(spark, options.output),
        options.run_id,
    )
    return prepared.preparation.describe(spark)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return workspace_dashboard(Workspace.at(spark, options.output), options.metric)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = LineStore(
        Location(spark, options.output), Tables(spark, options.tables).catalog
    )
    store.load(_load_raw_lines(spark, options))
    return store.ledger().groupBy("dataset", "outcome").count()


def _ingest_tracks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    files_df = (
        read_grid_files(spark, options.files)
        if options.files
        else Tables(spark, options.tables)["track_files"]
    )
    return (
        ingest_grids(files_df, Location(spark, options.output))
        .groupBy("status")
        .count()
    )


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``tablemill.queries`` with the signature ``(spark, sf_dir)``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = get_builtin_queries()[options.name](spark, options.tables)
    return Snapshots(Location(spark, options.output) / options.name).write(result_df)


def _build_parser() -> argparse.ArgumentParser:
    tables_help = "folder of the stored tables and the dataset configs"
    files_help = "folder of text files to read instead of the stored deliveries"
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="folder for results, shared by all executors"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    common_args.add_argument("--tables", required=True, help=tables_help)
    ingest_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    ingest_args.add_argument("--files", help=files_help)

    parser = argparse.ArgumentParser(
        prog="tablemill", description="Prepare tables and learn from them on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    run = commands.add_parser(
        "run",
        parents=[output_args],
        help="train a model, or predict with an exported one",
    )
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help=tables_help)
    source_group.add_argument(
        "--data", metavar="PATH", help="a dataset given as PATH.config and PATH.data"
    )
    run.add_argument("--files", help=files_help)
    model_group = run.add_mutually_exclusive_group()
    model_group.add_argument("--model", default="null_model")
    model_group.add_argument(
        "--config",
        type=Path,
        help="JSON file with a model's name, settings, grid, stages and split",
    )
    run.add_argument("--dataset", default="cars")
    run.add_argument("--mode", default=TRAINING, choices=MODES)
    run.add_argument(
        "--split",
        choices=SPLIT_METHODS,
        help="by default calendar for stored lines, random for files",
    )
    run.add_argument(
        "--resume", action="store_true", help="go on with a stopped training run"
    )
    run.add_argument("--run-id", help="name under which the results are saved")
    run.add_argument(
        "--plugin",
        action="append",
        default=[],
        help="module that registers further models",
    )
    run.set_defaults(command=_run)
    prepare = commands.add_parser(
        "prepare",
        parents=[output_args],
        help="prepare a dataset by the stages of its config",
    )
    prepare.add_argument(
        "--data",
        metavar="PATH",
        required=True,
        help="a dataset given as PATH.config and PATH.data",
    )
    prepare.add_argument("--run-id", help="name under which the results are saved")
    prepare.set_defaults(command=_prepare)
    dashboard = commands.add_parser(
        "dashboard", parents=[output_args], help="compare the training runs in a folder"
    )
    dashboard.add_argument("--metric", default="accuracy")
    dashboard.set_defaults(command=_dashboard)
    ingest = commands.add_parser(
        "ingest",
        parents=[ingest_args],
        help="load delimited deliveries into typed tables",
    )
    ingest.set_defaults(command=_ingest)
    tracks = commands.add_parser(
        "ingest-tracks", parents=[ingest_args], help="load race track maps as cells"
    )
    tracks.set_defaults(command=_ingest_tracks)

    descriptions = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_builtin_queries().items()
    }
    query = commands.add_parser(
        "query",
        parents=[common_args],
        help="run a ready-made query and save its result",
        epilog="\n".join(
            f"{name}\n    {description}" for name, description in descriptions.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=descriptions, metavar="name", help="one of those below"
    )
    query.set_defaults(command=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        summary_df = options.command(build_session(), options)
    except TablemillError as error:
        print(f"tablemill: {error}", file=sys.stderr)
        return 1
    summary_df.orderBy(summary_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
