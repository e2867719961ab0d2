"""Session analytics for a web shop's clickstream."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.tasks import TaskError
from footfall.plans import corrections, publishing, runs
from footfall.plans.analysis import DEFAULT_SETTINGS, ReportSettings
from footfall.registry import all_queries
from footfall.session import build_session
from footfall.sources.database import Database
from footfall.sources.folders import Folder
from footfall.sources.results import ResultStore
from footfall.sources.schemas import SchemaMismatch
from footfall.sources.shop import Shop
from footfall.upkeep.archive import ArchivedLog
from footfall.upkeep.loads import LoadError

# Type converters for optional query arguments. Unlisted options are boolean flags or strings.
_OPTION_TYPES = {
    **dict.fromkeys(["task_id", "sample_size", "seed", "min_users"], int),
    "threshold": float,
    "cutoff": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.job(build_session(options.local_cores), options)
    except (TaskError, SchemaMismatch, LoadError) as error:
        print(error, file=sys.stderr)
        return 1
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    common.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="how many rows to print otherwise",
    )

    analysis = argparse.ArgumentParser(add_help=False, parents=[common])
    source_group = analysis.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", metavar="FOLDER", help="read the input tables from this folder"
    )
    source_group.add_argument(
        "--database",
        help="read them from this catalog database (default: the current one)",
    )
    analysis.add_argument(
        "--archive",
        metavar="FOLDER",
        help="read the log from both tiers of this archive instead",
    )
    tasks_group = analysis.add_mutually_exclusive_group()
    tasks_group.add_argument(
        "--tasks-file",
        metavar="PATH",
        help="read the tasks from this Parquet table instead",
    )
    tasks_group.add_argument(
        "--tasks-table",
        metavar="NAME",
        help="read them from this table of the front end's database",
    )
    analysis.add_argument(
        "--output-dir",
        required=True,
        metavar="FOLDER",
        help="where the result tables are kept",
    )
    analysis.add_argument(
        "--sample-size", type=int, default=DEFAULT_SETTINGS.sample_size
    )
    analysis.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)

    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in {
        "task": _run_task,
        "queue": _run_pending_tasks,
        "redo": _rerun_stale_tasks,
        "publish": _publish_task,
    }.items():
        command = commands.add_parser(name, parents=[analysis], help=job.__doc__)
        command.set_defaults(job=job)
        if job in (_run_task, _publish_task):
            command.add_argument("task_id", type=int)

    queries = commands.add_parser(
        "query", help="Run any query by name."
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        command = queries.add_parser(
            name, parents=[common], help=inspect.getdoc(query).partition("\n")[0]
        )
        command.set_defaults(job=_run_query, query=query)
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        for option, default in _get_optional_arguments(query).items():
            option_kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": _OPTION_TYPES.get(option, str)}
            )
            command.add_argument(
                f"--{option.replace('_', '-')}", default=default, **option_kwargs
            )
    return parser


def _run_task(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one task and write its five result tables."""
    return runs.run_one(
        task_id=options.task_id, **_build_analysis_arguments(spark, options)
    )


def _run_pending_tasks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run all pending tasks."""
    return runs.run_queue(**_build_analysis_arguments(spark, options))


def _rerun_stale_tasks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rerun the tasks that task_result_staleness listed in the output folder."""
    return corrections.rerun_stale_tasks(**_build_analysis_arguments(spark, options))


def _publish_task(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one task and store its results in the front end's database."""
    database = Database.from_settings(spark)
    return publishing.publish(
        database=database,
        task_id=options.task_id,
        **_build_analysis_arguments(spark, options),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query_kwargs = {
        name: getattr(options, name) for name in _get_optional_arguments(options.query)
    }
    return options.query(spark, options.data, **query_kwargs)


def _build_analysis_arguments(spark: SparkSession, options: argparse.Namespace) -> dict:
    tables = (
        Shop.in_folder(spark, options.data)
        if options.data
        else Shop.in_catalog(spark, options.database)
    )
    if options.archive:
        tables = tables.with_log(ArchivedLog(Folder(spark, options.archive)).whole())
    if options.tasks_file:
        tables = tables.with_tasks(spark.read.parquet(options.tasks_file))
    elif options.tasks_table:
        tables = tables.with_tasks(
            Database.from_settings(spark).read(options.tasks_table)
        )
    return {
        "shop": tables,
        "store": ResultStore(Folder(spark, options.output_dir)),
        "settings": ReportSettings(options.sample_size, options.seed),
    }


def _get_optional_arguments(query) -> dict:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
