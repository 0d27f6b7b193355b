"""Wildfire analytics on Spark. Run a task by its number or name, all five tasks, another job, or a stream."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from emberline.catalog import BATCH_JOBS, OPTION_HELP, STREAM_JOBS
from emberline.functions.dates import parse_month_first
from emberline.plans.runner import TASKS, Settings, delivered, run_tasks
from emberline.session import get_session
from emberline.sql import run_statement


def _month_first(text: str) -> str:
    try:
        parse_month_first(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter, based on its type annotation."""
    if parameter.annotation == "str" and parameter.name.endswith(("start", "end")):
        return {"type": _month_first, "metavar": "MM/DD/YYYY"}
    return {
        "bool": {"action": "store_true"},
        "int": {"type": int},
        "float": {"type": float},
        "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        "tuple[int, ...]": {"type": int, "nargs": "+"},
    }.get(parameter.annotation.removesuffix(" | None"), {})


def _add_command(
    subparsers: Any,
    names: Sequence[str],
    target: Callable,
    handler: Callable,
    summary: str | None = None,
) -> argparse.ArgumentParser:
    """Add a subcommand with one option per parameter of ``target``, keeping the CLI in sync with the library."""
    summary = summary or inspect.getdoc(target).splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(
        names[0], aliases=names[1:], help=summary, description=summary
    )
    parser.set_defaults(execute=handler, target=target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "spark":
            continue
        required = parameter.default is parameter.empty
        help_suffix = (
            ""
            if required or parameter.default in (None, False)
            else f" (default: {parameter.default})"
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=OPTION_HELP[name] + help_suffix,
            **_get_argparse_kwargs(parameter),
        )
    return parser


def _run_task(spark: SparkSession, target: Callable, **options: Any) -> None:
    target(spark, **options)


def _run_all(
    spark: SparkSession, target: Callable, tasks: Sequence[int], **options: Any
) -> None:
    settings = target(**options)
    delivered(spark, settings, run_tasks(spark, settings, tasks)).groupBy(
        "task"
    ).count().orderBy("task").show()


def _run_job(
    spark: SparkSession, target: Callable, show: int, save: str | None, **options: Any
) -> None:
    result = target(spark, **options)
    if result is not None and save:
        result.write.parquet(save)
    elif result is not None:
        result.show(show)


def _run_stream(
    spark: SparkSession, target: Callable, every: str | None, **options: Any
) -> None:
    job = target(spark, **options)
    job.run(every)
    job.result().show()


def _add_job(subparsers: Any, name: str, job_func: Callable) -> None:
    parser = _add_command(subparsers, [name], job_func, _run_job)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet instead",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per task, batch job and stream."""
    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for number, task in TASKS.items():
        _add_command(subparsers, [str(number), task.name], task.run, _run_task)

    all_parser = _add_command(
        subparsers,
        ["all"],
        Settings,
        _run_all,
        "Run all five tasks, resuming after a stop.",
    )
    all_parser.add_argument(
        "--tasks",
        type=int,
        nargs="+",
        choices=TASKS,
        default=list(TASKS),
        help="the tasks to finish",
    )

    job_subparsers = subparsers.add_parser(
        "job", help="Run another batch job."
    ).add_subparsers(required=True, metavar="JOB")
    for job_func in BATCH_JOBS:
        _add_job(job_subparsers, job_func.__name__, job_func)
    _add_job(subparsers, "sql", run_statement)

    stream_subparsers = subparsers.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job_class in STREAM_JOBS.items():
        stream_parser = _add_command(stream_subparsers, [name], job_class, _run_stream)
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "1 minute" or so',
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status. Invalid arguments exit with a usage message before Spark starts."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    try:
        options.pop("execute")(get_session(), **options)
    except (OSError, ValueError, AnalysisException) as error:
        print(f"emberline: {error}", file=sys.stderr)
        return 1
    return 0
