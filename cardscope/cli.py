"""Command-line interface: ``cardscope <job> <data_dir> [options]``.

Options are generated from each job's keyword parameters. A dataclass parameter, such as ``dates``,
expands to one option per field, such as ``--dates-as-of``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from cardscope.catalog import JOBS, JOBS_BY_TOPIC, Job
from cardscope.runtime.scratch import scratch_scope
from cardscope.runtime.session import build_session
from cardscope.sources.csv_tables import write_csv

_MAX_DISPLAY_ROWS = 20

# Option parsers, keyed by parameter type. Types not listed here, except bool, can only be set from Python.
_ARGUMENT_PARSERS: dict[object, Callable[[str], Any]] = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, value_type: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = None if default is None else f"default: {default}"
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif value_type in _ARGUMENT_PARSERS:
        parser.add_argument(
            flag, type=_ARGUMENT_PARSERS[value_type], default=default, help=help_text
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="a new folder for the result, instead of showing its start",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of --result",
    )
    for parameter in _get_keyword_parameters(job):
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_option(
                    parser, f"{parameter.name}_{field.name}", field.type, default
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            f"{topic}:",
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="cardscope", epilog=_format_job_list(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="one of the jobs below"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job."""
    arg_values, options = vars(args), {}
    for parameter in _get_keyword_parameters(JOBS[args.job]):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: arg_values[f"{parameter.name}_{field.name}"]
                for field in fields(parameter.default)
            }
            options[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.name in arg_values:
            options[parameter.name] = arg_values[parameter.name]
    return options


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, show or write its result, and clean up its scratch tables."""
    with scratch_scope(spark):
        result_df = JOBS[args.job](spark, args.data_dir, **get_job_options(args))
        if args.result is None:
            result_df.show(_MAX_DISPLAY_ROWS)
        elif args.format == "csv":
            write_csv(result_df, args.result)
        else:
            result_df.write.parquet(args.result)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardscope").setLevel(logging.INFO)
    with build_session(f"cardscope {args.job}") as spark:
        run(spark, args)
