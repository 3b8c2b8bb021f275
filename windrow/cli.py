"""Command-line interface: ``python -m windrow JOB DATA_DIR [options]``.

Each job is a subcommand, and its keyword-only arguments become that subcommand's options.
"""

import argparse
import inspect
import sys
import typing
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from windrow.errors import UnknownMetricWarning, WindrowError
from windrow.plans.catalog import Job, all_jobs
from windrow.session import build_session
from windrow.sources.exports import FORMAT_OPTIONS, export
from windrow.sources.outputs import published_path


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (the time series jobs by default) and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, result_dir, file_format = (
        options.pop(name) for name in ("job", "result", "result_format")
    )
    spark = SparkSession.getActiveSession() or build_session(f"windrow {job.__name__}")
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error", UnknownMetricWarning)
            result = job(spark, **options)
    except (WindrowError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_dir:
        export(result, result_dir, file_format)
        print(published_path(spark, result_dir))
    else:
        result.show(truncate=False)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "windrow", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_arguments(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "--result", metavar="DIR", help="write the result instead of showing it"
    )
    parser.add_argument(
        "--result-format", choices=list(FORMAT_OPTIONS), default="parquet"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "out_dir":
            help_text = "folder for the tables that the job keeps"
            parser.add_argument(
                "--out", dest=name, metavar="DIR", required=True, help=help_text
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_type_options(parameter.annotation),
            )


def _argparse_type_options(annotation: type) -> dict:
    """Return the argparse options for a scalar, optional or sequence type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    item_type, *_ = typing.get_args(annotation) or (annotation,)
    return {
        "type": item_type,
        "nargs": "*" if typing.get_origin(annotation) is Sequence else None,
    }
