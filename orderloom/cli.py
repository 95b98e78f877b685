"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import JOBS, Job
from orderloom.errors import OrderloomError
from orderloom.reports.sql_functions import register_report_functions
from orderloom.session import build_session
from orderloom.sources.csv_files import write_csv
from orderloom.sources.tables import Source, open_tables

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run a SQL query with the source tables registered as temp views and the five reports as SQL functions."""
    tables = open_tables(spark, source)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_report_functions(spark, tables)
    return spark.sql(query)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argparse_kwargs(
            next(
                arg_type
                for arg_type in get_args(annotation)
                if arg_type is not NoneType
            )
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {**_get_argparse_kwargs(get_args(annotation)[0]), "nargs": "*"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if is_dataclass(annotation):
        return {"type": lambda text: annotation(**json.loads(text)), "metavar": "JSON"}
    return {"type": _CONVERTERS.get(annotation, str)}


def _add_job_subparser(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
            **_get_argparse_kwargs(parameter.annotation),
        )
    output_group = parser.add_argument_group(
        "what to do with the result"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print its first rows (the default)",
    )
    output_group.add_argument("--explain", action="store_true", help="print its plan")
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write it to a new folder of Parquet files"
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write it to a new folder of CSV files"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {"sql": sql, **JOBS}.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, show, explain, parquet, csv = (
        options.pop(name) for name in ("job", "show", "explain", "parquet", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except OrderloomError as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1

    if explain:
        result.explain("formatted")
    elif parquet:
        result.write.parquet(parquet)
    elif csv:
        write_csv(result, csv)
    else:
        result.show(show, truncate=False)
    return 0
