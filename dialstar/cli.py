"""Command-line interface to run a job, query a store, or perform store maintenance."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from dialstar.jobs import JOBS, Job
from dialstar.session import build_session
from dialstar.sources.store import Store

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job options map to the job function's parameters."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dialstar").setLevel(logging.INFO)
    spark = build_session(f"dialstar {command}")

    if command == "tidy":
        _run_maintenance(Store(spark, options["store_dir"]), options["compact"])
        return
    if command == "sql":
        Store(spark, options["store_dir"]).create_views()
        result = spark.sql(options["statement"])
    else:
        result = JOBS[command](spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save-to", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )

    parser = argparse.ArgumentParser(prog="dialstar", description=__doc__)
    parser.set_defaults(save_to=None, show=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        job_parser = subparsers.add_parser(
            name, parents=[output_parser], help=summary, description=doc
        )
        _add_options(job_parser, job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="Query the tables of a store."
    )
    sql_parser.add_argument("store_dir")
    sql_parser.add_argument("statement")
    tidy_parser = subparsers.add_parser(
        "tidy", help="List the folders that a store no longer needs."
    )
    tidy_parser.add_argument("store_dir")
    tidy_parser.add_argument(
        "--compact", nargs="+", default=[], help="first rewrite these tables"
    )
    return parser


def _run_maintenance(store: Store, tables_to_compact: Sequence[str]) -> None:
    for table in tables_to_compact:
        store.compact(table)
        store.commit()
    for path in store.unused_folders():
        print(path)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option, param_type = (
            f"--{parameter.name.replace('_', '-')}",
            parameter.annotation,
        )
        if param_type is bool:
            parser.add_argument(option, action="store_true")
            continue
        is_list = get_origin(param_type) is Sequence
        if is_list or isinstance(param_type, UnionType):
            param_type = next(
                arg for arg in get_args(param_type) if arg is not NoneType
            )
        parser.add_argument(
            option,
            type=_PARSERS.get(param_type, param_type),
            nargs="*" if is_list else None,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )
