"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from nightmart.jobs import JOBS
from nightmart.session import build_session
from nightmart.sinks import AnyTarget
from nightmart.sinks.catalog import CatalogWarehouse
from nightmart.sinks.folder import FolderWarehouse
from nightmart.sinks.jdbc import JdbcWarehouse
from nightmart.sources import Source
from nightmart.sources.catalog import CatalogDatabase
from nightmart.sources.jdbc import DEFAULT_CONNECTIONS, Connection, JdbcDatabase
from nightmart.streaming.runner import TriggerConfig

_CATALOG_PREFIX = "catalog:"
_JDBC_PREFIX = "jdbc:"
_WAREHOUSE_PREFIX = "warehouse:"

_PREVIEW_ROWS = 40

_ARGUMENT_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightmart").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    for name, annotation in job.__annotations__.items():
        if annotation == Source:
            options[name] = _resolve_source(
                spark, options[name], options.pop(f"{name}_options")
            )
        elif annotation == AnyTarget:
            options[name] = _resolve_target(
                spark, options[name], options.pop(f"{name}_options")
            )
        elif annotation is TriggerConfig:
            options[name] = TriggerConfig(
                options.pop("files_per_batch"), options.pop("interval")
            )

    result_df = job(spark, **options)
    if save_as is None:
        result_df.show(_PREVIEW_ROWS, truncate=40)
    else:
        result_df.write.parquet(save_as)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightmart", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="new Parquet folder for the result (default: show)"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    value_type = (get_args(annotation) or (annotation,))[0]
    if annotation in (Source, AnyTarget):
        staged_help = (
            "warehouse:FOLDER of staged tables, " if annotation == Source else ""
        )
        help_text = f"folder, {staged_help}JDBC URL or catalog:NAMESPACE"
        parser.add_argument(flag, required=True, help=help_text)
        parser.add_argument(
            f"{flag}-options",
            type=Path,
            help="JSON file of JDBC options, such as the login",
        )
    elif parameter.name in ("source", "target"):
        parser.add_argument(flag, required=True, help="folder")
    elif parameter.name == "run_time" and parameter.default is None:
        parser.add_argument(flag, type=datetime.fromisoformat, help="default: now")
    elif annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval", help="keep running, such as '5 minutes' (default: stop)"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif value_type in _ARGUMENT_PARSERS and parameter.default is parameter.empty:
        parser.add_argument(flag, type=_ARGUMENT_PARSERS[value_type], required=True)
    elif value_type in _ARGUMENT_PARSERS:
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[value_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _resolve_source(spark: SparkSession, uri: str, options_file: Path | None) -> Source:
    if uri.startswith(_JDBC_PREFIX):
        return JdbcDatabase(spark, *_load_jdbc_config(uri, options_file))
    if uri.startswith(_CATALOG_PREFIX):
        return CatalogDatabase(spark, uri.removeprefix(_CATALOG_PREFIX))
    if uri.startswith(_WAREHOUSE_PREFIX):
        return FolderWarehouse(spark, uri.removeprefix(_WAREHOUSE_PREFIX))
    return uri


def _resolve_target(
    spark: SparkSession, uri: str, options_file: Path | None
) -> AnyTarget:
    if uri.startswith(_JDBC_PREFIX):
        return JdbcWarehouse(spark, *_load_jdbc_config(uri, options_file))
    if uri.startswith(_CATALOG_PREFIX):
        return CatalogWarehouse(spark, uri.removeprefix(_CATALOG_PREFIX))
    return uri


def _load_jdbc_config(url: str, options_file: Path | None) -> tuple[Connection, int]:
    """Return the JDBC connection and the maximum number of connections per table.

    Options are read from a file to keep credentials out of the process list.
    """
    options = {} if options_file is None else json.loads(options_file.read_text())
    max_connections = int(options.pop("numPartitions", DEFAULT_CONNECTIONS))
    return (
        Connection(url, {name: str(value) for name, value in options.items()}),
        max_connections,
    )
