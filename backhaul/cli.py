"""The command line: publish and query the snapshot, or run any job on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from backhaul.errors import BackhaulError
from backhaul.jobs import Job, find_jobs
from backhaul.plans.publishing.newest import read_last_run, publish_newest_landed
from backhaul.plans.publishing.snapshot import (
    publish_csv_feeds,
    read_snapshot,
    register_snapshot,
)
from backhaul.plans.publishing.upload_route import process_upload
from backhaul.plans.serving.samples import PREVIEW_ROWS, export_sample, preview
from backhaul.session import build_session
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName, run_sql
from backhaul.sources.crawler import crawl, profile_tables
from backhaul.sources.formats import FORMATS, write_files
from backhaul.streaming.ingest import start_declared_ingest, start_ingest
from backhaul.streaming.refresh import start_landing_refresh
from backhaul.streaming.runner import await_termination

log = logging.getLogger(__name__)

_PATH_HELP = {
    "orders": "the orders CSV file or folder",
    "returns": "the returns CSV file or folder",
    "landing_dir": "the landing zone, with a folder per feed",
    "output_dir": "the folder that holds the results",
    "root": "the folder that holds one folder per table",
    "to": "the new folder to write",
}
_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("backhaul").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        result_df = args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except BackhaulError as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.save:
        write_files(result_df, args.save, args.format)
    elif result_df is not None:
        result_df.show(args.rows, truncate=60)
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join an orders CSV to a returns CSV and replace the snapshot."""
    paths = (args.orders, args.returns, args.output_dir)
    publish_csv_feeds(
        spark, *paths, _get_table_name(args), strict_dates=args.strict_dates
    )


def _publish_latest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the newest landed file of each feed and show the run's record."""
    publish_newest_landed(
        spark, args.landing_dir, args.output_dir, _get_table_name(args)
    )
    return read_last_run(spark, args.output_dir)


def _upload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land two CSV files under time-stamped names, publish them and export a sample."""
    paths = (args.orders, args.returns, args.landing_dir, args.output_dir)
    return process_upload(spark, *paths, _get_table_name(args))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the snapshot whenever a newer file lands in either feed."""
    await_termination(
        start_landing_refresh(
            spark, args.landing_dir, args.output_dir, _get_table_name(args), args.every
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and normalize every landed file that has not been loaded yet."""
    start_stream = start_declared_ingest if args.declared else start_ingest
    await_termination(
        start_stream(spark, args.landing_dir, args.output_dir, args.every)
    )


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register every data folder below a root as a table, and describe its columns."""
    return profile_tables(spark, crawl(spark, args.root, args.database))


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first rows of the snapshot."""
    return preview(read_snapshot(spark, args.output_dir), args.rows)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the first 100 rows of the snapshot as CSV."""
    export_sample(read_snapshot(spark, args.output_dir), args.to)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the snapshot as a table and run SQL on it."""
    register_snapshot(spark, args.output_dir, _get_table_name(args))
    return run_sql(spark, args.text)


def _get_table_name(args: argparse.Namespace) -> TableName:
    return TableName(args.database, args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="backhaul", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="result rows to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there instead"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of --save"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def register(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = _add_command(subparsers, name, handler)
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(
                _to_cli_flag(path_arg), required=True, help=_PATH_HELP[path_arg]
            )
        return subparser

    publish = register("publish", _publish, "orders", "returns", "output_dir")
    publish_latest = register(
        "publish-newest", _publish_latest, "landing_dir", "output_dir"
    )
    upload = register(
        "upload", _upload, "orders", "returns", "landing_dir", "output_dir"
    )
    watch = register("watch", _watch, "landing_dir", "output_dir")
    ingest = register("ingest", _ingest, "landing_dir", "output_dir")
    register("preview", _preview, "output_dir")
    register("export", _export, "output_dir", "to")
    sql = register("sql", _sql, "output_dir")

    sql.add_argument("text", help="the statement; double quotes mark names")
    publish.add_argument(
        "--strict-dates", action="store_true", help="fail on an unreadable date"
    )
    ingest.add_argument(
        "--declared", action="store_true", help="huge files of the usual layout"
    )
    register("crawl", _crawl, "root").add_argument(
        "--database", default=SNAPSHOT_TABLE.database
    )
    for subparser in (publish, publish_latest, upload, watch, sql):
        subparser.add_argument("--database", default=SNAPSHOT_TABLE.database)
        subparser.add_argument("--table", default=SNAPSHOT_TABLE.table)
    for subparser in (watch, ingest):
        subparser.add_argument(
            "--every", help='keep running at this interval, such as "30 seconds"'
        )

    run = subparsers.add_parser("run", help="Run a job on the tables in a data folder.")
    job_subparsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        _add_job_options(_add_command(job_subparsers, name, job), job)
    return parser


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter except ``spark``."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=_OPTION_TYPES.get(parameter.annotation, str),
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )
    names = [parameter.name for parameter in parameters]
    parser.set_defaults(
        command=lambda spark, args: job(spark, *[vars(args)[n] for n in names])
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
