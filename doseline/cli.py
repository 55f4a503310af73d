"""Command-line interface with one subcommand per scheduled or manual job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from doseline.deliveries import inspection, inventory
from doseline.deliveries.file_log import FileLog
from doseline.functions.file_names import DEFAULT_SENDER
from doseline.functions.times import time_literal, utc_now
from doseline.jobs.flow import FlowFailed, run_flow
from doseline.jobs.ingest import ingest_folder
from doseline.jobs.landing import land_files
from doseline.jobs.refresh import rebuild_models
from doseline.jobs.retraction import retract_load
from doseline.lake import explorer
from doseline.lake.catalog import Lake, UnknownTable
from doseline.layout import ORGANIZATION_CODE_URI
from doseline.plans.models import MODEL_NAMES
from doseline.quality.suite import declared_checks, run_suite
from doseline.query_index import named_queries
from doseline.session import build_session
from doseline.sources.dataset import read_table
from doseline.sources.folders import list_feed_files
from doseline.streaming.inbox import InboxLoader
from doseline.streaming.running import DEFAULT_POLL_SECONDS
from doseline.synthetic.feeds import (
    ACTION_WEIGHTS,
    DEFAULT_RECORDS,
    Choice,
    FeedGenerator,
)
from doseline.synthetic.starter_lists import starter_vaccine_types, starter_value_pools

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


class ChecksFailed(Exception):
    """Raised when at least one data quality check fails."""


def generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write synthetic feed files into the inbox."""
    if args.lists:
        vaccine_types, pools = (
            read_table(spark, args.lists, name)
            for name in ("vaccine_types", "value_pools")
        )
    else:
        vaccine_types = starter_vaccine_types(spark)
        pools = starter_value_pools(spark)
    overrides = {
        name: value
        for name in ("dose", "action", "given_at")
        if (value := getattr(args, name)) is not None
    }
    generator = FeedGenerator(
        vaccine_types, pools, args.seed, Choice(**overrides) if overrides else None
    )
    requests = (
        spark.read.parquet(args.requests)
        if args.requests
        else _build_requests(vaccine_types, args)
    )
    if rejected_count := generator.refused(requests).count():
        print(f"Refused {rejected_count} requests", file=sys.stderr)
    return generator.write_files(requests, args.inbox)


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the inbox's feed files to the archive, and log each move."""
    log = FileLog.of(Lake(spark, args.lake, args.prefix))
    return land_files(spark, args.inbox, args.archive, log).select(
        *inventory.manifest_columns()
    )


def bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the lake's schemas and tables if they do not exist."""
    _open_lake(spark, args)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the archive's feed files to the raw table."""
    return ingest_folder(_open_lake(spark, args), args.archive)


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the nine model tables from the raw table."""
    lake = _open_lake(spark, args)
    rebuild_models(lake, args.strict)
    return explorer.row_counts(lake, MODEL_NAMES)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline: land, bootstrap, ingest and refresh."""
    for outcome in run_flow(
        args.inbox, args.archive, Lake(spark, args.lake, args.prefix), args.strict
    ):
        print(f"{outcome.stage}: {outcome.detail}")


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all declared data quality checks; exit with code 1 if any fail."""
    lake = _open_lake(spark, args)
    result = run_suite(lake, declared_checks(lake, args.site_uri))
    _output_result(result.report, args)
    if not result.passed:
        raise ChecksFailed(
            f"{result.report.filter('NOT passed').count()} checks did not pass"
        )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and archive each file that arrives in the inbox, until stopped."""
    loader = InboxLoader(_open_lake(spark, args), args.inbox, args.archive, args.failed)
    loader.watch(args.poll_seconds).awaitTermination()


def drain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and archive the files currently in the inbox, then exit."""
    return InboxLoader(
        _open_lake(spark, args), args.inbox, args.archive, args.failed
    ).drain()


def retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back one load from the raw table and rebuild the models."""
    print(
        "Retracted"
        if retract_load(_open_lake(spark, args), args.loaded_at)
        else "There is no such load"
    )


def tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the lake's tables and views with their row counts."""
    return explorer.inventory(_open_lake(spark, args))


def page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one page of a table."""
    return explorer.page(_open_lake(spark, args), args.table, args.limit, args.offset)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the lake."""
    return explorer.run_sql(_open_lake(spark, args), args.statement)


def files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise the feed files in the inbox and the archive."""
    return inventory.census(spark, {"inbox": args.inbox, "archive": args.archive})


def peek(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Preview the first lines of the specified feed file, or of the next pending file."""
    feed_file = inspection.find_file(
        [list_feed_files(spark, args.inbox), list_feed_files(spark, args.archive)],
        args.name,
    )
    return inspection.preview(feed_file, args.lines).orderBy("line_no", "column_no")


def queries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {' '.join(query_fn.__doc__.split())}")


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a dataset."""
    return named_queries()[args.query](spark, args.data)


_CHOICES = ("--dose", "--action", "--given-at")

COMMANDS: dict[Command, Sequence[str]] = {
    generate: (
        "--inbox",
        "--lists",
        "--requests",
        "--type",
        "--records",
        "--org-code",
        "--seed",
        *_CHOICES,
    ),
    land: ("--lake", "--inbox", "--archive"),
    bootstrap: ("--lake",),
    ingest: ("--lake", "--archive"),
    refresh: ("--lake", "--strict"),
    run: ("--lake", "--inbox", "--archive", "--strict"),
    check: ("--lake", "--site-uri"),
    watch: ("--lake", "--inbox", "--archive", "--failed", "--poll-seconds"),
    drain: ("--lake", "--inbox", "--archive", "--failed"),
    retract: ("--lake", "--loaded-at"),
    tables: ("--lake",),
    page: ("table", "--lake", "--limit", "--offset"),
    sql: ("statement", "--lake"),
    files: ("--inbox", "--archive"),
    peek: ("--inbox", "--archive", "--name", "--lines"),
    queries: (),
    query: ("query", "--data"),
}


def build_parser() -> argparse.ArgumentParser:
    options = {
        "--master": {"help": "Spark master; by default that of spark-submit, or local"},
        "--prefix": {
            "default": "",
            "help": "put before the lake's schema names in the catalog",
        },
        "--output": {
            "help": "store the whole result as Parquet here, instead of showing its first rows"
        },
        "--lake": {"required": True, "help": "location of the lake"},
        "--inbox": {"required": True, "help": "folder that feed files arrive in"},
        "--archive": {"required": True, "help": "folder that feed files are kept in"},
        "--failed": {"required": True, "help": "folder for files that cannot be read"},
        "--data": {"required": True, "help": "folder of a data set"},
        "--lists": {
            "help": "data set to take the code lists and value pools from; by default invented ones"
        },
        "--requests": {
            "help": "Parquet table of feed requests; by default one request per vaccine type"
        },
        "--type": {"help": "only this vaccine type"},
        "--records": {
            "type": int,
            "default": DEFAULT_RECORDS,
            "help": "records per vaccine type",
        },
        "--org-code": {
            "default": DEFAULT_SENDER,
            "help": "the sender to name the files for",
        },
        "--seed": {"type": int, "default": 0},
        "--dose": {
            "type": int,
            "help": "give all records this dose; with any such choice the default is 1",
        },
        "--action": {
            "choices": list(ACTION_WEIGHTS),
            "help": "give all records this action; likewise new",
        },
        "--given-at": {
            "type": datetime.fromisoformat,
            "help": "give all records this event time",
        },
        "--loaded-at": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the load's time, as in _loaded_at",
        },
        "--strict": {
            "action": "store_true",
            "help": "stop at a date that does not parse",
        },
        "--site-uri": {
            "default": ORGANIZATION_CODE_URI,
            "help": "how the code system of site codes must begin",
        },
        "--poll-seconds": {"type": float, "default": DEFAULT_POLL_SECONDS},
        "--limit": {"type": int, "default": explorer.DEFAULT_PAGE_ROWS},
        "--offset": {"type": int, "default": 0},
        "--name": {"help": "name of the file"},
        "--lines": {"type": int, "default": 5},
        "table": {"help": "a declared table's name, or schema.table"},
        "statement": {},
        "query": {
            "choices": sorted(named_queries()),
            "metavar": "query",
            "help": "see the queries command",
        },
    }
    parser = argparse.ArgumentParser(
        prog="doseline", description="Vaccination feed files to marts, on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in COMMANDS.items():
        subparser = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (*option_names, "--master", "--prefix", "--output"):
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        _output_result(args.command(build_session(args.master), args), args)
    except (
        AnalysisException,
        ChecksFailed,
        FlowFailed,
        UnknownTable,
        ValueError,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.prefix).bootstrap()


def _build_requests(vaccine_types: DataFrame, args: argparse.Namespace) -> DataFrame:
    selected_types = (
        vaccine_types.filter(col("vaccine_type") == args.type)
        if args.type
        else vaccine_types
    )
    if selected_types.isEmpty():
        raise ValueError(f"Unknown vaccine type: {args.type}")
    now = time_literal(utc_now())
    return selected_types.select(
        xxhash64("vaccine_type", now).alias("request_id"),
        "vaccine_type",
        lit(args.org_code).alias("org_code"),
        lit(args.records).alias("num_records"),
        now.alias("requested_at"),
    )


def _output_result(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(explorer.MAX_PAGE_ROWS, truncate=False)
