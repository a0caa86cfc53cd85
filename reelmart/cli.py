"""Run a movie warehouse job. Paths may be on any file system that Spark supports."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics.stored import REPORTS, compute_control_totals, write_reports
from reelmart.functions.clock import in_utc
from reelmart.history.backfill import backfill_fact
from reelmart.incremental.attributes import GrowingDimension, IncrementalBridge
from reelmart.incremental.catalogue import Catalogue
from reelmart.incremental.derived import merge_and_refresh_derived
from reelmart.incremental.fact import IncrementalFact
from reelmart.incremental.star import compare_builds, refresh_star, get_updated_ids
from reelmart.ingest import csv_files, landing, loading
from reelmart.ingest import upload as uploads
from reelmart.plans import layers, publishing, staging
from reelmart.plans.marts import ATTRIBUTES
from reelmart.plans.refresh import DailyRefresh, RetriesExhausted, RunSuperseded
from reelmart.quality import suite
from reelmart.quality.drift import column_drift
from reelmart.quality.report import EXPECTED_MOVIE_COUNT
from reelmart.query_index import Query, discover_queries
from reelmart.session import build_session
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming import corrections, entries, monitors

log = logging.getLogger("reelmart")

FAILED, TESTS_FAILED = 1, 3
MAX_DISPLAY_ROWS = 100
FILE_SUMMARY_TABLE = "load_file_summary"
INCREMENTAL_ATTRIBUTES = {
    item.entity: item for item in ATTRIBUTES if not item.bridge_ignores_case
}
STREAM_JOBS = {
    job.name: job
    for job in (
        entries.LineLoader,
        entries.BestEntries,
        corrections.CatalogueMerger,
        corrections.LiveDecadeReport,
        monitors.HourlyQuality,
        monitors.UnknownNames,
    )
}


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Land, load, build and test. Rerun with the same --run-time to resume a failed run."""
    read_lines = partial(csv_files.read_csv_lines, spark, args.csv)
    job = DailyRefresh(
        read_lines, _get_warehouse(spark, args), args.expected_movies, args.run_time
    )
    passed = job.run()
    _show_or_write(job.summary())
    return 0 if passed else TESTS_FAILED


def upload(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of source files to the landing zone, record their sizes and verify them."""
    warehouse = _get_warehouse(spark, args)
    landed = uploads.upload_folder(args.source, warehouse, args.run_time)
    log.info("The files are in %s", landed.path(uploads.FILES))
    _verify_upload(landed.path(uploads.FILES), landed.path(uploads.RECORD), warehouse)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check each landed file's size against the upload manifest and store the results."""
    warehouse = _get_warehouse(spark, args)
    landing_dir = args.landing or uploads.get_current_upload(warehouse).path(
        uploads.FILES
    )
    manifest_path = args.record or uploads.get_current_upload(warehouse).path(
        uploads.RECORD
    )
    _verify_upload(landing_dir, manifest_path, warehouse)


def load(spark: SparkSession, args: Namespace) -> None:
    """Reload the raw table from CSV files, quarantine bad lines and record each file's status."""
    lines = csv_files.read_csv_lines(spark, args.csv)
    warehouse = _get_warehouse(spark, args)
    loading.reload_raw_table(lines, warehouse, args.run_time)
    loading.quarantine(lines, warehouse)
    files = csv_files.list_csv_files(spark, args.csv).join(
        loading.summarize_files(lines), "file_id"
    )
    _show_file_statuses(
        warehouse.replace(FILE_SUMMARY_TABLE, files),
        warehouse.location(FILE_SUMMARY_TABLE),
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Reconcile raw and staging row counts and show the data quality report."""
    relations = layers.publish_views(_build_raw_and_staging(spark, args))
    _show_or_write(layers.staging_balance(relations[loading.RAW_TABLE], relations))
    _show_or_write(relations["data_quality_report"])


def marts(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the raw table and switch readers to it atomically."""
    cleaned = _build_raw_and_staging(spark, args)["stg_movies_cleaned"]
    _show_or_write(
        layers.count_keys(
            layers.store_marts(cleaned, _get_warehouse(spark, args), args.run_time)
        )
    )


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Switch readers back to the previous build of the star schema."""
    log.info(
        "Readers now get %s",
        layers.get_mart_releases(_get_warehouse(spark, args)).roll_back(),
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register the raw table, the staging views and the current marts in the Spark catalog."""
    publishing.publish(_get_warehouse(spark, args), args.target, args.expected_movies)
    _show_or_write(publishing.describe_target(spark, args.target).drop("column_names"))


def report(spark: SparkSession, args: Namespace) -> None:
    """Write predefined reports using only the star schema, and show their control totals."""
    _show_or_write(
        compute_control_totals(write_reports(_get_warehouse(spark, args), args.names))
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections to the published star schema, preserving all keys."""
    warehouse = _get_warehouse(spark, args)
    updates = spark.read.schema(SCHEMAS["movie_updates"]).parquet(args.updates)
    before = layers.read_marts(warehouse)
    after = refresh_star(warehouse, updates, args.run_time)
    _show_or_write(compare_builds(before, after, get_updated_ids(warehouse)))


def drift(spark: SparkSession, args: Namespace) -> None:
    """Compare the distributions in CSV files with those in the raw table, without loading them."""
    incoming = loading.build_raw_rows(csv_files.read_csv_lines(spark, args.csv))
    datasets = loading.read_raw_table(_get_warehouse(spark, args)), incoming
    _show_or_write(column_drift(*map(staging.clean_movies, datasets)))


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests against the stored tables."""
    warehouse = _get_warehouse(spark, args)
    relations = {**_build_raw_and_staging(spark, args), **layers.read_marts(warehouse)}
    results = suite.store_outcomes(relations, warehouse, args.expected_movies)
    _show_or_write(results.groupBy("status").count())
    return 0 if suite.all_passed(results) else TESTS_FAILED


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the raw table, the staging views and the marts."""
    tables = layers.read_marts(_get_warehouse(spark, args))
    layers.publish_views({**_build_raw_and_staging(spark, args), **tables})
    _show_or_write(spark.sql(args.statement), args.output)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export the raw table to the landing zone as CSV."""
    warehouse = _get_warehouse(spark, args)
    landing.land_snapshot(
        loading.read_raw_table(warehouse), warehouse, args.run_time, args.keep
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the fact table from retained snapshots."""
    snapshots = spark.read.schema(SCHEMAS["movie_snapshots"]).parquet(args.snapshots)
    fact = backfill_fact(snapshots, _get_warehouse(spark, args), args.only)
    _show_or_write(fact.groupBy("snapshot_at").count().orderBy("snapshot_at"))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the current catalogue and fact table, seeded from the raw table."""
    warehouse = _get_warehouse(spark, args)
    catalogue = Catalogue(warehouse).create_if_absent(loading.read_raw_table(warehouse))
    dimensions = (
        GrowingDimension(warehouse, INCREMENTAL_ATTRIBUTES[entity])
        for entity in args.bridges
    )
    bridges = [IncrementalBridge(warehouse, dimension) for dimension in dimensions]
    updates = spark.read.schema(SCHEMAS["movie_updates"]).parquet(args.updates)
    merge_and_refresh_derived(
        catalogue, updates, [IncrementalFact(warehouse), *bridges]
    )
    _show_or_write(
        catalogue.movies().selectExpr(
            "count(*) AS movies", "count(update_id) AS corrected"
        )
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files in an inbox folder."""
    job = STREAM_JOBS[args.job](_get_warehouse(spark, args))
    job.prepare(lambda: loading.read_raw_table(job.warehouse))
    if args.every:
        job.start(args.inbox, processingTime=args.every).awaitTermination()
    else:
        job.drain(args.inbox)
        _show_or_write(job.result())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _show_or_write(args.name(spark, args.tables), args.output)


def _query_named(name: str) -> Query:
    if query_fn := discover_queries().get(name):
        return query_fn
    raise argparse.ArgumentTypeError(f"no query is named {name}; see `query --help`")


OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--csv": {"required": True, "help": "a CSV file, a folder of them, or a glob"},
    "--source": {"required": True, "help": "the folder of the delivered files"},
    "--landing": {
        "help": "the folder of the landed files; by default the last upload's"
    },
    "--record": {
        "help": "Parquet rows of name and source_bytes; by default the last upload's"
    },
    "--target": {
        "default": "reelmart",
        "help": "the schemas' prefix; default: %(default)s",
    },
    "--names": {
        "nargs": "+",
        "default": list(REPORTS),
        "choices": REPORTS,
        "help": "default: all",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "an ISO time in UTC; by default now",
    },
    "--expected-movies": {
        "type": int,
        "default": EXPECTED_MOVIE_COUNT,
        "help": "default: %(default)s",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--keep": {
        "action": "store_true",
        "help": "name the copy after the run time and keep it",
    },
    "--snapshots": {
        "required": True,
        "help": "Parquet files shaped like movie_snapshots",
    },
    "--only": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the snapshots to rebuild",
    },
    "--updates": {"required": True, "help": "Parquet files shaped like movie_updates"},
    "--bridges": {
        "nargs": "+",
        "default": [],
        "choices": INCREMENTAL_ATTRIBUTES,
        "help": "keep these current",
    },
    "--inbox": {"required": True, "help": "the folder in which the files arrive"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--tables": {
        "required": True,
        "help": "the folder that holds movies_raw.parquet and the rest",
    },
    "statement": {},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {"type": _query_named, "help": "one of the queries below"},
}
BUILD_OPTIONS = ("--warehouse", "--run-time", "--expected-movies")
COMMANDS: dict[Callable[[SparkSession, Namespace], int | None], tuple[str, ...]] = {
    refresh: ("--csv", *BUILD_OPTIONS),
    upload: ("--source", "--warehouse", "--run-time"),
    audit: ("--warehouse", "--landing", "--record"),
    drift: ("--csv", "--warehouse"),
    load: ("--csv", "--warehouse", "--run-time"),
    stage: BUILD_OPTIONS,
    marts: ("--warehouse", "--run-time"),
    rollback: ("--warehouse",),
    publish: ("--warehouse", "--target", "--expected-movies"),
    report: ("--warehouse", "--names"),
    correct: ("--updates", "--warehouse", "--run-time"),
    test: BUILD_OPTIONS,
    sql: ("statement", *BUILD_OPTIONS, "--output"),
    snapshot: ("--warehouse", "--run-time", "--keep"),
    backfill: ("--snapshots", "--warehouse", "--only"),
    merge: ("--updates", "--warehouse", "--bridges"),
    stream: ("job", "--inbox", "--warehouse", "--every"),
    query: ("name", "--tables", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on error, 3 if data tests fail."""
    args = _build_parser().parse_args(argv)
    args.run_time = in_utc(args.run_time)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return args.command(spark, args) or 0
    except (FileNotFoundError, RetriesExhausted, RunSuperseded) as error:
        log.error("%s", error)
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    parser.set_defaults(run_time=None, expected_movies=EXPECTED_MOVIE_COUNT)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    query_help = (
        f"{name}\n    {query_fn.__doc__}"
        for name, query_fn in discover_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    return parser


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _build_raw_and_staging(spark: SparkSession, args: Namespace) -> layers.Relations:
    raw = loading.read_raw_table(_get_warehouse(spark, args))
    cleaned = staging.clean_movies(raw, args.run_time)
    return {
        loading.RAW_TABLE: raw,
        **layers.build_staging_relations(cleaned, args.expected_movies),
    }


def _verify_upload(landing_dir: str, manifest_path: str, warehouse: Warehouse) -> None:
    results = uploads.verify_landing(
        landing_dir, warehouse.spark.read.parquet(manifest_path), warehouse
    )
    _show_file_statuses(results, warehouse.location(uploads.OUTCOME))


def _show_file_statuses(files: DataFrame, location: str) -> None:
    _show_or_write(files.groupBy("status").count().orderBy("status"))
    log.info("The outcome of every file is in %s", location)


def _show_or_write(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
