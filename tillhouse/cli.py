"""The command line: `python -m tillhouse <command>`, or `spark-submit` with `__main__.py`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import archive_audits, samples
from tillhouse.operators.catalog import prepare_catalog
from tillhouse.operators.deliveries import DamagedArchiveError
from tillhouse.operators.keyed import count_by
from tillhouse.plans import backlog, gold, ingest, inspection, maintenance, rehearsal
from tillhouse.plans.run import Run
from tillhouse.queries.index import all_queries
from tillhouse.schemas import (
    CATALOG,
    GOLD_OVERALL,
    LEDGER,
    LOAD_REQUESTS,
    NOTIFICATIONS,
    RAW_RECORDS,
    REJECTS,
    SALES,
    UPLOADS,
    Table,
)
from tillhouse.session import build_session
from tillhouse.sources.archive import Archive
from tillhouse.sources.branch_files import export_sales
from tillhouse.sources.dataset import read_table, table_path
from tillhouse.sources.lake import TARGET_FILE_BYTES, Lake
from tillhouse.sources.store import ConcurrentWriteError, TableStore
from tillhouse.streaming import loads
from tillhouse.streaming.index import MONITORS
from tillhouse.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, read_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_USER_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    DamagedArchiveError,
    FileNotFoundError,
    ValueError,
)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a landing folder, a table of uploads, or a table of records split from their files."""
    lake = Lake(spark, args.lake)
    catalog = _catalog(spark, args)
    if args.records:
        return backlog.load_records(
            lake, _read_parquet(spark, args.records, RAW_RECORDS), catalog
        )
    if args.folder:
        return _summarize_outcomes(
            ingest.load_folder(lake, args.folder, catalog, skip_suffixes=args.skip)
        )
    return _summarize_outcomes(
        ingest.load_uploads(lake, _read_parquet(spark, args.uploads, UPLOADS), catalog)
    )


def request(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the current version of objects named by bucket and key."""
    run = Run()
    rows = [
        (n, run.started_at, args.bucket, key, args.origin)
        for n, key in enumerate(args.keys)
    ]
    requests = spark.createDataFrame(rows, LOAD_REQUESTS.ddl)
    lake = Lake(spark, args.lake)
    catalog = _catalog(spark, args)
    if args.folder:
        return _summarize_outcomes(
            ingest.load_objects(lake, requests, args.folder, catalog, run)
        )
    uploads = _read_parquet(spark, args.uploads, UPLOADS)
    return _summarize_outcomes(
        ingest.load_requests(lake, requests, uploads, catalog, run)
    )


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load files as they land in a folder or table, or as notifications announce them."""
    lake = Lake(spark, args.lake)
    catalog = _catalog(spark, args)
    trigger = _build_trigger(args)
    if args.folder and args.notifications:
        stream = read_stream(spark, args.notifications, NOTIFICATIONS)
        query = loads.start_notified_folder_loads(
            lake, catalog, args.folder, stream, trigger
        )
    elif args.folder:
        query = loads.start_folder_loads(
            lake, catalog, args.folder, trigger, skip_suffixes=args.skip
        )
    elif args.notifications:
        stream = read_stream(spark, args.notifications, NOTIFICATIONS)
        query = loads.start_notified_loads(
            lake,
            catalog,
            lambda: _read_parquet(spark, args.uploads, UPLOADS),
            stream,
            trigger,
        )
    else:
        stream = read_stream(spark, args.uploads, UPLOADS)
        query = loads.start_upload_loads(lake, catalog, stream, trigger)
    query.awaitTermination()
    return lake.read(GOLD_OVERALL)


def monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a monitor's table current as Parquet files are added to the input tables' folders."""
    job = MONITORS[args.name]
    store = TableStore(spark, args.reports)
    catalog = [read_table(spark, args.data, CATALOG)] if job.needs_catalog else []
    streams = [
        read_stream(spark, table_path(args.data, table), table) for table in job.inputs
    ]
    job.start(
        store, *catalog, *streams, trigger=_build_trigger(args)
    ).awaitTermination()
    return job.result(store)


def adopt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start a lake from an existing ledger, Silver and quarantine, without copying them."""
    paths = {table: table_path(args.data, table) for table in (LEDGER, SALES, REJECTS)}
    Lake(spark, args.lake).adopt(paths)
    return refresh_gold(spark, args)


def refresh_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute the four Gold tables from all of Silver."""
    lake = _open_existing_lake(spark, args)
    gold.refresh_gold(lake)
    return lake.read(GOLD_OVERALL)


def inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the nine standard reports and show the lake's state."""
    return inspection.inspect_lake(
        _open_existing_lake(spark, args), TableStore(spark, args.reports)
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query over the tables of a lake or of a reports folder."""
    _open_existing_lake(spark, args).register_views()
    return spark.sql(args.statement)


def verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the contents that are damaged, or that the archive or the ledger lacks."""
    lake = _open_existing_lake(spark, args)
    findings = archive_audits.archive_findings(lake.read(LEDGER), lake.archive.read())
    return findings.where("finding != 'ok'")


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the completed files whose counters and stored rows show damage."""
    findings = inspection.reconcile_counters(_open_existing_lake(spark, args))
    return findings.where("finding NOT IN ('ok', 'deduplicated')")


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reread the archive and list the records that the lake lost, altered or stored twice."""
    lake = _open_existing_lake(spark, args)
    reports = TableStore(spark, args.reports)
    inspection.reconcile_records(lake, lake.archive.read(), reports)
    return reports.read(inspection.DISCREPANCIES)


def rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill a new lake from an archive alone."""
    archive = Archive(spark, args.archive)
    if not archive.folder.exists():
        raise SystemExit(f"There is no archive at {args.archive}")
    return _summarize_outcomes(
        ingest.rebuild(Lake(spark, args.lake), archive, _catalog(spark, args))
    )


def reprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retry the records rejected for their product against a catalog."""
    retried = maintenance.reprocess_quarantine(
        _open_existing_lake(spark, args), _catalog(spark, args)
    )
    return count_by(retried, ["outcome"], "records")


def correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace stored sales with their latest version in a table of raw records."""
    records = _read_parquet(spark, args.records, RAW_RECORDS)
    catalog = _catalog(spark, args)
    changes = maintenance.apply_corrections(
        _open_existing_lake(spark, args), records, catalog
    )
    return count_by(changes, ["action"], "sales")


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set aside orphaned, impossible and repeated sales."""
    return count_by(
        maintenance.repair_silver(_open_existing_lake(spark, args)), ["reason"], "sales"
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files that many loads leave behind."""
    lake = _open_existing_lake(spark, args)
    maintenance.compact(lake, file_bytes=args.file_bytes, adopted=args.adopted)
    return inspection.table_sizes(lake)


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the stored sales as branch CSV files."""
    return export_sales(_open_existing_lake(spark, args).read(SALES), args.folder)


def generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put made-up sales files into a landing folder, one per origin."""
    origins = spark.createDataFrame(
        [(origin,) for origin in args.origins], "origem string"
    )
    catalog = _catalog(spark, args)
    files = {args.sequence: args.scenario}
    return rehearsal.generate_files(
        origins, catalog, args.folder, args.date, files, args.records, args.seed
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made queries over a data folder."""
    return all_queries()[args.name](spark, args.data)


def _build_trigger(args: Arguments) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if args.once
        else {"processingTime": f"{args.every} seconds"}
    )


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return table.conform(spark.read.parquet(path, recursiveFileLookup=True))


def _catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.catalog.endswith(".csv"):
        rows = spark.read.csv(args.catalog, header=True, escape='"', multiLine=True)
        return prepare_catalog(CATALOG.conform(rows))
    return prepare_catalog(_read_parquet(spark, args.catalog, CATALOG))


def _open_existing_lake(spark: SparkSession, args: Arguments) -> Lake:
    lake = Lake(spark, args.lake)
    if not lake.version:
        raise SystemExit(f"There is no lake at {args.lake}")
    return lake


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("validas", "rejeitadas", "gravadas"))
    return (
        outcomes.groupBy("status")
        .agg(F.count("*").alias("files"), *sums)
        .orderBy("status")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a sales lake on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "lake": "the lake's root folder",
        "catalog": "Parquet or CSV with produto, categoria and valor_base",
        "folder": "a folder or bucket of sales files",
        "uploads": "a Parquet table of uploads",
        "records": "a Parquet table of raw records",
        "data": "a folder of input tables, each as <name>.parquet",
        "archive": "the bronze folder of a lake",
        "reports": "where to publish the reports",
    }

    def add(
        run: Command, *required: str, one_of: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in required:
            command.add_argument(f"--{path}", required=True, help=paths[path])
        if one_of:
            choice = command.add_mutually_exclusive_group(required=True)
            for path in one_of:
                choice.add_argument(f"--{path}", help=paths[path])
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        return command

    loading = add(load, "lake", "catalog", one_of=("folder", "uploads", "records"))
    command = add(request, "lake", "catalog", one_of=("folder", "uploads"))
    command.add_argument("bucket")
    command.add_argument("keys", nargs="+")
    command.add_argument("--origin", help="use this origin instead of the file name's")
    watching = add(watch, "lake", "catalog", one_of=("folder", "uploads"))
    watching.add_argument(
        "--notifications", help="a folder in which webhook calls are logged"
    )
    for command in (loading, watching):
        reported = "report a folder's files with this suffix as skipped instead of loading them"
        command.add_argument(
            "--skip", action="append", default=[], metavar="SUFFIX", help=reported
        )
    monitoring = add(monitor, "data", "reports")
    monitoring.add_argument("name", choices=MONITORS)
    for command in (watching, monitoring):
        command.add_argument(
            "--once", action="store_true", help="stop when all input is read"
        )
        command.add_argument(
            "--every", type=int, default=5, help="least seconds between batches"
        )
    add(adopt, "lake", "data")
    add(refresh_gold, "lake")
    add(inspect, "lake", "reports")
    add(sql, "lake").add_argument("statement")
    add(verify, "lake")
    add(audit, "lake")
    add(reconcile, "lake", "reports")
    add(rebuild, "lake", "catalog", "archive")
    add(reprocess, "lake", "catalog")
    add(correct, "lake", "catalog", "records")
    add(repair, "lake")
    command = add(compact, "lake")
    command.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    command.add_argument(
        "--adopted", action="store_true", help="copy adopted tables in as well"
    )
    add(export, "lake", "folder")
    command = add(generate, "catalog", "folder")
    command.add_argument("origins", nargs="+")
    command.add_argument("--date", type=date.fromisoformat, required=True)
    command.add_argument("--scenario", choices=samples.SCENARIOS, default="valid")
    command.add_argument("--records", type=int, default=20)
    command.add_argument("--sequence", default="001")
    command.add_argument("--seed", type=int, default=0)
    add(query, "data").add_argument("name", choices=sorted(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        result = args.run(spark or build_session(), args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    except _USER_ERRORS as error:
        raise SystemExit(str(error)) from error
