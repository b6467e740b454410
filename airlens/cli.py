"""The command line: ``python -m airlens --help``, or ``spark-submit airlens/__main__.py``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from airlens import schemas
from airlens.functions.times import DEFAULT_HISTORY_HOURS, RunWindow
from airlens.jobs.cities import seed_cities
from airlens.jobs.etl import DEFAULT_SOURCE, run_etl
from airlens.jobs.extract import (
    refresh_cache,
    write_geocoder_queries,
    write_request_plan,
)
from airlens.jobs.ledger import register_requests
from airlens.jobs.load import merge_exports, merge_exports_into_database
from airlens.jobs.rebuild import (
    REPLAYED_GOLD,
    rekey_locations,
    replay_runs,
    rescore_gold,
)
from airlens.jobs.retention import archive_responses, compact, purge
from airlens.jobs.serving import export_dashboard, refresh_dashboard, register_views
from airlens.jobs.settings import CITY_SOURCES, CitySource, RunSettings, Targets
from airlens.operators.quality import audit_lineage, verify_cutover
from airlens.plans.catalog import discover_queries
from airlens.session import build_session
from airlens.sources.database import Database
from airlens.sources.exports import DEFAULT_OBJECT_PATH
from airlens.sources.landing import (
    stream_landing_responses,
    stream_files,
    ingest_landing_responses,
)
from airlens.sources.warehouse import DEFAULT_GOLD_TABLE, Warehouse
from airlens.streaming.deliveries import maintain_deliveries
from airlens.streaming.exports import (
    maintain_alerts,
    maintain_country_hours,
    maintain_snapshot,
)
from airlens.streaming.ledger import maintain_ledger
from airlens.streaming.responses import (
    maintain_api_health,
    maintain_gold,
    maintain_responses,
    streamed_gold,
)
from airlens.streaming.serving import maintain_dashboard

STREAMS = {
    "dashboard": (schemas.HISTORY_RESPONSES, maintain_dashboard),
    "deliveries": (schemas.BATCH_ROWS, maintain_deliveries),
    "responses": (schemas.HISTORY_RESPONSES, maintain_responses),
    "api-health": (schemas.HISTORY_RESPONSES, maintain_api_health),
    "gold": (schemas.RAW_RESPONSES, maintain_gold),
    "snapshot": (schemas.BATCH_ROWS, maintain_snapshot),
    "country-hours": (schemas.BATCH_ROWS, maintain_country_hours),
    "alerts": (schemas.BATCH_ROWS, maintain_alerts),
    "ledger": (schemas.RUN_STATUS_EVENTS, maintain_ledger),
}
# Credentials come from the environment, so that they show up in no process list.
JDBC_ENV_VARS = {"user": "AIRLENS_JDBC_USER", "password": "AIRLENS_JDBC_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    subject = (
        Warehouse(spark, args.warehouse, args.gold_table, args.initial_dir)
        if "warehouse" in args
        else spark
    )
    return args.command(subject, args) or 0


def _get_database(args: argparse.Namespace) -> Database | None:
    credentials = {
        name: os.environ[variable]
        for name, variable in JDBC_ENV_VARS.items()
        if variable in os.environ
    }
    return Database(args.jdbc_url, credentials) if args.jdbc_url else None


def _seed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the cities of CSV files to the city table."""
    seed_cities(
        warehouse, args.path, strict=not args.lenient, multiline=True
    ).report.show(truncate=False)


def _plan(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the geocoder queries and history calls that a window still needs."""
    write_geocoder_queries(warehouse)
    write_request_plan(
        warehouse, RunWindow.ending(args.end, args.history_hours)
    ).groupBy("pending").count().show()


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Geocode, extract, transform and publish one window."""
    if args.to_database and not args.jdbc_url:
        raise ValueError("--to-database needs --jdbc-url")
    database = _get_database(args)
    targets = Targets(
        table=not args.no_table,
        parquet_dir=args.parquet_dir,
        object_store_root=args.object_store_root,
        object_path_template=args.object_path,
        database=database if args.to_database else None,
    )
    cities = CitySource(args.city_source, args.cities_path, database, multiline=True)
    settings = RunSettings(
        args.geocoder_dir, args.history_dir, cities, targets, strict=not args.lenient
    )
    run_etl(
        warehouse, settings, args.source, args.history_hours, args.end, args.started_at
    )


def _refresh_cache(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace cached coordinates by newer geocoder answers."""
    answers = ingest_landing_responses(
        warehouse, args.geocoder_dir, schemas.GEOCODE_RESPONSES, "refresh"
    )
    refresh_cache(warehouse, answers).groupBy("action").count().show()


def _register(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register the runs that a Parquet file of requests asks for."""
    register_requests(
        warehouse,
        warehouse.spark.read.schema(schemas.RUN_REQUESTS.ddl).parquet(args.requests),
    ).show()


def _purge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete what a Parquet file of requests names, with all rows that depend on it."""
    requests = warehouse.spark.read.schema(schemas.PURGE_REQUESTS.ddl).parquet(
        args.requests
    )
    purge(warehouse, requests).groupBy("table_name", "action").count().show()


def _archive(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Move old responses that gold no longer refers to into the archive."""
    archive_responses(warehouse, timedelta(hours=args.keep_hours)).groupBy(
        "action"
    ).count().show()


def _replay(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Rebuild gold from the stored payloads, into a table beside the live one."""
    replay_runs(warehouse)


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert exported rows from Parquet into gold and rescore the days that this affects, or into a database."""
    exports = warehouse.spark.read.parquet(args.exports)
    if database := _get_database(args):
        merge_exports_into_database(warehouse, database, exports)
    else:
        merge_exports(warehouse, exports, rescore=True)


def _rekey(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Move every city's history to its current location key."""
    print(f"{rekey_locations(warehouse).count()} rows moved or absorbed others")


def _audit(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Check the gold rows against the stored payloads."""
    audit_lineage(warehouse.gold.read(), warehouse.raw_responses.read()).groupBy(
        "status", "outdated"
    ).count().show()


def _rescore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute rolling mean, category and risk score from the whole history."""
    rescore_gold(warehouse, args.since)


def _compact(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Gather the small files of the ledger and the dimension tables."""
    compact(warehouse)


def _export_dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the dashboard's payload as JSON Lines: the changed days of gold, or all of another table or a database."""
    if database := _get_database(args):
        export_dashboard(
            database.read(warehouse.spark, warehouse.gold_table, split_by="ts"),
            args.folder,
        )
    elif args.source == "gold":
        print(f"{len(refresh_dashboard(warehouse, args.folder))} day(s) exported")
    else:
        table = (
            streamed_gold(warehouse)
            if args.source == "stream"
            else warehouse.table(REPLAYED_GOLD)
        )
        export_dashboard(table.read(), args.folder)


def _verify(warehouse: Warehouse, _args: argparse.Namespace) -> int:
    """Run the go-live checks; the exit status is 1 if any fails."""
    tables = (
        warehouse.cities,
        warehouse.runs,
        warehouse.run_events,
        warehouse.raw_responses,
        warehouse.gold,
    )
    checks = verify_cutover(*[table.read() for table in tables]).collect()
    for name, value, passed in checks:
        print(f"{'ok' if passed else 'FAILED':8}{name:24}{value}")
    return 0 if all(check.passed for check in checks) else 1


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and the view run_ledger."""
    register_views(warehouse)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    spec, start = STREAMS[args.name]
    if (spec, args.format) == (schemas.HISTORY_RESPONSES, "json"):
        arriving = stream_landing_responses(warehouse.spark, args.folder, spec)
    else:
        arriving = stream_files(warehouse.spark, args.folder, spec, args.format)
    start(warehouse, arriving, args.every).finish()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airlens", description="Air-quality jobs and queries on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="root folder of the stored tables")
    warehouse.add_argument("--gold-table", default=DEFAULT_GOLD_TABLE)
    warehouse.add_argument(
        "--initial-dir", help="data folder that unwritten tables start from"
    )
    window = argparse.ArgumentParser(add_help=False)
    window.add_argument("--history-hours", type=int, default=DEFAULT_HISTORY_HOURS)
    window.add_argument(
        "--end", type=datetime.fromisoformat, help="end of the window (default: now)"
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--jdbc-url",
        help=f"credentials are read from {' and '.join(JDBC_ENV_VARS.values())}",
    )

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        return added

    seed = command(_seed, warehouse)
    seed.add_argument("path", help="a CSV file, or a folder of them")
    seed.add_argument(
        "--lenient",
        action="store_true",
        help="skip files that are refused instead of failing",
    )

    command(_plan, warehouse, window)

    run = command(_run, warehouse, window, database)
    run.add_argument("--geocoder-dir", required=True, help="landed geocoder answers")
    run.add_argument("--history-dir", required=True, help="landed history answers")
    run.add_argument("--source", default=DEFAULT_SOURCE)
    run.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        help="names the run (default: the window's end)",
    )
    run.add_argument("--city-source", choices=CITY_SOURCES, default="table")
    run.add_argument("--cities-path", help="CSV files for --city-source file")
    run.add_argument(
        "--lenient",
        action="store_true",
        help="report cities without a response instead of failing",
    )
    run.add_argument(
        "--no-table", action="store_true", help="leave the gold table alone"
    )
    run.add_argument("--parquet-dir", help="also export the batch to this folder")
    run.add_argument("--object-store-root", help="also export the batch below this URI")
    run.add_argument("--object-path", default=DEFAULT_OBJECT_PATH)
    run.add_argument(
        "--to-database", action="store_true", help="also upsert the batch at --jdbc-url"
    )

    command(_refresh_cache, warehouse).add_argument("geocoder_dir")
    command(_register, warehouse).add_argument("requests")
    command(_purge, warehouse).add_argument("requests")
    command(_archive, warehouse).add_argument(
        "--keep-hours", type=int, default=DEFAULT_HISTORY_HOURS
    )
    command(_replay, warehouse)
    command(_merge, warehouse, database).add_argument("exports")
    command(_rekey, warehouse)
    command(_audit, warehouse)
    command(_rescore, warehouse).add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to rewrite"
    )
    command(_compact, warehouse)
    command(_verify, warehouse)

    export = command(_export_dashboard, warehouse, database)
    export.add_argument("folder")
    export.add_argument(
        "--source", choices=["gold", "stream", "replay"], default="gold"
    )

    sql = command(_sql, warehouse)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")

    stream = command(_stream, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("folder")
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--every",
        help="keep running, at an interval like '1 minute' (default: stop when caught up)",
    )

    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    return parser
