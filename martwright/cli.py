"""Run one job on a warehouse. Spark itself is configured as usual, through spark-submit or spark-defaults.conf."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from martwright.entities import ENTITIES, LENIENT_ENTITIES
from martwright.errors import WarehouseError
from martwright.functions.clock import utc_now
from martwright.jobs import check, rebuild, recovery
from martwright.jobs.clean import CleanOptions
from martwright.jobs.dry_run import dry_run
from martwright.jobs.load import LoadOptions, OnError, Selection
from martwright.jobs.main import run as run_main_job
from martwright.jobs.mart import report_row_count
from martwright.jobs.setup import grant, set_up_warehouse
from martwright.operators.ordering import preview
from martwright.reports import inspection
from martwright.session import build_session
from martwright.sources.csv_lines import CsvFormat
from martwright.sources.export import Export
from martwright.streaming.ingest import run_landing_folder_stream
from martwright.warehouse.access import read_mart
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import cleaned_name

_ENTITIES = {entity.name: entity for entity in ENTITIES}


def _setup(warehouse: Warehouse, arguments: Namespace) -> None:
    """Create the tables, the initial grants and the landing folder."""
    set_up_warehouse(warehouse, replace=arguments.replace)
    print(f"landing folder: {warehouse.landing_folder}")


def _grant(warehouse: Warehouse, arguments: Namespace) -> None:
    """Let a role see a region."""
    grant(warehouse, [(arguments.role, arguments.region)])


def _run(warehouse: Warehouse, arguments: Namespace) -> None:
    """Load the landed files, merge the clean tables and update the mart."""
    options = LoadOptions(
        selection=Selection[arguments.files.upper()],
        on_error=OnError[arguments.on_error.upper()],
        csv_format=CsvFormat(arguments.delimiter, arguments.quoted),
        suffix=arguments.suffix,
    )
    rules = LENIENT_ENTITIES if arguments.lenient else ENTITIES
    cleaning = CleanOptions(
        rules, arguments.strict, arguments.quarantine, arguments.store_cleaned
    )
    report = run_main_job(warehouse, arguments.now, options, cleaning)
    print(f"load: {report.load.status}")
    failed = report.load.files.filter("status = 'failed'")
    if failures := failed.count():
        _show(f"{failures} files failed", failed)
    for table, merge in report.merges.items():
        print(f"{table}: {dict(sorted(merge.counts.items()))}")
    print(f"total_count: {report.total_count}")


def _stream(warehouse: Warehouse, _arguments: Namespace) -> None:
    """Do the same as a stream that resumes from its saved progress and ends once it has caught up."""
    run_landing_folder_stream(warehouse)
    print(f"total_count: {report_row_count(warehouse)}")


def _dry_run(warehouse: Warehouse, _arguments: Namespace) -> None:
    """Checksum, route and validate the landed files without loading any."""
    found = dry_run(warehouse.landing_folder, warehouse.load_log.read())
    _show(
        "files by outcome",
        found.files.groupBy("target_table", "header_verdict", "would_load").count(),
    )
    _show("files", found.files.orderBy(found.files.bad_lines.desc(), "file_name"))
    _show("malformed lines", found.malformed_lines.orderBy("file_name", "line_no"))


def _backfill(warehouse: Warehouse, arguments: Namespace) -> None:
    """Fill an empty warehouse, with its history and load log, from exported raw tables."""
    export = Export(warehouse.spark, arguments.export)
    rebuild.backfill(warehouse, export.raw)
    warehouse.load_log.append(export.load_log)
    print(f"total_count: {report_row_count(warehouse)}")


def _check(warehouse: Warehouse, arguments: Namespace) -> None:
    """Show table sizes, previews, the newest rows, the largest discounts and the latest loads."""
    mart = read_mart(warehouse, arguments.role)
    tables = check.get_layers(warehouse) | {warehouse.mart.spec.name: mart}
    tables |= {
        table.spec.name: table.read()
        for table in (warehouse.load_log, warehouse.role_map)
    }
    _show("row counts", inspection.count_table_rows(tables))
    for entity in ENTITIES:
        layers = {name: tables[name] for name in (entity.raw_table, entity.clean_table)}
        _show(f"newest {entity.name}", inspection.get_latest_rows(layers, entity))
        _show(
            f"some {cleaned_name(entity)}",
            preview(tables[cleaned_name(entity)], inspection.SAMPLE_SIZE),
        )
    _show("largest discounts", inspection.get_largest_discounts(mart))
    _show(
        "latest loads",
        inspection.get_load_history(warehouse.load_log.read()).orderBy("position"),
    )


def _totals(warehouse: Warehouse, arguments: Namespace) -> None:
    """Show control totals of every layer, of the clean sales ten minutes ago, and of the mart as each role sees it."""
    for row in check.compute_control_totals(
        warehouse, arguments.now or utc_now()
    ).toLocalIterator():
        print(*row, sep="\t")


def _past(warehouse: Warehouse, arguments: Namespace) -> None:
    """Show a clean table as it was some time ago."""
    table = warehouse.clean(_ENTITIES[arguments.entity])
    _show(
        f"{table.spec.name} {arguments.seconds_ago} ago",
        table.ago(arguments.seconds_ago, arguments.now),
    )


def _mart(warehouse: Warehouse, arguments: Namespace) -> None:
    """Show the mart as a role sees it, or write it to a new Parquet folder."""
    mart = read_mart(warehouse, arguments.role, arguments.as_of, arguments.now)
    if arguments.output:
        mart.write.parquet(arguments.output)
    else:
        _show(f"mart as {arguments.role}", mart)


def _snapshot(warehouse: Warehouse, arguments: Namespace) -> None:
    """Clone both clean tables as they were some time ago."""
    print(
        *recovery.snapshot(
            warehouse, arguments.now or utc_now(), arguments.seconds_ago
        ),
        sep="\n",
    )


def _restore(warehouse: Warehouse, arguments: Namespace) -> None:
    """Write a clean table as it was some time ago to <table>_restored."""
    print(
        recovery.restore(
            warehouse,
            _ENTITIES[arguments.entity],
            arguments.now or utc_now(),
            arguments.seconds_ago,
        )
    )


def _recover(warehouse: Warehouse, arguments: Namespace) -> None:
    """Start the clean tables anew from a snapshot's clones, catch up from the raw tables and build the mart again."""
    recovery.recover(warehouse, arguments.snapshot_time, arguments.now)
    print(f"total_count: {report_row_count(warehouse)}")


def _expire(warehouse: Warehouse, arguments: Namespace) -> None:
    """Drop past states older than seven days, compact the tables, and list the folders that can now be deleted."""
    recovery.expire_history(warehouse, arguments.now or utc_now())
    for folder in warehouse.unused_folders():
        print(folder)


def _show(title: str, rows: DataFrame) -> None:
    print(f"{title}:")
    rows.show(truncate=40)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument("--location", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--database", default="retail", help="its Spark database (default: %(default)s)"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="buckets of new keyed tables (default: shuffle partitions)",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the job's time in UTC (default: the clock)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable[[Warehouse, Namespace], None]) -> ArgumentParser:
        name = job.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    command(_setup).add_argument(
        "--replace", action="store_true", help="empty every table but the load log"
    )
    granting = command(_grant)
    granting.add_argument("role")
    granting.add_argument("region")
    run = command(_run)
    run.add_argument(
        "--files", choices=[each.name.lower() for each in Selection], default="new"
    )
    run.add_argument(
        "--on-error",
        choices=[each.name.lower() for each in OnError],
        default="skip_file",
    )
    run.add_argument(
        "--suffix", default=LoadOptions.suffix, help="use .csv.gz for compressed files"
    )
    run.add_argument("--delimiter", default=CsvFormat.delimiter)
    run.add_argument(
        "--quoted", action="store_true", help="let double quotes enclose fields"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail if a merge meets a null in a required column",
    )
    run.add_argument(
        "--lenient",
        action="store_true",
        help="format names, fill emails and keep undiscounted sales",
    )
    run.add_argument(
        "--quarantine",
        action="store_true",
        help="keep the rows that cleaning drops, with the reasons",
    )
    run.add_argument(
        "--store-cleaned",
        action="store_true",
        help="write cleaned_sales and cleaned_customers",
    )
    command(_stream)
    command(_dry_run)
    command(_backfill).add_argument(
        "export", help="a folder with one <table>.parquet per table"
    )
    command(_check).add_argument("--role", required=True)
    command(_totals)
    past = command(_past)
    past.add_argument("entity", choices=list(_ENTITIES))
    past.add_argument("--seconds-ago", type=_seconds, default=check.RECENT_LOOKBACK)
    mart = command(_mart)
    mart.add_argument("--role", required=True)
    mart.add_argument("--as-of", type=datetime.fromisoformat)
    mart.add_argument("--output")
    command(_snapshot).add_argument(
        "--seconds-ago", type=_seconds, default=recovery.DEFAULT_LOOKBACK
    )
    restore = command(_restore)
    restore.add_argument("entity", choices=list(_ENTITIES))
    restore.add_argument(
        "--seconds-ago", type=_seconds, default=recovery.DEFAULT_LOOKBACK
    )
    command(_recover).add_argument(
        "snapshot_time",
        type=datetime.fromisoformat,
        help="the time in the clones' names",
    )
    command(_expire)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), arguments.database, arguments.location, arguments.buckets
    )
    try:
        arguments.job(warehouse, arguments)
    except WarehouseError as error:
        print(f"martwright: {error}", file=sys.stderr)
        return 1
    return 0
