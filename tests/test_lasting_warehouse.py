"""Tests for a persistent warehouse: retries, the run log, new sessions, recovery and incremental reads."""

import gzip
import os
import re
import time
from datetime import datetime, timedelta

import pytest

from martwright.entities import CUSTOMERS, LENIENT_ENTITIES, SALES
from martwright.errors import HistoryUnavailableError, TableNotFoundError
from martwright.functions.clock import TICK, run_id
from martwright.jobs.clean import CleanOptions, merge_batch
from martwright.jobs.dry_run import dry_run
from martwright.jobs.load import LoadOptions, load_files
from martwright.jobs.main import run
from martwright.jobs.mart import compute_pending_changes
from martwright.jobs.rebuild import backfill
from martwright.jobs.recovery import expire_history, recover, snapshot
from martwright.jobs.setup import set_up_warehouse
from martwright.operators.cleaning import standardize_customers
from martwright.operators.mart import build_mart_intervals
from martwright.operators.merging import replay_history
from martwright.plans.history import restore_sales_clean, sales_as_of_timestamp
from martwright.plans.loading import run_until_step
from martwright.plans.scratch import compute_bucket_count
from martwright.reports.runs import merge_statistics
from martwright.session import make_unique_name
from martwright.sources.landing import list_landing
from martwright.sources.storage import list_files
from martwright.streaming.ingest import run_landing_folder_stream
from martwright.warehouse.access import use_role
from martwright.warehouse.catalog import Warehouse
from tests.odd_export import write_export
from tests.support import csv_text, customer, hour, get_physical_plan, raw, sale, values


def populate_warehouse(warehouse, sales, customers):
    rows_by_entity = {SALES.name: sales, CUSTOMERS.name: customers}
    backfill(
        warehouse,
        lambda entity: raw(warehouse.spark, entity, rows_by_entity[entity.name]),
    )


def test_stream_ingests_new_file_with_old_modification_time(warehouse, landing):
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    run_landing_folder_stream(warehouse)
    (landing / "sales.csv").write_text(csv_text(SALES, sale(1)))
    os.utime(
        landing / "sales.csv", (0, time.time() - timedelta(days=365).total_seconds())
    )
    run_landing_folder_stream(warehouse)
    run_landing_folder_stream(warehouse)
    assert (
        values(warehouse.raw(SALES).read(), "sale_id")
        == values(warehouse.mart.rows(), "sale_id")
        == [1]
    )
    assert values(warehouse.load_log.read(), "file_name") == [
        "customers.csv",
        "sales.csv",
    ]


def test_load_stream_and_dry_run_treat_trailing_carriage_return_as_data(
    warehouse, landing
):
    csv_bytes = csv_text(SALES, sale(1), sale(2)).replace("\n", "\r\n").encode()
    # Truncate one copy by a byte so that it ends in a bare carriage return.
    for name, content in {
        "sales_whole.csv": csv_bytes,
        "sales_cut.csv": csv_bytes[:-1],
    }.items():
        (landing / name).write_bytes(content)
        (landing / f"{name}.gz").write_bytes(gzip.compress(content))
    report = dry_run(warehouse.landing_folder, warehouse.load_log.read())
    assert values(report.malformed_lines, "file_name", "line_no", "problem") == [
        ("sales_cut.csv", 3, "last_updated")
    ]
    assert values(report.files, "file_name", "would_load") == [
        ("sales_cut.csv", False),
        ("sales_whole.csv", True),
    ]
    run_landing_folder_stream(warehouse)
    load_files(warehouse, hour(1))
    load_files(warehouse, hour(2), LoadOptions(suffix=".csv.gz"))
    assert values(warehouse.load_log.read(), "file_name") == [
        "sales_whole.csv",
        "sales_whole.csv.gz",
    ]
    assert values(warehouse.refused_files.read(), "file_name") == [
        "sales_cut.csv"
    ] * 2 + ["sales_cut.csv.gz"]


def test_file_listing_supports_pagination_and_other_file_systems(spark, landing):
    names = sorted(f"_sales {i}.csv" for i in range(7))
    for name in names:
        (landing / name).touch()
    assert values(list_landing(spark, str(landing), page_size=3), "file_name") == names
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listing.link./landing", landing.as_uri()
    )
    assert (
        sorted(file.name for file in list_files(spark, "viewfs://listing/landing"))
        == names
    )


def test_time_travel_rejects_timestamp_before_table_creation(
    spark, warehouse, tmp_path
):
    with pytest.raises(HistoryUnavailableError):
        warehouse.clean(SALES).ago(timedelta(days=3))
    assert warehouse.clean(SALES).ago(timedelta(0)).isEmpty()
    export_dir = str(
        write_export(
            tmp_path, [sale(1, load_time=datetime(2025, 3, 20, 11, 55))], [], [], [], []
        )
    )
    with pytest.raises(HistoryUnavailableError):
        sales_as_of_timestamp(spark, export_dir)
    assert restore_sales_clean(spark, export_dir).isEmpty()


def test_names_begin_with_upper_case_rather_than_title_case(spark):
    result_df = standardize_customers(
        raw(spark, CUSTOMERS, [customer(1, first_name="ǆon  JO", last_name="ნინო")])
    )
    assert values(result_df, "first_name", "last_name") == [("Ǆon  Jo", "Ნინო")]


def test_interrupted_run_can_be_retried_with_same_timestamp(warehouse, landing):
    (landing / "sales.csv").write_text(csv_text(SALES, sale(1)))
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    run_until_step(warehouse, "sales_clean", hour(1))
    (landing / "sales_late.csv").write_text(csv_text(SALES, sale(2)))
    counts = run(warehouse, hour(1)).written
    assert (
        counts["raw_sales"]
        == counts["sales_clean"]
        == counts["sales_customers_mart"]
        == (1, 0, 1)
    )
    assert run(warehouse, hour(2)).written["sales_customers_mart"] == (1, 0, 2)


def test_run_log_matches_merge_statistics_from_raw_data(spark, warehouse):
    sales = [
        sale(1),
        sale(2, amount=None),
        sale(3, customer_id=2),
        sale(2, 2, run=2),
        sale(1, 2, run=2, amount=5),
    ]
    sales += [sale(4, run=3), sale(1, 3, run=3, region="Asia")]
    customers = [
        customer(1),
        customer(2, run=2),
        customer(1, 2, run=3, country="Elsewhere"),
    ]
    for run_no in (1, 2, 3):
        for entity, rows in ((SALES, sales), (CUSTOMERS, customers)):
            warehouse.raw(entity).append(
                raw(
                    spark,
                    entity,
                    [row for row in rows if row["load_time"] == hour(run_no)],
                )
            )
        report = run(warehouse, hour(run_no))
    assert report.merges["sales_customers_mart"].counts == {"insert": 1, "update": 2}
    # The rejection of sale 2 was resolved in the second run and is not counted again.
    assert report.merges["sales_clean"].counts == {"insert": 1, "update": 1}
    columns = "load_time", "table_name", "inserted", "updated", "total_count"
    expected = values(
        merge_statistics(raw(spark, SALES, sales), raw(spark, CUSTOMERS, customers)),
        *columns,
    )
    assert (
        values(
            warehouse.run_log.rows().filter("table_name RLIKE 'clean|mart'"), *columns
        )
        == expected
    )
    expire_history(warehouse, hour(999))
    assert run(warehouse, hour(1000)).written["sales_customers_mart"] == (0, 0, 4)


def test_run_prunes_old_sales_partitions_when_names_and_countries_are_unchanged(
    spark, warehouse, as_if_large
):
    populate_warehouse(
        warehouse, [sale(1), sale(2, run=2)], [customer(1), customer(2, run=2)]
    )
    merge_batch(warehouse, SALES, raw(spark, SALES, [sale(3)]), hour(3))
    merge_batch(
        warehouse,
        CUSTOMERS,
        raw(spark, CUSTOMERS, [customer(1, 2, email="new@example.invalid")]),
        hour(3),
    )
    changes_df = compute_pending_changes(warehouse, hour(2), hour(3))
    plan = get_physical_plan(changes_df)
    scans = re.findall(r"FileScan.*sales_clean_history.*", plan)
    assert scans and all(f">= {run_id(hour(2) + TICK)}" in scan for scan in scans)
    for history_table in ("customers_clean_history", "sales_customers_mart_history"):
        window_subplan = plan[: plan.index(history_table)].rpartition("Window")[2]
        assert "ShuffledHashJoin" in window_subplan and "LeftSemi" in window_subplan
    assert values(changes_df, "sale_id", "action") == [(3, "insert")]


def test_sale_joins_only_customer_versions_that_change_its_mart_row(spark):
    versions = [
        customer(1, n, run=n, email=f"{n}@example.invalid", country=f"Land {n // 100}")
        for n in range(200)
    ]
    sales_df = replay_history(
        raw(spark, SALES, [sale(1, run=50), sale(2, run=150)]), SALES
    )
    intervals_df = build_mart_intervals(
        sales_df, replay_history(raw(spark, CUSTOMERS, versions), CUSTOMERS)
    )
    assert values(intervals_df, "sale_id", "country", "valid_from", "valid_to") == [
        (1, "Land 0", hour(50), hour(100)),
        (1, "Land 1", hour(100), None),
        (2, "Land 1", hour(150), None),
    ]


def test_bucket_count_for_100_terabytes_creates_valid_table(spark, tmp_path):
    assert [compute_bucket_count(size) for size in (0, 100 << 30, 100 << 40)] == [
        1,
        100,
        5120,
    ]
    assert (
        Warehouse(
            spark,
            make_unique_name("test"),
            str(tmp_path),
            compute_bucket_count(100 << 40),
        ).mart.runs()
        == []
    )


def test_new_session_applies_role_filter_to_both_mart_names(spark, warehouse):
    set_up_warehouse(warehouse)
    populate_warehouse(warehouse, [sale(1), sale(2, region="Asia")], [customer(1)])
    session = spark.newSession()
    Warehouse(session, make_unique_name("test"), warehouse.location)
    assert session.table("secure_sales_mart").isEmpty()
    use_role(session, "ASIA")
    for name in ("sales_customers_mart", "secure_sales_mart"):
        assert values(session.table(name), "sale_id") == [2]


def test_lenient_cleaning_keeps_more_rows_and_quarantines_the_rest(warehouse, landing):
    (landing / "sales.csv").write_text(
        csv_text(SALES, sale(1, discount_applied=0), sale(None), sale(None))
    )
    (landing / "customers.csv").write_text(
        csv_text(CUSTOMERS, customer(1, first_name="aDA", email=None))
    )
    for run_hour in (1, 2):
        run(
            warehouse,
            hour(run_hour),
            cleaning=CleanOptions(
                LENIENT_ENTITIES, quarantine=True, store_cleaned=True
            ),
        )
    assert values(warehouse.mart.rows(), "first_name", "discount_applied") == [
        ("Ada", 0)
    ]
    assert values(warehouse.database.read("cleaned_customers"), "email") == [
        "unknown@example.invalid"
    ]
    assert values(warehouse.database.read("rejected_sales"), "reasons") == [
        "sale_id",
        "sale_id",
    ]


def test_recovery_requires_both_clones_and_allows_main_job_to_resume(
    warehouse, landing
):
    populate_warehouse(
        warehouse,
        [sale(1), sale(1, 2, run=3, amount=None), sale(2, run=3)],
        [customer(1)],
    )
    with pytest.raises(TableNotFoundError):
        recover(warehouse, hour(3), hour(4))
    snapshot(warehouse, hour(3))
    recover(warehouse, hour(3), hour(4))
    (landing / "sales_new.csv").write_text(csv_text(SALES, sale(3)))
    assert run(warehouse, hour(5)).written["sales_customers_mart"] == (1, 0, 3)
    assert values(warehouse.clean(SALES).read(), "sale_id", "amount") == [
        (1, 100),
        (2, 100),
        (3, 100),
    ]
