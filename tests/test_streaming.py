"""Check that streaming jobs are idempotent and independent of micro-batch boundaries."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from martwright.entities import CUSTOMERS, SALES
from martwright.sources.uploads import UPLOADS
from martwright.streaming import ingest, monitors, runner, upserts
from martwright.warehouse.tables import Table
from tests.support import csv_text, customer, make_df, hour, raw, sale, values


@pytest.fixture
def twice(monkeypatch):
    """Run a stream, fail it after its first batch is written but before the checkpoint commit, then restart it."""

    def drain_with_failure(warehouse, job, stream_df, process_batch, *mode):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        runner.drain(warehouse, job, stream_df, process_batch_and_fail, *mode)

    def fail_and_restart(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            for module in (ingest, monitors, upserts):
                patch.setattr(module, "drain", drain_with_failure)
            run_stream()
        return run_stream()

    return fail_and_restart


def append_raw_rows(warehouse, *rows, entity=SALES):
    warehouse.raw(entity).append(raw(warehouse.spark, entity, rows).coalesce(1))


def test_tie_breaking_is_consistent_within_and_across_batches(warehouse):
    append_raw_rows(
        warehouse,
        sale(1, amount=-2, region="b"),
        sale(2, run=2, amount=9),
        sale(3, 5),
        sale(4, None),
    )
    append_raw_rows(
        warehouse,
        sale(1, amount=-1, region="a"),
        sale(2, run=1, amount=1),
        sale(3, 4, amount=1),
        sale(4, -9000),
    )
    clean_df = upserts.stream_raw_to_clean(warehouse, SALES, files_per_batch=1)
    assert len(warehouse.clean(SALES).runs()) == 3
    expected = [(1, 0, "a"), (2, 1, "Europe"), (3, 100, "Europe"), (4, 100, "Europe")]
    assert values(clean_df, "sale_id", "amount", "region") == expected
    assert values(
        warehouse.database.read("rejected_sales_stream"), "sale_id", "reasons"
    ) == [(4, "last_updated")]


def test_batch_retry_does_not_duplicate_clean_or_quarantined_rows(warehouse, twice):
    append_raw_rows(warehouse, sale(1), sale(2, amount=None))
    twice(lambda: upserts.stream_raw_to_clean(warehouse, SALES))
    assert values(warehouse.clean(SALES).rows(), "sale_id") == [1]
    assert values(warehouse.database.read("rejected_sales_stream"), "sale_id") == [2]


def test_mart_is_upserted_per_load_time_even_on_batch_retry(warehouse, twice):
    append_raw_rows(warehouse, sale(1, 1, run=1), sale(1, 2, run=2, customer_id=9))
    append_raw_rows(warehouse, customer(1, run=1), entity=CUSTOMERS)
    twice(lambda: upserts.follow_into_mart(warehouse))
    assert values(warehouse.mart.rows(), "sale_id", "customer_id") == [(1, 1)]


def test_correction_updates_region_revenue_exactly_once(warehouse, twice):
    append_raw_rows(warehouse, sale(1, region=None, amount=10), sale(2, amount="0.01"))
    monitors.follow_region_revenue(warehouse)
    append_raw_rows(warehouse, sale(1, 2, run=2, amount=7))
    totals_df = twice(lambda: monitors.follow_region_revenue(warehouse))
    assert values(totals_df, "region", "sale_count", "revenue") == [
        ("Europe", 2, Decimal("7.01"))
    ]


def test_quality_metrics_count_each_row_once_and_include_late_data(warehouse, twice):
    append_raw_rows(warehouse, sale(1, 1), sale(2, 90_000))
    monitors.follow_quality(warehouse)
    append_raw_rows(
        warehouse,
        sale(None, 2, run=2, amount=-1),
        sale(3, None, run=2, discount_applied=None),
    )
    counts_df = twice(lambda: monitors.follow_quality(warehouse))
    assert values(counts_df, "day", *counts_df.columns[2:]) == [
        (None, 1, 0, 1, 0),
        (hour(1).date(), 2, 1, 0, 1),
        (hour(90_000).date(), 1, 0, 0, 0),
    ]


def test_versions_are_deduplicated_within_and_across_batches(warehouse, twice):
    append_raw_rows(warehouse, sale(None, region=None), sale(None, region=None))
    monitors.follow_distinct_versions(warehouse)
    append_raw_rows(
        warehouse,
        sale(None, run=9000, region=None),
        sale(None, run=9000, region="pos", data_source=None),
    )
    versions_df = twice(lambda: monitors.follow_distinct_versions(warehouse))
    assert values(versions_df, "region", "first_load_time") == [
        (None, hour(1)),
        ("pos", hour(9000)),
    ]


def test_upload_is_loaded_and_logged_exactly_once(spark, warehouse, twice):
    def upload(*files):
        rows = [
            dict(zip(("upload_id", "file_name", "csv_text"), file), landed_at=hour(0))
            for file in files
        ]
        warehouse.open(Table, UPLOADS).append(make_df(spark, UPLOADS, rows))

    valid_csv = csv_text(SALES, sale(1))
    upload(
        (1, "sales_a.csv", valid_csv),
        (2, "sales_a.csv", valid_csv),
        (3, "sales_b.csv", csv_text(SALES, "made-up damage")),
    )
    twice(lambda: ingest.run_upload_stream(warehouse))
    upload((4, "sales_a.csv", valid_csv), (5, "sales_b.csv", valid_csv))
    receipts_df = ingest.run_upload_stream(warehouse)
    expected_statuses = [
        "loaded",
        "seen_before",
        "failed",
        "seen_before",
        "seen_before",
    ]
    assert values(receipts_df, "upload_id", "status") == list(
        enumerate(expected_statuses, 1)
    )
    assert values(warehouse.raw(SALES).rows(), "file_name") == ["sales_a.csv"]
    assert values(warehouse.load_log.read(), "file_name") == ["sales_a.csv"]


def test_landing_file_is_loaded_into_mart_exactly_once(warehouse, landing, twice):
    (landing / "_sales.csv").write_text(csv_text(SALES, sale(1)))
    (landing / "sales_empty.csv").touch()
    ingest.run_landing_folder_stream(warehouse)
    (landing / "_sales.csv").write_text(csv_text(SALES, sale(2)))
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    twice(lambda: ingest.run_landing_folder_stream(warehouse))
    assert values(warehouse.mart.rows(), "sale_id") == [1]
    assert warehouse.raw(CUSTOMERS).read().count() == 1
    assert values(warehouse.load_log.read(), "file_name") == [
        "_sales.csv",
        "customers.csv",
        "sales_empty.csv",
    ]


def test_backlog_is_split_into_batches_at_file_boundaries(warehouse, landing):
    for i in (1, 2):
        (landing / f"sales_{i}.csv").write_text(csv_text(SALES, sale(i), sale(i + 10)))
    ingest.run_landing_folder_stream(warehouse, bytes_per_batch=10)
    assert values(
        warehouse.raw(SALES).rows().groupBy("load_time").count(), "count"
    ) == [2, 2]
    assert warehouse.clean(SALES).count() == 4
