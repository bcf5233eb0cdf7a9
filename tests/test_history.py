"""Tests for time travel and the snapshot, restore, rollback and history expiry jobs."""

from datetime import timedelta

import pytest

from martwright.entities import CUSTOMERS, SALES
from martwright.errors import HistoryUnavailableError, TableExistsError
from martwright.functions.clock import TICK
from martwright.jobs.clean import merge_batch
from martwright.jobs.rebuild import backfill_clean, replay_clean
from martwright.jobs.recovery import roll_back_run, expire_history, restore, snapshot
from tests.support import customer, hour, raw, sale, values

HOURS_PER_WEEK = 7 * 24

# The amount identifies the run that wrote each version. Sale 2 is future-dated and sale 3 is backdated.
VERSIONS = [
    sale(1, 1, run=1, amount=1),
    sale(2, 9000, run=1, amount=1),
    sale(1, 2, run=2, amount=2),
    sale(1, 3, run=3, amount=3),
    sale(3, -9000, run=3, amount=3),
]


@pytest.fixture
def sales(spark, warehouse):
    return backfill_clean(warehouse, SALES, raw(spark, SALES, VERSIONS))


def amounts(df):
    return values(df, "sale_id", "amount")


def test_time_travel_uses_commit_time_with_inclusive_cutoff(sales):
    assert amounts(sales.as_of(hour(2) - TICK, now=hour(4))) == [(1, 1), (2, 1)]
    assert amounts(sales.ago(timedelta(hours=2), now=hour(4))) == [(1, 2), (2, 1)]
    assert amounts(sales.read()) == [(1, 3), (2, 1), (3, 3)]


def test_time_travel_rejects_timestamps_outside_available_history(sales):
    for as_of, now in [(0, 4), (2, HOURS_PER_WEEK + 3), (5, 4)]:
        with pytest.raises(HistoryUnavailableError):
            sales.as_of(hour(as_of), hour(now))
    assert sales.as_of(hour(3), hour(HOURS_PER_WEEK + 3)).count() == 3


def test_raw_tables_support_time_travel(spark, warehouse):
    warehouse.raw(SALES).append(raw(spark, SALES, VERSIONS))
    assert amounts(warehouse.raw(SALES).as_of(hour(2), now=hour(4))) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_read_is_isolated_from_later_runs(spark, warehouse, sales):
    before_df = sales.read()
    merge_batch(warehouse, SALES, raw(spark, SALES, [sale(1, 4, amount=4)]), hour(4))
    assert amounts(before_df) == [(1, 3), (2, 1), (3, 3)]


def test_snapshot_clones_both_tables_and_never_overwrites(spark, warehouse, sales):
    backfill_clean(
        warehouse,
        CUSTOMERS,
        raw(spark, CUSTOMERS, [customer(1, run=1), customer(2, run=3)]),
    )
    sales_clone, customers_clone = snapshot(warehouse, hour(3))
    assert sales_clone == "SALES_CLEAN_CLONE_20250101_030000"
    assert warehouse.database.read(sales_clone).columns == list(SALES.columns)
    assert amounts(warehouse.database.read(sales_clone)) == [(1, 2), (2, 1)]
    assert values(warehouse.database.read(customers_clone), "customer_id") == [1]

    warehouse.database.save_as(spark.range(1), "CUSTOMERS_CLEAN_CLONE_20250101_040000")
    with pytest.raises(TableExistsError):
        snapshot(warehouse, hour(4))
    assert not warehouse.database.has("SALES_CLEAN_CLONE_20250101_040000")


def test_restore_overwrites_target_and_preserves_source(warehouse, sales):
    restore(warehouse, SALES, hour(3))
    assert amounts(warehouse.database.read(restore(warehouse, SALES, hour(2)))) == [
        (1, 1),
        (2, 1),
    ]
    assert amounts(sales.read()) == [(1, 3), (2, 1), (3, 3)]


def test_expiry_removes_superseded_versions_and_retains_recent_history(
    warehouse, sales
):
    retained_versions = [(1, hour(2)), (1, hour(3)), (2, hour(1)), (3, hour(3))]
    expire_history(warehouse, hour(HOURS_PER_WEEK + 2))
    assert values(sales.rows(), "sale_id", "committed_at") == retained_versions
    assert amounts(sales.state(hour(2))) == [(1, 2), (2, 1)]
    assert sales.runs() == [hour(2), hour(3)]
    with pytest.raises(HistoryUnavailableError):
        sales.state(hour(1))

    files = sales.rows().inputFiles()
    expire_history(warehouse, hour(HOURS_PER_WEEK + 2))
    assert sorted(sales.rows().inputFiles()) == sorted(files)

    expire_history(warehouse, hour(HOURS_PER_WEEK + 99))
    assert amounts(sales.rows()) == amounts(sales.read()) == [(1, 3), (2, 1), (3, 3)]


def test_interrupted_expiry_loses_no_data(spark, sales, monkeypatch):
    original_sql = spark.sql

    def fail_on_drop_partition(statement, *args, **kwargs):
        if "DROP PARTITION" in statement:
            raise InterruptedError
        return original_sql(statement, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_drop_partition)
        sales.expire(hour(2))
    assert amounts(sales.read()) == [(1, 3), (2, 1), (3, 3)]
    assert sales.versions().count() == len(VERSIONS)
    sales.expire(hour(2))
    assert amounts(sales.rows()) == [(1, 2), (1, 3), (2, 1), (3, 3)]


def test_rollback_unblocks_only_updates_blocked_by_that_run(spark, warehouse):
    rows = [sale(1, 1, run=1, amount=1), sale(2, 5, run=1, amount=None)]
    rows += [sale(1, 9000, run=2, amount=2), sale(3, run=2, amount=2)]
    rows += [sale(1, 3, run=3, amount=3), sale(2, 3, run=3, amount=3)]
    replay_clean(warehouse, SALES, raw(spark, SALES, rows), [hour(1), hour(2), hour(3)])
    repaired = roll_back_run(warehouse, SALES, raw(spark, SALES, rows), hour(2))
    assert amounts(repaired.read()) == [(1, 3)]
    assert amounts(warehouse.clean(SALES).read()) == [(1, 2), (3, 2)]
