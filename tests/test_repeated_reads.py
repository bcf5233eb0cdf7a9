"""Check that jobs avoid redundant scans and still handle reassigned, duplicate and incomplete rows correctly."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES
from martwright.functions.clock import TICK, timestamp
from martwright.jobs import mart
from martwright.jobs.clean import merge_batch
from martwright.jobs.rebuild import backfill, replay_runs
from martwright.session import estimate_size_bytes, materialized
from martwright.sources.storage import exists, split_by
from martwright.streaming import runner, upserts
from tests.support import (
    customer,
    hour,
    get_physical_plan,
    raw,
    sale,
    sql_settings,
    values,
)


def raw_rows(spark, sales, customers):
    return lambda entity: raw(spark, entity, sales if entity is SALES else customers)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate DataFrame that the mart merge materializes."""
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialized(df)

    monkeypatch.setattr(mart, "materialized", capture_plan_and_materialize)
    return plans


def counted(df, read_counter):
    """Return ``df`` with a pass-through filter that increments the ``read_counter`` accumulator per row read."""

    @F.udf("boolean")
    def count():
        read_counter.add(1)
        return True

    return df.filter(count.asNondeterministic()())


def count_sales_scans(*plans):
    return len(re.findall(r"FileScan parquet \S*sales_clean_history", "".join(plans)))


def test_customer_change_propagates_only_to_current_sales_in_one_scan(
    spark, warehouse, stored_plans
):
    initial_sales = [
        *map(sale, (1, 1, 2, 3, 4, 5, None)),
        sale(6, customer_id=3),
        sale(7, customer_id=None),
    ]
    updates = [
        sale(2, 2, 2, customer_id=2),
        sale(3, 2, 2, customer_id=9),
        sale(4, 2, 2, region=None),
    ]
    backfill(
        warehouse, raw_rows(spark, initial_sales + updates, [customer(1), customer(2)])
    )
    customers = [customer(1, 2, country=None), customer(3), customer(3), customer(None)]
    merge_batch(warehouse, CUSTOMERS, raw(spark, CUSTOMERS, customers), hour(3))
    sales = [sale(5, 3, customer_id=9), sale(8, customer_id=2)]
    merge_batch(warehouse, SALES, raw(spark, SALES, sales), hour(3))
    columns = "sale_id", "country", "region", "action"
    expected = [(1, None, "Europe", "update"), (4, None, None, "update")]
    expected += [(key, "Freedonia", "Europe", "insert") for key in (6, 8)]

    changes_df = mart.compute_pending_changes(warehouse, hour(2), hour(3))
    assert count_sales_scans(*stored_plans, get_physical_plan(changes_df)) == 1
    assert "Exchange hashpartitioning" not in stored_plans[-1]
    assert values(changes_df, *columns) == expected

    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            values(mart.compute_pending_changes(warehouse, hour(2), hour(3)), *columns)
            == expected
        )
    assert "region" not in stored_plans[-1]

    for cutoff_hour in (2, 3):
        warehouse.clean(SALES).expire(hour(cutoff_hour))
        assert (
            values(mart.compute_pending_changes(warehouse, hour(2), hour(3)), *columns)
            == expected
        )


def test_sales_are_not_shuffled_when_changed_customers_are_at_broadcast_threshold(
    spark, warehouse, monkeypatch
):
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    plans = []

    def materialize_and_set_threshold(df):
        plans.append(get_physical_plan(df))
        materialized_df = materialized(df)
        spark.conf.set(threshold_key, estimate_size_bytes(materialized_df))
        return materialized_df

    backfill(warehouse, raw_rows(spark, [sale(1)], [customer(1)]))
    merge_batch(
        warehouse,
        CUSTOMERS,
        raw(spark, CUSTOMERS, [customer(1, 2, last_name="Reed")]),
        hour(2),
    )
    monkeypatch.setattr(mart, "materialized", materialize_and_set_threshold)
    with sql_settings(spark, {threshold_key: "1m"}):
        assert values(
            mart.compute_pending_changes(warehouse, hour(1), hour(2)), "last_name"
        ) == ["Reed"]
    assert "Exchange hashpartitioning" not in plans[-1]


def test_update_heavy_history_is_filtered_before_sorting(
    spark, warehouse, stored_plans
):
    corrections = [sale(2, i, i, customer_id=2, product_id=i) for i in range(1, 10)]
    backfill(
        warehouse, raw_rows(spark, [sale(1), *corrections], [customer(1), customer(2)])
    )
    merge_batch(
        warehouse,
        CUSTOMERS,
        raw(spark, CUSTOMERS, [customer(1, 2, last_name="Reed")]),
        hour(10),
    )
    changes_df = mart.compute_pending_changes(warehouse, hour(9), hour(10))
    assert "Sort" not in stored_plans[-1]
    assert values(changes_df, "sale_id", "last_name") == [(1, "Reed")]


def test_mart_merge_reuses_exchange_for_hot_key_counts(spark, warehouse, as_if_large):
    merge_batch(warehouse, SALES, raw(spark, SALES, map(sale, range(20))), hour(1))
    merge_batch(warehouse, CUSTOMERS, raw(spark, CUSTOMERS, [customer(1)]), hour(1))
    changes_df = mart.compute_pending_changes(warehouse, None, hour(1))
    assert len(changes_df.collect()) == 20
    assert re.search(
        r"ReusedExchange \[customer_id#\w+, count#", get_physical_plan(changes_df)
    )


def test_mart_stream_reads_each_input_row_once(spark, warehouse, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)
    sales = [
        *map(sale, (1, 1, 2, None)),
        sale(3, None),
        sale(4, amount=None),
        sale(5, customer_id=2, region=None),
    ]
    sales += [sale(2, 2, customer_id=9, load_time=hour(1) + TICK), sale(None, run=3)]
    customers = [
        customer(1),
        customer(1),
        customer(None),
        customer(2, run=2, country=None),
    ]
    warehouse.raw(SALES).append(raw(spark, SALES, sales))
    warehouse.raw(CUSTOMERS).append(raw(spark, CUSTOMERS, customers))
    monkeypatch.setattr(
        upserts,
        "follow_raw",
        lambda *args: counted(runner.follow_raw(*args), read_counter),
    )
    actual = values(
        upserts.follow_into_mart(warehouse),
        "sale_id",
        "customer_id",
        "country",
        "region",
    )
    assert actual == [
        (1, 1, "Freedonia", "Europe"),
        (2, 1, "Freedonia", "Europe"),
        (5, 2, None, None),
    ]
    assert read_counter.value == len(sales) + len(customers)


def test_split_by_preserves_all_rows_and_deletes_temp_files_on_exit(spark):
    df = raw(
        spark,
        SALES,
        [
            sale(1),
            sale(1),
            sale(None, load_time=hour(1) + TICK),
            sale(2, run=None, region=""),
        ],
    )
    with pytest.raises(InterruptedError), split_by(df, "load_time") as partitioned_df:
        assert values(partitioned_df, *df.columns) == values(df, *df.columns)
        single_run_df = partitioned_df.filter(F.col("load_time") == timestamp(hour(1)))
        assert re.search(
            r"PartitionFilters: \[[^\]]*load_time", get_physical_plan(single_run_df)
        )
        files = partitioned_df.inputFiles()
        raise InterruptedError
    assert files and not exists(spark, files[0].partition("/load_time=")[0])
    with split_by(df.limit(0), "load_time") as partitioned_df:
        assert values(partitioned_df, *df.columns) == []


REPLAYED_SALES = [
    *map(sale, (1, 1, 2, None)),
    sale(3, customer_id=2),
    sale(4, amount=None),
    sale(1, 2, run=2, region=None),
    sale(2, 2, run=2, customer_id=9),
    sale(None, run=3),
    sale(4, 2, run=4),
    sale(5, None, run=4),
]
REPLAYED_CUSTOMERS = [
    customer(1),
    customer(1),
    customer(None),
    customer(2, run=2, country=None),
]
REPLAYED_TOTALS = {hour(1): 2, hour(2): 3, hour(3): 3, hour(4): 5}


def test_replay_counts_full_mart_once(spark, warehouse, monkeypatch):
    count_spy = Mock(wraps=warehouse.mart.count)
    monkeypatch.setattr(warehouse.mart, "count", count_spy)
    assert replay_runs(warehouse, raw_rows(spark, [], [])) == {}
    read_raw = raw_rows(spark, REPLAYED_SALES, REPLAYED_CUSTOMERS)
    assert replay_runs(warehouse, read_raw) == REPLAYED_TOTALS
    assert count_spy.call_count == 1
    assert replay_runs(warehouse, read_raw) == dict.fromkeys(REPLAYED_TOTALS, 5)


def test_replay_reads_raw_rows_twice_regardless_of_run_count(spark, warehouse):
    read_counter = spark.sparkContext.accumulator(0)
    read_raw = raw_rows(spark, REPLAYED_SALES, REPLAYED_CUSTOMERS)
    assert (
        replay_runs(warehouse, lambda entity: counted(read_raw(entity), read_counter))
        == REPLAYED_TOTALS
    )
    assert values(warehouse.mart.read(), "sale_id", "customer_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert values(warehouse.refused(SALES).read(), "sale_id", "reasons") == [
        (4, "amount")
    ]
    assert read_counter.value == 2 * (len(REPLAYED_SALES) + len(REPLAYED_CUSTOMERS))
