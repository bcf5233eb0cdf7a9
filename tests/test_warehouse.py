"""Test warehouse setup, column defaults, constraints and the row-level security policy."""

from datetime import datetime

import pytest

from martwright.entities import ENTITIES, SALES
from martwright.errors import TableExistsError
from martwright.functions.clock import run_id, run_id_column, timestamp, utc_now
from martwright.jobs.mart import report_row_count
from martwright.jobs.recovery import restore
from martwright.jobs.setup import grant, set_up_warehouse
from martwright.operators.constraints import find_key_violations
from martwright.operators.row_policy import explode_by_role
from martwright.session import make_unique_name
from martwright.warehouse.access import read_mart, use_role
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import MART
from tests.support import make_df, hour, raw, sale, values


def commit_regions(warehouse, commit_hour, region_by_sale_id):
    rows = [
        {"sale_id": sale_id, "region": region}
        for sale_id, region in region_by_sale_id.items()
    ]
    warehouse.mart.commit(make_df(warehouse.spark, MART, rows), hour(commit_hour))


def test_setup_preserves_data_unless_replacing_and_always_keeps_load_log_and_files(
    spark, warehouse, landing
):
    set_up_warehouse(warehouse)
    (landing / "sales.csv").touch()
    sales_df = raw(spark, SALES, [sale(1)])
    warehouse.load_log.append(sales_df)
    warehouse.clean(SALES).commit(sales_df, hour(1))
    warehouse.clean(SALES).commit(sales_df, hour(2))

    set_up_warehouse(warehouse)
    assert (
        warehouse.database.read("sales_clean").count(),
        warehouse.role_map.read().count(),
    ) == (1, 3)

    set_up_warehouse(warehouse, replace=True)
    assert (
        warehouse.database.read("sales_clean").count(),
        warehouse.role_map.read().count(),
    ) == (0, 3)
    assert warehouse.load_log.read().count() == 1
    assert (landing / "sales.csv").exists()


def test_table_missing_from_catalog_is_recovered_from_storage(spark, warehouse):
    clean_table = warehouse.clean(SALES)
    clean_table.commit(raw(spark, SALES, [sale(99)]), hour(1))
    clean_table.recreate()
    for run in (1, 2):
        clean_table.commit(
            raw(spark, SALES, [sale(key, amount=run) for key in range(9)]), hour(run)
        )
    clean_table.expire(hour(2))

    recovered_table = Warehouse(
        spark, make_unique_name("test"), warehouse.location, buckets=3
    ).clean(SALES)
    assert recovered_table.rows().count() == 9
    recovered_table.commit(
        raw(spark, SALES, [sale(key, amount=3) for key in range(5)]), hour(3)
    )
    assert values(recovered_table.read(), "amount") == [2] * 4 + [3] * 5


def test_replace_and_expire_report_unused_folders_without_deleting_files(
    spark, warehouse, tmp_path
):
    clean_table = warehouse.clean(SALES)
    for run in (1, 2):
        clean_table.commit(raw(spark, SALES, [sale(1, run)]), hour(run))
    restore(warehouse, SALES, hour(2))
    original_files = set(tmp_path.rglob("*.parquet"))

    clean_table.expire(hour(2))
    assert warehouse.unused_folders() == [
        f"{clean_table.folder}/run_id={run_id(hour(run))}" for run in (1, 2)
    ]
    tables = [*warehouse.main_tables(), *map(warehouse.refused, ENTITIES)]
    replaced_folders = [
        table.folder for table in tables if table is not warehouse.load_log
    ]
    replaced_folders += warehouse.database.folders_of("sales_clean_restored")
    restore(warehouse, SALES, hour(3))
    set_up_warehouse(warehouse, replace=True)
    assert warehouse.unused_folders() == replaced_folders
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_disposable_warehouse_deletes_expired_files(spark, tmp_path):
    clean_table = Warehouse(
        spark, make_unique_name("test"), str(tmp_path), disposable=True
    ).clean(SALES)
    for run in (1, 2):
        clean_table.commit(raw(spark, SALES, [sale(1, run)]), hour(run))
    clean_table.expire(hour(2))
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_managed_table_created_elsewhere_is_not_replaced(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.database.name_of("theirs"))
    with pytest.raises(TableExistsError):
        warehouse.database.save_as(spark.range(1), "theirs", replace=True)
    assert warehouse.database.read("theirs").count() == 3


def test_failed_replace_leaves_existing_table_unchanged(spark, warehouse):
    warehouse.database.save_as(spark.range(3), "saved")
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(3).selectExpr(
            "IF(id < 2, id, raise_error('made-up failure')) AS id"
        )
        warehouse.database.save_as(failing_df, "saved", replace=True)
    assert warehouse.database.read("saved").count() == 3
    assert (
        Warehouse(spark, make_unique_name("test"), warehouse.location)
        .database.read("saved")
        .count()
        == 3
    )


def test_database_name_must_be_plain_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="not a plain SQL identifier"):
        Warehouse(spark, "two words", str(tmp_path))


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse):
    clean_table = warehouse.clean(SALES)
    clean_table.commit(raw(spark, SALES, [sale(1)]).drop("discount_applied"), hour(1))
    clean_table.commit(raw(spark, SALES, [sale(2, discount_applied=None)]), hour(2))
    assert values(clean_table.read(), "sale_id", "discount_applied") == [
        (1, 0),
        (2, None),
    ]

    load_log = warehouse.load_log
    start_time = utc_now()
    load_log.append(spark.sql("SELECT 'sales.csv' AS file_name"))
    assert start_time <= load_log.read().first().load_time <= utc_now()


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    clean_table = warehouse.clean(SALES)
    with pytest.raises(Exception, match="required column store_id is null"):
        clean_table.commit(
            raw(spark, SALES, [*map(sale, range(20)), sale(20, store_id=None)]), hour(1)
        )
    assert clean_table.runs() == []
    clean_table.commit(raw(spark, SALES, [sale(99)]), hour(1))
    assert values(clean_table.read(), "sale_id") == [99]


def test_commit_overwrites_orphaned_files_from_uncommitted_attempt(spark, warehouse):
    clean_table = warehouse.clean(SALES)
    raw(spark, SALES, [sale(1)]).write.parquet(
        f"{clean_table.folder}/run_id={run_id(hour(1))}"
    )
    assert clean_table.read().isEmpty()
    clean_table.commit(raw(spark, SALES, [sale(1)]), hour(1))
    assert values(clean_table.read(), "sale_id") == [1]


def test_key_violations(spark):
    violations_df = find_key_violations(
        raw(spark, SALES, map(sale, [None, 1, 2, 2])), "sale_id"
    )
    assert values(violations_df, "key_value", "problem", "row_count") == [
        (None, "null_key", 1),
        ("2", "duplicate_key", 2),
    ]


def test_run_ids_match_in_python_and_spark_and_sort_chronologically(spark):
    times = [
        datetime(999, 1, 2),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 0, 1200),
    ]
    run_ids = [
        spark.range(1)
        .select(timestamp(time).alias("at"))
        .select(run_id_column("at"))
        .first()[0]
        for time in times
    ]
    assert run_ids == sorted(map(run_id, times))


def test_all_mart_read_paths_enforce_same_row_policy(spark, warehouse):
    set_up_warehouse(warehouse)
    grant(
        warehouse,
        [("AUDIT", "Asia"), ("AUDIT", "Europe"), ("AUDIT", "Europe"), ("AUDIT", None)],
    )
    commit_regions(
        warehouse, 1, {1: "Asia", 2: "Europe", 3: "asia", 4: "Africa", 5: None}
    )
    assert spark.table("secure_sales_mart").isEmpty()

    expected = {
        "ACCOUNTADMIN": [1, 2, 3, 4, 5],
        "ASIA": [1],
        "AUDIT": [1, 2],
        "EUROPE": [2],
    }
    expected |= {"asia": [], "x' OR '1": []}
    for role, visible_ids in expected.items():
        use_role(spark, role)
        for df in (
            spark.table("secure_sales_mart"),
            spark.table(MART.name),
            read_mart(warehouse, role),
        ):
            assert values(df, "sale_id") == visible_ids, role
        assert report_row_count(warehouse, role) == len(visible_ids)
    exploded_df = explode_by_role(warehouse.mart.read(), warehouse.role_map.read())
    assert values(exploded_df, "role_name", "sale_id") == [
        (role, key) for role in expected for key in expected[role]
    ]


def test_time_travel_applies_row_policy_to_historical_region(warehouse):
    grant(warehouse, [("EUROPE", "Europe")])
    commit_regions(warehouse, 1, {1: "Europe", 2: "Europe"})
    commit_regions(warehouse, 2, {1: "Asia"})
    commit_regions(warehouse, 3, {2: "Asia"})
    assert values(
        read_mart(warehouse, "EUROPE", as_of=hour(2), now=hour(4)), "sale_id"
    ) == [2]
    assert read_mart(warehouse, "EUROPE").isEmpty()
