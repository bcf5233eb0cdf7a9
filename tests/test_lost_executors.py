"""Test that results are unchanged after losing an executor's cached blocks and shuffle files."""

from martwright.entities import SALES
from martwright.jobs import load
from martwright.operators.ordering import with_global_row_number
from tests.support import csv_text, hour, sale, sql_settings, values


def simulate_executor_loss(spark):
    """Drop the local executor's shuffle outputs and cached blocks, and return the number of cached bytes freed."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    cached_bytes = spark_env.memoryManager().storageMemoryUsed()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    return cached_bytes - spark_env.memoryManager().storageMemoryUsed()


def test_line_numbers_are_stable_when_recomputed_between_validation_and_write(
    spark, warehouse, landing, monkeypatch
):
    original_numbered_data_lines = load.numbered_data_lines
    lost_bytes = []

    def number_lines_after_executor_loss(parsed, blocks):
        lost_bytes.append(simulate_executor_loss(spark))
        # A cluster with fewer executors would also compute different input splits.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        return original_numbered_data_lines(parsed, blocks)

    for start_id in (0, 200):
        headerless_csv = csv_text(
            SALES, sale(-1), *map(sale, range(start_id, start_id + 200))
        ).partition("\n")[2]
        (landing / f"sales_{start_id}.csv").write_text(headerless_csv)
    monkeypatch.setattr(load, "numbered_data_lines", number_lines_after_executor_loss)
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        load.load_files(warehouse, hour(1))
    assert lost_bytes[0] > 10_000
    assert values(warehouse.raw(SALES).read(), "sale_id") == list(range(400))


def test_global_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered_df = with_global_row_number(
        spark.range(0, 2000, 1, 8).selectExpr("id", "id % 3 AS key"), ["key"]
    )
    expected = values(numbered_df, "position", "id")
    simulate_executor_loss(spark)
    assert values(numbered_df, "position", "id") == expected
