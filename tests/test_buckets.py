"""Test that task sizes stay bounded as tables grow and that plans avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES
from martwright.plans import access, operations, scratch, streams
from martwright.streaming import upserts
from martwright.warehouse.specs import ROLE_MAP
from tests.support import customer, raw, sale, sql_settings, values


@pytest.fixture
def export(spark, tmp_path):
    tables = {
        "raw_sales": raw(
            spark,
            SALES,
            [sale(sale_id, customer_id=1, region="Asia") for sale_id in range(20)],
        ),
        "raw_customers": raw(spark, CUSTOMERS, [customer(1)]),
        "role_region_map": spark.createDataFrame(
            [("ASIA", "Asia"), ("AUDIT", "Asia")], ROLE_MAP.schema
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_task_reads_secure_view_for_single_role(spark, export):
    rows = (
        access.secure_sales_mart(spark, export)
        .select(F.spark_partition_id().alias("task"), "*")
        .collect()
    )
    assert len(rows) == 3 * 20
    assert len({(row.task, row.role_name) for row in rows}) == len(
        {row.task for row in rows}
    )


def test_scratch_bucket_count_scales_with_input_size(spark):
    small, large = (
        scratch.create_scratch_warehouse(spark.range(size // 8))
        for size in (1 << 30, 6 << 30)
    )
    assert large.database.buckets == 6 * small.database.buckets


def test_mart_stream_sets_shuffle_partitions_to_bucket_count_and_restores_config(
    spark, export, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    upsert_batch = upserts.upsert_batch
    partition_diffs = set()

    def upsert_spy(warehouse, entity, batch, committed_at):
        partition_diffs.add(
            int(batch.sparkSession.conf.get(conf_key)) - warehouse.database.buckets
        )
        upsert_batch(warehouse, entity, batch, committed_at)

    monkeypatch.setattr(upserts, "upsert_batch", upsert_spy)
    with sql_settings(spark, {conf_key: "7"}):
        assert values(streams.stream_mart_refresh(spark, export), "sale_id") == list(
            range(20)
        )
        assert (partition_diffs, spark.conf.get(conf_key)) == ({0}, "7")


def test_flagging_recovered_mart_rows_shuffles_only_ids(spark, export, as_if_large):
    mart_df = operations.recover_from_clones(spark, export)
    plan = spark._jvm.PythonSQLUtils.explainString(
        mart_df._jdf.queryExecution(), "formatted"
    )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert shuffles and not any("first_name" in node for node in shuffles)
    assert values(mart_df, "sale_id", "caught_up") == [
        (sale_id, False) for sale_id in range(20)
    ]
