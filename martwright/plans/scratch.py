"""Temporary warehouses and default timestamps for the plans."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.session import (
    estimate_size_bytes,
    new_scratch_path,
    get_shuffle_partitions,
    run_concurrently,
    make_unique_name,
)
from martwright.sources.export import Export
from martwright.sources.uploads import write_landing_files, get_latest_uploads
from martwright.warehouse.catalog import Warehouse

# The reference time for time travel reads, and the run time for loading the export's landed files.
REPORT_TIME = datetime(2025, 3, 20, 12)
LOAD_TIME = datetime(2025, 7, 1, 6)

# Buckets hold 1 GiB each up to this count. Beyond it, bucket size and count grow at the same rate.
GIGABYTE_BUCKETS = 256

# A task sorts a whole bucket, which expands to several times its compressed size,
# so keep scratch buckets small until their count reaches GIGABYTE_BUCKETS.
SCRATCH_BUCKET_BYTES = 32 << 20

_scratch_warehouses: list[Warehouse] = []


def compute_bucket_count(size_bytes: int) -> int:
    """Return the bucket count for a table size, e.g. 5,120 for 100 TiB. Each run writes up to one file per bucket."""
    size_gib = size_bytes >> 30
    return max(1, min(size_gib, math.isqrt(GIGABYTE_BUCKETS * size_gib)))


def create_scratch_warehouse(
    largest_input_df: DataFrame, *, disposable: bool = True
) -> Warehouse:
    """Create an empty warehouse with enough buckets for the input size and the cluster's cores."""
    spark = largest_input_df.sparkSession
    size_bytes = estimate_size_bytes(largest_input_df)
    num_small_buckets = min(size_bytes // SCRATCH_BUCKET_BYTES, GIGABYTE_BUCKETS)
    num_cores = spark.sparkContext.defaultParallelism
    # Round up to a multiple of the core count so the last wave of tasks leaves no core idle.
    num_buckets = max(
        num_cores,
        num_cores * math.ceil(num_small_buckets / num_cores),
        compute_bucket_count(size_bytes),
    )
    location = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(
        spark, make_unique_name("scratch"), location, num_buckets, disposable=disposable
    )
    _scratch_warehouses.append(warehouse)
    return warehouse


def reopen_in_new_session(persistent_warehouse: Warehouse) -> Warehouse:
    """Reopen a warehouse in a new Spark session using only its location, as a separate process would."""
    session = persistent_warehouse.spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions",
        get_shuffle_partitions(persistent_warehouse.spark),
    )
    warehouse = Warehouse(
        session, make_unique_name("scratch"), persistent_warehouse.location
    )
    _scratch_warehouses.append(warehouse)
    return warehouse


def drop_scratch_warehouses() -> None:
    """Drop the databases created by plans in this process. Their results can no longer be read afterwards."""
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        warehouse.spark.sql(f"DROP DATABASE {warehouse.database.name} CASCADE")


def create_warehouse_with_log(export: Export) -> Warehouse:
    """Create a scratch warehouse seeded with the export's load log."""
    warehouse = create_scratch_warehouse(export.uploads)
    warehouse.load_log.append(export.load_log)
    return warehouse


def seed_log_and_landing_files(warehouse: Warehouse, export: Export) -> None:
    """Append the export's load log to the warehouse and write each file's latest upload to the landing folder."""
    run_concurrently(
        export.spark,
        lambda: warehouse.load_log.append(export.load_log),
        lambda: write_landing_files(
            get_latest_uploads(export.uploads), warehouse.landing_folder
        ),
    )


def create_warehouse_with_files(export: Export) -> Warehouse:
    """Create a scratch warehouse with empty data tables, seeded with the export's load log and landed files."""
    warehouse = create_scratch_warehouse(export.uploads)
    seed_log_and_landing_files(warehouse, export)
    return warehouse
