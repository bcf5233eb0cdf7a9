"""Replay an export through the streaming jobs. A job stops after each batch and resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, ENTITIES, SALES, Entity
from martwright.functions.clock import timestamp
from martwright.jobs.rebuild import filter_by_load_time
from martwright.plans.scratch import (
    REPORT_TIME,
    create_warehouse_with_log,
    create_scratch_warehouse,
)
from martwright.session import map_concurrently
from martwright.sources.export import Export, collect_run_times
from martwright.sources.uploads import (
    UPLOADS,
    get_earliest_uploads,
    write_landing_files,
)
from martwright.streaming import ingest, monitors, upserts
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.tables import Table

Result = TypeVar("Result")

NUM_RAW_BATCHES = 3
SECOND_UPLOAD_BATCH_START = datetime(2025, 5, 1)


def _replay_in_batches(
    export: Export,
    entities: Sequence[Entity],
    run_stream: Callable[[Warehouse], Result],
) -> Result:
    """Append the export's runs to a new warehouse's raw tables in batches, running the stream after each batch."""
    warehouse = create_scratch_warehouse(export.raw(entities[0]))
    run_times = collect_run_times(*map(export.raw, entities)) or [REPORT_TIME]
    batch_ends = sorted(
        {
            run_times[(len(run_times) * batch_no - 1) // NUM_RAW_BATCHES]
            for batch_no in range(1, NUM_RAW_BATCHES + 1)
        }
    )

    def process_batch(after: datetime | None, until: datetime) -> Result:
        def append_raw_rows(entity: Entity) -> None:
            warehouse.raw(entity).append(
                filter_by_load_time(export.raw(entity), after, until)
            )

        map_concurrently(export.spark, append_raw_rows, entities)
        return run_stream(warehouse)

    return [
        process_batch(after, until)
        for after, until in zip([None, *batch_ends], batch_ends)
    ][-1]


def stream_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of sales versions, and return the clean table."""
    return _replay_in_batches(
        Export(spark, folder),
        [SALES],
        lambda warehouse: upserts.stream_raw_to_clean(warehouse, SALES),
    )


def stream_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of customer versions, and return the clean table."""
    export = Export(spark, folder)
    return _replay_in_batches(
        export,
        [CUSTOMERS],
        lambda warehouse: upserts.stream_raw_to_clean(warehouse, CUSTOMERS),
    )


def stream_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the mart from the streams of sales and customers, and return it."""
    return _replay_in_batches(Export(spark, folder), ENTITIES, upserts.follow_into_mart)


def stream_drop_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of sales versions, and return each version with its first load time."""
    return _replay_in_batches(
        Export(spark, folder), [SALES], monitors.follow_distinct_versions
    )


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of sales rows and data quality issues per event date and source system."""
    return _replay_in_batches(Export(spark, folder), [SALES], monitors.follow_quality)


def stream_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain revenue per region and day, applying corrections to a sale's amount, region or date."""
    return _replay_in_batches(
        Export(spark, folder), [SALES], monitors.follow_region_revenue
    )


def _split_upload_batches(
    export: Export, second_batch_start: datetime
) -> list[DataFrame]:
    is_first_batch = F.col("landed_at") < timestamp(second_batch_start)
    return [
        export.uploads.filter(is_first_batch),
        export.uploads.filter(~is_first_batch),
    ]


def stream_file_ingest(
    spark: SparkSession,
    folder: str,
    second_batch_start: datetime = SECOND_UPLOAD_BATCH_START,
) -> DataFrame:
    """Ingest the stream of uploads, loading each file name at most once, and return the status of every upload."""
    export = Export(spark, folder)
    warehouse = create_warehouse_with_log(export)
    for uploads_df in _split_upload_batches(export, second_batch_start):
        warehouse.open(Table, UPLOADS).append(uploads_df)
        load_results_df = ingest.run_upload_stream(warehouse)
    return load_results_df


def stream_files_to_mart(
    spark: SparkSession,
    folder: str,
    second_batch_start: datetime = SECOND_UPLOAD_BATCH_START,
) -> DataFrame:
    """Stream files from the landing folder into the mart as uploads arrive, and return the mart."""
    export = Export(spark, folder)
    warehouse = create_warehouse_with_log(export)
    for uploads_df in _split_upload_batches(export, second_batch_start):
        write_landing_files(get_earliest_uploads(uploads_df), warehouse.landing_folder)
        ingest.run_landing_folder_stream(warehouse)
    return warehouse.mart.read()
