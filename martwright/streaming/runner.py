"""Helpers for running a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.entities import Entity
from martwright.sources.landing import create_file_stream_reader
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import LINEAGE_COLUMNS


def get_checkpoint_location(warehouse: Warehouse, job_name: str) -> str:
    """Return a stream's checkpoint path. It is stored alongside the tables because it is only valid with them."""
    return f"{warehouse.location}/stream_progress/{job_name}"


def follow_raw(
    warehouse: Warehouse, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows appended to a raw table. Without ``files_per_batch``, each batch contains complete runs."""
    reader = create_file_stream_reader(warehouse.spark)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.table(warehouse.raw(entity).name).selectExpr(
        *entity.columns, *LINEAGE_COLUMNS
    )


def drain(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID. A restart may replay the last batch."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", get_checkpoint_location(warehouse, job_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
