"""Streaming file ingestion from the upload journal or the landing folder.

Files are identified by name: only the first upload of a name is read, even if it fails. The load time
is the batch timestamp that Spark checkpoints. A batch replayed after a restart therefore overwrites
its own partition of the raw tables, and no file is loaded or logged twice.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES, Entity
from martwright.functions.clock import UTC_NOW_SQL, timestamp, utc_now
from martwright.functions.file_names import CSV_SUFFIX, target_table
from martwright.jobs.load import (
    append_lines,
    build_file_outcomes,
    log_files,
    record_outcomes,
)
from martwright.operators.joins import lookup_join
from martwright.operators.routing import route_files
from martwright.session import materialized, map_concurrently
from martwright.sources.landing import (
    NAMES_PER_PAGE,
    copy_unreadable_files,
    create_file_stream_reader,
    list_landing,
    small_file_read_settings,
    stream_lines,
    restore_trailing_carriage_returns,
    with_line_ids,
)
from martwright.sources.storage import list_files
from martwright.sources.uploads import UPLOAD_ORDER, UPLOADS, explode_upload_lines
from martwright.streaming.runner import drain, get_checkpoint_location
from martwright.streaming.upserts import upsert_runs
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import TableSpec
from martwright.warehouse.tables import RunTable, Table

UPLOAD_RECEIPTS = TableSpec(
    "upload_receipts",
    {
        "upload_id": "BIGINT",
        "file_name": "STRING",
        "status": "STRING",
        "rows_loaded": "BIGINT",
    },
)


def run_upload_stream(warehouse: Warehouse) -> DataFrame:
    """Ingest new uploads from the journal and return all upload receipts to date."""
    journal_stream = create_file_stream_reader(warehouse.spark).table(
        warehouse.open(Table, UPLOADS).name
    )
    drain(
        warehouse,
        UPLOADS.name,
        _with_batch_time(journal_stream),
        lambda batch_df, _batch_id: ingest_uploads(warehouse, batch_df),
    )
    return warehouse.open(RunTable, UPLOAD_RECEIPTS).read()


def ingest_uploads(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Ingest a micro-batch of uploads that share one ``load_time`` and write their receipts."""
    load_time = _get_batch_time(batch_df)
    if load_time is None:
        return
    receipts_table = warehouse.open(RunTable, UPLOAD_RECEIPTS)
    uploads_df = batch_df.select("file_name", *UPLOAD_ORDER)
    routed_df = route_files(
        uploads_df, _read_load_log_excluding_batch(warehouse, load_time)
    )
    routed_df = materialized(
        _mark_duplicate_uploads(
            routed_df,
            receipts_table.rows().filter(F.col("load_time") != timestamp(load_time)),
        )
    )
    pending_df = routed_df.filter("status = 'pending'")
    lines_df = explode_upload_lines(batch_df.join(pending_df, "upload_id", "left_semi"))
    lines_df = lines_df.selectExpr(
        "file_name", "0L AS block_start", "line_no AS line_id", "line_text"
    )
    outcomes_df = _load_files(warehouse, pending_df, lines_df, load_time)
    skipped_df = routed_df.filter("status != 'pending'").withColumn(
        "rows_loaded", F.lit(0)
    )
    receipts_table.add_run(
        outcomes_df.unionByName(skipped_df, allowMissingColumns=True),
        load_time,
        redo=True,
    )


def _mark_duplicate_uploads(routed_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Mark uploads as ``seen_before`` if this stream already read the file name or an earlier upload of it is pending."""
    processed_df = receipts_df.filter("status IN ('loaded', 'failed')").selectExpr(
        "file_name", "TRUE AS was_read"
    )
    first_upload_id = F.min_by("upload_id", F.struct(*UPLOAD_ORDER)).alias(
        "first_upload_id"
    )
    lookup_df = (
        routed_df.groupBy("file_name")
        .agg(first_upload_id)
        .join(processed_df, "file_name", "left")
    )
    status_expr = "IF(was_read OR (status = 'pending' AND upload_id != first_upload_id), 'seen_before', status) AS status"
    return lookup_join(routed_df, lookup_df, ["file_name"]).selectExpr(
        "upload_id", "file_name", status_expr
    )


def run_landing_folder_stream(
    warehouse: Warehouse, bytes_per_batch: int | None = None
) -> None:
    """Run the main job as a stream, loading new landing files into the raw tables, clean tables and mart.

    All pending files form one run, unless ``bytes_per_batch`` splits a large backlog into several.
    """
    spark = warehouse.spark
    folder = warehouse.landing_folder
    copies_folder = get_checkpoint_location(warehouse, "escaped_names")
    has_empty_files = False
    for page in batched(
        (file for file in list_files(spark, folder) if file.name.endswith(CSV_SUFFIX)),
        NAMES_PER_PAGE,
    ):
        copy_unreadable_files(
            spark, folder, copies_folder, (file.name for file in page)
        )
        has_empty_files |= any(file.size == 0 for file in page)
    if has_empty_files:
        # Log empty files separately: they produce no rows, so they never appear in a micro-batch.
        empty_files_df = route_files(
            list_landing(spark, folder).filter("size_bytes = 0"),
            warehouse.load_log.read(),
        )
        log_files(warehouse, empty_files_df.filter("status = 'pending'"), utc_now())
    lines_stream = _with_batch_time(
        stream_lines(spark, folder, copies_folder, bytes_per_batch)
    )
    with small_file_read_settings(spark):
        drain(
            warehouse,
            "landing",
            lines_stream,
            lambda batch_df, _batch_id: load_batch_to_mart(warehouse, batch_df),
        )


def load_batch_to_mart(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Load a micro-batch of lines through to the mart. It must hold complete files and a single ``load_time``."""
    load_time = _get_batch_time(batch_df)
    if load_time is None:
        return
    # Cache the lines so each file is read only once across the downstream actions.
    lines_df = with_line_ids(batch_df.drop("load_time")).persist()
    try:
        routed_df = route_files(
            lines_df.select("file_name").distinct(),
            _read_load_log_excluding_batch(warehouse, load_time),
        )
        pending_df = materialized(
            routed_df.filter("status = 'pending'").select("file_name")
        )
        pending_lines_df = lookup_join(lines_df, pending_df, ["file_name"], "left_semi")
        _load_files(
            warehouse,
            pending_df,
            restore_trailing_carriage_returns(
                pending_lines_df, pending_df, warehouse.landing_folder
            ),
            load_time,
        )
    finally:
        lines_df.unpersist()
    upsert_runs(
        warehouse,
        [load_time],
        lambda entity, run_time: warehouse.raw(entity).written_at(run_time),
    )


def _load_files(
    warehouse: Warehouse, files: DataFrame, lines_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Write ``lines_df`` to the raw tables as the run at ``load_time``, log ``files`` and return their outcomes."""

    def append_entity_lines(entity: Entity) -> DataFrame:
        return append_lines(
            warehouse,
            entity,
            lines_df.filter(target_table() == entity.raw_table),
            load_time,
            redo=True,
        )

    outcomes_df = build_file_outcomes(
        files,
        reduce(
            DataFrame.union,
            map_concurrently(warehouse.spark, append_entity_lines, ENTITIES),
        ),
    )
    record_outcomes(
        warehouse,
        outcomes_df.join(warehouse.load_log.read(), "file_name", "left_anti"),
        load_time,
        redo=True,
    )
    return outcomes_df


def _with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``load_time`` from the current timestamp, which Spark fixes per batch and checkpoints with the offsets."""
    return stream.withColumn("load_time", F.expr(UTC_NOW_SQL))


def _get_batch_time(batch_df: DataFrame) -> datetime | None:
    row = batch_df.select("load_time").first()
    return None if row is None else row.load_time


def _read_load_log_excluding_batch(
    warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Read the load log, excluding entries written by a previous attempt at this batch."""
    return warehouse.load_log.read().filter(F.col("load_time") != timestamp(load_time))
