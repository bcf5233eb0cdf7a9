"""Streaming upserts from the raw tables into the clean tables and the mart.

Results must not depend on micro-batch boundaries, so streaming differs from the batch merge in one way:
rows with a null version timestamp or required column are rejected before deduplication and never supersede
a valid row. Valid rows are ranked by latest version, then earliest load time, then greatest attribute values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES, VERSION_COLUMN, Entity
from martwright.functions.clock import TICK, now_after, timestamp
from martwright.jobs.mart import merge_runs
from martwright.operators.cleaning import (
    standardize_columns,
    get_rejected_rows,
    filter_valid_rows,
)
from martwright.operators.ordering import max_per_key
from martwright.session import run_concurrently
from martwright.sources.export import collect_run_times
from martwright.sources.storage import split_by
from martwright.streaming.runner import drain, follow_raw
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import quarantine_spec
from martwright.warehouse.tables import BatchTable


def with_streaming_validation(entity: Entity) -> Entity:
    """Return a copy of the entity with the stricter validation rules used for streaming."""
    return replace(entity, needed=(*entity.required, VERSION_COLUMN))


def _rank(attributes: Sequence[str]) -> Column:
    """Build a ranking struct, highest first. Load time is subtracted from a fixed date so earlier loads rank higher."""
    inverted_load_time = "TIMESTAMP_NTZ '2000-01-01' - coalesce(load_time, TIMESTAMP_NTZ '0001-01-01') AS earliness"
    return F.expr(
        f"struct({VERSION_COLUMN} IS NULL AS undated, {VERSION_COLUMN}, {inverted_load_time}, {', '.join(attributes)}, load_time)"
    )


def upsert_batch(
    warehouse: Warehouse, entity: Entity, batch_df: DataFrame, committed_at: datetime
) -> None:
    """Upsert rows that have a new key or outrank the existing row. Replaying a batch changes no rows.

    Rows written by the batch job have no load time and take precedence in ties, as they do in the batch merge.
    """
    clean_table = warehouse.clean(entity)
    rank = _rank(entity.attributes)
    candidates_df = max_per_key(
        filter_valid_rows(batch_df, with_streaming_validation(entity), "load_time"),
        [entity.key],
        rank,
    )
    unclamped_cols = {
        name: F.coalesce(f"delivered_{name}", name) for name in entity.clamped
    }
    existing_df = (
        clean_table.state(only=batch_df)
        .withColumns(unclamped_cols)
        .select(entity.key, rank.alias("rival"))
    )
    joined_df = clean_table.in_buckets(candidates_df).join(
        existing_df.hint("merge"), entity.key, "left"
    )
    upserts_df = joined_df.filter(F.isnull("rival") | (rank > F.col("rival")))
    metadata_cols = {f"delivered_{name}": F.col(name) for name in entity.clamped}
    metadata_cols["action"] = F.expr("IF(rival IS NULL, 'insert', 'update')")
    clean_table.commit(
        standardize_columns(upserts_df.withColumns(metadata_cols), entity), committed_at
    )


def upsert_runs(
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    rows: Callable[[Entity, datetime], DataFrame],
) -> None:
    """Upsert each run's ``rows`` into the clean tables and then the mart, with one commit per run."""
    first_commit_time = now_after(
        *(table.last_run() for table in warehouse.versioned_tables())
    )
    run_time_by_commit = {
        first_commit_time + i * TICK: run_time for i, run_time in enumerate(run_times)
    }

    def upsert(entity: Entity, committed_at: datetime) -> None:
        upsert_batch(
            warehouse,
            entity,
            rows(entity, run_time_by_commit[committed_at]),
            committed_at,
        )

    merge_runs(warehouse, list(run_time_by_commit), upsert)


def stream_raw_to_clean(
    warehouse: Warehouse, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert new raw rows, quarantine the invalid ones and return the clean table."""
    quarantine_table = warehouse.open(
        BatchTable,
        replace(quarantine_spec(entity), name=f"rejected_{entity.name}_stream"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_batch(
                warehouse,
                entity,
                batch_df,
                now_after(warehouse.clean(entity).last_run()),
            ),
            lambda: quarantine_table.put(
                get_rejected_rows(batch_df, with_streaming_validation(entity)), batch_id
            ),
        )

    drain(
        warehouse,
        entity.clean_table,
        follow_raw(warehouse, entity, files_per_batch),
        process_batch,
    )
    return warehouse.clean(entity).read()


def follow_into_mart(warehouse: Warehouse) -> DataFrame:
    """Stream both raw tables, upsert the clean tables and mart for each ``load_time``, and return the mart.

    The two streams are unioned into one query, so they share a checkpoint. A sale with no matching
    customer stays in the clean table and reaches the mart once the customer arrives.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark does not push filters down into a micro-batch, so stage it to avoid a full scan on every use.
        with split_by(
            batch_df.drop("file_name"), "entity", "load_time"
        ) as partitioned_df:

            def get_run_rows(entity: Entity, run_time: datetime) -> DataFrame:
                return partitioned_df.filter(
                    (F.col("entity") == entity.name)
                    & (F.col("load_time") == timestamp(run_time))
                )

            upsert_runs(warehouse, collect_run_times(partitioned_df), get_run_rows)

    streams = [
        follow_raw(warehouse, entity).withColumn("entity", F.lit(entity.name))
        for entity in ENTITIES
    ]
    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
    with warehouse.shuffling_into_buckets():
        drain(warehouse, warehouse.mart.spec.name, combined_stream, process_batch)
    return warehouse.mart.read()
