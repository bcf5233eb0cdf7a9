"""Rebuild a warehouse from raw rows that were loaded previously or by another system.

The three strategies differ in how they handle tied, undated and rejected versions:

* :func:`build_in_single_run` treats all rows as a single batch.
* :func:`replay_runs` merges the batches sequentially, as the main job did.
* :func:`backfill` writes the same history as a replay, in a single pass over all runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, ENTITIES, SALES, Entity
from martwright.errors import OutOfOrderRun, RequiredColumnMissing
from martwright.functions.clock import timestamp
from martwright.jobs.clean import merge_batch, get_merge_watermark
from martwright.jobs.mart import merge_mart, merge_runs, report_row_count
from martwright.operators.cleaning import filter_valid_rows
from martwright.operators.mart import build_mart_history, build_mart_intervals
from martwright.operators.merging import replay_history
from martwright.session import map_concurrently
from martwright.sources.export import collect_run_times
from martwright.sources.storage import split_by
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.tables import VersionedTable

RawReader = Callable[[Entity], DataFrame]


def filter_by_load_time(
    raw_df: DataFrame, after: datetime | None, until: datetime
) -> DataFrame:
    """Return the raw rows whose ``load_time`` is in the interval ``(after, until]``."""
    filtered_df = raw_df.filter(F.col("load_time") <= timestamp(until))
    return (
        filtered_df
        if after is None
        else filtered_df.filter(F.col("load_time") > timestamp(after))
    )


def build_in_single_run(
    warehouse: Warehouse, read_raw: RawReader, committed_at: datetime
) -> None:
    """Merge all raw rows into the clean tables and the mart in a single run."""
    map_concurrently(
        warehouse.spark,
        lambda entity: merge_batch(warehouse, entity, read_raw(entity), committed_at),
        ENTITIES,
    )
    merge_mart(warehouse, committed_at)


def replay_clean(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    run_times: Sequence[datetime],
) -> None:
    """Upsert each run in ``run_times`` into the clean table in order, skipping runs already committed."""
    for run_time in run_times:
        last_run = warehouse.clean(entity).last_run()
        if last_run is None or run_time > last_run:
            merge_batch(
                warehouse,
                entity,
                filter_by_load_time(
                    raw_df, get_merge_watermark(warehouse, entity), run_time
                ),
                run_time,
            )


def replay_runs(warehouse: Warehouse, read_raw: RawReader) -> dict[datetime, int]:
    """Upsert each run into both clean tables and then the mart. Return the mart's row count after each run."""
    counts_by_run, counted_until, total_count = {}, None, 0

    def record_row_count(run_time: datetime) -> None:
        nonlocal counted_until, total_count
        counts_by_run[run_time] = total_count = report_row_count(
            warehouse, since=counted_until, known=total_count
        )
        # On a repeated replay, the mart is already ahead of this run.
        counted_until = warehouse.mart.last_run()

    with _partition_by_run(read_raw) as read_partitioned:
        merge_runs(
            warehouse,
            collect_run_times(*map(read_raw, ENTITIES)),
            merge_clean=lambda entity, run_time: replay_clean(
                warehouse, entity, read_partitioned(entity), [run_time]
            ),
            after_run=record_row_count,
        )
    return counts_by_run


@contextmanager
def _partition_by_run(read_raw: RawReader) -> Iterator[RawReader]:
    """Yield a reader of valid raw rows partitioned by run, as Spark does no data skipping on ``load_time`` within Parquet files."""
    with ExitStack() as stack:
        partitioned_dfs = {
            entity.name: stack.enter_context(
                split_by(
                    filter_valid_rows(read_raw(entity), entity, "load_time"),
                    "load_time",
                )
            )
            for entity in ENTITIES
        }
        yield lambda entity: partitioned_dfs[entity.name]


@dataclass(frozen=True)
class StrictRunResult:
    """The outcome of one all-or-nothing merge."""

    load_time: datetime
    change_rows: int
    violating_rows: int
    status: str
    total_rows: int


def replay_strictly(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame
) -> Iterator[StrictRunResult]:
    """Replay each run as a strict merge. A failed run commits nothing, so its rows are retried in the next run."""
    total_rows = warehouse.clean(entity).count()
    for run_time in collect_run_times(raw_df):
        batch_df = filter_by_load_time(
            raw_df, get_merge_watermark(warehouse, entity), run_time
        )
        try:
            merge_report = merge_batch(
                warehouse, entity, batch_df, run_time, strict=True
            )
        except RequiredColumnMissing as error:
            yield StrictRunResult(
                run_time, error.change_rows, error.violating_rows, "failed", total_rows
            )
        else:
            total_rows += merge_report.counts["insert"]
            yield StrictRunResult(
                run_time, merge_report.change_rows, 0, "committed", total_rows
            )


def backfill(warehouse: Warehouse, read_raw: RawReader) -> None:
    """Backfill an empty warehouse with the raw rows and the full version history of the clean tables and mart."""
    map_concurrently(
        warehouse.spark,
        lambda entity: backfill_clean(warehouse, entity, read_raw(entity)),
        ENTITIES,
    )
    map_concurrently(
        warehouse.spark,
        lambda entity: warehouse.raw(entity).append(read_raw(entity)),
        ENTITIES,
    )
    backfill_mart(
        warehouse, warehouse.clean(SALES).rows(), warehouse.clean(CUSTOMERS).rows()
    )


def backfill_clean(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame
) -> VersionedTable:
    """Backfill an empty clean table with the changes from every run in ``raw_df``, each committed at its ``load_time``.

    The rejected-rows table is left empty, so the next merge rescans all raw rows and populates it.
    """
    clean_table = _require_empty(warehouse.clean(entity))
    clean_table.append(replay_history(raw_df, entity))
    return clean_table


def backfill_mart(
    warehouse: Warehouse, sales_history_df: DataFrame, customers_history_df: DataFrame
) -> VersionedTable:
    """Backfill an empty mart with the changes derived from each commit in the clean table histories."""
    mart = _require_empty(warehouse.mart)
    mart.append(
        build_mart_history(build_mart_intervals(sales_history_df, customers_history_df))
    )
    return mart


def _require_empty(table: VersionedTable) -> VersionedTable:
    if table.runs():
        raise OutOfOrderRun(
            f"{table.name} already has runs, and a backfill needs an empty table"
        )
    return table
