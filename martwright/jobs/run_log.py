"""Run log: per-table write metrics and total row counts for each run of the main job.

Counts are read from the run's partitions, so they stay correct across retries. Each total is the previously logged
total plus the rows added since, so older partitions are counted only for a warehouse's first entry.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES
from martwright.functions.clock import timestamp
from martwright.reports.inspection import union_with_label
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.tables import RunTable, Table, VersionedTable

logger = logging.getLogger(__name__)


class WriteMetrics(NamedTuple):
    """The number of rows a run inserted and updated in a table, and the resulting total row count."""

    inserted: int
    updated: int
    total_count: int


def log_run(warehouse: Warehouse, now: datetime) -> dict[str, WriteMetrics]:
    """Write the log entries for the run at ``now``, marking it as finished, and return the metrics by table name."""
    run_log = warehouse.run_log
    last_run = run_log.last_run()
    previous_totals = (
        dict(run_log.written_at(last_run).select("table_name", "total_count").collect())
        if last_run
        else {}
    )
    count_dfs, base_counts = {}, {}
    for table in (
        *map(warehouse.raw, ENTITIES),
        warehouse.load_log,
        *warehouse.versioned_tables(),
    ):
        since = last_run if last_run and _has_runs_after(table, last_run) else None
        count_dfs[table.spec.name] = _count_changes(table, since, now)
        base_counts[table.spec.name] = previous_totals[table.spec.name] if since else 0
    count_rows = union_with_label(count_dfs, "table_name").collect()
    metrics = {
        name: WriteMetrics(inserted, updated, base_counts[name] + added)
        for name, inserted, updated, added in count_rows
    }

    entries = pa.Table.from_pylist(
        [{"table_name": name, **counts._asdict()} for name, counts in metrics.items()]
    )
    run_log.add_run(
        warehouse.spark.createDataFrame(entries).coalesce(1), now, redo=True
    )
    for name, counts in metrics.items():
        logger.info("%s: %d inserted, %d updated, total_count %d", name, *counts)
    return metrics


def _has_runs_after(table: Table, since: datetime) -> bool:
    """Return whether the rows written after ``since`` can be read incrementally."""
    return (
        table.keeps_runs_after(since)
        if isinstance(table, VersionedTable)
        else isinstance(table, RunTable)
    )


def _count_changes(table: Table, since: datetime | None, now: datetime) -> DataFrame:
    """Return one row counting the inserts and updates at ``now`` and the rows added after ``since`` (all if ``None``)."""
    df = table.rows(since) if since else table.rows()
    if isinstance(table, VersionedTable):
        is_current_run = F.col("committed_at") == timestamp(now)
        is_update = F.col("action").eqNullSafe("update")
        added = F.count_if(~is_update) if since else F.count_distinct(*table.spec.key)
    else:
        is_current_run = F.col("load_time") == timestamp(now)
        is_update = F.lit(False)
        added = F.count("*")
    inserted = F.count_if(is_current_run & ~is_update)
    updated = F.count_if(is_current_run & is_update)
    return df.select(
        inserted.alias("inserted"), updated.alias("updated"), added.alias("added")
    )
