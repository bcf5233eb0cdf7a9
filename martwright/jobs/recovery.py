"""Table history jobs: snapshot, point-in-time restore, recovery from clones, run rollback and retention."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES, Entity
from martwright.errors import TableExistsError, TableNotFoundError
from martwright.functions.clock import TICK, now_after, timestamp
from martwright.jobs.rebuild import build_in_single_run, replay_clean
from martwright.operators.merging import still_held_back
from martwright.session import map_concurrently
from martwright.sources.export import collect_run_times
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import clone_name, restored_name
from martwright.warehouse.tables import RETENTION, VersionedTable

DEFAULT_LOOKBACK = timedelta(seconds=3600)


def snapshot(
    warehouse: Warehouse, now: datetime, lookback: timedelta = DEFAULT_LOOKBACK
) -> list[str]:
    """Clone both clean tables as of the same cutoff into ``<TABLE>_CLONE_<yyyyMMdd_HHmmss>`` and return the names.

    The name suffix is the job's timestamp, not the cutoff. If either table already exists, neither clone is written.
    """
    clone_dfs = {
        clone_name(entity, now): warehouse.clean(entity).ago(lookback, now)
        for entity in ENTITIES
    }
    if existing_tables := [name for name in clone_dfs if warehouse.database.has(name)]:
        raise TableExistsError(
            f"a snapshot never overwrites, and {' and '.join(existing_tables)} already exists"
        )
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.database.save_as(clone_dfs[name], name),
        clone_dfs,
    )
    return list(clone_dfs)


def restore(
    warehouse: Warehouse,
    entity: Entity,
    now: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> str:
    """Overwrite ``<table>_restored`` with the clean table as of ``now - lookback`` and return its name."""
    name = restored_name(entity)
    warehouse.database.save_as(
        warehouse.clean(entity).ago(lookback, now), name, replace=True
    )
    return name


def recover(
    warehouse: Warehouse, snapshot_at: datetime, now: datetime | None = None
) -> datetime:
    """Recreate the clean tables from the clones taken at ``snapshot_at`` and rebuild the mart from scratch.

    A single catch-up run processes all raw rows, and its timestamp is returned. The main job can then resume with a
    fresh run log. If a clone is missing, nothing is written.
    """
    clone_names = {entity.name: clone_name(entity, snapshot_at) for entity in ENTITIES}
    if missing_tables := [
        name for name in clone_names.values() if not warehouse.database.has(name)
    ]:
        raise TableNotFoundError(
            f"there is no {' and no '.join(missing_tables)} to recover from"
        )
    now = now or now_after(*(warehouse.raw(entity).last_run() for entity in ENTITIES))
    for table in (
        *warehouse.versioned_tables(),
        *map(warehouse.refused, ENTITIES),
        warehouse.run_log,
    ):
        table.recreate()

    def seed_from_clone(entity: Entity) -> None:
        clone_df = warehouse.database.read(clone_names[entity.name]).withColumn(
            "action", F.lit("insert")
        )
        warehouse.clean(entity).commit(clone_df, now - TICK)

    map_concurrently(warehouse.spark, seed_from_clone, ENTITIES)
    with warehouse.shuffling_into_buckets():
        build_in_single_run(
            warehouse, lambda entity: warehouse.raw(entity).state(now), now
        )
    return now


def roll_back_run(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, bad_run: datetime
) -> VersionedTable:
    """Rebuild the clean table as a separate table, excluding the rows loaded at ``bad_run``.

    The new table is seeded with the stored state before that run, so only later runs are replayed.
    """
    repaired_entity = replace(
        entity, clean_table=f"{entity.clean_table}_without_{bad_run:%Y%m%d_%H%M%S}"
    )
    cutoff = bad_run - TICK
    if not warehouse.clean(repaired_entity).runs():
        if warehouse.refused(entity).runs(until=cutoff):
            warehouse.refused(repaired_entity).append(
                warehouse.refused(entity).state(cutoff)
            )
        warehouse.clean(repaired_entity).commit(
            warehouse.clean(entity).state(cutoff), cutoff
        )
    remaining_df = raw_df.filter(F.col("load_time") != timestamp(bad_run))
    replay_clean(
        warehouse, repaired_entity, remaining_df, collect_run_times(remaining_df)
    )
    return warehouse.clean(repaired_entity)


def expire_history(warehouse: Warehouse, now: datetime) -> None:
    """Expire clean table and mart history older than seven days. Raw rows are all current, so they are retained.

    Rejections resolved before the cutoff are purged from the rejected-rows tables, which every merge reads.
    """
    cutoff = now - RETENTION
    for table in warehouse.versioned_tables():
        table.expire(cutoff)
    for entity in ENTITIES:
        rejected_table = warehouse.refused(entity)
        history_df = warehouse.clean(entity).rows(until=cutoff)
        rejected_table.fold(
            cutoff,
            partial(still_held_back, rejected_table.state(cutoff), history_df, entity),
        )
