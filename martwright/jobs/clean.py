"""Clean job: merge raw rows into the clean tables. See :mod:`martwright.operators.merging` for the merge rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from martwright.entities import ENTITIES, Entity
from martwright.errors import RequiredColumnMissing
from martwright.functions.clock import TICK
from martwright.operators.cleaning import (
    cleaned,
    get_rejected_rows,
    with_valid_version_flag,
)
from martwright.operators.merging import (
    assign_merge_actions,
    get_merge_candidates,
    get_quarantined_rows,
    drop_superseded_quarantined_rows,
    get_upserted_rows,
)
from martwright.session import checkpoint_to_scratch, run_concurrently
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import cleaned_name, quarantine_spec
from martwright.warehouse.tables import RunTable


@dataclass(frozen=True)
class CleanOptions:
    """Options for the clean job.

    Attributes:
        entities: Entity rules, such as ``LENIENT_ENTITIES``. Use the same set for every run on a warehouse.
        strict: Fail instead of quarantining rows when a merge encounters a null in a required column.
        quarantine: Write raw rows dropped by cleaning to ``rejected_<entity>``, with rejection reasons.
        store_cleaned: Write the cleaned layer to ``cleaned_<entity>``. Requires a full raw table scan on each run.
    """

    entities: Sequence[Entity] = ENTITIES
    strict: bool = False
    quarantine: bool = False
    store_cleaned: bool = False


DEFAULT_CLEAN_OPTIONS = CleanOptions()


class MergeReport:
    """Result of a merge. ``decisions`` has one row per candidate record, with its ``action``."""

    def __init__(self, decisions: DataFrame):
        self.decisions = decisions

    @cached_property
    def counts(self) -> Counter[str]:
        """The number of records per action."""
        return Counter(dict(self.decisions.groupBy("action").count().collect()))

    @property
    def change_rows(self) -> int:
        """The number of records with a new key or a strictly newer version, including quarantined ones."""
        return self.counts["insert"] + self.counts["update"] + self.counts["refused"]


def get_merge_watermark(warehouse: Warehouse, entity: Entity) -> datetime | None:
    """Return the load time up to which raw rows are merged: the last run committed to both merge output tables."""
    last_runs = [
        warehouse.clean(entity).last_run(),
        warehouse.refused(entity).last_run(),
    ]
    return None if None in last_runs else min(last_runs)


def merge_batch(
    warehouse: Warehouse,
    entity: Entity,
    batch_df: DataFrame,
    committed_at: datetime,
    *,
    strict: bool = False,
) -> MergeReport:
    """Merge raw rows loaded after :func:`get_merge_watermark`. Replaying previously merged rows is safe.

    Only the incoming batch is shuffled. Rows with a null in a required column are quarantined in the refused
    table; with ``strict`` they raise :class:`RequiredColumnMissing` instead, and nothing is written.
    """
    clean_table = warehouse.clean(entity)
    refused_table = warehouse.refused(entity)
    clean_table.check_next_run(committed_at)
    candidates = clean_table.in_buckets(
        get_merge_candidates(batch_df, refused_table.rows(), entity)
    )
    report = MergeReport(
        checkpoint_to_scratch(
            drop_superseded_quarantined_rows(
                assign_merge_actions(candidates, clean_table.rows(), entity)
            )
        )
    )
    if strict and report.counts["refused"]:
        raise RequiredColumnMissing(
            entity.clean_table, report.change_rows, report.counts["refused"]
        )
    run_concurrently(
        warehouse.spark,
        lambda: clean_table.commit(
            get_upserted_rows(report.decisions, entity), committed_at, bucketed=True
        ),
        lambda: refused_table.add_run(
            get_quarantined_rows(report.decisions.filter("NOT is_repeat"), entity),
            committed_at,
        ),
    )
    return report


def merge_pending(
    warehouse: Warehouse,
    entity: Entity,
    now: datetime,
    options: CleanOptions = DEFAULT_CLEAN_OPTIONS,
) -> MergeReport | None:
    """Merge raw rows added since the last merge, unless a previous attempt already committed at ``now``.

    The optional tables are written first, and those writes are idempotent.
    """
    raw_table = warehouse.raw(entity)
    watermark = get_merge_watermark(warehouse, entity)
    pending_runs = raw_table.runs(watermark, now)
    if not pending_runs or warehouse.clean(entity).last_run() == now:
        return None
    for run in pending_runs if options.quarantine else ():
        warehouse.open(RunTable, quarantine_spec(entity)).add_run(
            get_rejected_rows(raw_table.written_at(run), entity), run, redo=True
        )
    if options.store_cleaned:
        warehouse.database.save_as(
            cleaned(raw_table.state(now), entity), cleaned_name(entity), replace=True
        )
    return merge_batch(
        warehouse, entity, raw_table.rows(watermark, now), now, strict=options.strict
    )


def upsert_newer(
    warehouse: Warehouse, entity: Entity, candidates: DataFrame, committed_at: datetime
) -> MergeReport:
    """Insert new keys and update rows that have a newer version. Input must be clean, complete and unique by key."""
    clean_table = warehouse.clean(entity)
    report = MergeReport(
        assign_merge_actions(
            clean_table.in_buckets(candidates),
            clean_table.rows(until=committed_at - TICK),
            entity,
        )
    )
    clean_table.commit(get_upserted_rows(report.decisions, entity), committed_at)
    return report


def quarantine(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, *, flag_lost: bool = False
) -> RunTable:
    """Append the rows of ``raw_df`` that cleaning rejects to the entity's quarantine table, and return the table.

    With ``flag_lost``, add a flag indicating whether ``raw_df`` contains a valid version of each rejected record.
    """
    rejected_df = get_rejected_rows(raw_df, entity)
    table = warehouse.open(RunTable, quarantine_spec(entity))
    table.append(
        with_valid_version_flag(rejected_df, raw_df, entity)
        if flag_lost
        else rejected_df
    )
    return table
