"""Merge (upsert) logic for the clean tables, for a single run or a series of runs.

A run's merge candidates are the latest valid version of each record across all batches so far.
Each candidate is assigned one ``action``:

* ``insert``: the key is new.
* ``update``: the version is strictly later than the stored one.
* ``refused``: it would be written, but a required column is null. There is no fallback to an older version.
* ``blocked``: its timestamp is null, so it can neither replace the stored row nor be superseded by a later one.
* ``unchanged``: anything else.

Rows are never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.entities import VERSION_COLUMN, Entity
from martwright.functions.scalars import all_not_null, concat_matching_names
from martwright.operators.cleaning import (
    standardize_columns,
    filter_valid_rows,
    version_rank,
)
from martwright.operators.ordering import max_per_key

IS_WRITTEN = "action IN ('insert', 'update')"
IS_QUARANTINED = "action IN ('refused', 'blocked')"


def _merge_action(entity: Entity) -> Column:
    """Derive a candidate's merge action from ``is_stored`` and the stored row's ``previous_updated``."""
    is_complete = all_not_null(entity.indispensable)
    write_action = F.when(~is_complete, "refused").otherwise(
        F.expr("IF(is_stored, 'update', 'insert')")
    )
    skip_action = F.expr(
        f"IF({VERSION_COLUMN} IS NULL AND previous_updated IS NOT NULL, 'blocked', 'unchanged')"
    )
    return F.when(
        F.expr(f"is_stored IS NULL OR {VERSION_COLUMN} > previous_updated"),
        write_action,
    ).otherwise(skip_action)


def assign_merge_actions(
    candidates: DataFrame, stored: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``action`` and ``previous_updated`` to ``candidates``, which must have one row per key.

    ``stored`` may be the current table or its full history, because a key's version timestamp only increases.
    Only two of its columns are read, and it is not shuffled if it is bucketed by the key.
    """
    latest_stored = stored.groupBy(entity.key).agg(
        F.max(VERSION_COLUMN).alias("previous_updated"), F.lit(True).alias("is_stored")
    )
    joined = candidates.join(latest_stored.hint("merge"), entity.key, "left")
    return joined.withColumn("action", _merge_action(entity)).drop("is_stored")


def get_merge_candidates(
    batch: DataFrame, quarantined: DataFrame, entity: Entity
) -> DataFrame:
    """Return the merge candidates for one run without rescanning earlier batches.

    An earlier row can outrank a new one only if it is stored or was quarantined (refused or blocked).
    Ranking ``batch`` with ``quarantined`` therefore has the same effect on the table as ranking all rows so far.
    ``is_repeat`` flags a quarantined row that still ranks first, and ``is_delivered`` flags keys present in ``batch``.
    """
    retry_rows = quarantined.selectExpr(*entity.columns, "TRUE AS is_repeat")
    candidates = filter_valid_rows(batch, entity, "FALSE AS is_repeat").union(
        retry_rows
    )
    ranked = candidates.select(
        entity.key, "is_repeat", version_rank(entity, "is_repeat").alias("rank")
    )
    top_ranked = ranked.groupBy(entity.key).agg(
        F.max("rank").alias("rank"), (~F.min("is_repeat")).alias("is_delivered")
    )
    return top_ranked.select(entity.key, "rank.*", "is_delivered").drop("undated")


def drop_superseded_quarantined_rows(decisions: DataFrame) -> DataFrame:
    """Drop candidates that come only from quarantine and have since been superseded by a stored version."""
    return decisions.filter("is_delivered OR action != 'unchanged'")


def still_held_back(
    quarantined: DataFrame, stored: DataFrame, entity: Entity
) -> DataFrame:
    """Return the ``quarantined`` rows not yet resolved by a ``stored`` version. Only these can affect a later merge."""
    return (
        assign_merge_actions(quarantined, stored, entity)
        .filter(IS_QUARANTINED)
        .select(quarantined.columns)
    )


def replay_merge_actions(raw: DataFrame, entity: Entity) -> DataFrame:
    """Replay one merge per ``load_time``, starting from an empty table, in two shuffles.

    Returns a row for each version that outranked all earlier versions of its key, with the ``action`` and
    ``committed_at`` of that run. The windows process at most one row per key and run.
    """
    rank = version_rank(entity)
    latest_per_run = max_per_key(
        filter_valid_rows(raw, entity, "load_time AS committed_at"),
        [entity.key, "committed_at"],
        rank,
    )
    prior_runs_window = (
        Window.partitionBy(entity.key)
        .orderBy("committed_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = latest_per_run.withColumn(
        "_lead", F.max(rank).over(prior_runs_window)
    ).filter(F.isnull("_lead") | (rank > F.col("_lead")))
    # A candidate with all required columns was either written or has the same timestamp as the written row.
    is_complete = all_not_null(entity.indispensable)
    stored_state_columns = {
        "is_stored": F.max(F.when(is_complete, True)).over(prior_runs_window),
        "previous_updated": F.max(F.when(is_complete, F.col(VERSION_COLUMN))).over(
            prior_runs_window
        ),
    }
    return (
        candidates.withColumns(stored_state_columns)
        .withColumn("action", _merge_action(entity))
        .drop("_lead", "undated", "is_stored")
    )


def get_upserted_rows(decisions: DataFrame, entity: Entity) -> DataFrame:
    """Return the inserts and updates in ``decisions``, with their values standardized for storage."""
    return standardize_columns(decisions.filter(IS_WRITTEN), entity)


def get_quarantined_rows(decisions: DataFrame, entity: Entity) -> DataFrame:
    """Return the refused and blocked rows with their original values, listing the missing columns in ``reasons``."""
    missing_columns = concat_matching_names(
        {name: f"{name} IS NULL" for name in (*entity.indispensable, VERSION_COLUMN)}
    )
    return decisions.filter(IS_QUARANTINED).withColumn("reasons", missing_columns)


def replay_history(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return every row that incremental merges write to the clean table, with ``action`` and ``committed_at``."""
    return get_upserted_rows(replay_merge_actions(raw, entity), entity).selectExpr(
        *entity.columns, "action", "committed_at"
    )
