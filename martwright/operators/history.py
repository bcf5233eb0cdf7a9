"""Queries over a history table, which has one row per written version with its ``committed_at`` timestamp.

``committed_at`` is the warehouse commit time. The source's ``last_updated`` is not used here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.clock import timestamp
from martwright.functions.scalars import changed_columns
from martwright.operators.ordering import first_per_key


def version_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's versions in commit order. Partitions are small: at most one version per run."""
    return Window.partitionBy(*keys).orderBy("committed_at")


def get_latest_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest committed version of each key in ``history``."""
    return first_per_key(history, keys, [F.desc("committed_at")])


def with_validity_interval(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``committed_at`` with ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null while current)."""
    interval_columns = {
        "valid_from": F.col("committed_at"),
        "valid_to": F.lead("committed_at").over(version_window(keys)),
    }
    return history.withColumns(interval_columns).drop("committed_at")


def with_previous_version(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``replaced`` struct with the previous version's ``columns``, or null for a key's first version."""
    return history.withColumn(
        "replaced", F.lag(F.struct(*columns)).over(version_window(keys))
    )


def with_changed_columns(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``changed_columns``, listing which of ``columns`` an update changed. It is null for inserts."""
    changes = F.when(F.isnotnull("replaced"), changed_columns(columns, "replaced"))
    return (
        with_previous_version(history, keys, columns)
        .withColumn("changed_columns", changes)
        .drop("replaced")
    )


def get_changes_since(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str], since: datetime
) -> DataFrame:
    """Return the current rows that differ from the snapshot as of ``since``.

    Adds an ``old`` struct and ``changed_columns``, both null for rows inserted after that time.
    """
    snapshot_values = F.when(
        F.col("committed_at") <= timestamp(since), F.struct(*columns)
    )
    cumulative_window = version_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    with_old_values = history.withColumn(
        "old", F.last(snapshot_values, ignorenulls=True).over(cumulative_window)
    )
    return (
        with_validity_interval(with_old_values, keys)
        .filter("valid_to IS NULL")
        .withColumn(
            "changed_columns",
            F.when(F.isnotnull("old"), changed_columns(columns, "old")),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
        .select(*keys, *columns, "old", "changed_columns")
    )
