"""Audit reports on incremental merges, computed from the raw rows in a single pass over all runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES, VERSION_COLUMN, Entity
from martwright.functions.scalars import all_not_null
from martwright.operators.cleaning import standardize_columns, is_valid
from martwright.operators.history import (
    get_latest_versions,
    version_window,
    with_validity_interval,
)
from martwright.operators.joins import lookup_join
from martwright.operators.mart import build_mart_history, build_mart_intervals
from martwright.operators.merging import (
    IS_WRITTEN,
    replay_merge_actions,
    get_quarantined_rows,
    replay_history,
)
from martwright.operators.ordering import first_per_key
from martwright.reports.inspection import union_with_label, union_by_name
from martwright.session import materialized
from martwright.sources.export import get_load_times
from martwright.warehouse.specs import MART

_WRITE_COUNT_EXPRS = (
    "INT(action = 'insert') AS inserted",
    "INT(action = 'update') AS updated",
)


def merge_statistics(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Count the source rows that each merge inserted, updated, rejected or left unchanged, per run and table.

    A run's merge source contains every record loaded so far. Instead of rebuilding it for each run, the
    report computes a running sum over the events where records enter or leave the source.
    """
    sale_actions = replay_merge_actions(raw_sales, SALES)
    customer_actions = replay_merge_actions(raw_customers, CUSTOMERS)
    intervals = build_mart_intervals(
        sale_actions.filter(IS_WRITTEN), customer_actions.filter(IS_WRITTEN)
    )
    mart_events = [
        build_mart_history(intervals).selectExpr(
            "committed_at AS load_time", *_WRITE_COUNT_EXPRS
        ),
        intervals.selectExpr(
            "stack(2, valid_from, 1, valid_to, -1) AS (load_time, offered)"
        ).dropna(),
    ]
    events = {
        SALES.clean_table: _clean_merge_events(sale_actions, SALES),
        CUSTOMERS.clean_table: _clean_merge_events(customer_actions, CUSTOMERS),
        MART.name: union_by_name(mart_events),
    }
    measures = ["inserted", "updated", "refused", "offered"]
    run_totals = _sum_per_run(
        union_with_label(events, "table_name"),
        list(events),
        measures,
        get_load_times(raw_sales, raw_customers),
    )
    rejected_count, source_count, total_count = map(
        _running_sum, ("refused", "offered", "inserted")
    )
    return run_totals.select(
        "load_time",
        "table_name",
        "inserted",
        "updated",
        rejected_count.alias("refused"),
        (source_count - rejected_count - F.expr("inserted + updated")).alias(
            "unchanged"
        ),
        total_count.alias("total_count"),
    )


def _clean_merge_events(merge_actions: DataFrame, entity: Entity) -> DataFrame:
    """Convert a clean table's merge actions into count deltas.

    A record stays in the merge source from its first run onward. A rejected version is rejected
    again in every run until another version supersedes it.
    """
    return merge_actions.withColumn(
        "before", F.lag("action").over(version_window([entity.key]))
    ).selectExpr(
        "committed_at AS load_time",
        *_WRITE_COUNT_EXPRS,
        "INT(action = 'refused') - INT(before <=> 'refused') AS refused",
        "INT(before IS NULL) AS offered",
    )


def table_growth(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return the row counts of the five data tables after each run. Rows are never deleted from these tables."""
    unpivot_sql = "stack(2, 'sales_clean_rows', cleaned_at, 'mart_rows', entered_at) AS (table_name, load_time)"
    insert_times = {
        "raw_sales_rows": raw_sales.select("load_time"),
        "raw_customers_rows": raw_customers.select("load_time"),
        "customers_clean_rows": _customer_insert_times(raw_customers).selectExpr(
            "known_from AS load_time"
        ),
    }
    events = [
        union_with_label(insert_times, "table_name").withColumn("added", F.lit(1)),
        mart_entry_delays(raw_sales, raw_customers)
        .selectExpr(unpivot_sql, "sale_count AS added")
        .dropna(),
    ]
    table_names = [
        "raw_sales_rows",
        "raw_customers_rows",
        "sales_clean_rows",
        "customers_clean_rows",
        "mart_rows",
    ]
    run_totals = _sum_per_run(
        union_by_name(events),
        table_names,
        ["added"],
        get_load_times(raw_sales, raw_customers),
    )
    row_counts = run_totals.withColumn("size", _running_sum("added"))
    pivot_exprs = [
        F.expr(f"max(IF(table_name = '{name}', size, 0)) AS {name}")
        for name in table_names
    ]
    return row_counts.groupBy(F.col("load_time").alias("as_of")).agg(*pivot_exprs)


def _sum_per_run(
    events: DataFrame, table_names: list[str], measures: Sequence[str], runs: DataFrame
) -> DataFrame:
    """Sum the measures per table and run, filling in zeros where a run did not modify a table."""
    run_table_pairs = runs.withColumn("table_name", F.explode(F.lit(table_names)))
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    return (
        union_by_name([events, run_table_pairs])
        .groupBy("table_name", "load_time")
        .agg(*sum_exprs)
    )


def _running_sum(measure: str) -> Column:
    """Return a running sum per table. Each window partition has one row per run, so it stays small at any scale."""
    return F.sum(measure).over(Window.partitionBy("table_name").orderBy("load_time"))


def find_stale_mart_rows(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Find mart rows whose sale was later reassigned to a customer missing from the clean table.

    The sale's last validity interval in the join of the clean tables has ended, but its row remains in the mart.
    """
    history = replay_history(raw_sales, SALES)
    sale_window = Window.partitionBy("sale_id")
    is_reassigned = F.min("customer_id").over(sale_window) != F.max("customer_id").over(
        sale_window
    )
    reassigned_sales = materialized(
        history.withColumn("has_moved", is_reassigned).filter("has_moved")
    )
    intervals = build_mart_intervals(
        reassigned_sales, replay_history(raw_customers, CUSTOMERS)
    )
    stale_rows = first_per_key(intervals, ["sale_id"], [F.desc("valid_from")]).filter(
        "valid_to IS NOT NULL"
    )
    mart_values = stale_rows.selectExpr(
        "sale_id",
        *(f"{name} AS mart_{name}" for name in ("customer_id", "last_name", "region")),
    )
    clean_values = get_latest_versions(reassigned_sales, ["sale_id"]).selectExpr(
        "sale_id", "customer_id AS clean_customer_id", "region AS clean_region"
    )
    return mart_values.join(clean_values, "sale_id")


def detect_rebuild_drift(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Find stored records that a full rebuild from the same raw rows would drop or change, with the cause.

    A rebuild uses the final top-ranked version, while the incrementally merged table keeps the last one written.
    """
    record = F.struct(*entity.columns)
    running_window = version_window([entity.key]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_written = F.last(F.when(F.expr(IS_WRITTEN), record), ignorenulls=True).over(
        running_window
    )
    versions = standardize_columns(
        replay_merge_actions(raw_df, entity), entity
    ).withColumn("stored", last_written)
    cause = (
        F.when(~all_not_null(entity.required), "refused")
        .when(F.isnull(VERSION_COLUMN), "undated")
        .otherwise("tie")
    )
    return (
        with_validity_interval(versions, [entity.key])
        .filter(F.isnull("valid_to") & (F.col("stored") != record))
        .select(
            entity.key,
            cause.alias("cause"),
            F.col(f"stored.{VERSION_COLUMN}").alias("stored_updated"),
            F.col(VERSION_COLUMN).alias("rebuilt_updated"),
        )
        .withColumn(
            "rebuilt_updated", F.expr("IF(cause = 'refused', NULL, rebuilt_updated)")
        )
    )


def get_quarantined_versions(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each rejected or blocked version with the next run, if any, that wrote the same key."""
    later_runs_window = (
        Window.partitionBy(entity.key)
        .orderBy(F.desc("committed_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_write = F.min(F.when(F.expr(IS_WRITTEN), F.col("committed_at"))).over(
        later_runs_window
    )
    quarantined_rows = get_quarantined_rows(
        replay_merge_actions(raw_df, entity).withColumn("resolved_at", next_write),
        entity,
    )
    return quarantined_rows.selectExpr(
        entity.key,
        "committed_at AS held_at",
        "action",
        "reasons",
        VERSION_COLUMN,
        "resolved_at",
    )


def mart_entry_delays(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Count sales by the run that added them to the clean table and the run that added them to the mart (null if none)."""
    versions = with_validity_interval(replay_history(raw_sales, SALES), ["sale_id"])
    entry_time_sql = "IF(known_from IS NULL OR known_from >= valid_to, NULL, greatest(valid_from, known_from))"
    return (
        lookup_join(
            versions, _customer_insert_times(raw_customers), ["customer_id"], "left"
        )
        .groupBy("sale_id")
        .agg(
            F.min("valid_from").alias("cleaned_at"),
            F.min(F.expr(entry_time_sql)).alias("entered_at"),
        )
        .groupBy("cleaned_at", "entered_at")
        .agg(F.count("*").alias("sale_count"))
    )


def _customer_insert_times(raw_customers: DataFrame) -> DataFrame:
    """Return each customer's insert time: the load time of its first valid row, since such rows are never rejected."""
    return (
        raw_customers.filter(is_valid(CUSTOMERS))
        .groupBy("customer_id")
        .agg(F.min("load_time").alias("known_from"))
    )
