"""Data quality reports that profile the raw rows and reconcile them with the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES, VERSION_COLUMN, Entity
from martwright.functions.scalars import all_not_null, count_where, sum_money
from martwright.operators.cleaning import (
    cleaned,
    is_valid,
    get_complete_records,
    filter_valid_rows,
)
from martwright.operators.joins import lookup_join
from martwright.reports.inspection import union_by_name


def profile_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count rows, nulls and exact distinct values per run and column, to detect feeds that send nulls or constants.

    Values are pre-aggregated before the shuffle, so a constant column does not cause skew.
    """
    stack_args = ", ".join(
        f"{i}, {_encode_value_sql(*column)}"
        for i, column in enumerate(entity.columns.items())
    )
    column_name = F.lit(list(entity.columns))[F.col("column_no")].alias("column_name")
    return (
        raw_df.selectExpr(
            "load_time",
            f"stack({len(entity.columns)}, {stack_args}) AS (column_no, number, text)",
        )
        .groupBy("load_time", "column_no", "number", "text")
        .count()
        .withColumn("is_null", F.expr("number IS NULL AND text IS NULL"))
        .groupBy("load_time", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(is_null, count, 0))").alias("null_count"),
            count_where("NOT is_null").alias("distinct_count"),
        )
    )


def _encode_value_sql(col_name: str, sql_type: str) -> str:
    """Return SQL that losslessly encodes a value as a BIGINT or STRING. Formatting dates and timestamps is far slower."""
    if sql_type == "STRING":
        return f"BIGINT(NULL), {col_name}"
    base_type, _, type_params = sql_type.rstrip(")").partition("(")
    numeric_sql = {
        "BIGINT": col_name,
        "DECIMAL": f"{col_name} * 1E{type_params.partition(',')[2]}BD",
        "DATE": f"unix_date({col_name})",
        "TIMESTAMP_NTZ": f"CAST({col_name} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)) * 1000000",
    }[base_type]
    return f"BIGINT({numeric_sql}), STRING(NULL)"


def find_version_conflicts(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Find records whose latest version is ambiguous: distinct rows tie on its timestamp, or a row has no timestamp."""
    version_counts = (
        filter_valid_rows(raw_df, entity)
        .distinct()
        .groupBy(entity.key, VERSION_COLUMN)
        .count()
    )
    return (
        version_counts.groupBy(F.col(entity.key).alias("record_id"))
        .agg(
            F.max(VERSION_COLUMN).alias("newest_updated"),
            F.expr(f"coalesce(max_by(count, {VERSION_COLUMN}), 0)").alias(
                "tied_versions"
            ),
            F.expr(f"sum(IF({VERSION_COLUMN} IS NULL, count, 0))").alias(
                "undated_versions"
            ),
        )
        .filter("tied_versions > 1 OR undated_versions > 0")
    )


def summarize_arrival_order(raw_sales: DataFrame) -> DataFrame:
    """Count valid rows per run and source system by how they compare with the sale's latest version from prior runs."""
    valid_sales = raw_sales.filter(is_valid(SALES)).select(
        "sale_id", "load_time", "data_source", VERSION_COLUMN
    )
    prior_runs_window = (
        Window.partitionBy("sale_id")
        .orderBy("load_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_versions = (
        valid_sales.groupBy("sale_id", "load_time")
        .agg(F.max(VERSION_COLUMN).alias("newest"))
        .select(
            "sale_id",
            "load_time",
            F.max("newest").over(prior_runs_window).alias("known"),
        )
        .filter("known IS NOT NULL")
    )
    return (
        lookup_join(valid_sales, prior_versions, ["sale_id", "load_time"], "left")
        .groupBy("load_time", "data_source")
        .agg(
            count_where(f"{VERSION_COLUMN} IS NULL").alias("undated_rows"),
            count_where(f"{VERSION_COLUMN} IS NOT NULL AND known IS NULL").alias(
                "first_rows"
            ),
            count_where(f"{VERSION_COLUMN} > known").alias("newer_rows"),
            count_where(f"{VERSION_COLUMN} = known").alias("same_time_rows"),
            count_where(f"{VERSION_COLUMN} < known").alias("late_rows"),
        )
    )


def sales_funnel(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Reconcile raw sales with the mart by counting rows per source system and outcome.

    The superseded count is the valid count minus the deduplicated count, which avoids ranking superseded rows.
    """
    validation_outcomes = raw_sales.select(
        "data_source",
        F.when(~all_not_null(SALES.needed), "missing_key")
        .when(is_valid(SALES), "valid")
        .otherwise("no_discount")
        .alias("fate"),
    )
    mart_outcomes = lookup_join(
        cleaned(raw_sales, SALES),
        _get_customer_validity(raw_customers),
        ["customer_id"],
        "left",
    ).select(
        "data_source",
        F.when(~all_not_null(SALES.required), "refused")
        .when(F.col("is_usable"), "in_mart")
        .otherwise("no_customer")
        .alias("fate"),
    )
    outcomes = [
        "missing_key",
        "no_discount",
        "valid",
        "refused",
        "no_customer",
        "in_mart",
    ]
    return (
        union_by_name([validation_outcomes, mart_outcomes])
        .groupBy("data_source")
        .agg(
            *(count_where(f"fate = '{outcome}'").alias(outcome) for outcome in outcomes)
        )
        .selectExpr(
            "data_source",
            "missing_key + no_discount + valid AS raw_rows",
            "missing_key",
            "no_discount",
            "valid - refused - no_customer - in_mart AS superseded",
            "refused",
            "no_customer",
            "in_mart",
        )
    )


def find_missing_customers(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Find unknown or incomplete customers that keep clean sales out of the mart, with the revenue affected for each."""
    sales_by_customer = get_complete_records(raw_sales, SALES).groupBy("customer_id")
    sales_by_customer = sales_by_customer.agg(
        F.count("*").alias("sale_count"),
        sum_money("amount").alias("amount_sum"),
        F.min("sale_date").alias("first_sale_date"),
    )
    reason_sql = "IF(is_usable IS NULL, 'unknown', 'incomplete') AS reason"
    return (
        sales_by_customer.join(
            _get_customer_validity(raw_customers), "customer_id", "left"
        )
        .filter("is_usable IS NOT TRUE")
        .selectExpr(
            "customer_id", reason_sql, "sale_count", "amount_sum", "first_sale_date"
        )
    )


def _get_customer_validity(raw_customers: DataFrame) -> DataFrame:
    """Flag whether each raw customer id has at least one valid row, without ranking its versions."""
    return raw_customers.groupBy("customer_id").agg(
        F.max(is_valid(CUSTOMERS)).alias("is_usable")
    )
