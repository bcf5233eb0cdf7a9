"""Validate, deduplicate and standardize raw rows into one clean row per record.

The order matters: invalid rows are dropped first, so that they cannot supersede an older valid version; then the
latest version is selected using the raw values; only then are negative amounts clamped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.entities import (
    LENIENT_CUSTOMERS,
    LENIENT_SALES,
    PLACEHOLDER_EMAIL,
    SALES,
    VERSION_COLUMN,
    Entity,
)
from martwright.functions.scalars import (
    clamp_negative,
    concat_matching_names,
    title_case,
)
from martwright.operators.constraints import conform_to_schema
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import max_per_key


def _validation_rules(entity: Entity) -> dict[str, str]:
    """Map each validated column to the SQL predicate it must satisfy."""
    return {name: f"{name} IS NOT NULL" for name in entity.needed} | {
        name: f"{name} > 0" for name in entity.positive
    }


def is_valid(entity: Entity) -> Column:
    """Check whether a row passes all rules. Null counts as invalid. Predicates are pushed down to the Parquet scan."""
    return F.expr(" AND ".join(_validation_rules(entity).values()))


def version_rank(entity: Entity, *tie_breakers: str) -> Column:
    """Build a version sort key: undated versions rank highest, then the latest, with ties going to greater values."""
    return F.expr(
        f"struct({VERSION_COLUMN} IS NULL AS undated, {VERSION_COLUMN}, {', '.join([*entity.attributes, *tie_breakers])})"
    )


def filter_valid_rows(raw_df: DataFrame, entity: Entity, *extra_cols: str) -> DataFrame:
    """Return rows that pass all validation rules, selecting the entity's columns and ``extra_cols``."""
    return raw_df.filter(is_valid(entity)).selectExpr(*entity.columns, *extra_cols)


def standardize_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Clamp negative values, apply title case and fill nulls as configured for the entity."""
    return df.withColumns(
        {name: clamp_negative(name, entity.columns[name]) for name in entity.clamped}
        | {name: title_case(name) for name in entity.capitalized}
        | {
            name: F.coalesce(name, F.lit(fill_value))
            for name, fill_value in entity.filled.items()
        }
    )


def cleaned(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid version of each record with standardized values. Requires one shuffle."""
    latest_df = max_per_key(
        filter_valid_rows(raw_df, entity), [entity.key], version_rank(entity)
    )
    return standardize_columns(conform_to_schema(latest_df, entity.columns), entity)


def get_complete_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return cleaned records with no nulls in required columns, equivalent to an initial load of the clean table."""
    return cleaned(raw_df, entity).dropna(subset=list(entity.required))


def get_rejected_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that :func:`filter_valid_rows` drops, with the failing columns listed in ``reasons``."""
    failure_conditions = {
        name: f"({condition}) IS NOT TRUE"
        for name, condition in _validation_rules(entity).items()
    }
    return raw_df.filter(" OR ".join(failure_conditions.values())).withColumn(
        "reasons", concat_matching_names(failure_conditions)
    )


def with_valid_version_flag(
    rejected_df: DataFrame, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``has_valid_version``, which is false for records missing from the clean table entirely."""
    valid_keys = (
        raw_df.filter(is_valid(entity))
        .select(entity.key, F.lit(True).alias("has_valid_version"))
        .distinct()
    )
    flagged_df = lookup_join(rejected_df, valid_keys, [entity.key], "left").fillna(
        {"has_valid_version": False}
    )
    return flagged_df.select(*rejected_df.columns, "has_valid_version")


def standardize_customers(
    raw_df: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Clean customers with lenient rules, filling missing emails with a placeholder and title-casing names."""
    return cleaned(raw_df, replace(LENIENT_CUSTOMERS, filled={"email": placeholder}))


def clean_sales_any_discount(raw_df: DataFrame) -> DataFrame:
    """Clean sales with lenient rules. ``lost_by_filter`` flags sales that the discount rule would drop entirely."""
    latest_df = (
        filter_valid_rows(raw_df, LENIENT_SALES)
        .groupBy(SALES.key)
        .agg(
            F.max(version_rank(SALES)).alias("newest"),
            (F.count_if(is_valid(SALES)) == 0).alias("lost_by_filter"),
        )
        .select(SALES.key, "newest.*", "lost_by_filter")
    )
    return standardize_columns(latest_df, SALES).select(
        *SALES.columns, "lost_by_filter"
    )
