"""Post-run checks and data quality audits of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CUSTOMERS, ENTITIES, SALES
from martwright.operators.cleaning import cleaned, get_complete_records
from martwright.operators.constraints import find_key_violations
from martwright.operators.mart import build_mart_from_raw
from martwright.operators.ordering import preview
from martwright.reports import inspection, quality
from martwright.reports.inspection import SAMPLE_SIZE, union_with_label
from martwright.sources.export import Export
from martwright.warehouse.specs import LOAD_LOG, MART


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each layer after a single run over all raw rows."""
    export = Export(spark, folder)
    layers = {MART.name: build_mart_from_raw(export.sales, export.customers)}
    for entity in ENTITIES:
        raw = export.raw(entity)
        layers[entity.raw_table] = raw
        layers[f"cleaned_{entity.name}"] = cleaned(raw, entity)
        layers[entity.clean_table] = get_complete_records(raw, entity)
    return inspection.count_table_rows(layers)


def newest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recently updated sales before and after cleaning."""
    raw = Export(spark, folder).sales
    return inspection.get_latest_rows(
        {"raw": raw, "cleaned": cleaned(raw, SALES)}, SALES
    )


def newest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recently updated customers before and after cleaning."""
    raw = Export(spark, folder).customers
    return inspection.get_latest_rows(
        {"raw": raw, "cleaned": cleaned(raw, CUSTOMERS)}, CUSTOMERS
    )


def top_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten mart rows with the largest discounts."""
    export = Export(spark, folder)
    return inspection.get_largest_discounts(
        build_mart_from_raw(export.sales, export.customers)
    )


def preview_cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten arbitrary cleaned sales."""
    return preview(cleaned(Export(spark, folder).sales, SALES), SAMPLE_SIZE)


def preview_cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten arbitrary cleaned customers."""
    return preview(cleaned(Export(spark, folder).customers, CUSTOMERS), SAMPLE_SIZE)


def load_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all load log entries, numbered from newest to oldest."""
    return inspection.get_load_history(Export(spark, folder).load_log)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw tables and the load log."""
    export = Export(spark, folder)
    violations = {
        entity.raw_table: find_key_violations(export.raw(entity), entity.key)
        for entity in ENTITIES
    }
    return union_with_label(
        {
            **violations,
            LOAD_LOG.name: find_key_violations(export.load_log, *LOAD_LOG.key),
        },
        "table_name",
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, null and distinct counts for each source column in each run."""
    export = Export(spark, folder)
    return union_with_label(
        {
            entity.raw_table: quality.profile_columns(export.raw(entity), entity)
            for entity in ENTITIES
        },
        "table_name",
    )


def version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales and customers whose latest version is tied or blocked by a row with a null timestamp."""
    export = Export(spark, folder)
    conflicts = {
        entity.raw_table: quality.find_version_conflicts(export.raw(entity), entity)
        for entity in ENTITIES
    }
    return union_with_label(conflicts, "table_name")


def late_sales_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, updated, redelivered and late-arriving sales rows per run and source system."""
    return quality.summarize_arrival_order(Export(spark, folder).sales)


def sales_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw sales rows that reach the mart and those dropped at each stage, per source system."""
    export = Export(spark, folder)
    return quality.sales_funnel(export.sales, export.customers)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown or incomplete customers whose sales are excluded from the mart, with the affected revenue."""
    export = Export(spark, folder)
    return quality.find_missing_customers(export.sales, export.customers)
