"""Plans that clean the raw tables and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CUSTOMERS, SALES
from martwright.jobs.clean import quarantine
from martwright.operators import cleaning
from martwright.plans.scratch import create_scratch_warehouse
from martwright.sources.export import Export


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales merge candidates: the latest valid version of each sale, with negative amounts set to zero."""
    return cleaning.cleaned(Export(spark, folder).sales, SALES)


def cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer merge candidates: the latest complete version of each customer."""
    return cleaning.cleaned(Export(spark, folder).customers, CUSTOMERS)


def standardized_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with title-cased names, filling a missing email with a placeholder instead of dropping the row."""
    return cleaning.standardize_customers(Export(spark, folder).customers)


def cleaned_sales_any_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales without the discount rule, flagging those that the rule would drop."""
    return cleaning.clean_sales_any_discount(Export(spark, folder).sales)


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the sales rows that cleaning rejects, and return them with their rejection reasons."""
    raw = Export(spark, folder).sales
    return quarantine(create_scratch_warehouse(raw), SALES, raw).read()


def rejected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return rejected customer rows, with their reasons and whether the customer still has a valid row."""
    raw = Export(spark, folder).customers
    return quarantine(
        create_scratch_warehouse(raw), CUSTOMERS, raw, flag_lost=True
    ).rows()
