"""Train models on an export. Predictive models train on sales before a cutoff, holding out later sales for testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import SALES
from martwright.models import buyers, identity, products
from martwright.models.gaps import AmountModel, RegionModel
from martwright.operators.cleaning import cleaned
from martwright.session import materialized
from martwright.sources.export import Export

TRAINING_CUTOFF = date(2025, 2, 1)


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the accounts that have ever shared an email address, directly or transitively."""
    return identity.group_by_shared_address(Export(spark, folder).customers)


def match_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Link accounts that likely belong to the same person by fuzzy matching names and email addresses."""
    return identity.resolve_identities(Export(spark, folder).customers)


def match_counter_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Flag in-store signups whose customer likely has another account, and identify their first account."""
    export = Export(spark, folder)
    return identity.match_signups(export.signups, export.customers)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs and triples that appear in at least three baskets and have at least 0.01% support."""
    return products.find_frequent_itemsets(_sales(spark, folder))


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products for each buyer."""
    return products.recommend(_sales(spark, folder).filter(F.col("sale_date") < cutoff))


def predict_sale_amount(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the amount for sales on or after the cutoff and for sales with a null amount."""
    sales = _materialize_clean_sales(
        spark, folder, "product_id", "discount_applied", "amount"
    )
    is_before_cutoff = F.col("sale_date") < cutoff
    predictions = AmountModel.fit(sales.filter(is_before_cutoff)).predict(
        sales.filter(~is_before_cutoff | F.isnull("amount"))
    )
    return predictions.select("sale_id", "amount", "predicted_amount")


def suggest_sale_region(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the region for sales on or after the cutoff and for sales with a null region.

    Sales with a null region are hidden by row-level security.
    """
    sales = _materialize_clean_sales(spark, folder, "store_id", "customer_id", "region")
    is_before_cutoff = F.col("sale_date") < cutoff
    predictions = RegionModel.fit(sales.filter(is_before_cutoff)).predict(
        sales.filter(~is_before_cutoff | F.isnull("region"))
    )
    return predictions.select("sale_id", "region", "suggested_region")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment_buyers(_sales(spark, folder))


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each existing buyer's repeat purchase probability and actual outcome for the 60 days from the cutoff."""
    return buyers.score_repeat_purchases(_sales(spark, folder), cutoff)


def _materialize_clean_sales(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Materialize the cleaned sales so that models making multiple passes do not recompute them."""
    return materialized(_sales(spark, folder).select("sale_id", "sale_date", *columns))


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(Export(spark, folder).sales, SALES)
