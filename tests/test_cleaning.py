"""Tests for row validation, deduplication to the latest version, and clamping of negative amounts."""

from decimal import Decimal

import pytest

from martwright.entities import CUSTOMERS, SALES
from martwright.operators.cleaning import (
    cleaned,
    get_rejected_rows,
    standardize_customers,
    filter_valid_rows,
)
from tests.support import customer, raw, sale, values


def test_keeps_latest_valid_version(spark):
    rows = [
        sale(1, 1, amount=1),
        sale(1, 2, amount=2),
        sale(1, 3, amount=3, discount_applied=0),
    ]
    assert values(cleaned(raw(spark, SALES, rows), SALES), "amount") == [2]


def test_null_timestamp_is_treated_as_latest_version(spark):
    rows = [sale(1, 9000, amount=1), sale(1, None, amount=2)]
    assert values(cleaned(raw(spark, SALES, rows), SALES), "amount") == [2]


@pytest.mark.parametrize("partitions", [1, 3])
def test_breaks_ties_by_highest_code_point_regardless_of_partitioning(
    spark, partitions
):
    regions = [None, "Zulu", "asia", "\uff5e", "\U0001f30d"]
    raw_df = raw(
        spark, SALES, [sale(1, region=region) for region in regions]
    ).repartition(partitions)
    assert values(cleaned(raw_df, SALES), "region") == ["\U0001f30d"]


def test_breaks_ties_before_clamping(spark):
    rows = [sale(1, amount=-1, region="a"), sale(1, amount=-2, region="b")]
    assert values(cleaned(raw(spark, SALES, rows), SALES), "amount", "region") == [
        (0, "a")
    ]


def test_clamping_preserves_nulls_and_data_type(spark):
    result = cleaned(
        raw(spark, SALES, [sale(1, amount="-5.00"), sale(2, amount=None)]), SALES
    )
    assert values(result, "sale_id", "amount") == [(1, Decimal("0.00")), (2, None)]
    assert dict(result.dtypes)["amount"] == "decimal(10,2)"


def test_sales_rows_are_either_valid_or_rejected_with_all_reasons(spark):
    valid_rows = [sale(1, amount=-1), sale(2, None, product_id=None, region=None)]
    invalid_rows = [sale(3, discount_applied=discount) for discount in (0, -1, None)]
    invalid_rows += [
        sale(None, customer_id=None, sale_date=None, discount_applied=None),
        sale(4, sale_date=None),
    ]
    raw_df = raw(spark, SALES, valid_rows + invalid_rows)
    assert values(filter_valid_rows(raw_df, SALES), "sale_id") == [1, 2]
    assert values(get_rejected_rows(raw_df, SALES), "sale_id", "reasons") == [
        (None, "sale_id,customer_id,sale_date,discount_applied"),
        *[(3, "discount_applied")] * 3,
        (4, "sale_date"),
    ]


def test_customer_requires_all_fields_except_country_and_last_updated(spark):
    invalid_rows = [customer(1) | {name: None} for name in CUSTOMERS.needed]
    valid_rows = [
        customer(2, None, country=None),
        customer(3, first_name="", last_name="null", email=" "),
    ]
    assert values(
        cleaned(raw(spark, CUSTOMERS, invalid_rows + valid_rows), CUSTOMERS),
        "customer_id",
    ) == [2, 3]


def test_standardize_customers_fills_null_email_and_capitalizes_names_of_latest_version(
    spark,
):
    rows = [
        customer(1, 1),
        customer(1, 2, email=None, first_name="d'ANNA-lee", last_name=" ÉLAN  жук"),
    ]
    result = standardize_customers(raw(spark, CUSTOMERS, rows))
    assert values(result, "first_name", "last_name") == [("D'anna-lee", " Élan  Жук")]
    assert values(result, "email") == ["unknown@example.invalid"]
