"""Check the run and role reports against manually calculated results."""

from martwright.entities import CUSTOMERS, SALES
from martwright.reports.roles import find_misspelled_regions
from martwright.reports.runs import get_quarantined_versions, mart_entry_delays
from martwright.warehouse.specs import ROLE_MAP
from tests.support import customer, make_df, hour, raw, sale, values


def test_quarantined_versions_report_missing_fields_and_resolving_run(spark):
    sales = [
        sale(1, 1, run=1, amount=None, store_id=None),
        sale(1, 2, run=3),
        sale(2, 1, run=1),
        sale(2, None, run=2),
    ]
    report_df = get_quarantined_versions(raw(spark, SALES, sales), SALES)
    assert values(
        report_df, "sale_id", "held_at", "action", "reasons", "resolved_at"
    ) == [
        (1, hour(1), "refused", "store_id,amount", hour(3)),
        (2, hour(2), "blocked", "last_updated", None),
    ]


def test_late_arriving_customers_delay_mart_entry(spark):
    sales = [
        sale(1),
        sale(2, customer_id=2),
        sale(3, customer_id=2),
        sale(4, run=2, customer_id=9),
    ]
    delays_df = mart_entry_delays(
        raw(spark, SALES, sales),
        raw(spark, CUSTOMERS, [customer(1), customer(2, run=3)]),
    )
    assert values(delays_df, *delays_df.columns) == [
        (hour(1), hour(1), 1),
        (hour(1), hour(3), 2),
        (hour(2), None, 1),
    ]


def test_only_variants_of_granted_regions_are_reported_as_misspelled(spark):
    regions = ["Europe", "EUROPE", "EUROPE", " europe.", "Europa", "asia", None]
    mart_df = raw(
        spark,
        SALES,
        [sale(sale_id, region=region) for sale_id, region in enumerate(regions)],
    )
    report_df = find_misspelled_regions(
        mart_df,
        make_df(spark, ROLE_MAP, [{"role_name": "EU", "allowed_region": "Europe"}] * 2),
    )
    assert values(report_df, *report_df.columns) == [
        ("EU", " europe.", "Europe", 1),
        ("EU", "EUROPE", "Europe", 2),
    ]
