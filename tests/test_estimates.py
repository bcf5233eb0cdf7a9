"""Compare previews and sketch estimates with exact results on sample and edge-case data."""

from math import ceil, floor

import pytest

from martwright.plans import checks, reporting
from martwright.plans.cleaning_sql import CLEANED_CUSTOMERS, CLEANED_SALES
from tests.odd_export import write_edge_case_export
from tests.support import to_multiset, run_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory):
    return (
        data_dir / "sf0.01"
        if request.param == "sample"
        else write_edge_case_export(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def raw_sales(folder):
    return run_sql(folder, "FROM raw_sales").to_pandas()


@pytest.fixture(scope="module")
def sales(folder):
    return run_sql(folder, CLEANED_SALES).to_pandas()


@pytest.fixture
def result(spark, folder):
    return lambda plan: plan(spark, str(folder)).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (checks.preview_cleaned_sales, CLEANED_SALES),
        (checks.preview_cleaned_customers, CLEANED_CUSTOMERS),
    ],
    ids=["sales", "customers"],
)
def test_preview_returns_ten_distinct_cleaned_rows(spark, folder, plan, sql):
    preview = plan(spark, str(folder)).toArrow()
    assert sorted(preview["row_no"].to_pylist()) == list(range(1, 11))
    assert to_multiset(preview.drop_columns("row_no")) <= to_multiset(
        run_sql(folder, sql)
    )


def test_approx_distinct_counts_are_within_five_percent(result, raw_sales):
    estimates = result(reporting.approx_distinct_keys)
    assert sorted(estimates.load_time) == sorted(raw_sales.load_time.unique())
    for row in estimates.to_dict("records"):
        run_df = raw_sales[raw_sales.load_time == row["load_time"]]
        cumulative_df = raw_sales[raw_sales.load_time <= row["load_time"]]
        assert row["row_count"] == len(run_df)
        for scope, df in (("run", run_df), ("total", cumulative_df)):
            assert row[f"{scope}_sales"] == pytest.approx(
                df.sale_id.nunique(), rel=0.05
            )
            assert row[f"{scope}_customers"] == pytest.approx(
                df.customer_id.nunique(), rel=0.05
            )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(result, sales):
    amounts_by_region = (
        sales.dropna(subset="amount")
        .fillna({"region": "<none>"})
        .groupby("region")
        .amount.apply(sorted)
    )
    estimates = result(reporting.approx_amount_quantiles).fillna({"region": "<none>"})
    assert sorted(estimates.region) == sorted(amounts_by_region.index)
    for row in estimates.itertuples():
        amounts = amounts_by_region[row.region]
        assert row.sale_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = floor((quantile - 0.005) * len(amounts))
            max_rank = ceil((quantile + 0.005) * len(amounts)) + 1
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_match_exact_counts_within_tolerance(result, raw_sales):
    estimates = result(reporting.approx_heavy_keys)
    for column in ("customer_id", "product_id", "store_id"):
        counts = raw_sales[column].value_counts()
        heavy_keys = estimates[estimates.column_name == column]
        non_null_count = counts.sum()
        assert set(heavy_keys.filled_rows) == {non_null_count}
        assert set(counts[counts >= 0.01 * non_null_count].index) <= set(
            heavy_keys.key_value
        )
        assert set(heavy_keys.key_value) <= set(
            counts[counts >= 0.005 * non_null_count].index
        )
        assert (
            abs(counts[heavy_keys.key_value].to_numpy() - heavy_keys.estimated_rows)
            <= 0.005 * non_null_count
        ).all()
