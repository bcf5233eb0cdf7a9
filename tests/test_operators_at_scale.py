"""Compare skew-resistant operators with reference implementations and check the main physical plans."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from martwright.entities import SALES
from martwright.operators.cleaning import cleaned
from martwright.operators.components import group_by_shared_links
from martwright.operators.itemsets import frequent_sets
from martwright.operators.joins import as_of_day_join, lookup_join
from martwright.operators.merging import (
    assign_merge_actions,
    get_merge_candidates,
    replay_history,
)
from martwright.operators.ordering import with_global_row_number, with_lag
from martwright.plans import access, checks, merging, reporting
from martwright.sources.export import Export
from tests.support import hour, get_physical_plan, sql_settings, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(4000).selectExpr(
        "IF(id = 7, NULL, id DIV 2) AS key", "id AS payload"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert values(salted_df, *salted_df.columns) == values(
        unsalted_df, *unsalted_df.columns
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    joined_df = lookup_join(skewed, spark.range(4000).toDF("key"), ["key"], "left")
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.countDistinct("task").alias("tasks"))
    )
    assert min(values(task_counts_df.filter("key IS NULL OR key = 0"), "tasks")) >= 3


def test_chained_salted_joins_grow_plan_linearly(spark, as_if_large, skewed):
    joined_df, scan_counts = skewed, []
    for step in range(3):
        lookup_df = spark.range(4000).selectExpr(
            "id AS key", f"id + {step} AS payload_{step}"
        )
        joined_df = lookup_join(joined_df, lookup_df, ["key"], "left", hot_in=skewed)
        scan_counts.append(get_physical_plan(joined_df).count("Range (0, 6000"))
    assert scan_counts[2] - scan_counts[1] == scan_counts[1] - scan_counts[0] > 0
    assert (
        joined_df.filter("payload_2 = key + 2").count()
        == skewed.filter("key < 4000").count()
    )


def test_as_of_day_join(spark, as_if_large):
    rng = Random(3)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(12)]
    facts = [(i, rng.choice([1, 1, 2, 3]), rng.choice(days)) for i in range(200)]
    states = {
        (key, day): rng.choice([None, str(day)])
        for key in (1, 2)
        for day in rng.sample(days, 4)
    }
    joined_df = as_of_day_join(
        spark.createDataFrame(facts, "fact INT, key INT, day DATE"),
        spark.createDataFrame(
            [(*key_day, state) for key_day, state in states.items()],
            "key INT, day DATE, state STRING",
        ),
        "key",
        "day",
    )
    latest = {
        fact: max((k for k in states if k[0] == key and k[1] <= day), default=0)
        for fact, key, day in facts
    }
    assert values(joined_df, "fact", "state") == [
        (fact, states.get(key_day)) for fact, key_day in latest.items()
    ]


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(
    as_if_large, skewed
):
    numbered_df = with_global_row_number(skewed.select("key"), ["key"])
    assert values(numbered_df, "position", "key") == list(
        enumerate(values(skewed, "key"), 1)
    )


def test_lag_crosses_partition_boundaries(as_if_large, skewed):
    df = skewed.selectExpr(
        "id", "coalesce(key % 50, 0) AS key", "nullif(id % 7, 0) AS value"
    )
    sorted_rows = values(df, "key", "id", "value")
    expected = [
        (row[1], prev[2] if prev[0] == row[0] else None)
        for prev, row in pairwise([[None], *sorted_rows])
    ]
    assert values(
        with_lag(df, "key", ["id"], "value", "previous"), "id", "previous"
    ) == sorted(expected)


def test_connected_components_handle_long_shuffled_chains_and_a_hot_key(spark):
    items = Random(5).sample(range(-2000, 2**40, 2**27), 3000)
    components = [items[:1500], items[1500:1990], items[2000:]]
    links = [
        (item, f"{a}-{b}")
        for chain in components[:2]
        for a, b in pairwise(chain)
        for item in (a, b)
    ]
    links += [(item, "shared by a third") for item in components[2]] + [
        (item, str(item)) for item in items[1990:2000]
    ]
    links_df = spark.createDataFrame(links + links[:50], "item BIGINT, link STRING")
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = values(
            group_by_shared_links(links_df, "item", ["link"], chunk_size=400),
            "item",
            "group_id",
            "group_size",
        )
    assert actual == sorted(
        (item, min(component), len(component))
        for component in components
        for item in component
    )


@pytest.mark.parametrize(("wide", "most"), [(5, 4096), (5, 5), (1000, 4096)])
def test_frequent_itemsets_match_brute_force_regardless_of_wide_basket_limits(
    spark, monkeypatch, wide, most
):
    monkeypatch.setattr("martwright.operators.itemsets.MOST_WIDE_BASKETS", most)
    rng = Random(9)
    baskets = [rng.sample(range(14), rng.choice([1, 2, 3, 4, 7])) for _ in range(150)]
    baskets += [[1, 2, 3]] * 5 + [list(range(30))] * 4 + [list(range(60))] * 3
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    itemsets_df = frequent_sets(
        spark.createDataFrame(rows, "basket INT, item BIGINT"),
        3,
        Fraction(4, len(baskets)),
        wide,
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = {
        (*itemset, None)[:3]: count for itemset, count in counts.items() if count >= 4
    }
    assert {
        row[:3]: row[3] for row in values(itemsets_df, "a", "b", "c", "basket_count")
    } == expected


def test_cleaning_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    sales_df = Export(spark, str(data_dir / "sf0.001")).sales
    plan = get_physical_plan(cleaned(sales_df, SALES))
    assert (plan.count("Exchange"), "partial_max" in plan, "file_name" in plan) == (
        1,
        True,
        False,
    )
    assert "PushedFilters: [IsNotNull" in plan
    assert get_physical_plan(replay_history(sales_df, SALES)).count("Exchange") == 2


def test_merge_shuffles_source_once_and_never_shuffles_target(
    spark, data_dir, warehouse, as_if_large
):
    sales_df = Export(spark, str(data_dir / "sf0.001")).sales
    clean_table = warehouse.clean(SALES)
    for run in (1, 2):
        clean_table.commit(cleaned(sales_df, SALES).dropna(), hour(run))
    candidates_df = clean_table.in_buckets(
        get_merge_candidates(sales_df, warehouse.refused(SALES).rows(), SALES)
    )
    assert (
        get_physical_plan(
            assign_merge_actions(candidates_df, clean_table.rows(), SALES)
        ).count("Exchange")
        == 1
    )
    assert "Exchange" not in get_physical_plan(clean_table.read())
    assert len(clean_table.rows().inputFiles()) == 2 * warehouse.database.buckets


@pytest.mark.parametrize(
    "plan",
    [
        checks.top_discounts,
        access.top_products_by_role,
        merging.merge_statistics,
        reporting.sales_with_customer_at_sale,
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(
    spark, data_dir, as_if_large, plan
):
    physical_plan = get_physical_plan(plan(spark, str(data_dir / "sf0.001")))
    assert not [
        operator
        for operator in ("Python", "Cartesian", "NestedLoop")
        if operator in physical_plan
    ]
