"""Test source mixing against hand-computed targets and the statistical properties of weighted sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import plans
from martwright.llm.mixing import (
    cycling_weights,
    apply_mix_plan,
    named_weights,
    plan_mix,
    prose_quality,
)
from tests.llm.support import documents, table, with_clashing_columns
from tests.support import get_physical_plan, values

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def test_redistributes_excess_from_capped_sources_and_takes_full_epochs_first(
    spark, as_if_large
):
    # In code point order, the weights are B 5, a 2, b 1, é 5 and null 2. B and é hit the cap first, then a.
    doc_counts = {"B": 10, "a": 130, "b": 400, "é": 60, None: 400}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = with_clashing_columns(
        table(
            spark, SCHEMA, [(n, "w " * 10, source) for n, source in enumerate(sources)]
        )
    )
    plan_df = plan_mix(docs_df, cycling_weights([5, 2, 1]), budget=1.3)
    rows = plan_df.selectExpr(
        "row.source", "source_size", "round(target, 6)", "copies"
    ).collect()
    assert Counter(map(tuple, rows)) == {
        ("B", 100, 200, 2): 10,
        ("a", 1300, 2600, 2): 130,
        ("é", 600, 1200, 2): 60,
        ("b", 4000, 3000, 0): 100,
        ("b", 4000, 3000, 1): 300,
        (None, 4000, 6000, 1): 200,
        (None, 4000, 6000, 2): 200,
    }
    mixed_df = apply_mix_plan(plan_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.count() == 1300


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    settings = {"budget": 0.3, "quality": F.expr("IF(doc_id % 2 = 0, 3.0D, 1.0D)")}
    sampled_ids, repartitioned_ids = (
        values(
            apply_mix_plan(plan_mix(df, named_weights({"web": 1}), **settings)),
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert sampled_ids == repartitioned_ids and len(sampled_ids) == 1800
    # Tripling a document's weight cubes its probability of being dropped.
    drop_rate_high_quality, drop_rate_low_quality = (
        1 - sum(doc_id % 2 == parity for doc_id in sampled_ids) / 3000
        for parity in (0, 1)
    )
    assert drop_rate_high_quality == pytest.approx(drop_rate_low_quality**3, abs=0.04)


def test_plan_keeps_edge_case_rows_and_meets_targets_within_half_a_document(spark):
    rng = random.Random(0)
    rows = [(doc_id, "w " * rng.randint(1, 40), "web") for doc_id in range(200)]
    rows += [
        (300, "w", "web"),
        (300, "w", "web"),
        (None, "w", "web"),
        (301, None, "web"),
        (302, "", "blank"),
    ]
    rows += [(303, "w " * 200_000, "unwanted")]
    weights = named_weights({"web": 1, "blank": 1})
    plan_df = plan_mix(
        table(spark, SCHEMA, rows), weights, budget=0.01, quality=prose_quality()
    )
    totals = (
        plan_df.groupBy("row.source")
        .agg(F.count("*"), F.max("target"), F.expr("sum(copies * size)"))
        .collect()
    )
    totals = {source: tuple(metrics) for source, *metrics in totals}
    target = 0.01 * sum(len((text or "").split()) for _, text, _ in rows)
    assert totals["web"] == (204, pytest.approx(target), pytest.approx(target, abs=20))
    assert totals["blank"] == totals["unwanted"] == (1, 0, 0)


def test_prose_scores_higher_than_symbols(spark):
    scored_df = documents(spark, [(1, "Plain words."), (2, "| 1 | 2 |")]).withColumn(
        "quality", prose_quality()
    )
    (_, prose_score), (_, symbol_score) = values(scored_df, "doc_id", "quality")
    assert 1 > prose_score > 100 * symbol_score > 0


def test_empty_input_produces_empty_mix(spark):
    assert plans.plan_training_mix(table(spark, SCHEMA, [])).collect() == []


def test_plan_meets_budget_without_python_udfs(spark, data_dir):
    mix_df = plans.source_mix(spark, str(data_dir / "sf0.01"))
    assert not any(
        name in get_physical_plan(mix_df) for name in ("Python", "Arrow", "Pandas")
    )
    sources = (
        mix_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    assert all(
        abs(sampled - target) <= max_size / 2 and copies <= 2
        for _, target, sampled, max_size, copies in sources
    )
