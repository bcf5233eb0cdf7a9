"""Mix sources to target weights using only DataFrame operations.

A source's target is filled with complete epochs first. The remainder is a weighted sample without replacement
(Efraimidis and Spirakis, 2006): each document gets an exponential random key divided by its quality, and documents are
selected in key order until their cumulative size meets the target.

Sampling uses only sizes and keys and produces one cutoff per source, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tasks import Materializer, staging, stored
from martwright.llm.words import row_key, sanitize_text, split_words
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import with_global_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-6


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightingStrategy:
    """Weight sources by name, using ``default`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    weight = F.get(
        F.lit([float(value) for value in weights]),
        F.pmod(F.col("position") - 1, len(weights)).cast("int"),
    )
    return lambda sources: with_global_row_number(
        sources, [F.asc_nulls_last("source")]
    ).withColumn("weight", weight)


def prose_quality(text: Column | str = "text") -> Column:
    """Return a weight from 0 to 1 that falls steeply with the fraction of digits, symbols and punctuation in a text."""
    noise_ratio = F.try_divide(
        F.regexp_count(sanitize_text(text), F.lit(r"[\p{Punct}\d]")), F.length(text)
    )
    return F.pow(1 - noise_ratio, 8)


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns each document's columns as ``row``, its ``size``, its source's ``source_size`` and ``target``, and its
    number of ``copies``.

    ``budget`` times the total corpus size is allocated to sources by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed to the other sources. The mix misses a target by at most
    half a document. ``size`` defaults to the word count and ``quality`` to a constant. The same ``seed`` gives the
    same mix regardless of partitioning.

    A null source is treated as its own source. A null text or size counts as 0, and a null or non-positive quality
    as almost 0. A source with no weight or size gets no copies. Rows with the same id (including null) and text get
    the same key and are sampled together, like one longer document. Empty input returns no rows, and input column
    names cannot collide with internal ones.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one epoch must be allowed"
        )
    size = F.size(split_words("text")) if size is None else size
    quality = F.greatest(
        F.nanvl(F.lit(1.0 if quality is None else quality), F.lit(0.0)),
        F.lit(MIN_QUALITY),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(row_key(), F.lit(seed)), 12) + 0.5
    ) / 2**52
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrapping the source in a struct makes the join key null-safe.
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (-F.log(uniform) / quality).alias("key"),
    )
    with staging(docs.sparkSession) as stage:
        samples = _range_partition_samples(keyed_docs, stage)
        sources = stage(
            samples.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "origin.source")
        )
        targets = _compute_source_targets(stage(weighting(sources)), budget, max_epochs)
        quotas = stored(
            targets.join(_compute_sampling_cutoffs(samples, targets), "origin", "left")
        )
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    plan = lookup_join(keyed_docs, quotas, ["origin"], spread_by=["key"])
    return plan.select("row", "size", "source_size", "target", copies.alias("copies"))


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each document in a :func:`plan_mix` result ``copies`` times, restoring its original columns."""
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _range_partition_samples(keyed_docs: DataFrame, stage: Materializer) -> DataFrame:
    """Range-partition keys and sizes so that a large source spans many tasks. ``range`` is the partition id."""
    samples = keyed_docs.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    return stage(
        samples.repartitionByRange("origin", "key").withColumn(
            "range", F.spark_partition_id()
        )
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the share per unit of weight until no more sources hit their cap."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    share, previous_n_capped = 0.0, None
    while True:
        is_capped = weight * share >= cap
        n_capped, remaining_budget, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            break
        share = max(share, remaining_budget / uncapped_weight)
        previous_n_capped = n_capped
    targets = sources.select(
        "origin", "source_size", F.least(weight * share, cap).alias("target")
    )
    return targets.withColumn(
        "epochs", F.expr("int(nvl(floor(try_divide(target, source_size)), 0))")
    )


def _compute_sampling_cutoffs(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest key selected in each source's final, partial epoch.

    A document is selected if its midpoint falls within the target.
    """
    range_sizes = samples.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    # A source has at most one row per shuffle partition here.
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("range")
    ) - F.col("size")
    remaining = F.expr("target - epochs * source_size") - preceding_size
    eligible_ranges = (
        range_sizes.join(targets, "origin")
        .select("origin", "range", remaining.alias("left"))
        .filter("left > 0")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("origin", "range").orderBy("key"))
        - F.col("size") / 2
    )
    selected = (
        samples.join(eligible_ranges, ["origin", "range"])
        .withColumn("middle", midpoint)
        .filter("middle < left")
    )
    return selected.groupBy("origin").agg(F.max("key").alias("cutoff"))
