"""Skew-tolerant joins for data where one key, such as the walk-in customer, has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.scalars import all_not_null
from martwright.session import fits_broadcast, get_shuffle_partitions

SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``facts``, whose join keys may be skewed, with a ``lookup`` that has few rows per key.

    A lookup within the session's broadcast threshold is broadcast. A larger one is shuffled, with each
    hot key salted in proportion to its row count. ``how`` must be inner, left, left_semi or left_anti.

    Hot keys are detected in ``hot_in`` if given, otherwise in ``facts``; the result is the same. Chained joins
    should pass their base table as ``hot_in``, or each detection would recompute all upstream joins.
    The salt is hashed from the ``spread_by`` columns, which default to all columns of ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    hot_keys = F.broadcast(_find_hot_keys(facts if hot_in is None else hot_in, keys))
    # Unlike a random salt, this hash is stable across task retries. The partition ID spreads duplicate rows.
    row_hash = F.hash(F.spark_partition_id(), *(spread_by or facts.columns))
    # Null keys never match, so their rows can go to any partition.
    salt = (
        F.when(F.isnotnull("_salts"), F.pmod(row_hash, "_salts"))
        .when(all_not_null(keys), 0)
        .otherwise(row_hash)
    )
    salted_facts = (
        facts.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    all_salts = F.explode(F.expr("sequence(0, coalesce(_salts, 1) - 1)"))
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_distinct_count(
    df: DataFrame, key: str, value_column: str, output_column: str, *, source: DataFrame
) -> DataFrame:
    """Add the distinct count of ``value_column`` per ``key`` as ``output_column``, plus a ``slice`` salt column.

    ``key`` and ``value_column`` must be non-null. ``source`` must have the same values in both and be cheap to rescan.
    Rows are shuffled once, by ``key`` and ``slice``, so later windows over these two need no extra shuffle. ``slice``
    is null except for hot keys, whose rows are salted and whose distinct counts are aggregated separately.
    """
    key_hash = F.xxhash64(key).alias("_hash")
    hot_keys = F.broadcast(_find_hot_keys(source.select(key_hash), ["_hash"]))
    hot_key_df = source.select(key, value_column, key_hash).join(
        hot_keys, "_hash", "left_semi"
    )
    hot_key_df = F.broadcast(
        hot_key_df.groupBy(key).agg(F.count_distinct(value_column).alias("_count"))
    )
    salt = F.pmod(
        F.hash(*df.columns),
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    salted = df.join(hot_key_df, key, "left").withColumn(
        "slice", F.when(F.isnotnull("_count"), salt)
    )
    salted_window = Window.partitionBy(key, "slice")
    ranked = salted.withColumn(
        "_rank", F.dense_rank().over(salted_window.orderBy(value_column))
    )
    return ranked.withColumn(
        output_column, F.coalesce("_count", F.max("_rank").over(salted_window))
    ).drop("_count", "_rank")


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that overflow one salt bucket, with the number each needs. There are fewer such keys than buckets."""
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        facts.sparkSession
    )
    counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_bucket = counts.select(F.sum("_rows") / num_buckets).scalar()
    return counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_bucket).cast("int").alias("_salts")
    ).filter("_salts > 1")


def as_of_day_join(
    facts: DataFrame, states: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left-join each fact to the latest state of its key on or before its ``date_column``.

    ``states`` must have at most one row per key and day. Facts are deduplicated by key and day before the
    union with ``states``, so each window partition is bounded by the number of days, even for hot keys.
    """
    state_columns = [name for name in states.columns if name not in (key, date_column)]
    fact_dates = facts.select(key, date_column, F.lit(True).alias("_asked")).distinct()
    state_rows = states.select(
        key,
        date_column,
        F.lit(False).alias("_asked"),
        F.struct(*state_columns).alias("_state"),
    )
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = (
        fact_dates.unionByName(state_rows, allowMissingColumns=True)
        .withColumn(
            "_state", F.last("_state", ignorenulls=True).over(cumulative_window)
        )
        .filter("_asked AND _state IS NOT NULL")
        .select(key, date_column, "_state.*")
    )
    return lookup_join(facts, as_of_states, [key, date_column], "left")
