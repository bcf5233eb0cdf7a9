"""Buyer segmentation and repeat-purchase models, trained with MLlib on recency, frequency and monetary features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.scalars import sum_money
from martwright.session import materialized, map_concurrently

# K-means converges to a local optimum, so try several seeds and keep the best model.
KMEANS_SEEDS = (1, 2, 3)


def _log_features(*cols: Column | str) -> Column:
    """Build a log1p-transformed feature vector, so that a single outlier does not dominate the scale."""
    return array_to_vector(F.array(*map(F.log1p, cols)))


def segment_buyers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's ``recency_days``, ``sale_count``, ``revenue`` and k-means ``segment``.

    Segments are numbered by ascending centroid revenue, so segment ids are comparable across runs.
    """
    buyers = materialized(
        sales.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_day"),
            F.count("*").alias("sale_count"),
            sum_money(F.zeroifnull("amount")).alias("revenue"),
        )
    )
    last_sale_date = buyers.select(F.max("last_day")).first()[0]
    recency = F.datediff(F.lit(last_sale_date), "last_day").alias("recency_days")
    buyers = buyers.select("customer_id", recency, "sale_count", "revenue")
    if last_sale_date is None:
        return buyers.withColumn("segment", F.lit(0))

    features = buyers.withColumn(
        "point", _log_features("recency_days", "sale_count", "revenue")
    )
    features = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01) for seed in KMEANS_SEEDS
    ]
    models = map_concurrently(
        sales.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_revenues = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast("int")
        - 1
    )
    return best_model.transform(features).select(
        *buyers.columns, segment.alias("segment")
    )


def score_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=60)
) -> DataFrame:
    """Return each pre-``cutoff`` buyer's ``score`` for a repeat purchase within ``horizon``, and the actual outcome.

    The model is trained as of one horizon earlier, where labels are already known. To avoid leakage, no sale
    on or after ``cutoff`` is used for training.
    """
    daily_sales = materialized(
        sales.groupBy("customer_id", "sale_date").agg(F.count("*").alias("sales"))
    )
    training = materialized(
        _build_buyer_features(daily_sales, cutoff - horizon, horizon)
    )
    buyers = _build_buyer_features(daily_sales, cutoff, horizon)
    if training.isEmpty():
        scored = buyers.withColumn("score", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            training.selectExpr("*", "INT(bought_again) AS label")
        )
        scored = model.transform(buyers).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("customer_id", "past_sales", "bought_again", "score")


def _build_buyer_features(
    daily_sales: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build buyer features from sales before ``cutoff``, and the ``bought_again`` label from the next ``horizon``."""
    is_before_cutoff = F.col("sale_date") < cutoff
    age_days = F.when(is_before_cutoff, F.datediff(F.lit(cutoff), "sale_date"))
    return (
        daily_sales.filter(F.col("sale_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_before_cutoff, F.col("sales"))).alias("past_sales"),
            F.count(age_days).alias("active_days"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.max(~is_before_cutoff).alias("bought_again"),
        )
        .filter("active_days > 0")
        .withColumn(
            "features", _log_features("past_sales", "active_days", "recency", "tenure")
        )
    )
