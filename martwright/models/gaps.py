"""Imputation models for a sale's missing amount or region.

Both models are stored as tables with one row per product, store or customer. They are fitted by aggregation
and applied by joins, so they scale with the catalogue and never have to fit in a single process's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.session import materialized

# Factors used to predict the amount. The discount's unit is unknown, so its effect is learned per band.
AMOUNT_FACTORS = {
    "product": "product_id",
    "discount_band": "floor(discount_applied / 2.5)",
}

# Refit the product effect after controlling for the discount.
FITTING_ORDER = ("product", "discount_band", "product")

# Pseudocount of disagreeing sales, which lowers the confidence of values with few observations.
SHRINKAGE_STRENGTH = 2


@dataclass(frozen=True)
class AmountModel:
    """Model the log amount as an intercept plus one effect per factor, fitted by median polish.

    Medians are robust to the mistyped and multi-unit amounts that the model is meant to detect.
    """

    base: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> AmountModel:
        """Fit the model on sales with a positive amount."""
        training_df = sales.filter("amount > 0")
        model = cls(training_df.select(_median(F.log("amount"))).first()[0] or 0.0, {})
        for factor in FITTING_ORDER:
            partial_model = cls(
                model.base,
                {
                    name: table
                    for name, table in model.effects.items()
                    if name != factor
                },
            )
            residual = F.log(F.col("amount") / F.col("predicted_amount"))
            by_level = partial_model.predict(training_df).groupBy(
                F.expr(AMOUNT_FACTORS[factor]).alias(factor)
            )
            effect_df = materialized(
                by_level.agg(_median(residual).alias(f"{factor}_effect"))
            )
            model = cls(model.base, {**partial_model.effects, factor: effect_df})
        return model

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a positive ``predicted_amount``. Null or unseen factor levels have no effect."""
        joined_df = features_df = sales.withColumns(
            {factor: F.expr(AMOUNT_FACTORS[factor]) for factor in self.effects}
        )
        for factor, effect_df in self.effects.items():
            joined_df = lookup_join(
                joined_df, effect_df, [factor], "left", hot_in=features_df
            )
        log_amount = sum(
            (F.zeroifnull(f"{factor}_effect") for factor in self.effects),
            F.lit(self.base),
        )
        return joined_df.select(
            *sales.columns, F.exp(log_amount).alias("predicted_amount")
        )


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1_000)


@dataclass(frozen=True)
class RegionModel:
    """Predict the most frequent region for each feature value, then choose the most confident prediction."""

    commonest: str | None
    votes: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, sales: DataFrame, features: Sequence[str] = ("store_id", "customer_id")
    ) -> RegionModel:
        """Fit the model on sales with a non-null region."""
        training_df = sales.dropna(subset="region")
        mode_row = (
            training_df.groupBy("region")
            .count()
            .orderBy(F.desc("count"), "region")
            .first()
        )
        vote_sql = f"struct(max(count) / (sum(count) + {SHRINKAGE_STRENGTH}) AS confidence, max(struct(count, region)).region AS region)"
        votes = {
            feature: training_df.groupBy(feature, "region")
            .count()
            .groupBy(feature)
            .agg(F.expr(vote_sql).alias(f"{feature}_vote"))
            for feature in features
        }
        return cls(mode_row.region if mode_row else None, votes)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``suggested_region``, falling back to the most frequent region if all features are null or unseen."""
        joined_df = sales
        for feature, votes_df in self.votes.items():
            joined_df = lookup_join(
                joined_df, votes_df, [feature], "left", hot_in=sales
            )
        best_region = F.array_max(
            F.array(*(f"{feature}_vote" for feature in self.votes))
        )["region"]
        return joined_df.select(
            *sales.columns,
            F.coalesce(best_region, F.lit(self.commonest)).alias("suggested_region"),
        )
