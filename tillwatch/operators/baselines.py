"""What is normal in a store: small monthly summaries from which any span of months follows.

A summary holds the number of values of one metric in one store and month, their mean, the sum of
squared deviations from it, and a quantile sketch. All four merge, so old employee rows are never
read again. Sketches of so few values as a store has in a month hold them all; merged ones err by
less than a hundredth of the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.settings import DEFAULT, RiskSettings

SUMMARY = "store_id bigint, metric string, value_count bigint, mean double, squares double, sketch binary"
SKETCH_SIZE = 800


def monthly_summaries(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One summary per store, month and metric; rows without a store are left out."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    long = features.where(F.col("store_id").isNotNull()).select("store_id", "year_month", F.inline(values))
    return long.groupBy("store_id", "year_month", "metric").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def _merged_moments(parts) -> F.Column:
    """Count, mean and squared deviations of several summaries together."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(a, b):
        n = a["n"] + b["n"]
        apart = b["mean"] - a["mean"]
        return F.struct(
            n.alias("n"),
            (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"),
        )

    return F.aggregate(parts, start, lambda a, b: F.when(b["n"] > 0, add(a, b)).otherwise(a))


def rolling_baselines(summaries: DataFrame, months: int = 12, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store, month with rows, and metric: the store's values in the ``months`` calendar months up to it.

    Each summary goes to the months whose span it is in, at most ``months`` of them.
    """
    keys = ["store_id", "year_month", "metric"]
    first = F.to_date(F.concat("year_month", F.lit("-01")))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    sent = summaries.select("*", later).withColumn("year_month", F.date_format(F.add_months(first, F.col("later")), "yyyy-MM"))
    part = F.struct("later", F.col("value_count").alias("n"), "mean", "squares")
    merged = sent.groupBy(*keys).agg(
        F.min("later").alias("newest"), F.sort_array(F.collect_list(part)).alias("parts"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    out = merged.where("newest = 0").select(*keys, _merged_moments(F.col("parts")).alias("all"), "sketch")
    some = F.col("all.n") > 0
    std = F.sqrt(F.col("all.squares") / F.greatest(F.col("all.n") - 1, F.lit(1)))
    quantile = lambda p: F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return out.select(
        *keys,
        F.col("all.n").alias("value_count"),
        F.when(some, F.col("all.mean")).alias("mean"),
        F.when(some, F.when(std < settings.std_floor, 0.0).otherwise(std)).alias("std"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
