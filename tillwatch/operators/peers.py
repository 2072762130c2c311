"""Peer comparison of employee-months within their store, and outlier flags.

Store statistics are a grouped aggregate (partial aggregation, so a large
store costs no more than a small one) joined back by store. Percentile ranks
are taken by windows over each store, which need one shuffle for all metrics.
Stores with too many rows for one task are ranked by the distinct values of
each metric, in value ranges (see ``tillwatch.functions.ranking``), and their
rows look the ranks up. IQR fences are global scalars, applied as literals, so
no join to a fence table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import flag, floor_at
from tillwatch.functions.ranking import VALUE_DECIMALS, average_rank_percentile, count_values, exact_quantiles
from tillwatch.operators.features import employee_master_unique
from tillwatch.plans.workspace import stored
from tillwatch.settings import DEFAULT, RiskSettings

KEYS = ["employee_id", "year_month"]
TIME_METRIC = "late_night_txn_pct"
# A store with more rows than this is ranked by several tasks.
ROWS_OF_A_STORE = 200_000
# Rows without a store are dealt over so many groups.
SPREAD = 1000


def with_home_store(features: DataFrame, employees: DataFrame | None) -> DataFrame:
    """Look up each employee's home store when the table has no store_id."""
    if "store_id" in features.columns or employees is None:
        return features
    emp = employee_master_unique(employees).select("employee_id", "store_id")
    return features.join(emp, "employee_id", "left")


def present_metrics(df: DataFrame, settings: RiskSettings = DEFAULT) -> list[str]:
    return [m for m in settings.peer_metrics if m in df.columns]


def store_stats_wide(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per store: row count and, per metric, mean and sample std (one row gives 0)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for m in metrics:
        aggs.append(F.avg(m).alias(f"{m}_store_mean"))
        aggs.append(F.coalesce(F.stddev_samp(m), F.lit(0.0)).alias(f"{m}_store_std"))
    return features.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(*aggs)


def store_peer_stats(features: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """One row per store and metric: row_count, store_mean, store_std."""
    metrics = present_metrics(features, settings)
    wide = store_stats_wide(features, metrics)
    per_metric = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}_store_mean").alias("store_mean"),
                F.col(f"{m}_store_std").alias("store_std"),
            )
            for m in metrics
        ]
    )
    return wide.select("store_id", "row_count", F.inline(per_metric)).select(
        "store_id", "metric", "row_count", "store_mean", "store_std"
    )


def with_peer_zscores(features: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Add per metric the store mean, sample std and z-score of each row."""
    metrics = present_metrics(features, settings)
    stats = store_stats_wide(features, metrics).drop("row_count")
    out = features.join(stats, "store_id", "left")
    return out.withColumns(
        {
            f"{m}_zscore": (F.col(m) - F.col(f"{m}_store_mean"))
            / floor_at(F.col(f"{m}_store_std"), settings.std_floor)
            for m in metrics
        }
    )


def _long_metrics(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return features.select(
        *KEYS,
        "store_id",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ),
    )


def store_percentiles(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per employee-month with a store, ``<metric>_percentile`` within the store for each metric."""
    long = _long_metrics(features.where(F.col("store_id").isNotNull()), metrics)
    return (
        average_rank_percentile(long, ["store_id", "metric"])
        .groupBy(*KEYS)
        .pivot("metric", list(metrics))
        .agg(F.first("percentile"))
        .select(*KEYS, *[F.col(m).alias(f"{m}_percentile") for m in metrics])
    )


def _percentiles_by_window(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``features`` with the columns of ``store_percentiles``; one task ranks all rows of a store."""
    nowhere = F.when(F.col("store_id").isNull(), F.pmod(F.xxhash64(*KEYS), F.lit(SPREAD))).otherwise(F.lit(0))
    store = Window.partitionBy("store_id", "_spread")
    ranked = F.col("store_id").isNotNull()
    for k in KEYS:
        ranked = ranked & F.col(k).isNotNull()
    values = {f"_{m}": F.round(F.col(m).cast("double"), VALUE_DECIMALS) for m in metrics}
    percentiles = {}
    for m in metrics:
        value = F.col(f"_{m}")
        up_to = store.orderBy(value.asc_nulls_last())  # rows with an equal value included
        mean_rank = (F.rank().over(up_to) + F.count(value).over(up_to)) / 2.0
        percentiles[f"{m}_percentile"] = F.when(ranked & value.isNotNull(), mean_rank / F.count(value).over(store))
    return features.withColumns({"_spread": nowhere, **values}).withColumns(percentiles).drop("_spread", *values)


def with_store_percentiles(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``features`` with the columns of ``store_percentiles``, however large a store is."""
    sizes = features.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    large = stored(sizes.where(F.col("n") > ROWS_OF_A_STORE).select("store_id"), "large-stores")
    if large.isEmpty():
        return _percentiles_by_window(features, metrics)
    # Few stores can be that large.
    rest = features.join(F.broadcast(large), "store_id", "left_anti")
    split = features.join(F.broadcast(large), "store_id", "left_semi")
    ranked = split.join(store_percentiles(split, metrics), KEYS, "left")
    return _percentiles_by_window(rest, metrics).unionByName(ranked).select(*features.columns, *[f"{m}_percentile" for m in metrics])


def global_iqr_fences(features: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Exact global quartiles (linear interpolation) and 1.5 IQR fences per metric."""
    metrics = present_metrics(features, settings)
    q = exact_quantiles(count_values(_long_metrics(features, metrics), ["metric"]), "metric", [0.25, 0.75])
    return _fences(q.select("metric", F.col("q0").alias("q1"), F.col("q1").alias("q3")), settings)


def approx_iqr_fences(features: DataFrame, settings: RiskSettings = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch (rank error about 1/accuracy) and their fences."""
    metrics = present_metrics(features, settings)
    q = (
        _long_metrics(features, metrics)
        .groupBy("metric")
        .agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"))
        .select("metric", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    )
    return _fences(q, settings)


def _fences(q: DataFrame, settings: RiskSettings) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "metric",
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        (F.col("q1") - settings.iqr_multiplier * iqr).cast("double").alias("lower_fence"),
        (F.col("q3") + settings.iqr_multiplier * iqr).cast("double").alias("upper_fence"),
    )


def processed_features(
    features: DataFrame,
    employees: DataFrame | None = None,
    settings: RiskSettings = DEFAULT,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Peer statistics, z-scores, percentiles, three outlier flags per metric, time anomaly.

    Output: keys, store_id, the metrics, late_night_txn_pct, then per metric
    ``_store_mean``, ``_store_std``, ``_zscore``, ``_percentile``, then per metric
    ``_outlier_z``, ``_outlier_iqr``, ``_outlier_pct``, then ``time_anomaly``.
    """
    base = with_home_store(features, employees)
    metrics = present_metrics(base, settings)
    has_time = TIME_METRIC in base.columns
    ranked_metrics = metrics + ([TIME_METRIC] if has_time else [])
    cols = [*KEYS, "store_id", *metrics] + ([TIME_METRIC] if has_time else [])
    slim = base.select(*cols)
    out = with_peer_zscores(with_store_percentiles(slim, ranked_metrics), settings)

    fence_rows = {
        r["metric"]: (r["lower_fence"], r["upper_fence"])
        for r in (fences if fences is not None else global_iqr_fences(slim, settings)).collect()
    }
    flags = {}
    for m in metrics:
        lo, hi = fence_rows.get(m, (None, None))
        flags[f"{m}_outlier_z"] = flag(F.abs(F.col(f"{m}_zscore")) > settings.z_cut)
        flags[f"{m}_outlier_iqr"] = (
            flag((F.col(m) < F.lit(lo)) | (F.col(m) > F.lit(hi))) if lo is not None else F.lit(0)
        )
        flags[f"{m}_outlier_pct"] = flag(F.col(f"{m}_percentile") > settings.percentile_cut)
    out = out.withColumns(flags).withColumn(
        "time_anomaly", F.col(f"{TIME_METRIC}_percentile") if has_time else F.lit(0.0)
    )
    per_metric = [f"{m}_{s}" for m in metrics for s in ("store_mean", "store_std", "zscore", "percentile")]
    flag_cols = [f"{m}_outlier_{s}" for m in metrics for s in ("z", "iqr", "pct")]
    return out.select(*cols, *per_metric, *flag_cols, F.col("time_anomaly").cast("double"))


def outlier_long(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """One row per employee-month and metric with value, z-score, percentile and flags."""
    metrics = present_metrics(processed, settings)
    return processed.select(
        *KEYS,
        "store_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(m).cast("double").alias("value"),
                        F.col(f"{m}_zscore").alias("zscore"),
                        F.col(f"{m}_percentile").alias("percentile"),
                        F.col(f"{m}_outlier_z").alias("is_z"),
                        F.col(f"{m}_outlier_iqr").alias("is_iqr"),
                        F.col(f"{m}_outlier_pct").alias("is_pct"),
                    )
                    for m in metrics
                ]
            )
        ),
    )


def zscore_outliers(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    return (
        outlier_long(processed, settings)
        .where(F.col("is_z") == 1)
        .select(*KEYS, "store_id", "metric", "value", "zscore")
    )


def iqr_outliers(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    return (
        outlier_long(processed, settings).where(F.col("is_iqr") == 1).select(*KEYS, "store_id", "metric", "value")
    )


def percentile_outliers(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    return (
        outlier_long(processed, settings)
        .where(F.col("is_pct") == 1)
        .select(*KEYS, "store_id", "metric", "value", "percentile")
    )


def store_outlier_counts(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store and metric: employee-months and how many each method flags."""
    return (
        outlier_long(processed, settings)
        .groupBy("store_id", "metric")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("is_z").cast("bigint").alias("z_count"),
            F.sum("is_iqr").cast("bigint").alias("iqr_count"),
            F.sum("is_pct").cast("bigint").alias("pct_count"),
            F.count_if((F.col("is_z") + F.col("is_iqr") + F.col("is_pct")) > 0).alias("any_count"),
        )
    )
