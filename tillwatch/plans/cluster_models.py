"""Saved behaviour clusters: new months are assigned with them, and learned anew only after a drift.

Whether behaviour has drifted follows from a few means per month. Clusters are fitted for the months
that call for a new model and have none yet; all models stay in their table, so a run after a new
month has come in usually fits nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import clustering
from tillwatch.plans.workspace import fresh_path, stored
from tillwatch.settings import DEFAULT, RiskSettings
from tillwatch.sources import sinks
from tillwatch.sources.readers import read_input

KEYS = ["employee_id", "year_month"]
MODEL = "means array<double>, deviations array<double>, centres array<array<double>>"
FIRST_MONTHS, MOST_DRIFT = 6, 0.1


@dataclass
class Moments:
    """Count, means and squared deviations of the cluster features, over one month or several."""

    n: int
    means: list[float]
    squares: list[float]

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = [b - a for a, b in zip(self.means, other.means)]
        means = [a + d * other.n / n for a, d in zip(self.means, apart)]
        squares = [a + b + d * d * self.n * other.n / n for a, b, d in zip(self.squares, other.squares, apart)]
        return Moments(n, means, squares)

    def deviations(self, floor: float) -> list[float]:
        """Population deviations; 0 for a feature that hardly varies."""
        found = [(s / self.n) ** 0.5 for s in self.squares]
        return [d if d >= floor else 0.0 for d in found]


def monthly_moments(features: DataFrame, columns: list[str]) -> dict[str, Moments]:
    """By ascending month; a few numbers each."""
    rows = features.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.var_pop(c).alias(f"v_{c}") for c in columns]
    )
    return {r["year_month"]: Moments(r["n"], [r[f"m_{c}"] for c in columns], [r[f"v_{c}"] * r["n"] for c in columns]) for r in rows.orderBy("year_month").collect()}


def model_months(months: dict[str, Moments], settings: RiskSettings = DEFAULT) -> dict[str, tuple[str, float | None, Moments]]:
    """For each month the month of its model, how far it had drifted from the one before, and what that model covers."""
    out, seen, names = {}, None, list(months)
    first = names[:FIRST_MONTHS]
    for name, own in months.items():
        seen = own if seen is None else seen + own
        if name in first:
            if name == first[-1]:
                model, covered = name, seen
                out = {m: (model, None, covered) for m in first}
            continue
        spread = covered.deviations(settings.std_floor)
        drift = max((abs(a - b) / d for a, b, d in zip(own.means, covered.means, spread) if d), default=0.0)
        if drift > MOST_DRIFT:
            model, covered = name, seen
        out[name] = (model, drift, covered)
    return out


def assign_clusters(spark: SparkSession, features: DataFrame, models_path: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee-month with its month's model, the drift, its cluster and the cluster's centre.

    Models are read from ``models_path``; those that are missing are learned and added there.
    """
    columns = list(settings.cluster_features)
    features = stored(features.select(*KEYS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]))
    plan = model_months(monthly_moments(features, columns), settings)
    saved = {r["model_month"] for r in sinks.read_months(spark, models_path, MODEL, "model_month").select("model_month").collect()}
    for month, covered in {model: covered for model, _, covered in plan.values()}.items():
        if month in saved:
            continue
        spread = covered.deviations(settings.std_floor)
        points = [((F.col(c) - m) / d if d else F.lit(0.0)).alias(f"std_{c}") for c, m, d in zip(columns, covered.means, spread)]
        centres = clustering.fit_centres(stored(features.where(F.col("year_month") <= month).select(*points)), settings)
        sinks.replace_months(spark.createDataFrame([(covered.means, spread, centres, month)], f"{MODEL}, model_month string"), models_path, "model_month")

    # At most one row a month, in both tables.
    rows = [(m, model, drift) for m, (model, drift, _) in plan.items()]
    models = spark.createDataFrame(rows, "year_month string, model_month string, drift double").join(sinks.read_months(spark, models_path, MODEL, "model_month"), "model_month")
    scaled = F.transform(F.arrays_zip(F.array(*columns).alias("value"), "means", "deviations"), lambda x: F.when(x["deviations"] > 0, (x["value"] - x["means"]) / x["deviations"]).otherwise(0.0))
    apart = lambda centre: F.aggregate(F.zip_with(centre, "point", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    nearest = F.array_min(F.transform("centres", lambda centre, i: F.struct(apart(centre).alias("distance"), i.alias("cluster"), centre.alias("center"))))
    placed = features.join(models, "year_month").withColumn("point", scaled).withColumn("nearest", nearest)
    return placed.select(*KEYS, "model_month", "drift", "nearest.cluster", "nearest.center")


def cluster_model_upkeep(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Behaviour clusters of all stored employee-months, by the model in force in each month."""
    features = read_input(spark, data_dir, "features_employee_monthly").distinct()
    return assign_clusters(spark, features, fresh_path(spark, "cluster-models"), settings)
