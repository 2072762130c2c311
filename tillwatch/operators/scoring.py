"""Composite risk scores for employee-months and terminal-months.

Everything here is column arithmetic on one row plus key joins, so it runs
inside whole-stage code generation with no extra shuffle beyond the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import band, cap_at, first_max_label
from tillwatch.settings import DEFAULT, REASONS, RiskSettings

KEYS = ["employee_id", "year_month"]
BANDS = ("Monitor", "Moderate", "High")

EMPLOYEE_RISK_COLUMNS = [
    "employee_id",
    "year_month",
    "store_id",
    "risk_score",
    "refund_rate",
    "void_rate",
    "override_rate",
    "peer_percentile",
    "risk_flag",
    "reason_code",
    "high_discount_cash_count",
    "refund_no_receipt_count",
]


def anomaly_components(processed: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Refund, void and override anomalies in [0, 1] from |z|, plus the time anomaly.

    An absent z-score column contributes 0; a NULL z stays NULL.
    """
    cap = settings.z_cap

    def comp(metric: str):
        name = f"{metric}_zscore"
        if name not in processed.columns:
            return F.lit(0.0)
        return cap_at(F.abs(F.col(name)), cap) / cap

    time = F.col("time_anomaly") if "time_anomaly" in processed.columns else F.lit(0.0)
    return processed.withColumns(
        {
            "refund_anomaly": comp("refund_rate"),
            "void_anomaly": comp("void_rate"),
            "override_anomaly": comp("override_rate"),
            "time_anomaly": time.cast("double"),
        }
    )


def employee_risk(
    processed: DataFrame,
    latest_patterns: DataFrame,
    cluster_risk: DataFrame | None = None,
    settings: RiskSettings = DEFAULT,
    fallback_cluster_risk: float = 0.5,
) -> DataFrame:
    """Score every employee-month, with band, reason and the employee's latest pattern counts.

    ``cluster_risk`` holds (employee_id, year_month, cluster_risk); without it
    every row gets ``fallback_cluster_risk``. A row with a NULL component scores
    0 and has no band or reason.
    """
    comps = anomaly_components(processed, settings)
    if cluster_risk is not None:
        comps = comps.join(cluster_risk.select(*KEYS, "cluster_risk"), KEYS, "left").withColumn(
            "cluster_anomaly", F.coalesce(F.col("cluster_risk"), F.lit(0.0))
        )
    else:
        comps = comps.withColumn("cluster_anomaly", F.lit(float(fallback_cluster_risk)))
    w_refund, w_void, w_override, w_cluster, w_time = settings.weights
    parts = [
        F.lit(w_refund) * F.col("refund_anomaly"),
        F.lit(w_void) * F.col("void_anomaly"),
        F.lit(w_override) * F.col("override_anomaly"),
        F.lit(w_cluster) * F.col("cluster_anomaly"),
        F.lit(w_time) * F.col("time_anomaly"),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    raw = F.lit(100.0) * total
    scorable = raw.isNotNull()
    pct = F.col("refund_rate_percentile") if "refund_rate_percentile" in comps.columns else F.lit(None)
    patterns = latest_patterns.select("employee_id", "high_discount_cash_count", "refund_no_receipt_count")
    scored = comps.join(patterns, "employee_id", "left").select(
        *KEYS,
        "store_id",
        F.when(scorable, raw).otherwise(F.lit(0.0)).alias("risk_score"),
        F.coalesce(F.col("refund_rate"), F.lit(0.0)).alias("refund_rate"),
        F.coalesce(F.col("void_rate"), F.lit(0.0)).alias("void_rate"),
        F.coalesce(F.col("override_rate"), F.lit(0.0)).alias("override_rate"),
        F.coalesce(pct * 100.0, F.lit(0.0)).alias("peer_percentile"),
        F.when(scorable, band(raw, [0.0, settings.moderate_cut, settings.high_cut], BANDS)).alias("risk_flag"),
        F.when(scorable, first_max_label(parts, REASONS)).alias("reason_code"),
        F.coalesce(F.col("high_discount_cash_count"), F.lit(0)).cast("bigint").alias("high_discount_cash_count"),
        F.coalesce(F.col("refund_no_receipt_count"), F.lit(0)).cast("bigint").alias("refund_no_receipt_count"),
    )
    return scored.select(*EMPLOYEE_RISK_COLUMNS)


def latest_employee_risk(risk: DataFrame) -> DataFrame:
    """One row per employee: its scored row of the latest month."""
    cols = [c for c in risk.columns if c != "employee_id"]
    return (
        risk.groupBy("employee_id")
        .agg(F.max_by(F.struct(*cols), F.col("year_month")).alias("r"))
        .select("employee_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def store_risk_band_counts(risk: DataFrame) -> DataFrame:
    """Per store and month: rows per band and the most common reason among High rows."""
    high = F.col("risk_flag") == "High"
    reason_counts = [F.count_if(high & (F.col("reason_code") == r)).alias(f"_n_{r}") for r in REASONS]
    agg = risk.groupBy("store_id", "year_month").agg(
        F.count(F.lit(1)).alias("employee_months"),
        F.count_if(F.col("risk_flag") == "Monitor").alias("monitor_count"),
        F.count_if(F.col("risk_flag") == "Moderate").alias("moderate_count"),
        F.count_if(high).alias("high_count"),
        *reason_counts,
    )
    counts = [F.col(f"_n_{r}") for r in REASONS]
    top = first_max_label(counts, REASONS)
    return agg.select(
        "store_id",
        "year_month",
        "employee_months",
        "monitor_count",
        "moderate_count",
        "high_count",
        F.when(F.col("high_count") > 0, top).alias("top_reason"),
    )


def risk_trend(risk: DataFrame) -> DataFrame:
    """Change of each employee's score and band since its previous observed month.

    ``rising`` marks the third rise in a row. Changes below 0.000001 count as none.
    """
    months = Window.partitionBy("employee_id").orderBy("year_month")
    change = F.col("risk_score") - F.lag("risk_score").over(months)
    level = F.when(F.col("risk_flag").isNotNull(), F.array_position(F.array(*map(F.lit, BANDS)), F.col("risk_flag")))
    changes = risk.select(
        *KEYS,
        "risk_score",
        "risk_flag",
        F.when(F.abs(change) < 1e-6, F.lit(0.0)).otherwise(change).alias("score_change"),
        (level - F.lag(level).over(months)).cast("int").alias("band_change"),
    )
    rises = [F.lag("score_change", back).over(months) > 0 for back in (1, 2)]
    return changes.withColumn("rising", F.coalesce((F.col("score_change") > 0) & rises[0] & rises[1], F.lit(False)))


def riskiest(risk: DataFrame, who: str, name: str, alert: float) -> DataFrame:
    """Per store and month: rows, alerts, and the highest score with its holder.

    Scores within 0.000001 of the highest tie; the lowest id wins.
    """
    groups = ["store_id", "year_month"]
    top = risk.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(f"{name}s"),
        F.count_if(F.col("risk_score") >= alert).alias(f"{name}_alerts"),
        F.max("risk_score").alias(f"top_{name}_score"),
    )
    holder = (
        risk.select(*groups, who, "risk_score")
        .join(top, groups)
        .where(F.col("risk_score") >= F.col(f"top_{name}_score") - 1e-6)
        .groupBy(*groups)
        .agg(F.min(who).alias(f"top_{name}_id"))
    )
    return top.join(holder, groups)


def terminal_high_risk_employee_ratio(
    lines_by_terminal: DataFrame, employee_risk_rows: DataFrame, any_month: bool = False
) -> DataFrame:
    """Per terminal, store and month: share of the distinct employees working it whose month is High.

    With ``any_month`` an employee counts who is High in any month.

    ``lines_by_terminal`` holds de-duplicated dated lines with pos_terminal_id,
    store_id, employee_id and year_month. Lines without an employee do not count.
    """
    staff = (
        lines_by_terminal.where(F.col("employee_id").isNotNull())
        .select("pos_terminal_id", "store_id", "year_month", "employee_id")
        .distinct()
    )
    on = ["employee_id"] if any_month else KEYS
    flags = employee_risk_rows.groupBy(*on).agg(F.bool_or(F.col("risk_flag") == "High").alias("_high"))
    return (
        staff.join(flags, on, "left")
        .groupBy("pos_terminal_id", "store_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.count_if(F.coalesce(F.col("_high"), F.lit(False))).alias("high_risk_employees"),
        )
        .withColumn("high_risk_employee_ratio", F.col("high_risk_employees") / F.col("employees").cast("double"))
    )


def terminal_risk(
    terminal_features: DataFrame,
    settings: RiskSettings = DEFAULT,
    high_risk_ratio: DataFrame | None = None,
) -> DataFrame:
    """Score terminal-months: scale x (20 refund + 20 void + 20 override rate + 40 high-risk share).

    With the default scale of 100 the weights already sum to 100, so a
    terminal whose three rates add up to 0.05 or more scores 100 or more and,
    as the bands close at 100, gets no band. Without ``high_risk_ratio`` (or
    a column of that name) the share counts as 0.
    """
    keys = ["pos_terminal_id", "store_id", "year_month"]
    df = terminal_features
    if high_risk_ratio is not None:
        share = high_risk_ratio.select(
            *[F.col(k).alias(f"_r_{k}") for k in keys], "high_risk_employee_ratio"
        )
        # The line's store may be NULL, and NULL stores form their own group here.
        on = [df[k].eqNullSafe(share[f"_r_{k}"]) for k in keys]
        df = df.join(share, on, "left").drop(*[f"_r_{k}" for k in keys])

    def col(c: str):
        return F.coalesce(F.col(c), F.lit(0.0)) if c in df.columns else F.lit(0.0)

    wr, wv, wo, wh = settings.terminal_weights
    score = F.lit(settings.terminal_scale) * (
        F.lit(wr) * col("refund_rate")
        + F.lit(wv) * col("void_rate")
        + F.lit(wo) * col("override_rate")
        + F.lit(wh) * col("high_risk_employee_ratio")
    )
    out_keys = [c for c in keys if c in df.columns]
    return df.select(
        *out_keys,
        score.alias("risk_score"),
        *[F.col(c) for c in ("refund_rate", "void_rate", "override_rate") if c in df.columns],
        col("high_risk_employee_ratio").cast("double").alias("high_risk_employee_ratio"),
    ).withColumn(
        "risk_flag",
        band(F.col("risk_score"), [0.0, settings.moderate_cut, settings.high_cut], BANDS, top=settings.terminal_band_top),
    )
