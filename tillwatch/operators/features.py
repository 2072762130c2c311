"""Employee-month and terminal-month features from raw sale lines.

Plan shape: scan (pruned to the used columns) -> per-line flags -> de-duplicate
re-sent lines on their key (one shuffle on transaction_id, line_number) ->
partial + final hash aggregate by employee and month (map-side combining keeps
a login that rings a tenth of all lines from becoming one hot task) -> rolling
window by employee over the small monthly table -> joins to the masters, which
Spark broadcasts only when their measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import flag, floor_at
from tillwatch.settings import DEFAULT, MONTHLY_MEASURES, RiskSettings

LINE_KEY = ["transaction_id", "line_number"]

FLAG_COLUMNS = [
    "is_late_night",
    "is_cash",
    "discount_pct",
    "high_discount_cash",
    "refund_no_receipt",
    "high_risk_refund",
]

RATE_COLUMNS = [
    "refund_rate",
    "void_rate",
    "override_rate",
    "avg_discount_pct",
    "cash_rate",
    "no_receipt_refund_rate",
    "high_discount_cash_rate",
    "avg_transaction_value",
    "late_night_txn_pct",
    "high_risk_sku_refund_ratio",
    "transaction_frequency",
]

def month_of(ts_col: str = "transaction_timestamp"):
    """Calendar month as 'yyyy-MM'; NULL for a NULL timestamp."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def with_line_flags(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Add the month and the fraud-pattern flags of every sale line."""
    gross = F.col("item_price") * F.col("quantity")
    discount_pct = F.col("discount_amount") / floor_at(gross, 1.0)
    is_cash = F.col("payment_type") == F.lit(settings.cash_label)
    refund = F.col("refund_flag") == 1
    return lines.withColumns(
        {
            "year_month": month_of(),
            "is_late_night": flag(F.hour("transaction_timestamp") >= settings.late_night_hour),
            "is_cash": flag(is_cash),
            "discount_pct": discount_pct,
        }
    ).withColumns(
        {
            "high_discount_cash": flag((F.col("discount_pct") > settings.high_discount_share) & is_cash),
            "refund_no_receipt": flag(refund & (F.col("receipt_provided") == 0)),
            "high_risk_refund": flag(refund & (F.col("item_price") > settings.high_value_price)),
        }
    )


def transaction_flags(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """One row per stored line (copies included) with its month and flags."""
    return with_line_flags(lines, settings).select(
        "transaction_id", "line_number", "employee_id", "year_month", *FLAG_COLUMNS
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop re-sent copies: lines equal in basket and line number are one line."""
    return lines.dropDuplicates(LINE_KEY)


def _count_sum(c: str):
    """Sum of a 0/1 column as bigint; NULLs count 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _value_sum(c: str):
    """Sum of a double column skipping NULLs; 0 when nothing is left."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def monthly_measure_aggregates() -> list:
    """The twelve additive measures of an employee-month, as aggregate columns over flagged lines."""
    n, d = _count_sum, _value_sum
    return [
        n("refund_flag").alias("refund_count"),
        n("void_flag").alias("void_count"),
        n("override_flag").alias("override_count"),
        F.count(F.lit(1)).alias("transaction_count"),
        n("is_cash").alias("cash_count"),
        n("refund_no_receipt").alias("refund_no_receipt_count"),
        n("high_discount_cash").alias("high_discount_cash_count"),
        n("is_late_night").alias("late_night_count"),
        n("high_risk_refund").alias("high_risk_refund_count"),
        d("discount_pct").alias("sum_discount_pct"),
        d("final_price").alias("total_final_price"),
        d("discount_amount").alias("total_discount"),
    ]


_LINE_INPUTS = [
    "transaction_id",
    "line_number",
    "employee_id",
    "transaction_timestamp",
    "item_price",
    "quantity",
    "discount_amount",
    "final_price",
    "payment_type",
    "refund_flag",
    "void_flag",
    "override_flag",
    "receipt_provided",
]


_NUMERIC_LINE_COLUMNS = [
    "employee_id",
    "transaction_timestamp",
    "discount_amount",
    "final_price",
    "refund_flag",
    "void_flag",
    "override_flag",
    "is_late_night",
    "is_cash",
    "discount_pct",
    "high_discount_cash",
    "refund_no_receipt",
    "high_risk_refund",
]


def employee_monthly_totals(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Twelve additive measures per employee and calendar month.

    Copies count once; undated lines and lines without an employee are left out.
    """
    dated = lines.select(*_LINE_INPUTS).where(
        F.col("employee_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    # Flags first, so the de-duplication carries only fixed-width columns and runs as a
    # hash aggregate; the month text is derived after it.
    numeric = with_line_flags(dated, settings).select(*LINE_KEY, *_NUMERIC_LINE_COLUMNS)
    flagged = distinct_lines(numeric).withColumn("year_month", month_of())
    return flagged.groupBy("employee_id", "year_month").agg(*monthly_measure_aggregates())


def monthly_work(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The twelve measures per employee, till, store (of the line) and month; copies count once.

    Monthly totals of employees and of tills can be summed from it, so a job that needs both reads
    and de-duplicates the sale lines once. Undated lines are left out; an employee may be null.
    """
    place = ["pos_terminal_id", "store_id"]
    dated = lines.select(*_LINE_INPUTS, *place).where(F.col("transaction_timestamp").isNotNull())
    numeric = with_line_flags(dated, settings).select(*LINE_KEY, *_NUMERIC_LINE_COLUMNS, *place)
    flagged = distinct_lines(numeric).withColumn("year_month", month_of())
    return flagged.groupBy("employee_id", *place, "year_month").agg(*monthly_measure_aggregates())


def employee_totals_of_work(work: DataFrame) -> DataFrame:
    """What ``employee_monthly_totals`` gives, from ``monthly_work``."""
    known = work.where(F.col("employee_id").isNotNull())
    return known.groupBy("employee_id", "year_month").agg(*[F.sum(m).alias(m) for m in MONTHLY_MEASURES])


def monthly_rates(totals: DataFrame) -> DataFrame:
    """Append the eleven rates and averages derived from the monthly totals."""
    n = F.col("transaction_count").cast("double")
    refunds = floor_at(F.col("refund_count"), 1).cast("double")
    return totals.withColumns(
        {
            "refund_rate": F.col("refund_count") / n,
            "void_rate": F.col("void_count") / n,
            "override_rate": F.col("override_count") / n,
            "avg_discount_pct": F.col("sum_discount_pct") / n,
            "cash_rate": F.col("cash_count") / n,
            "no_receipt_refund_rate": F.coalesce(F.col("refund_no_receipt_count") / refunds, F.lit(0.0)),
            "high_discount_cash_rate": F.col("high_discount_cash_count") / n,
            "avg_transaction_value": F.col("total_final_price") / n,
            "late_night_txn_pct": F.col("late_night_count") / n,
            "high_risk_sku_refund_ratio": F.col("high_risk_refund_count") / refunds,
            "transaction_frequency": F.col("transaction_count"),
        }
    )


def rolling_sums(monthly: DataFrame, settings: RiskSettings = DEFAULT, entity: str = "employee_id") -> DataFrame:
    """Sum each measure over the current and previous observed months (rows, not calendar)."""
    w = Window.partitionBy(entity).orderBy("year_month").rowsBetween(-(settings.rolling_rows - 1), 0)
    return monthly.withColumns({f"rolling90_{m}": F.sum(m).over(w) for m in MONTHLY_MEASURES})


def employee_master_unique(employees: DataFrame) -> DataFrame:
    """One row per employee: re-sent HR rows are verbatim copies."""
    return employees.dropDuplicates(["employee_id"])


def enrich_with_masters(monthly: DataFrame, employees: DataFrame, stores: DataFrame) -> DataFrame:
    """Add employee attributes, then the attributes of the employee's home store.

    Employees missing from the master, without a home store, or whose store is
    unknown are left out. A store column whose name clashes with an employee
    column gets a ``store_`` prefix.
    """
    emp = employee_master_unique(employees).where(F.col("store_id").isNotNull())
    emp_cols = [c for c in emp.columns if c != "employee_id"]
    store_cols = [c for c in stores.columns if c != "store_id"]
    renamed = {c: f"store_{c}" for c in store_cols if c in emp_cols or c in monthly.columns}
    st = stores.select("store_id", *[F.col(c).alias(renamed.get(c, c)) for c in store_cols])
    return monthly.join(emp, "employee_id").join(st, "store_id").select(
        *monthly.columns, *emp_cols, *[renamed.get(c, c) for c in store_cols]
    )


def employee_monthly_features(
    lines: DataFrame, employees: DataFrame, stores: DataFrame, settings: RiskSettings = DEFAULT
) -> DataFrame:
    """The employee-month feature table: totals, rates, rolling sums, master attributes."""
    return employee_features_of_totals(employee_monthly_totals(lines, settings), employees, stores, settings)


def employee_features_of_totals(
    totals: DataFrame, employees: DataFrame, stores: DataFrame, settings: RiskSettings = DEFAULT
) -> DataFrame:
    """The employee-month feature table from the monthly totals."""
    return enrich_with_masters(rolling_sums(monthly_rates(totals), settings), employees, stores)


def terminal_staff(lines: DataFrame) -> DataFrame:
    """Distinct (till, line store, month, employee) of the dated lines with an employee."""
    dated = lines.select(
        "transaction_id", "line_number", "pos_terminal_id", "store_id", "employee_id", "transaction_timestamp"
    ).where(F.col("transaction_timestamp").isNotNull() & F.col("employee_id").isNotNull())
    return (
        distinct_lines(dated)
        .select("pos_terminal_id", "store_id", month_of().alias("year_month"), "employee_id")
        .distinct()
    )


def terminal_monthly_features(lines: DataFrame) -> DataFrame:
    """Per till, store (of the line) and month: line count, flag sums and rates."""
    dated = lines.select(
        "transaction_id",
        "line_number",
        "pos_terminal_id",
        "store_id",
        "transaction_timestamp",
        "final_price",
        "refund_flag",
        "void_flag",
        "override_flag",
    ).where(F.col("transaction_timestamp").isNotNull())
    n0 = _count_sum
    totals = (
        distinct_lines(dated)
        .withColumn("year_month", month_of())
        .groupBy("pos_terminal_id", "store_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            n0("refund_flag").alias("refund_count"),
            n0("void_flag").alias("void_count"),
            n0("override_flag").alias("override_count"),
            F.coalesce(F.sum("final_price"), F.lit(0.0)).alias("total_final_price"),
        )
    )
    return _terminal_rates(totals)


def terminal_features_of_work(work: DataFrame) -> DataFrame:
    """What ``terminal_monthly_features`` gives, from ``monthly_work``."""
    measures = ["transaction_count", "refund_count", "void_count", "override_count", "total_final_price"]
    totals = work.groupBy("pos_terminal_id", "store_id", "year_month").agg(*[F.sum(m).alias(m) for m in measures])
    return _terminal_rates(totals)


def _terminal_rates(totals: DataFrame) -> DataFrame:
    n = F.col("transaction_count").cast("double")
    return totals.withColumns(
        {
            "refund_rate": F.col("refund_count") / n,
            "void_rate": F.col("void_count") / n,
            "override_rate": F.col("override_count") / n,
        }
    )


# Keys and measures of the monthly totals table, in output order.
MONTHLY_TOTAL_COLUMNS = ["employee_id", "year_month", *MONTHLY_MEASURES]
