"""Repeat fraud patterns: all-time line counts, latest monthly counts, store report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import floor_at
from tillwatch.operators.features import distinct_lines, employee_master_unique
from tillwatch.settings import DEFAULT, PATTERN_COLUMNS, RiskSettings


def _counts_per_employee(lines: DataFrame, columns: list[str], hits) -> DataFrame:
    """Lines that meet ``hits`` per employee, copies once; none if the table lacks one of the columns."""
    if not set(columns) <= set(lines.columns):
        return lines.sparkSession.createDataFrame([], "employee_id bigint, pattern_count bigint")
    found = lines.select("transaction_id", "line_number", "employee_id", *columns).where(F.col("employee_id").isNotNull() & hits)
    return distinct_lines(found).groupBy("employee_id").agg(F.count(F.lit(1)).alias("pattern_count"))


def high_discount_cash_counts(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per employee, all-time cash lines whose discount / max(final price, 1) exceeds the share.

    The divisor is the final price here, not the gross used by the monthly flag.
    Employees with no such line get no row, and a table without these columns gives none.
    """
    share = F.col("discount_amount") / floor_at(F.col("final_price"), 1.0)
    hits = (F.col("payment_type") == F.lit(settings.cash_label)) & (share > settings.high_discount_share)
    return _counts_per_employee(lines, ["payment_type", "discount_amount", "final_price"], hits)


def refund_no_receipt_counts(lines: DataFrame) -> DataFrame:
    """Per employee, all-time refund lines without a receipt; no zero rows, and none from a table without these columns."""
    return _counts_per_employee(lines, ["refund_flag", "receipt_provided"], (F.col("refund_flag") == 1) & (F.col("receipt_provided") == 0))


def latest_pattern_counts(features: DataFrame) -> DataFrame:
    """Per employee, each pattern count from its latest month where it is not NULL; else 0."""
    aggs = [
        F.coalesce(
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("year_month"))), F.lit(0)
        ).cast("bigint").alias(c)
        for c in PATTERN_COLUMNS
        if c in features.columns
    ]
    return features.groupBy("employee_id").agg(*aggs)


def with_home_store_of_employee(latest: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach the employee master's store (NULL when the employee is unknown)."""
    emp = employee_master_unique(employees).select("employee_id", "store_id")
    return latest.join(emp, "employee_id", "left")


def store_pattern_totals(latest: DataFrame, employees: DataFrame) -> DataFrame:
    """Per home store (NULL stores form one group): sums of latest counts and their total."""
    return (
        with_home_store_of_employee(latest, employees)
        .groupBy("store_id")
        .agg(
            F.sum("high_discount_cash_count").cast("bigint").alias("high_discount_cash_total"),
            F.sum("refund_no_receipt_count").cast("bigint").alias("refund_no_receipt_total"),
        )
        .withColumn("total_patterns", F.col("high_discount_cash_total") + F.col("refund_no_receipt_total"))
    )


def repeat_pattern_report(totals: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store, the top pattern types by total as a map, and the grand total.

    Pattern types are ordered by total descending, then by name; the map keeps
    at most ``settings.top_patterns`` of them.
    """
    entries = F.array(
        F.struct(F.lit("high_discount_cash_count").alias("k"), F.col("high_discount_cash_total").alias("v")),
        F.struct(F.lit("refund_no_receipt_count").alias("k"), F.col("refund_no_receipt_total").alias("v")),
    )
    ranked = F.array_sort(
        entries,
        lambda a, b: F.when(a["v"] > b["v"], -1)
        .when(a["v"] < b["v"], 1)
        .when(a["k"] < b["k"], -1)
        .when(a["k"] > b["k"], 1)
        .otherwise(0),
    )
    top = F.slice(ranked, 1, settings.top_patterns)
    return totals.select(
        "store_id",
        F.map_from_entries(F.transform(top, lambda e: F.struct(e["k"], e["v"]))).alias("top_patterns"),
        F.col("total_patterns"),
    )
