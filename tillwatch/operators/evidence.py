"""The sale lines behind unusually high behaviour rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.features import LINE_KEY, with_line_flags
from tillwatch.settings import DEFAULT, RiskSettings

LINE_COLUMNS = [
    *LINE_KEY,
    "transaction_timestamp",
    "store_id",
    "pos_terminal_id",
    "sku",
    "final_price",
    "discount_amount",
    "payment_type",
    "receipt_provided",
    "line_note",
]

# The column of a flagged line that is above 0 where the line raises the rate.
RAISED_BY = {
    "refund_rate": "refund_flag",
    "void_rate": "void_flag",
    "override_rate": "override_flag",
    "avg_discount_pct": "discount_pct",
    "cash_rate": "is_cash",
    "no_receipt_refund_rate": "refund_no_receipt",
}


def outlier_evidence_lines(outliers: DataFrame, lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per high outlier (employee, month, metric), the lines that raise its metric.

    Re-sent copies appear once; they are dropped after the join, which leaves few lines.
    """
    high = outliers.where(F.col("zscore") > settings.z_cut).select("employee_id", "year_month", "metric", "zscore")
    raised = F.array_compact(F.array(*[F.when(F.col(flag) > 0, F.lit(metric)) for metric, flag in RAISED_BY.items()]))
    marked = with_line_flags(lines, settings).select("employee_id", "year_month", *LINE_COLUMNS, F.explode(raised).alias("metric"))
    keys = ["employee_id", "year_month", "metric"]
    return marked.join(high, keys).dropDuplicates(["metric", *LINE_KEY]).select(*keys, "zscore", *LINE_COLUMNS)
