"""Declared column types of the input tables.

Readers bind columns by name and cast them to these types, so a file with
columns in another order, or with extra columns, still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

POS_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("pos_terminal_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("sku", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("final_price", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("refund_flag", T.IntegerType()),
        T.StructField("void_flag", T.IntegerType()),
        T.StructField("override_flag", T.IntegerType()),
        T.StructField("receipt_provided", T.IntegerType()),
        T.StructField("refund_amount", T.DoubleType()),
        T.StructField("line_note", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

EMPLOYEE_MASTER = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("termination_date", T.DateType()),
    ]
)

STORE_MASTER = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("store_format", T.StringType()),
        T.StructField("square_meters", T.IntegerType()),
        T.StructField("opened_date", T.DateType()),
    ]
)

ANOMALY_EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("ground_truth", T.IntegerType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("case_opened", T.DateType()),
        T.StructField("case_notes", T.StringType()),
    ]
)

def _columns(names: str, kind: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names.split()]


FEATURES_EMPLOYEE_MONTHLY = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        *_columns("store_id transaction_count high_discount_cash_count refund_no_receipt_count", T.LongType()),
        *_columns("refund_rate void_rate override_rate avg_discount_pct cash_rate no_receipt_refund_rate late_night_txn_pct", T.DoubleType()),
    ]
)

FEATURES_POS_MONTHLY = T.StructType(
    [
        T.StructField("pos_terminal_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        *_columns("store_id transaction_count", T.LongType()),
        *_columns("refund_rate void_rate override_rate high_risk_employee_ratio", T.DoubleType()),
    ]
)

# Table name -> (declared schema, required for a scoring run).
INPUT_TABLES = {
    "pos_transactions": (POS_TRANSACTIONS, True),
    "employee_master": (EMPLOYEE_MASTER, True),
    "store_master": (STORE_MASTER, True),
    "anomaly_employees": (ANOMALY_EMPLOYEES, False),
}

# The same for a scoring run on monthly features that are already stored.
FEATURE_TABLES = {
    "features_employee_monthly": (FEATURES_EMPLOYEE_MONTHLY, True),
    "features_pos_monthly": (FEATURES_POS_MONTHLY, True),
    "franchise_cases": (ANOMALY_EMPLOYEES, False),
}

# Columns a table must have for the jobs to run at all.
REQUIRED_COLUMNS = {
    "pos_transactions": ("employee_id", "transaction_timestamp"),
    "employee_master": ("employee_id", "store_id"),
    "store_master": ("store_id",),
    "anomaly_employees": ("employee_id", "ground_truth"),
    "features_employee_monthly": ("employee_id", "year_month"),
    "features_pos_monthly": ("pos_terminal_id", "year_month", "store_id"),
    "franchise_cases": ("employee_id", "ground_truth"),
}
