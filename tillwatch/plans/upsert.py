"""Merge late-arriving sale lines into an existing employee feature table.

A merge adds one batch with the rows of employees that have new lines, and
readers take the newest row of each (employee_id, year_month). For those
employees the touched months are re-aggregated from their lines (known and
new together, so a copy that arrives late still counts once), their other
months keep their stored totals, and rates and rolling sums are restated over
all of their months. Merging the same lines again gives the same table, also
after a merge that stopped half-way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import features
from tillwatch.settings import DEFAULT, RiskSettings
from tillwatch.sources import sinks

KEYS = ["employee_id", "year_month"]


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored feature table, each employee-month once."""
    return sinks.latest_rows(spark, table_path, KEYS)


def write_initial_features(
    spark: SparkSession,
    table_path: str,
    lines: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    settings: RiskSettings = DEFAULT,
) -> DataFrame:
    """Build the feature table from ``lines`` and write it to a new path."""
    table = features.employee_monthly_features(lines, employees, stores, settings)
    sinks.write_table(table, os.path.join(table_path, f"{sinks.BATCH}=0"))
    return read_feature_table(spark, table_path)


def merge_late_lines(
    spark: SparkSession,
    table_path: str,
    known_lines: DataFrame,
    new_lines: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    settings: RiskSettings = DEFAULT,
) -> DataFrame:
    """Merge ``new_lines`` into the stored feature table; returns the table.

    ``known_lines`` are the lines the table was built from; only those of the
    touched employee-months are read.
    """
    current = read_feature_table(spark, table_path)
    columns = current.columns
    dated_new = new_lines.where(F.col("employee_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
    touched = dated_new.select("employee_id", features.month_of().alias("year_month")).distinct()
    touched_emps = touched.select("employee_id").distinct()
    # A range of timestamps is pushed down to the scan, so that only the touched months are read.
    at = F.col("transaction_timestamp")
    low, high = dated_new.agg(F.date_trunc("month", F.min(at)), F.add_months(F.trunc(F.max(at), "month"), 1)).first()
    if low is not None:
        known_lines = known_lines.where((at >= F.lit(low).cast("timestamp_ntz")) & (at < F.lit(high).cast("timestamp_ntz")))
    # The known lines of the touched employee-months, and all new lines; copies count once.
    known_touched = (
        known_lines.withColumn("year_month", features.month_of()).join(touched, KEYS, "left_semi").drop("year_month")
    )
    new_totals = features.employee_monthly_totals(
        known_touched.unionByName(new_lines.select(*known_touched.columns)), settings
    ).join(touched, KEYS, "left_semi")
    total_cols = features.MONTHLY_TOTAL_COLUMNS
    old_totals = (
        current.join(touched_emps, "employee_id", "left_semi").select(*total_cols).join(touched, KEYS, "left_anti")
    )
    restated = features.rolling_sums(
        features.monthly_rates(old_totals.unionByName(new_totals.select(*total_cols))), settings
    )
    restated = features.enrich_with_masters(restated, employees, stores).select(*columns)
    sinks.write_batch(restated, table_path, sinks.next_batch(spark, table_path))
    return read_feature_table(spark, table_path)
