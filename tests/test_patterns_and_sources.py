import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tests.rows import employees_df, line, lines_df
from tillwatch.operators import patterns
from tillwatch.sources import sinks
from tillwatch.sources.readers import  read_table
from tillwatch.sources.schemas import EMPLOYEE_MASTER

T = dt.datetime


def test_high_discount_cash_uses_final_price_as_divisor(spark):
    rows = [line(1, 7, T(2024, 1, 1), pay="Cash", price=100.0, qty=1, discount=25.0, final=75.0),
            line(1, 7, T(2024, 1, 1), pay="Cash", price=100.0, qty=1, discount=25.0, final=75.0),   # copy
            line(2, 7, None, pay="Cash", price=10.0, discount=5.0, final=0.5),                       # undated counts
            line(3, 8, T(2024, 1, 1), pay="CASH", price=100.0, discount=50.0, final=50.0)]
    got = {r["employee_id"]: r["pattern_count"] for r in patterns.high_discount_cash_counts(lines_df(spark, rows)).collect()}
    assert got == {7: 2}


def test_latest_counts_skip_null_months_and_report_fills_both_keys(spark):
    feats = spark.createDataFrame(
        [(1, "2024-01", 4, 1), (1, "2024-02", None, 3), (2, "2024-01", 0, 4), (3, "2024-01", 2, 0)],
        "employee_id long, year_month string, high_discount_cash_count long, refund_no_receipt_count long")
    latest = {r["employee_id"]: (r["high_discount_cash_count"], r["refund_no_receipt_count"])
              for r in patterns.latest_pattern_counts(feats).collect()}
    assert latest[1] == (4, 3)
    emps = employees_df(spark, [(1, 10), (2, 10), (3, None)])
    totals = patterns.store_pattern_totals(patterns.latest_pattern_counts(feats), emps)
    report = {r["store_id"]: r for r in patterns.repeat_pattern_report(totals).collect()}
    assert report[10]["top_patterns"] == {"high_discount_cash_count": 4, "refund_no_receipt_count": 7}
    assert report[10]["total_patterns"] == 11 and report[None]["total_patterns"] == 2


def test_csv_reads_by_name_with_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "employee_master.csv")
    with open(path, "w") as fh:
        fh.write("store_id,employee_id,employee_name,hire_date\n")
        fh.write("3,11,Ann,2020-01-02\n")
        fh.write("NA,12,Bo,\n")
    got = sorted(read_table(spark, path, EMPLOYEE_MASTER, "csv").collect(), key=lambda r: r["employee_id"])
    assert (got[0]["employee_id"], got[0]["store_id"], got[0]["hire_date"]) == (11, 3, dt.date(2020, 1, 2))
    assert got[1]["store_id"] is None and got[1]["hire_date"] is None


def test_written_tables_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = employees_df(spark, [(1, 2), (3, None)]).withColumn("job_role", F.lit(" Cashier "))
    for fmt in ("parquet", "csv"):
        path = os.path.join(folder, fmt)
        sinks.write_table(df, path, fmt)
        with pytest.raises(AnalysisException):  # what is there is neither replaced nor added to
            sinks.write_table(df.limit(0), path, fmt)
        back = sinks.read_back(spark, path, df, fmt)
        assert sorted(back.collect()) == sorted(df.collect())
