"""Physical plans stay in the JVM and never window a growing table in one partition."""

import os
import re

import pytest

from tillwatch.operators import peers
from tillwatch.plans import jobs
from tillwatch.settings import PEER_METRICS

PLAN_JOBS = [
    "employee_monthly_totals",
    "employee_rolling_sums",
    "terminal_monthly_features",
    "processed_employee_features",
    "employee_risk_cluster_fallback",
    "latest_employee_risk",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_use_no_python_and_partition_every_window(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "odd")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window operator prints its partition columns as the second list; [] would be one task.
    for match in re.finditer(r"Window \[.*?\], (\[[^\]]*\]), \[", plan):
        assert match.group(1) != "[]", match.group(0)[:200]


def test_sale_line_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(jobs.employee_monthly_totals(spark, os.path.join(data_root, "odd")))
    assert "PushedFilters: [IsNotNull(employee_id), IsNotNull(transaction_timestamp)]" in plan
    scanned = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    assert "line_note" not in scanned and "sku" not in scanned and "ingested_at" not in scanned
    assert "employee_id" in scanned


def test_one_shuffle_ranks_all_metrics_of_small_stores(spark):
    columns = "store_id % 7 AS employee_id, '2024-01' AS year_month, store_id"
    rows = spark.range(100).withColumnRenamed("id", "store_id").selectExpr(*columns.split(", "), *[f"rand(1) AS {m}" for m in (*PEER_METRICS, peers.TIME_METRIC)])
    fences = peers.global_iqr_fences(rows)
    plan = _plan(peers.processed_features(rows, None, fences=fences))
    # One for the ranks, and one for each side of the stores' means and deviations.
    assert plan.count("Exchange hashpartitioning") <= 3
