"""Imports that set faults aside, outputs that replace earlier ones, and inputs in either format."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same
from tests.rows import line, lines_df
from tillwatch.operators import patterns
from tillwatch.plans import jobs
from tillwatch.sources import imports, sinks
from tillwatch.sources.imports import import_csv
from tillwatch.sources.readers import CSV_BREAKS_KEY, read_input


def test_import_keeps_good_values_and_sets_others_aside(spark, tmp_path):
    # Made-up records, some of them deliberately broken.
    text = """id,amount,at,note,extra
1,2.5,2024-01-02 03:04:05,"a ""b"", c
 d ",x
2,"1,5",2024-02-30 10:00:00,NA,x
NA,,,,
4,3
5.0,1e3,2024-01-02,"",x
5.5,NaN,, NA ,x
7,1,2024-01-02 00:00:00,ok,x,more
"""
    (tmp_path / "lines.csv").write_text(text)
    schema = T.StructType().add("id", "integer").add("amount", "double").add("note", "string").add("at", "timestamp_ntz").add("absent", "integer")
    for _ in range(2):  # a second import replaces the first
        got = import_csv(spark, str(tmp_path / "lines.csv"), schema, ["id"], str(tmp_path / "out"))
    at = dt.datetime(2024, 1, 2)
    assert sorted(map(tuple, got.accepted.collect()), key=str) == sorted([
        (1, 2.5, 'a "b", c\n d ', at.replace(hour=3, minute=4, second=5), None), (2, None, None, None, None), (None, None, None, None, None),
        (5, 1000.0, None, at, None), (None, None, " NA ", None, None)], key=str)
    assert sorted(map(str, got.rejected.drop("reason").collect())) == sorted(map(str, [
        T.Row(id=2, column_name="amount", raw_value="1,5"), T.Row(id=2, column_name="at", raw_value="2024-02-30 10:00:00"), T.Row(id=4, column_name=None, raw_value=None),
        T.Row(id=None, column_name="id", raw_value="5.5"), T.Row(id=None, column_name="amount", raw_value="NaN"), T.Row(id=7, column_name=None, raw_value=None)]))
    assert got.rejected.where("reason IS NULL").isEmpty() and tuple(got.counts.first()) == (5, 2, 4)


def test_import_keeps_only_texts_that_a_cast_cannot_read(spark, tmp_path, monkeypatch):
    kept, stored = [], imports.stored
    monkeypatch.setattr(imports, "stored", lambda *a: kept.append(stored(*a)) or kept[-1])
    (tmp_path / "made-up.csv").write_text("id,amount\n1,2.5\n2.0,NA\nx,1\n3\n")
    schema = T.StructType().add("id", "integer").add("amount", "double")
    got = import_csv(spark, str(tmp_path / "made-up.csv"), schema, ["id"], str(tmp_path / "out"))
    (rows,) = kept
    assert sorted(map(tuple, rows.collect()), key=str) == [(False, 1, 2.5, None, None), (False, None, 1.0, "x", None), (False, None, None, "2.0", None), (True, 3, None, None, None)]
    assert sorted(map(tuple, got.accepted.collect()), key=str) == [(1, 2.5), (2, None), (None, 1.0)]
    assert sorted(map(tuple, got.rejected.drop("reason").collect()), key=str) == [(3, None, None), (None, "id", "x")]


def test_a_file_with_none_of_the_columns_gives_empty_records(spark, tmp_path):
    (tmp_path / "made-up.csv").write_text("other\n1\n2\n")
    got = import_csv(spark, str(tmp_path / "made-up.csv"), T.StructType().add("id", "integer"), ["id"], str(tmp_path / "out"))
    assert [r["id"] for r in got.accepted.collect()] == [None, None] and got.rejected.isEmpty()


def test_a_second_run_replaces_the_table_and_a_failed_one_does_not(spark, tmp_path):
    path, rows = str(tmp_path / "table"), lambda n: spark.range(n).withColumn("text", F.lit(" a\n"))
    for fmt in ("parquet", "csv", "json"):
        sinks.replace_table(rows(3), f"{path}-{fmt}", fmt)
        with pytest.raises(Exception):
            sinks.replace_table(rows(9).withColumn("text", F.raise_error(F.lit("made-up fault")).cast("string")), f"{path}-{fmt}", fmt)
        assert sinks.read_back(spark, sinks.current_path(spark, f"{path}-{fmt}"), rows(3), fmt).count() == 3
        got = sinks.replace_table(rows(5), f"{path}-{fmt}", fmt)
        assert sorted(got.collect()) == sorted(rows(5).collect())
    assert sinks.replace_table(got.where("id < 2"), f"{path}-json", "json").count() == 2  # from the table itself
    with pytest.raises(FileNotFoundError):
        sinks.current_path(spark, str(tmp_path / "none"))


def test_months_are_replaced_one_by_one(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, "n bigint, year_month string")
    read = lambda: sorted(map(tuple, sinks.read_months(spark, str(tmp_path), "n bigint").collect()))
    assert read() == []
    sinks.replace_months(table([(1, "2024-01"), (2, "2024-01"), (3, "2024-02")]), str(tmp_path))
    sinks.replace_months(table([(9, "2024-01"), (4, "2024-03")]), str(tmp_path))
    assert read() == [(3, "2024-02"), (4, "2024-03"), (9, "2024-01")]


def test_jobs_read_csv_inputs(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    for name in ("pos_transactions", "employee_master", "store_master"):
        sinks.write_table(read_input(spark, source, name), str(tmp_path / f"{name}.csv"), "csv")
    for job in (jobs.till_correction_bursts, jobs.store_peer_stats):
        assert_same(job(spark, str(tmp_path)), job(spark, source).toPandas())
    assert {r["status"] for r in jobs.input_checks(spark, str(tmp_path)).collect()} == {"ok", "absent"}


def test_many_tasks_read_one_csv_file_without_line_breaks_in_texts(spark, tmp_path):
    sinks.write_table(spark.range(200_000).select(F.col("id").alias("store_id"), F.lit("made up").alias("store_name")).coalesce(1), str(tmp_path / "store_master.csv"), "csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    spark.conf.set(CSV_BREAKS_KEY, "false")
    try:
        stores = read_input(spark, str(tmp_path), "store_master")
        assert stores.rdd.getNumPartitions() > 4 and stores.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset(CSV_BREAKS_KEY)


def test_patterns_without_their_columns_give_no_rows(spark):
    lines = lines_df(spark, [line(1, 7, dt.datetime(2024, 1, 1), pay="Cash", discount=5.0, refund=1, receipt=0)])
    assert patterns.refund_no_receipt_counts(lines).count() == 1
    for count, column in ((patterns.refund_no_receipt_counts, "receipt_provided"), (patterns.high_discount_cash_counts, "payment_type")):
        found = count(lines.drop(column))
        assert found.isEmpty() and found.columns == ["employee_id", "pattern_count"]


def test_a_long_partition_is_written_as_several_csv_files(spark, tmp_path):
    sinks.write_table(spark.range(0, 1_200_000, 1, 1), str(tmp_path / "t"), "csv")
    read = spark.read.options(header=True, multiLine=True).csv(str(tmp_path / "t"))
    assert len(read.inputFiles()) == 3 and read.distinct().count() == 1_200_000
