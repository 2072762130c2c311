"""Results follow their inputs, stay apart, and tables survive odd text and failed reads."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillwatch.plans import jobs
from tillwatch.sources.readers import read_table
from tillwatch.sources.schemas import EMPLOYEE_MASTER
from tillwatch.sources.sinks import compact, latest_rows, next_batch, write_batch, write_table


def test_a_replaced_input_gives_a_new_result(spark, data_root, tmp_path):
    folder = tmp_path / "retail"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    lines = folder / "pos_transactions.parquet"
    first = jobs.employee_monthly_features(spark, str(folder))
    before = jobs.peer_zscores(spark, str(folder)).count()
    few = tmp_path / "few"
    spark.read.parquet(str(lines)).where("employee_id % 3 = 0").coalesce(1).write.parquet(str(few))
    part = next(few.glob("part-*.parquet"))
    shutil.copyfile(part, lines)
    crc = folder / ".pos_transactions.parquet.crc"
    assert not crc.exists()
    assert 0 < jobs.peer_zscores(spark, str(folder)).count() < before
    second = jobs.employee_monthly_features(spark, str(folder))
    assert 0 < second.count() < first.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_csv_keeps_quotes_breaks_and_large_ids(spark, tmp_path):
    # Made-up names.
    rows = [(9007199254740993, 'Ann "The, Boss" Lee'), (2, "two\nlines"), (3, " spaces ")]
    path = str(tmp_path / "employees.csv")
    write_table(spark.createDataFrame(rows, "employee_id long, employee_name string"), path, "csv")
    got = read_table(spark, path, EMPLOYEE_MASTER).select("employee_id", "employee_name").collect()
    assert sorted(map(tuple, got)) == sorted(rows)


def test_an_unreadable_table_is_not_overwritten(spark, tmp_path):
    part = tmp_path / "merge_batch=0" / "part-0.parquet"
    part.parent.mkdir()
    part.write_text("made up: no parquet")
    write_batch(spark.createDataFrame([(1, 1)], "id long, total int"), str(tmp_path), 1)
    with pytest.raises(Exception):
        latest_rows(spark, str(tmp_path), ["id"]).collect()
    assert part.read_text() == "made up: no parquet"


def test_a_batch_that_stops_half_way_loses_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "id long, total int"

    def rows(path=table):
        return sorted(map(tuple, latest_rows(spark, path, ["id"]).collect()))

    write_batch(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], schema), table, 0)
    second = spark.createDataFrame([(2, 20), (3, 30), (4, 40)], schema)
    with pytest.raises(Exception):
        write_batch(second.withColumn("total", F.when(F.col("id") < 4, F.col("total")).otherwise(F.raise_error(F.lit("made-up fault")).cast("int"))), table, 1)
    assert rows() == [(1, 1), (2, 2), (3, 3)]
    write_batch(second.where("id = 2"), table, 1)  # a commit that stopped after one file
    assert rows() == [(1, 1), (2, 20), (3, 3)]
    write_batch(second, table, 1)
    assert rows() == [(1, 1), (2, 20), (3, 30), (4, 40)]
    compact(spark, table, str(tmp_path / "compacted"), ["id"])
    assert rows(str(tmp_path / "compacted")) == rows() and next_batch(spark, str(tmp_path / "compacted")) == 2
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 4
