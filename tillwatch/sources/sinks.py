"""Writers for the output tables. None removes what is at its path already.

A table that each run replaces keeps every run's rows in a folder of their own. A run counts once it
is whole: only then a row naming its folder is added to the list beside it, and readers take the
newest one listed. So a stop in mid-write leaves the earlier rows readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillwatch.sources.readers import CSV

# A CSV file whose texts may hold line breaks is read by one task, so no file gets more records than this.
CSV_FILE_RECORDS = 500_000
# The folders of a table that grows by batches.
BATCH = "merge_batch"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to a new path; one that exists is refused. CSV gets a header row."""
    if fmt == "csv":
        # Keep spaces around text: ' Cash' and 'Cash' are different tenders.
        df.write.options(**CSV, maxRecordsPerFile=CSV_FILE_RECORDS).csv(path)
    else:
        df.write.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema it was written with."""
    if fmt == "csv":
        return spark.read.schema(like.schema).options(multiLine=True, **CSV).csv(path)
    return spark.read.schema(like.schema).format(fmt).load(path).select(*like.columns)


LISTED = "number bigint, folder string, part string"


def _newest(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """Part -> number and folder of its newest whole rows."""
    try:
        listed = spark.read.schema(LISTED).parquet(os.path.join(path, "complete"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    rows = listed.groupBy("part").agg(F.max(F.struct("number", "folder")).alias("newest")).collect()
    return {r["part"]: tuple(r["newest"]) for r in rows}


def _list_whole(spark: SparkSession, path: str, folders: dict[str, str]) -> None:
    number = max((n for n, _ in _newest(spark, path).values()), default=0) + 1
    rows = [(number, folder, part) for part, folder in folders.items()]
    spark.createDataFrame(rows, LISTED).coalesce(1).write.mode("append").parquet(os.path.join(path, "complete"))


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the table at ``path``, whatever was there, and return it as read back.

    ``df`` may come from the earlier table. JSON has one object per line. Earlier rows stay in their
    folders below ``path`` until somebody removes them.
    """
    folder = os.path.join("versions", uuid.uuid4().hex)
    write_table(df, os.path.join(path, folder), fmt)
    _list_whole(df.sparkSession, path, {"": folder})
    return read_back(df.sparkSession, os.path.join(path, folder), df, fmt)


def current_path(spark: SparkSession, path: str) -> str:
    """The folder with the newest whole rows of a table that ``replace_table`` wrote."""
    newest = _newest(spark, path)
    if "" not in newest:
        raise FileNotFoundError(f"no whole table at {path}")
    return os.path.join(path, newest[""][1])


def replace_months(df: DataFrame, path: str, month: str = "year_month") -> None:
    """Replace the months in ``df`` in the table at ``path``; its other months stay as they are."""
    spark, folder = df.sparkSession, os.path.join("versions", uuid.uuid4().hex)
    df.write.partitionBy(month).parquet(os.path.join(path, folder))
    written = spark.read.parquet(os.path.join(path, folder)).select(F.col(month).cast("string")).distinct().collect()
    _list_whole(spark, path, {r[0]: os.path.join(folder, f"{month}={r[0]}") for r in written})


def read_months(spark: SparkSession, path: str, schema: str, month: str = "year_month") -> DataFrame:
    """The newest rows of each month in a table that ``replace_months`` wrote; ``schema`` is without the month."""
    tables = [spark.read.schema(schema).parquet(os.path.join(path, folder)).withColumn(month, F.lit(part)) for part, (_, folder) in sorted(_newest(spark, path).items())]
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], f"{schema}, {month} string")


def write_batch(batch: DataFrame, table_path: str, number: int) -> None:
    """Add new and changed rows to a table that ``latest_rows`` reads; a higher number is newer.

    Rows already there are never touched, so a stop in mid-write loses nothing. A batch that is
    written again after one gives the same rows as before, of which one counts.
    """
    batch.write.mode("append").parquet(os.path.join(table_path, f"{BATCH}={number}"))


def next_batch(spark: SparkSession, table_path: str) -> int:
    """A number above those of all batches in the table."""
    return spark.read.parquet(table_path).agg(F.max(BATCH)).first()[0] + 1


def latest_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table written by ``write_batch``."""
    table = spark.read.parquet(table_path)
    columns = [c for c in table.columns if c != BATCH]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*columns), BATCH).alias("newest"))
    return newest.select("newest.*")


def compact(spark: SparkSession, table_path: str, new_path: str, keys: Sequence[str]) -> None:
    """Write the newest rows as the first batch of a new table, to go on there once batches have piled up."""
    latest = latest_rows(spark, table_path, keys)
    latest.write.parquet(os.path.join(new_path, f"{BATCH}={next_batch(spark, table_path) - 1}"))
