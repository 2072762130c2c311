"""Readers for the input tables.

Tables are read by column name and cast to the declared schema. Parquet
carries its own types; CSV is read as text first, common missing-value tokens
become NULL, and only then are columns cast, so a CSV whose columns come in
another order still binds correctly. NaN in floating columns becomes NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillwatch.sources.schemas import FEATURE_TABLES, INPUT_TABLES, REQUIRED_COLUMNS

# Text that a CSV export uses for a missing value; read as NULL.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan", "<NA>")

# How CSV files are written and read: a quote inside quoted text is doubled, and spaces stay.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class MissingInputError(RuntimeError):
    """A required input table is absent, empty or lacks a required column."""


def _cast_by_name(df: DataFrame, schema: T.StructType, from_text: bool) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            continue
        c = F.col(f"`{src}`")
        if from_text:
            trimmed = F.trim(c)
            c = F.when(trimmed.isin(*MISSING_TOKENS), F.lit(None)).otherwise(c)
            if isinstance(field.dataType, (T.IntegerType, T.LongType)):
                # Ids above 2^53 don't survive a double; '12.0' is no integer to a cast.
                c = F.coalesce(c.try_cast(field.dataType), c.try_cast("decimal(38, 10)").try_cast(field.dataType))
            elif isinstance(field.dataType, T.TimestampNTZType):
                c = F.to_timestamp_ntz(c)
            else:
                c = c.try_cast(field.dataType)
        elif df.schema[src].dataType != field.dataType:
            c = c.cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        cols.append(c.alias(field.name))
    known = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c.lower() not in known]
    return df.select(*cols, *extra)


# Set to false in the session if no text in CSV files holds a line break: many tasks then read one large file.
CSV_BREAKS_KEY = "tillwatch.csv.lineBreaksInText"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The columns of a CSV file with a header, all as text."""
    breaks = str(spark.conf.get(CSV_BREAKS_KEY, "true")).lower() != "false"
    return spark.read.options(inferSchema=False, multiLine=breaks, **CSV).csv(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
) -> DataFrame:
    """Read one table by column name with declared types.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the file suffix.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return _cast_by_name(read_csv_text(spark, path), schema, from_text=True)
    return _cast_by_name(spark.read.parquet(path), schema, from_text=False)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_named(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """The input table ``name``; without ``fmt``, its Parquet files or, if there are none, its CSV files."""
    schema, _ = (INPUT_TABLES | FEATURE_TABLES)[name]
    if fmt:
        return read_table(spark, table_path(data_dir, name, fmt), schema, fmt)
    try:
        return read_table(spark, table_path(data_dir, name), schema)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            return read_table(spark, table_path(data_dir, name, "csv"), schema)
        except AnalysisException:
            raise exc from None


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read a required input table; fail clearly if it is missing."""
    try:
        df = read_named(spark, data_dir, name, fmt)
    except AnalysisException as exc:
        raise MissingInputError(f"required input {name} cannot be read: {exc}") from exc
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingInputError(f"input {name} lacks required columns {missing}")
    return df


def read_optional_input(
    spark: SparkSession, data_dir: str, name: str, fmt: str | None = None
) -> DataFrame | None:
    """Read an optional table; an absent or unreadable one gives None."""
    try:
        df = read_named(spark, data_dir, name, fmt)
    except AnalysisException:
        return None
    if any(c not in df.columns for c in REQUIRED_COLUMNS[name]):
        return None
    return df


@dataclass(frozen=True)
class Inputs:
    transactions: DataFrame
    employees: DataFrame
    stores: DataFrame
    labels: DataFrame | None


def load_inputs(spark: SparkSession, data_dir: str, fmt: str | None = None) -> Inputs:
    return Inputs(
        transactions=read_input(spark, data_dir, "pos_transactions", fmt),
        employees=read_input(spark, data_dir, "employee_master", fmt),
        stores=read_input(spark, data_dir, "store_master", fmt),
        labels=read_optional_input(spark, data_dir, "anomaly_employees", fmt),
    )
