"""Import of text files that may hold unreadable values and broken records.

Nothing is lost silently: a value that its column's type can't hold becomes NULL in the accepted
record and a row of its own in the table of rejected values, and a record with too few or too many
fields goes there as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.plans.workspace import fresh_path, stored
from tillwatch.sources import sinks
from tillwatch.sources.readers import CSV, CSV_BREAKS_KEY

# Text for a value that is missing, not wrong.
MISSING = ("", "NA")
BROKEN = "_broken_record"
# Before a column's name: its text where no value was read from it.
UNREAD = "_unread_"


@dataclass(frozen=True)
class Imported:
    accepted: DataFrame
    # The record's keys, column_name and raw_value (both NULL for a broken record), reason.
    rejected: DataFrame
    # One row: accepted_records, rejected_records, rejected_values.
    counts: DataFrame


def _value(text: Column, kind: T.DataType) -> Column:
    """The value of the text in its type; NULL where a cast gives none, or the text stands for a missing value."""
    value = text.try_cast(kind)
    if isinstance(kind, T.StringType):
        return F.when(text != "NA", value)
    if isinstance(kind, T.BinaryType):
        return F.when(~F.trim(text).isin(*MISSING), value)
    return F.nanvl(value, F.lit(None).cast(kind)) if isinstance(kind, T.DoubleType) else value


def _whole_number(text: Column, kind: T.DataType) -> Column:
    """Exports write whole numbers as 12.0, too, which is no integer to a cast."""
    number = text.try_cast("decimal(38, 10)")
    return F.when(number == F.floor(number), number.try_cast(kind))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, by the names in the header, and the whole record in BROKEN where fields lack or are left over."""
    breaks = str(spark.conf.get(CSV_BREAKS_KEY, "true")).lower() != "false"
    options = {**CSV, "multiLine": breaks, "columnPruning": False}
    names = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, BROKEN)])
    return spark.read.schema(schema).options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], out_dir: str | None = None) -> Imported:
    """Import a CSV file or folder with a header; columns are found by name.

    Accepted records and rejected values are written below ``out_dir``, replacing those of an earlier
    import. ``keys`` tell records apart in the rejected table. Empty fields and NA are missing values.
    Columns that the schema doesn't name are left out, and those that the file lacks are NULL.
    """
    raw, names = _records(spark, path), [f.name for f in schema.fields]
    if set(names).isdisjoint(raw.columns):
        raw = stored(raw, "imported-text")  # Spark reads no CSV file for BROKEN alone
    text = lambda f: F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string")
    typed = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    # Beside the values, the texts that a cast can't read. Only those are looked at again.
    values = raw.select(F.col(BROKEN).isNotNull().alias(BROKEN), *[_value(text(f), f.dataType).alias(f.name) for f in schema.fields], *[text(f).alias(UNREAD + f.name) for f in typed])
    unread = {f.name: F.col(UNREAD + f.name) for f in typed}
    kept = [F.when(F.col(n).isNull() & ~F.trim(t).isin(*MISSING), t).alias(UNREAD + n) for n, t in unread.items()]
    read = stored(values.select(BROKEN, *names, *kept), "imported")

    numbers = {f.name: _whole_number(unread[f.name], f.dataType) for f in typed if isinstance(f.dataType, (T.IntegerType, T.LongType))}
    value = lambda n: (F.coalesce(n, numbers[n]) if n in numbers else F.col(n)).alias(n)
    out_dir = out_dir or fresh_path(spark, "import")
    accepted = sinks.replace_table(read.where(~F.col(BROKEN)).select(*map(value, names)), os.path.join(out_dir, "accepted"))

    own = [value(n) for n in names if n in keys]
    none = F.lit(None).cast("string")
    wrong = [
        F.when(unread[f.name].isNotNull() & numbers.get(f.name, none).isNull(), F.struct(F.lit(f.name).alias("column_name"), unread[f.name].alias("raw_value"), F.lit(f"not a value of type {f.dataType.simpleString()}").alias("reason")))
        for f in typed
    ]
    some = read.where(~F.col(BROKEN) & F.coalesce(none, *unread.values()).isNotNull())
    faults = some.select(*own, F.inline(F.filter(F.array(*wrong), lambda w: w.isNotNull())))
    broken = read.where(BROKEN).select(*own, none.alias("column_name"), none.alias("raw_value"), F.lit("the record's fields don't match the header").alias("reason"))
    rejected = sinks.replace_table(faults.unionByName(broken), os.path.join(out_dir, "rejected"))
    counts = read.agg(F.count_if(~F.col(BROKEN)).alias("accepted_records"), F.count_if(BROKEN).alias("rejected_records"))
    return Imported(accepted, rejected, counts.crossJoin(rejected.agg(F.count("column_name").alias("rejected_values"))))
