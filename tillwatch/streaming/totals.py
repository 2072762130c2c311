"""Totals kept current while sale lines arrive as a stream.

Sale lines land as parquet files in a folder; a file stream reads them with the
declared schema. Re-sent copies are dropped by a streaming de-duplication on
the line key with no watermark, because a copy may arrive any time later and
must still count once; its state holds one entry per distinct line key (kept
in the state store under the checkpoint, RocksDB where configured). Totals are
a streaming aggregate in update mode; each micro-batch adds the changed rows
to a table whose readers take the newest row of each key. Progress lives in
the checkpoint folder, so a stopped query restarts where it left off; a batch
that is replayed writes the same values again, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.features import LINE_KEY, monthly_measure_aggregates, with_line_flags
from tillwatch.settings import DEFAULT, RiskSettings
from tillwatch.sources.sinks import latest_rows, write_batch
from tillwatch.sources.schemas import POS_TRANSACTIONS

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) unless
    the session already chose a state store; the line-key state outgrows executor memory.

    Must run before a query first starts on a checkpoint; the choice is fixed for it.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    # Otherwise each partition's store reserves several MB of disk, however little it holds.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale lines landing in ``landing_dir`` (or folders below it) as parquet files, as a stream.

    Files are taken oldest first, ``files_per_batch`` at a time.
    """
    reader = spark.readStream.schema(POS_TRANSACTIONS).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def streaming_monthly_totals(lines: DataFrame, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Streaming employee-month totals; copies count once however late they arrive."""
    dated = lines.where(F.col("employee_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
    flagged = with_line_flags(dated.dropDuplicates(LINE_KEY), settings)
    return flagged.groupBy("employee_id", "year_month").agg(*monthly_measure_aggregates())


def streaming_refund_no_receipt_counts(lines: DataFrame) -> DataFrame:
    """Streaming per-employee counts of refunds without receipt."""
    hits = lines.where(
        F.col("employee_id").isNotNull() & (F.col("refund_flag") == 1) & (F.col("receipt_provided") == 0)
    ).select(*LINE_KEY, "employee_id")
    return hits.dropDuplicates(LINE_KEY).groupBy("employee_id").agg(F.count(F.lit(1)).alias("pattern_count"))


def start_monthly_totals(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    settings: RiskSettings = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the monthly totals stream into a table that ``read_totals_table`` reads."""
    writer = (
        streaming_monthly_totals(lines, settings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, number: write_batch(batch, table_path, number))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_refund_no_receipt_counts(
    lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Run the refund-without-receipt count stream into a table that ``read_totals_table`` reads."""
    writer = (
        streaming_refund_no_receipt_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, number: write_batch(batch, table_path, number))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals_table(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current totals, each key once."""
    return latest_rows(spark, table_path, keys)
