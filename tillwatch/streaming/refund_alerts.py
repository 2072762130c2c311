"""Alerts for employees who keep giving refunds without a receipt, while sale lines stream in.

Every micro-batch stores its refunds and restates the counts that they change: those of the same
employee's refunds up to 30 days later, which may have been reported before. Both tables grow by
batches whose readers take the newest row of each line, so copies count once whenever they arrive,
and a batch that is replayed after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.features import LINE_KEY, distinct_lines
from tillwatch.sources.sinks import BATCH, latest_rows, write_batch

SPAN_DAYS, LEAST_REFUNDS = 30, 3
DAY = 86_400_000_000  # microseconds


def refunds_without_receipt(lines: DataFrame) -> DataFrame:
    known = F.col("employee_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    hits = lines.where((F.col("refund_flag") == 1) & (F.col("receipt_provided") == 0) & known)
    return hits.select("employee_id", *LINE_KEY, "transaction_timestamp", "refund_amount")


def recent_refunds(refunds: DataFrame, days: int = SPAN_DAYS, least: int = LEAST_REFUNDS) -> DataFrame:
    """Each refund with the number and value of the employee's refunds in the ``days`` days up to it.

    Time is cut into stretches of that length. A refund is counted in its own and in the next one, so
    no task needs all refunds of a busy login.
    """
    at = F.unix_micros(F.col("transaction_timestamp").cast("timestamp"))
    timed = refunds.withColumn("at", at).withColumn("own", F.floor(F.col("at") / (days * DAY)))
    spread = timed.withColumn("stretch", F.explode(F.array("own", F.col("own") + 1)))
    before = Window.partitionBy("employee_id", "stretch").orderBy("at").rangeBetween(-days * DAY, 0)
    counted = spread.withColumns({"refunds_30d": F.count(F.lit(1)).over(before), "value_30d": F.coalesce(F.sum("refund_amount").over(before), F.lit(0.0))})
    return counted.where("stretch = own").select(
        "employee_id", *LINE_KEY, "transaction_timestamp", "refunds_30d", "value_30d", (F.col("refunds_30d") >= least).alias("alert")
    )


def start_refund_alerts(lines: DataFrame, refunds_path: str, alerts_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the refunds at ``refunds_path`` and their counts at ``alerts_path`` current with a stream of lines."""

    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        write_batch(distinct_lines(refunds_without_receipt(batch)), refunds_path, number)
        stored = spark.read.parquet(refunds_path).where(F.col(BATCH) <= number)
        since = stored.where(F.col(BATCH) == number).groupBy("employee_id").agg(F.min("transaction_timestamp").alias("since"))
        touched = stored.drop(BATCH).join(since, "employee_id").where(F.col("transaction_timestamp") >= F.col("since") - F.expr(f"INTERVAL {SPAN_DAYS} DAYS"))
        counted = recent_refunds(distinct_lines(touched.drop("since"))).join(since, "employee_id")
        write_batch(counted.where(F.col("transaction_timestamp") >= F.col("since")).drop("since"), alerts_path, number)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(take)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_refund_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The current counts, each refund once."""
    return latest_rows(spark, alerts_path, LINE_KEY).select(
        "employee_id", *LINE_KEY, "transaction_timestamp", "refunds_30d", "value_30d", "alert"
    )
