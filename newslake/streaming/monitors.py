"""Live monitors as stateful streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newslake.functions.text import lower_label
from newslake.operators.reports import failed_poll


def feed_health_by_hour(polls: DataFrame) -> DataFrame:
    """Polls, failures and retries per feed and UTC hour of fetch.

    Copies of a poll count once (``dropDuplicates`` on ``poll_id`` keeps one
    small state entry per poll), and late rows still update their hour, so
    the query runs in update or complete mode without a watermark.
    """
    outcomes = polls.select("poll_id", "source", "fetched_at", "http_status", "attempts").dropDuplicates(["poll_id"])
    return outcomes.groupBy("source", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(failed_poll(F.col("http_status")), 1)).alias("failed"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
    )


def sentiment_sliding(gold: DataFrame, length: str = "24 hours", slide: str = "6 hours") -> DataFrame:
    """Label mix over sliding windows of publication time (aligned to UTC midnight)."""
    rows = gold.where(F.col("pub_date").isNotNull() & F.col("sentiment").isNotNull())
    win = F.window("pub_date", length, slide)
    return rows.groupBy(win.alias("w"), lower_label(F.col("sentiment")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "rows", "mean_score"
    )


def start_stateful(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` (default: the cluster's parallelism).

    Such a query keeps one state partition per shuffle partition, fixed when it first
    starts; the monitors' state is small, so the session's setting is too much for it.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_to_table(
    agg: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
):
    """Keep the complete result of a streaming aggregation as a Parquet table at ``out``.

    Each micro-batch carries the whole (small, per feed and hour) result, so
    the table is rewritten from it.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    spark = agg.sparkSession
    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(writer, spark, state_partitions)
