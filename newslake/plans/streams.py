"""Streaming jobs over landed feed polls and the gold layer.

Each job reads its table as a file stream, runs until everything landed so
far is processed (``availableNow``), and returns the resulting table.  In
production the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.plans.pipeline import Lake
from newslake.session import new_run_folder
from newslake.sources.layers import read_parquet_if_exists
from newslake.sources.tables import read_table, table_path
from newslake.streaming import breaking, landing, monitors
from newslake.streaming.news_stream import appended_copies, start_news_stream
from newslake.streaming.sources import table_stream


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "feed_polls")


def news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous pipeline over the polls; rows appended per layer and id."""
    root = new_run_folder(spark, "news-stream")
    lake = Lake.at(root, legacy_dir=data_dir)
    start_news_stream(spark, _polls(spark, data_dir), lake, f"{root}/_checkpoint").awaitTermination()
    return appended_copies(spark, lake)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming poll outcomes per feed and UTC hour."""
    root = new_run_folder(spark, "stream-feed-health")
    agg = monitors.feed_health_by_hour(_polls(spark, data_dir))
    monitors.run_to_table(agg, f"{root}/health", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/health")


def stream_sentiment_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming label mix over 24-hour windows of publication time, every six hours."""
    root = new_run_folder(spark, "stream-sentiment")
    schema = read_table(spark, data_dir, "gold_entries").schema
    gold = table_stream(spark, data_dir, "gold_entries", schema)
    agg = monitors.sentiment_sliding(gold)
    monitors.run_to_table(agg, f"{root}/sliding", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/sliding")


def stream_breaking_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines that three sources started to carry within a day, and who had them first."""
    root = new_run_folder(spark, "breaking-headlines")
    breaking.start_breaking_headlines(_polls(spark, data_dir), f"{root}/alerts", f"{root}/_checkpoint").awaitTermination()
    return breaking.current_alerts(spark.read.schema(breaking.ALERTS).parquet(f"{root}/alerts"))


def _landed(spark: SparkSession, data_dir: str, label: str):
    root = new_run_folder(spark, label)
    landing.start_item_landing(spark, _polls(spark, data_dir), f"{root}/landed", f"{root}/_checkpoint").awaitTermination()
    bronze = read_parquet_if_exists(spark, table_path(data_dir, "bronze_entries"))
    bronze_ids = None if bronze is None else bronze.select("unique_id")
    landed = spark.read.parquet(f"{root}/landed")
    return landing.landed_polls(landed), landing.landed_items(landed), bronze_ids


def stream_first_sightings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-new entries per source and hour of first sighting in the streamed polls."""
    _, items, bronze_ids = _landed(spark, data_dir, "first-sightings")
    return landing.first_sightings_hourly(items, bronze_ids)


def stream_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every streamed successful poll, its items and how many are new."""
    polls, items, bronze_ids = _landed(spark, data_dir, "poll-yield")
    return landing.poll_yield(polls, items, bronze_ids)


STREAM_FEED_HEALTH_SQL = """
WITH p AS (SELECT DISTINCT poll_id, source, fetched_at, http_status, attempts FROM feed_polls)
SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
       count(*) AS polls,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried
FROM p GROUP BY 1, 2
"""

STREAM_SENTIMENT_SLIDING_SQL = """
WITH r AS (
  SELECT timezone('UTC', pub_date) AS t, lower(trim(sentiment)) AS sentiment, score
  FROM gold_entries WHERE pub_date IS NOT NULL AND sentiment IS NOT NULL),
w AS (
  SELECT time_bucket(INTERVAL 6 HOURS, t) - k * INTERVAL 6 HOURS AS ws, sentiment, score
  FROM r, range(0, 4) AS s(k))
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 24 HOURS) AS window_end,
       sentiment, count(*) AS rows, avg(score) AS mean_score
FROM w GROUP BY ws, sentiment
"""
