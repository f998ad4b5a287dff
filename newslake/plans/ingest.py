"""Fetching the registry and the scheduled ingest run.

A scheduled run fetches every active feed, lands the poll rows, and moves
them through bronze, silver, gold and serving.  The schedule itself (every
30 minutes, 10:00-22:30 Asia/Kolkata) belongs to the cluster's job
scheduler, or to :mod:`newslake.streaming.news_stream` with a processing-time
trigger over the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.plans.pipeline import Lake, counts_frame, cycle
from newslake.session import new_run_folder
from newslake.sources.fetch import fetch_feeds as fetch_registry
from newslake.sources.layers import stage
from newslake.sources.tables import read_table


def fetch_feeds(
    spark: SparkSession, data_dir: str, timeout: float = 10.0, attempts: int = 3, only_active: bool = False
) -> DataFrame:
    """Fetch every registered feed once; lands and returns one poll row per feed."""
    feeds = read_table(spark, data_dir, "feeds")
    if only_active:
        feeds = feeds.where(F.col("active"))
    polls = fetch_registry(feeds, timeout=timeout, attempts=attempts)
    return stage(spark, polls, new_run_folder(spark, "fetch-feeds"))


def ingest_once(
    spark: SparkSession, feeds: DataFrame, lake: Lake, landing: str | None = None, scorer=None
) -> DataFrame:
    """One scheduled run: fetch the active feeds, stage the polls, then run every stage.

    With ``landing``, the run's polls are also appended there, where the
    news stream and later reruns can read them.
    """
    polls = stage(spark, fetch_registry(feeds.where(F.col("active"))), lake.staging("polls"))
    if landing:
        polls.write.mode("append").parquet(landing)
    results = cycle(spark, polls, lake, run_ts=None, scorer=scorer)
    return counts_frame(spark, [(r.layer, r.appended) for r in results], "layer string, rows_appended bigint")


def ingest_feeds_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run against the registry and the layers of ``data_dir``; rows appended per layer."""
    root = new_run_folder(spark, "ingest")
    lake = Lake.at(root, legacy_dir=data_dir)
    return ingest_once(spark, read_table(spark, data_dir, "feeds"), lake, f"{root}/landing")
