"""Land parsed feed items from a poll stream, and report first sightings over them.

The stream parses each micro-batch once and appends one row per item
(poll, position, source, fetch time, id) to an item table, skipping polls it
has landed before.  Reports over that table then rank sightings by
(fetch time, poll, position) over all polls, so polls that arrive late still
move an entry's first sighting to the right hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.operators.incremental import new_rows_only
from newslake.sources import feed_parser
from newslake.sources.layers import read_parquet_if_exists


def start_item_landing(
    spark: SparkSession, polls: DataFrame, landing_root: str, checkpoint: str, available_now: bool = True
):
    """Append every new successful poll and its parsed items to ``landing_root`` in one write.

    Each poll contributes one marker row (``entry_pos = -1``, no id), so polls
    without items are kept, and one row per well-formed item.  Writing both
    in a single job keeps a batch all-or-nothing; a poll already landed (a
    copy, or a batch replayed after a restart) is skipped by an anti join on
    ``poll_id``.
    """

    def land(batch: DataFrame, epoch: int) -> None:
        landed = read_parquet_if_exists(spark, landing_root)
        ok = batch.where(F.col("body").isNotNull() & F.col("http_status").between(200, 299))
        fresh = new_rows_only(ok, None if landed is None else landed.select("poll_id"), key="poll_id")
        parsed = feed_parser.entries(feed_parser.parse_items(feed_parser.split_items(fresh)))
        items = parsed.select("poll_id", "entry_pos", "source", "fetched_at", "unique_id")
        markers = fresh.select(
            "poll_id", F.lit(-1).alias("entry_pos"), "source", "fetched_at", F.lit(None).cast("string").alias("unique_id")
        ).distinct()
        markers.unionByName(items).write.mode("append").parquet(landing_root)

    writer = polls.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_polls(landed: DataFrame) -> DataFrame:
    """One row per landed poll."""
    return landed.where(F.col("entry_pos") < 0).select("poll_id", "source", "fetched_at")


def landed_items(landed: DataFrame) -> DataFrame:
    """One row per landed well-formed item."""
    return landed.where(F.col("entry_pos") >= 0)


def first_sightings(items: DataFrame, bronze_ids: DataFrame | None) -> DataFrame:
    """Each id's first sighting over all landed items, ids already in bronze left out."""
    first = items.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("unique_id").orderBy("fetched_at", "poll_id", "entry_pos")),
    ).where(F.col("_rank") == 1).drop("_rank")
    return new_rows_only(first, bronze_ids)


def first_sightings_hourly(items: DataFrame, bronze_ids: DataFrame | None) -> DataFrame:
    """Brand-new ids per source and UTC hour of first sighting."""
    first = first_sightings(items, bronze_ids)
    # ``window`` floors to the UTC hour whatever the session's zone (``date_trunc`` would not).
    return first.groupBy("source", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("unique_id").alias("new_ids")
    )


def poll_yield(polls: DataFrame, items: DataFrame, bronze_ids: DataFrame | None) -> DataFrame:
    """Per landed poll: its items, and those whose id is first seen there and unknown to bronze."""
    first = first_sightings(items, bronze_ids).select("poll_id", "entry_pos", F.lit(1).alias("_new"))
    counts = (
        items.join(first, ["poll_id", "entry_pos"], "left")
        .groupBy("poll_id")
        .agg(F.count(F.lit(1)).alias("items"), F.count("_new").alias("new_items"))
    )
    return polls.join(counts, "poll_id", "left").select(
        "poll_id",
        "source",
        "fetched_at",
        F.coalesce(F.col("items"), F.lit(0)).cast("int").alias("items"),
        F.coalesce(F.col("new_items"), F.lit(0)).cast("int").alias("new_items"),
    )
