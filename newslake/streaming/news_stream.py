"""The continuous pipeline: every micro-batch of landed polls runs all four stages.

Each micro-batch goes through bronze, silver, gold and serving with the same
anti-join stages as the scheduled run, against the layers as earlier batches
left them.  State lives in the layers themselves, not in a streaming state
store: the dedup horizon is unbounded (a headline is stored once forever), so
no watermark could bound it.  That also makes recovery simple: a restart from
the checkpoint replays at most the unfinished batch, a lost checkpoint
replays everything, and in both cases the anti joins append nothing twice; a
stage left unfinished is completed by the next batch, because silver, gold
and serving each read their whole upstream layer.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslake import DEFAULT_TZ
from newslake.plans.pipeline import Lake, cycle
from newslake.sources.layers import read_parquet_if_exists


def start_news_stream(
    spark: SparkSession,
    polls: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    scorer=None,
    tz: str = DEFAULT_TZ,
) -> StreamingQuery:
    """Start the pipeline over the streaming DataFrame ``polls``.

    ``available_now`` drains what has landed and stops; otherwise the
    query polls every ``processing_time`` (for example ``"30 minutes"``).  The first
    micro-batch also finishes what an earlier run left between layers; later ones hand only
    their own rows from layer to layer.
    """
    finished = []

    def run_batch(batch: DataFrame, epoch: int) -> None:
        # Each micro-batch stages under a working folder of its own and removes it once appended.
        own = replace(lake, work=f"{lake.work}/batch-{epoch}-{uuid.uuid4().hex[:8]}")
        cycle(spark, batch, own, run_ts=None, scorer=scorer, tz=tz, heal=not finished)
        finished[:] = [epoch]
        own.drop_staging(spark)

    writer = polls.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def appended_copies(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows appended to each layer during the stream, as (layer, unique_id, copies)."""
    out = None
    roots = {"bronze": lake.bronze.root, "silver": lake.silver.root, "gold": lake.gold.root, "serving": lake.serving.root}
    for layer, root in roots.items():
        df = read_parquet_if_exists(spark, root)
        if df is None:
            continue
        part = df.groupBy("unique_id").agg(F.count(F.lit(1)).alias("copies")).select(
            F.lit(layer).alias("layer"), "unique_id", "copies"
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "layer string, unique_id string, copies bigint")
    return out
