"""Alerts for headlines that several sources start to carry within a day.

The stream keeps, for each headline, when each source was first seen with it.  Polls may
arrive late and in any order: an earlier sighting corrects the state, and the headline's
alert is written again with a higher revision.  The newest revision counts, so the alerts
depend on the polls alone and not on how they were split into batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newslake.operators.incremental import keep_first
from newslake.session import ship_package
from newslake.sources import feed_parser
from newslake.streaming.monitors import start_stateful

SOURCES_NEEDED = 3
WITHIN_MICROS = 24 * 3600 * 1_000_000

STATE = "sources array<string>, first_seen array<bigint>, revision bigint"
ALERTS = "title string, revision bigint, alert_micros bigint, sources bigint, first_source string"


def breaks(first_seen: dict[str, int]) -> tuple[int, int, str] | None:
    """When a headline breaks, how many sources carry it then, and which had it first."""
    order = sorted((at, source) for source, at in first_seen.items())
    oldest = 0
    for i, (at, _) in enumerate(order):
        if i + 1 < len(order) and order[i + 1][0] == at:
            continue  # sources that start together count together
        while order[oldest][0] < at - WITHIN_MICROS:
            oldest += 1
        if i + 1 - oldest >= SOURCES_NEEDED:
            return at, i + 1 - oldest, order[oldest][1]
    return None


def _update(key: tuple[str], batches, state: GroupState):
    """Take in new sightings of one headline; a changed alert gives a row, a withdrawn one an empty row."""
    sources, times, revision = state.get if state.exists else ([], [], 0)
    first_seen = dict(zip(sources, times, strict=True))
    before = breaks(first_seen)
    for batch in batches:
        for source, at in batch.groupby("source")["seen"].min().items():
            first_seen[source] = min(int(at), first_seen.get(source, int(at)))
    now = breaks(first_seen)
    revision += now != before
    state.update((list(first_seen), list(first_seen.values()), revision))
    if now != before:
        at, count, first = now or (None, None, None)
        row = pd.DataFrame({"title": [key[0]], "revision": [revision], "alert_micros": [at], "sources": [count], "first_source": [first]})
        yield row.astype({"alert_micros": "Int64", "sources": "Int64"})


def start_breaking_headlines(polls: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Watch the streaming DataFrame ``polls`` and append each new or corrected alert to ``out``."""
    ship_package(polls.sparkSession)
    # A repeated poll changes no first sighting, so polls need no state of their own.
    entries = feed_parser.entries(feed_parser.parse_items(feed_parser.item_spans(feed_parser.successful(polls))))
    sightings = entries.where("title <> ''").select("title", "source", F.unix_micros("fetched_at").alias("seen"))
    alerts = sightings.groupBy("title").applyInPandasWithState(_update, ALERTS, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(out)

    writer = alerts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stateful(writer.trigger(availableNow=True) if available_now else writer, polls.sparkSession)


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The newest revision of each headline's alert, without those that later polls disproved."""
    newest = keep_first(alerts, "title", [F.desc("revision")]).where("alert_micros IS NOT NULL")
    return newest.select("title", F.timestamp_micros("alert_micros").alias("alert_at"), "sources", "first_source")
