"""Breaking headlines against plain Python, for polls in any order and split."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newslake.plans import streams
from newslake.plans.pipeline import parse_feeds
from newslake.sources.tables import read_table
from newslake.streaming import breaking
from newslake.streaming.sources import poll_stream
from tests.conftest import scale_dir

DAY = dt.timedelta(hours=24)


def brute(rows):
    first = defaultdict(dict)
    for title, source, at in rows:
        if title:
            first[title][source] = min(at, first[title].get(source, at))
    found = set()
    for title, seen in first.items():
        for t in sorted(seen.values()):
            own = {(at, source) for source, at in seen.items() if t - DAY <= at <= t}
            if len(own) >= 3:
                found.add((title, t, len(own), min(own)[1]))
                break
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_polls(spark, scale):
    rows = [(r.title, r.source, r.fetched_at) for r in parse_feeds(spark, scale_dir(scale)).collect()]
    assert {tuple(r) for r in streams.stream_breaking_headlines(spark, scale_dir(scale)).collect()} == brute(rows)


def test_late_polls_correct_alerts(spark, tmp_path):
    # Feed bodies made up for the test; one headline is in every poll.
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(60):
        body = f"<rss><item><title>Common</title></item><item><title>Story {i % 7}</title></item><item><title/></item></rss>"
        at = start + dt.timedelta(hours=(i * 37) % 101 - (i % 3) / 2)
        rows.append((i, f"s{(i * 5) % 11}", "u", at, 200, 1, None, None, bytearray(body.encode())))
    polls = spark.createDataFrame(rows, read_table(spark, scale_dir("sf0.001"), "feed_polls").schema)
    expected = brute((t, r[1], r[3]) for r in rows for t in ("Common", f"Story {r[0] % 7}"))
    assert len(expected) > 2
    for name, order in (("up", "poll_id"), ("down", "-poll_id")):
        landing = str(tmp_path / name)
        for part in range(3):
            polls.where(F.floor(F.col("poll_id") / 20) == (part if order == "poll_id" else 2 - part)).coalesce(1).write.mode("append").parquet(landing)
            stream = poll_stream(spark, landing)
            breaking.start_breaking_headlines(stream, f"{landing}-alerts", f"{landing}-checkpoint").awaitTermination()
        alerts = spark.read.parquet(f"{landing}-alerts")
        assert {tuple(r) for r in breaking.current_alerts(alerts).collect()} == expected
