"""Odd feeds, repeated runs and session zones; all feed texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslake.functions.dates import instant_to_wall, wall_to_instant
from newslake.plans.pipeline import Lake, bronze_stage, conform_bronze
from newslake.sources import feed_parser

POLLS = "poll_id bigint, source string, url string, fetched_at timestamp, http_status int, body binary"


def polls(spark, *bodies, source="007"):
    at = dt.datetime(2024, 1, 5, 6, 30)
    rows = [(i, source, "http://x", at, 200, b if isinstance(b, bytes) else b.encode()) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, POLLS)


def test_empty_elements_differ_from_absent_ones(spark):
    full = "<item><title>A</title><link></link><author/><category></category></item>"
    rows = feed_parser.parse_feeds(polls(spark, f"<rss>{full}<item><title>B</title></item></rss>")).orderBy("entry_pos").collect()
    assert (rows[0].link, rows[0].author, rows[0].tags[0].term) == ("", "", "")
    assert (rows[1].link, rows[1].author, rows[1].tags) == (None, None, None)


def test_cdata_is_text_and_media_attributes_take_any_quotes(spark):
    body = (
        "<rss><item><title>A</title><description><![CDATA[ends </item> <media:content url=\"no\"/>]]></description>"
        "<media:content url='http://m/?a=1&#38;b=&#x32;' medium=\"a>b\"/></item></rss>"
    )
    row = feed_parser.parse_feeds(polls(spark, body)).collect()[0]
    assert "</item>" in row.summary
    assert row.media_content == [{"url": "http://m/?a=1&b=2", "medium": "a>b"}]


def test_a_repeated_media_attribute_sets_only_its_item_aside(spark):
    body = "<rss><item><title>A</title><media:content url='1' url='2'/></item><item><title>B</title></item></rss>"
    parsed = feed_parser.parse_items(feed_parser.split_items(polls(spark, body)))
    assert {(r.title, r.corrupt) for r in parsed.select("title", "corrupt").collect()} >= {("B", False)}


def test_a_long_item_and_another_encoding_leave_other_feeds_alone(spark):
    long = "<rss><item><title>L</title><description>" + "a &lt;b&gt; <i>x</i>" * 20_000 + "</description></item></rss>"
    latin = "<rss><item><title>Café</title></item></rss>".encode("latin-1")
    got = feed_parser.parse_items(feed_parser.split_items(polls(spark, long, latin, "<rss><item><title>C</title></item></rss>")))
    assert {r.title for r in got.select("title").collect()} >= {"L", "Café", "C"}


def test_a_rerun_adds_nothing_and_sources_keep_their_zeros(spark, tmp_path):
    lake = Lake.at(str(tmp_path / "lake"))
    feed = polls(spark, "<rss><item><title>A</title></item><item><title>B<b></title></item></rss>")
    assert [bronze_stage(spark, feed, lake).appended for _ in range(2)] == [1, 0]
    assert spark.read.parquet(lake.quarantine).count() == 1
    assert [r.source for r in lake.bronze.read(spark, conform_bronze).collect()] == ["007"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_local_times_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York's clocks went back half an hour before this instant.
        micros = spark.createDataFrame([(1730615400_123456,), (-1,), (None,)], "m long")
        wall = instant_to_wall(F.timestamp_micros("m"), "Asia/Kolkata")
        rows = micros.select(wall.cast("string").alias("w"), F.unix_micros(wall_to_instant(wall, "Asia/Kolkata")).alias("back"), "m").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].w == "2024-11-03 12:00:00.123456"
    assert rows[1].w == "1970-01-01 05:29:59.999999"
    assert all(r.back == r.m for r in rows) and rows[2].w is None
