"""Streaming jobs: equal to the batch run, and to SQL where it states the answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslake.plans import pipeline, streams
from newslake.plans.pipeline import Lake, cycle
from newslake.session import new_run_folder
from newslake.sources.tables import read_table
from newslake.streaming.news_stream import appended_copies, start_news_stream
from newslake.streaming.sources import POLL_SCHEMA, poll_stream, table_stream
from tests.conftest import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monitors_match_sql(spark, scale):
    data_dir = scale_dir(scale)
    assert_same_rows(streams.stream_feed_health(spark, data_dir), duck(data_dir), streams.STREAM_FEED_HEALTH_SQL)
    assert_same_rows(
        streams.stream_sentiment_sliding(spark, data_dir), duck(data_dir), streams.STREAM_SENTIMENT_SLIDING_SQL
    )


def test_stream_equals_batch_with_split_input(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    polls = read_table(spark, data_dir, "feed_polls")
    landing = str(tmp_path / "landing")
    for i in range(3):
        polls.where(F.col("poll_id") % 3 == i).coalesce(1).write.mode("append").parquet(landing)
    lake = Lake.at(str(tmp_path / "lake"), legacy_dir=data_dir)
    start_news_stream(spark, poll_stream(spark, landing, max_files_per_trigger=1), lake, str(tmp_path / "ck")).awaitTermination()
    # A lost checkpoint replays every poll and appends nothing.
    start_news_stream(spark, poll_stream(spark, landing), lake, str(tmp_path / "ck2")).awaitTermination()
    got = {(r.layer, r.unique_id): r.copies for r in appended_copies(spark, lake).collect()}

    batch = Lake.at(new_run_folder(spark, "batch"), legacy_dir=data_dir)
    results = cycle(spark, polls, batch)
    want_ids = {}
    for r in results:
        if r.appended:
            for row in r.rows.select("unique_id").distinct().collect():
                want_ids[(r.layer, row.unique_id)] = True
    assert set(got) == set(want_ids)
    assert all(c == 1 for (layer, _), c in got.items() if layer != "serving")
    serving_rows = sum(c for (layer, _), c in got.items() if layer == "serving")
    assert serving_rows == [r.appended for r in results if r.layer == "serving"][0]


def test_first_sightings_and_yield_sum_to_bronze_load(spark):
    data_dir = scale_dir("sf0.01")
    appended = pipeline.load_bronze(spark, data_dir).count()
    hourly = streams.stream_first_sightings_hourly(spark, data_dir)
    assert hourly.agg(F.sum("new_ids")).first()[0] == appended
    yields = streams.stream_poll_yield(spark, data_dir)
    assert yields.agg(F.sum("new_items")).first()[0] == appended
    polls = duck(data_dir).execute(
        "SELECT count(DISTINCT poll_id) FROM feed_polls WHERE body IS NOT NULL AND http_status BETWEEN 200 AND 299"
    ).fetchone()[0]
    assert yields.count() == polls


def test_item_landing_replay_adds_nothing(spark, tmp_path):
    from newslake.streaming import landing

    data_dir = scale_dir("sf0.01")
    out = str(tmp_path / "landed")
    for checkpoint in ("ck1", "ck2"):
        stream = poll_stream(spark, data_dir, glob="feed_polls.parquet")
        landing.start_item_landing(spark, stream, out, str(tmp_path / checkpoint)).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.groupBy("poll_id", "entry_pos").count().where("count > 1").isEmpty()
    assert landing.landed_polls(landed).count() == duck(data_dir).execute(
        "SELECT count(DISTINCT poll_id) FROM feed_polls WHERE body IS NOT NULL AND http_status BETWEEN 200 AND 299"
    ).fetchone()[0]


def test_hourly_windows_do_not_depend_on_session_zone(spark):
    from newslake.streaming import landing

    # Sightings made up for the test, half an hour apart around a UTC hour.
    items = spark.createDataFrame(
        [(1, 0, "wire", "2024-01-01 10:10:00", "a"), (2, 0, "wire", "2024-01-01 10:40:00", "b")],
        "poll_id bigint, entry_pos int, source string, fetched_at string, unique_id string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = landing.first_sightings_hourly(items, None).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.window_start, r.new_ids) for r in rows] == [(rows[0].window_start, 2)]


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """Tables stored as folders of several files; their polls and stories are made up for the test."""
    root, rows = str(tmp_path_factory.mktemp("folders")), []
    for i, source in enumerate(("wire_a", "wire_b", "wire_c", "wire_a")):
        body = f"<rss><item><title>Common</title></item><item><title>Story {i % 3}</title></item></rss>"
        rows.append((i, source, "u", dt.datetime(2024, 1, 1, 5 + i), 200, 1 + i % 2, None, None, bytearray(body.encode())))
    spark.createDataFrame(rows, POLL_SCHEMA).repartition(3).write.parquet(f"{root}/feed_polls.parquet")
    stories = [(str(i), dt.datetime(2024, 1, 1, 5), "Positive", 0.5 + i / 10) for i in range(4)]
    gold = spark.createDataFrame(stories, "unique_id string, pub_date timestamp, sentiment string, score double")
    gold.repartition(3).write.parquet(f"{root}/gold_entries.parquet")
    return root


def test_breaking_headlines_of_a_folder_of_polls(spark, folder_tables):
    assert [tuple(r) for r in streams.stream_breaking_headlines(spark, folder_tables).collect()] == [
        ("Common", dt.datetime(2024, 1, 1, 7), 3, "wire_a")
    ]


def test_news_stream_of_a_folder_of_polls(spark, folder_tables):
    appended = streams.news_stream(spark, folder_tables)
    # Each of the three sources has "Common" and one story of its own.
    assert appended.where("layer = 'bronze'").count() == 6


def test_feed_health_of_a_folder_of_polls(spark, folder_tables):
    rows = streams.stream_feed_health(spark, folder_tables).orderBy("window_start").collect()
    assert [(r.source, r.window_start.hour, r.polls, r.failed, r.retried) for r in rows] == [
        ("wire_a", 5, 1, 0, 0), ("wire_b", 6, 1, 0, 1), ("wire_c", 7, 1, 0, 0), ("wire_a", 8, 1, 0, 1)
    ]


def test_first_sightings_of_a_folder_of_polls(spark, folder_tables):
    rows = streams.stream_first_sightings_hourly(spark, folder_tables).orderBy("window_start").collect()
    assert [(r.source, r.window_start.hour, r.new_ids) for r in rows] == [("wire_a", 5, 2), ("wire_b", 6, 2), ("wire_c", 7, 2)]


def test_poll_yield_of_a_folder_of_polls(spark, folder_tables):
    rows = streams.stream_poll_yield(spark, folder_tables).orderBy("poll_id").collect()
    assert [(r.poll_id, r.items, r.new_items) for r in rows] == [(0, 2, 2), (1, 2, 2), (2, 2, 2), (3, 2, 0)]


def test_sliding_sentiment_of_a_folder_of_stories(spark, folder_tables):
    rows = streams.stream_sentiment_sliding(spark, folder_tables).orderBy("window_start").collect()
    starts = [dt.datetime(2023, 12, 31, 6) + dt.timedelta(hours=6 * k) for k in range(4)]
    assert [(r.window_start, r.sentiment, r.rows, round(r.mean_score, 9)) for r in rows] == [(t, "positive", 4, 0.65) for t in starts]
