"""Pipeline stages: reruns add nothing, stages agree with independent rules."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from newslake.functions.sentiment import LexiconScorer
from newslake.plans import pipeline as jobs
from newslake.plans.reports import PUB_DATE_SQL
from newslake.sources.tables import table_path
from tests import brute
from tests.conftest import assert_same_rows, duck, scale_dir

# A scorer made up for the test: one positive and one negative word.
TEST_SCORER = LexiconScorer(["good"], ["bad"])


def lake(spark, tmp_path, data_dir=None):
    return jobs.Lake.at(str(tmp_path / "lake"), legacy_dir=data_dir)


def made_up_polls(spark, batches):
    # Polls made up for the test: each batch is (poll_id, fetched_at, titles).
    rows = []
    for poll_id, fetched_at, titles in batches:
        items = "".join(f"<item><title>{t}</title><description>about {t}</description></item>" for t in titles)
        body = f"<rss><channel>{items}</channel></rss>".encode()
        rows.append((poll_id, "wire_a", fetched_at, 200, 1, bytearray(body)))
    return spark.createDataFrame(
        rows, "poll_id bigint, source string, fetched_at timestamp, http_status int, attempts int, body binary"
    )


def test_reruns_append_nothing(spark, tmp_path):
    lk = lake(spark, tmp_path)
    t0 = dt.datetime(2024, 1, 1, 5, 0)
    polls = [
        made_up_polls(spark, [(1, t0, ["a", "b", "a"])]),
        made_up_polls(spark, [(2, t0 + dt.timedelta(hours=1), ["b", "c"])]),
        made_up_polls(spark, [(3, t0 + dt.timedelta(hours=2), ["b", "c"])]),
    ]
    appended = []
    for p in polls:
        results = jobs.cycle(spark, p, lk, scorer=TEST_SCORER)
        appended.append([r.appended for r in results])
    assert appended == [[2, 2, 2, 2], [1, 1, 1, 1], [0, 0, 0, 0]]
    bronze = lk.bronze.read(spark)
    assert bronze.count() == 3
    assert bronze.select("unique_id").distinct().count() == 3
    served = lk.serving.read(spark)
    assert served.groupBy("unique_id").count().where("count > 1").isEmpty()


def test_earliest_sighting_wins_within_a_batch(spark, tmp_path):
    lk = lake(spark, tmp_path)
    t0 = dt.datetime(2024, 1, 1, 5, 0)
    polls = made_up_polls(spark, [(7, t0 + dt.timedelta(minutes=30), ["x"]), (8, t0, ["x"])])
    batch = jobs.bronze_stage(spark, polls, lk).rows.collect()
    assert len(batch) == 1
    assert batch[0].load_date_time == t0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_bronze_matches_python(spark, scale):
    data_dir = scale_dir(scale)
    polls = duckdb.sql(
        f"SELECT poll_id, source, fetched_at, http_status, body FROM read_parquet('{table_path(data_dir, 'feed_polls')}')"
    ).fetchall()
    entries, _ = brute.parse_polls(polls)
    held = {
        r[0]
        for r in duckdb.sql(
            f"SELECT unique_id FROM read_parquet('{table_path(data_dir, 'bronze_entries')}')"
        ).fetchall()
    }
    best = {}
    for e in entries:
        if e["unique_id"] in held:
            continue
        key = (brute.utc(e["fetched_at"]), e["poll_id"], e["entry_pos"])
        if e["unique_id"] not in best or key < best[e["unique_id"]][0]:
            best[e["unique_id"]] = (key, e)
    got = {r.unique_id: r for r in jobs.load_bronze(spark, data_dir).collect()}
    assert set(got) == set(best)
    for uid, (key, e) in best.items():
        row = got[uid]
        assert (row.title, row.link, row.summary, row.published) == (e["title"], e["link"], e["summary"], e["published"])
        assert row.load_date_time == key[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_silver_matches_independent_rules(spark, scale):
    data_dir = scale_dir(scale)
    con = duck(data_dir)
    want = {}
    for row in con.execute(
        f"""
        SELECT unique_id, tags, CAST(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP)) AS TIMESTAMPTZ),
               {PUB_DATE_SQL} AS pub_date, CASE WHEN title = 'nan' THEN NULL ELSE title END
        FROM bronze_entries b
        WHERE NOT EXISTS (SELECT 1 FROM silver_entries s WHERE s.unique_id = b.unique_id)
        """
    ).fetchall():
        uid, tags, loaded, pub, title = row
        tags = None if tags == "nan" else tags
        if uid not in want or brute.utc(loaded) < brute.utc(want[uid][1]):
            want[uid] = (tags, loaded, pub, title)
    got = {r.unique_id: r for r in jobs.load_silver(spark, data_dir).collect()}
    assert set(got) == set(want)
    for uid, (tags, loaded, pub, title) in want.items():
        row = got[uid]
        assert row.tags == (tags if tags is not None else "No Tag")
        assert (row.term1, row.term2) == brute.tag_terms(tags)
        assert row.load_date_time == brute.utc(loaded)
        assert row.pub_date == brute.utc(pub)
        assert row.title == title
        assert row.transform_date == dt.date(2024, 4, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_news_matches_sql(spark, scale):
    data_dir = scale_dir(scale)
    assert_same_rows(jobs.publish_news(spark, data_dir), duck(data_dir), jobs.PUBLISH_NEWS_SQL)
    assert_same_rows(jobs.initial_publish(spark, data_dir), duck(data_dir), jobs.INITIAL_PUBLISH_SQL)


def test_load_gold_scores_only_new_ids(spark):
    data_dir = scale_dir("sf0.01")
    rows = jobs.load_gold(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(
        "SELECT count(DISTINCT unique_id) FROM silver_entries s "
        "WHERE NOT EXISTS (SELECT 1 FROM gold_entries g WHERE g.unique_id = s.unique_id)"
    ).fetchone()[0]
    assert rows.count() == want
    assert rows.select("unique_id").distinct().count() == want
    bad = rows.where(
        (F.col("text_for_analysis").isNotNull() & ~F.col("sentiment").isin("positive", "negative", "neutral"))
        | (F.col("score") < 1 / 3 - 1e-9)
        | (F.col("score") > 1)
    )
    assert bad.isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_until_stable_ends_with_empty_run(spark, scale):
    rows = jobs.run_until_stable(spark, scale_dir(scale)).collect()
    last = max(r.run for r in rows)
    assert last == 2
    assert all(r.rows_appended == 0 for r in rows if r.run == last)
    first = {r.layer: r.rows_appended for r in rows if r.run == 1}
    assert first["bronze"] == jobs.load_bronze(spark, scale_dir(scale)).count()


def test_a_run_without_healing_moves_only_its_own_rows(spark, tmp_path, monkeypatch):
    lk = lake(spark, tmp_path)
    t0 = dt.datetime(2024, 1, 1, 5, 0)
    jobs.bronze_stage(spark, made_up_polls(spark, [(1, t0, ["left over"])]), lk)
    jobs.cycle(spark, made_up_polls(spark, [(2, t0, ["a"])]), lk, scorer=TEST_SCORER)
    assert lk.serving.read(spark).count() == 2

    def whole_layer(*args):
        raise AssertionError("compares whole layers")

    monkeypatch.setattr(type(lk.bronze), "pending", whole_layer)
    for titles, appended in ((["a", "b", "c"], 2), (["a"], 0)):
        results = jobs.cycle(spark, made_up_polls(spark, [(3, t0, titles)]), lk, scorer=TEST_SCORER, heal=False)
        assert [r.appended for r in results] == [appended] * 4
    served = lk.serving.read(spark)
    assert sorted(r.title for r in served.collect()) == ["a", "b", "c", "left over"]
    assert served.where("sentiment IS NULL OR load_date IS NULL").isEmpty()
