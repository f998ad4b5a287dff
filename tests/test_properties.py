"""Property tests: column rules against plain-Python rules on generated text, and layer invariants."""

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslake.functions.identity import stable_id
from newslake.plans import dashboard_sql, pipeline
from newslake.plans.dashboards import headlines_per_source, top_stories
from newslake.operators import dashboards
from newslake.sources.tables import read_table
from tests.conftest import rows_of_spark, scale_dir

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
value = st.one_of(st.none(), text, st.integers(-5, 5), st.booleans())
element = st.one_of(
    st.dictionaries(st.sampled_from(["term", "scheme", "label", "x"]), st.one_of(st.none(), text), max_size=3),
    text,
    st.none(),
)
tag_lists = st.one_of(st.lists(element, max_size=4), st.dictionaries(st.just("term"), text, max_size=1), value)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), text), text), min_size=1, max_size=30))
def test_stable_id_matches_hashlib(spark, pairs):
    df = spark.createDataFrame(pairs, "title string, source string")
    got = [r[0] for r in df.select(stable_id("title", "source")).collect()]
    want = [hashlib.sha256(f"{'nan' if t is None else t}{s}".encode()).hexdigest() for t, s in pairs]
    assert got == want


def test_sql_dashboards_equal_dataframe_dashboards(spark):
    data_dir = scale_dir("sf0.01")
    news = read_table(spark, data_dir, "news_data")
    a = dashboard_sql.run(spark, news, dashboard_sql.HEADLINES_PER_SOURCE,
                          date_from=dt.date(2024, 2, 1), date_to=dt.date(2024, 2, 29))
    assert rows_of_spark(a) == rows_of_spark(headlines_per_source(spark, data_dir))
    b = dashboard_sql.run(spark, news, dashboard_sql.TOP_STORIES, as_of=dt.date(2024, 3, 6), sentiment="negative")
    assert rows_of_spark(b) == rows_of_spark(top_stories(spark, data_dir))
    c = dashboard_sql.run(spark, news, dashboard_sql.DAILY_HEADLINE_TREND, as_of=dt.date(2024, 3, 6))
    assert rows_of_spark(c) == rows_of_spark(dashboards.daily_headline_trend(news, "2024-03-06"))
    d = dashboard_sql.run(spark, news, dashboard_sql.SENTIMENT_DISTRIBUTION, as_of=dt.date(2024, 3, 6))
    assert rows_of_spark(d) == rows_of_spark(dashboards.sentiment_distribution(news, "2024-03-06"))


def test_crash_between_stages_heals(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    polls = read_table(spark, data_dir, "feed_polls")
    lake = pipeline.Lake.at(str(tmp_path / "lake"), legacy_dir=data_dir)
    # The first run stops after bronze and silver.
    pipeline.bronze_stage(spark, polls, lake)
    pipeline.silver_stage(spark, lake)
    rest = [r.appended for r in pipeline.cycle(spark, polls, lake)]
    assert rest[0] == 0 and rest[1] == 0 and rest[2] > 0 and rest[3] > 0
    again = [r.appended for r in pipeline.cycle(spark, polls, lake)]
    assert again == [0, 0, 0, 0]
    for layer in (lake.bronze, lake.silver, lake.gold):
        appended = spark.read.parquet(layer.root)
        assert appended.groupBy("unique_id").count().where("count > 1").isEmpty()
        held = layer.read(spark).select("unique_id").distinct().count()
        assert held == layer.ids(spark).distinct().count()
    gold_ids = lake.gold.read(spark).select("unique_id")
    assert lake.silver.read(spark).select("unique_id").subtract(gold_ids).isEmpty()


instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instants, min_size=1, max_size=25))
def test_publication_formats_round_trip(spark, moments):
    from newslake.functions.dates import parse_published

    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    rows = []
    for utc in moments:
        aware = utc.replace(tzinfo=dt.timezone.utc)
        local = aware.astimezone(ist)
        rows += [
            (local.strftime("%a, %d %b %Y %H:%M:%S +0530"), utc),
            (local.strftime("%a, %d %b %Y %H:%M:%S IST"), utc),
            (local.strftime("%a, %d %b %Y %H:%M:%S +05:30"), utc),
            (aware.strftime("%a, %d %b %Y %H:%M:%S GMT"), utc),
            (aware.strftime("%d %b %Y %H:%M:%S UTC"), utc),
            (local.strftime("%Y-%m-%dT%H:%M:%S+05:30"), utc),
            (aware.strftime("%Y-%m-%dT%H:%M:%SZ"), utc),
            (local.strftime("%Y-%m-%d %H:%M:%S"), utc),
            (local.strftime("%A, %B %d, %Y %H:%M +0530"), utc.replace(second=0)),
        ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "published string")
    got = [r[0] for r in df.select(parse_published(F.col("published"))).collect()]
    assert got == [u for _, u in rows]
