"""Dashboard jobs agree with the SQL that states their answers on the sample tables."""

import pytest

from newslake.plans import dashboards as jobs
from tests.conftest import assert_same_rows, duck, rows_of_spark, scale_dir

CASES = [
    (jobs.sentiment_distribution, jobs.SENTIMENT_DISTRIBUTION_SQL),
    (jobs.headlines_per_source, jobs.HEADLINES_PER_SOURCE_SQL),
    (jobs.top_stories, jobs.TOP_STORIES_SQL),
    (jobs.daily_headline_trend, jobs.DAILY_HEADLINE_TREND_SQL),
    (jobs.top_stories_per_source, jobs.TOP_STORIES_PER_SOURCE_SQL),
    (jobs.sentiment_by_source, jobs.SENTIMENT_BY_SOURCE_SQL),
    (jobs.daily_sentiment_trend, jobs.DAILY_SENTIMENT_TREND_SQL),
    (jobs.top_terms, jobs.TOP_TERMS_SQL),
    (jobs.term_daily_trend, jobs.TERM_DAILY_TREND_SQL),
    (jobs.term_sentiment_mix, jobs.TERM_SENTIMENT_MIX_SQL),
    (jobs.hourly_headlines, jobs.HOURLY_HEADLINES_SQL),
    (jobs.headlines_per_author, jobs.HEADLINES_PER_AUTHOR_SQL),
    (jobs.source_daily_headlines, jobs.SOURCE_DAILY_HEADLINES_SQL),
    (jobs.negative_share_weekly, jobs.NEGATIVE_SHARE_WEEKLY_SQL),
    (jobs.future_dated_entries, jobs.FUTURE_DATED_ENTRIES_SQL),
    (jobs.sentiment_by_language, jobs.SENTIMENT_BY_LANGUAGE_SQL),
    (jobs.sentiment_by_author, jobs.SENTIMENT_BY_AUTHOR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_sentiment_distribution_order(spark):
    rows = jobs.sentiment_distribution(spark, scale_dir("sf0.01")).collect()
    counts = [r.cnt for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert all(r.sentiment is None or r.sentiment == r.sentiment.lower() for r in rows)


def test_top_stories_limit_and_order(spark):
    rows = jobs.top_stories(spark, scale_dir("sf0.1")).collect()
    assert len(rows) == 50
    scores = [r.score for r in rows]
    assert scores == sorted(scores, reverse=True)


def test_top_terms_ranks_are_dense(spark):
    rows = rows_of_spark(jobs.top_terms(spark, scale_dir("sf0.01")))
    assert [r[0][1] for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_sentiment_drift(spark, scale):
    data_dir = scale_dir(scale)
    assert_same_rows(jobs.source_sentiment_drift(spark, data_dir), duck(data_dir), jobs.SOURCE_SENTIMENT_DRIFT_SQL)
