"""Dashboard jobs over the serving table, each with DuckDB SQL stating its answer.

The ``*_SQL`` constants state each answer in DuckDB SQL over the same tables
registered as views by name; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import dashboards as ops
from newslake.sources.tables import read_table

AS_OF = "2024-03-06"


def sentiment_distribution(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Serving rows published on ``as_of`` per lower-case label, largest first."""
    return ops.sentiment_distribution(read_table(spark, data_dir, "news_data"), as_of)


SENTIMENT_DISTRIBUTION_SQL = """
SELECT lower(trim(sentiment)) AS sentiment, count(*) AS cnt
FROM news_data WHERE pubDate = DATE '2024-03-06'
GROUP BY 1 ORDER BY cnt DESC, sentiment ASC NULLS FIRST
"""


def headlines_per_source(
    spark: SparkSession, data_dir: str, date_from: str = "2024-02-01", date_to: str = "2024-02-29"
) -> DataFrame:
    """Distinct headlines per source published in a date range, largest first."""
    return ops.headlines_per_source(read_table(spark, data_dir, "news_data"), date_from, date_to)


HEADLINES_PER_SOURCE_SQL = """
SELECT source, count(DISTINCT unique_id) AS headlines
FROM news_data WHERE pubDate BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY source ORDER BY headlines DESC, source
"""


def top_stories(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, sentiment: str = "negative", k: int = 50
) -> DataFrame:
    """The 50 best-scored stories of one label from seven days before ``as_of`` onward."""
    return ops.top_stories(read_table(spark, data_dir, "news_data"), as_of, sentiment, k)


TOP_STORIES_SQL = """
SELECT source, title, link, pub_date, lower(trim(sentiment)) AS sentiment, score
FROM news_data
WHERE pubDate >= DATE '2024-03-06' - 7 AND lower(trim(sentiment)) = 'negative' AND score IS NOT NULL
ORDER BY score DESC, unique_id ASC LIMIT 50
"""


def daily_headline_trend(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows per publication day from thirty days before ``as_of`` onward."""
    return ops.daily_headline_trend(read_table(spark, data_dir, "news_data"), as_of)


DAILY_HEADLINE_TREND_SQL = """
SELECT pubDate, count(*) AS headlines FROM news_data
WHERE pubDate >= DATE '2024-03-06' - 30 GROUP BY pubDate ORDER BY pubDate
"""


def top_stories_per_source(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, sentiment: str = "positive", n: int = 10
) -> DataFrame:
    """Each source's ten best-scored stories of one label over the last seven days."""
    return ops.top_stories_per_source(read_table(spark, data_dir, "news_data"), as_of, sentiment, n)


TOP_STORIES_PER_SOURCE_SQL = """
SELECT source, rank, unique_id, title, score FROM (
  SELECT source, unique_id, title, score,
         row_number() OVER (PARTITION BY source ORDER BY score DESC, unique_id, load_date_time) AS rank
  FROM news_data
  WHERE pubDate BETWEEN DATE '2024-03-06' - 7 AND DATE '2024-03-06'
    AND lower(trim(sentiment)) = 'positive' AND score IS NOT NULL)
WHERE rank <= 10
"""


def sentiment_by_source(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each source's label mix over the thirty days up to ``as_of``."""
    return ops.sentiment_by_source(read_table(spark, data_dir, "news_data"), as_of)


SENTIMENT_BY_SOURCE_SQL = """
SELECT source, sentiment, rows, rows / sum(rows) OVER (PARTITION BY source) AS share FROM (
  SELECT source, lower(trim(sentiment)) AS sentiment, count(*) AS rows FROM news_data
  WHERE pubDate BETWEEN DATE '2024-03-06' - 30 AND DATE '2024-03-06' GROUP BY 1, 2)
"""


def daily_sentiment_trend(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stories and mean confidence per day and label over the last thirty days."""
    return ops.daily_sentiment_trend(read_table(spark, data_dir, "news_data"), as_of)


DAILY_SENTIMENT_TREND_SQL = """
SELECT pubDate, lower(trim(sentiment)) AS sentiment, count(*) AS rows, avg(score) AS mean_score
FROM news_data
WHERE pubDate BETWEEN DATE '2024-03-06' - 30 AND DATE '2024-03-06' AND sentiment IS NOT NULL
GROUP BY 1, 2
"""


def top_terms(spark: SparkSession, data_dir: str, as_of: str = AS_OF, k: int = 20) -> DataFrame:
    """The twenty tag terms most mentioned in stories of the last seven days."""
    return ops.top_terms(read_table(spark, data_dir, "news_data"), as_of, k)


_TERMS_CTE = """
WITH mentions AS (
  SELECT term1 AS term, pubDate, sentiment FROM news_data WHERE term1 IS NOT NULL
  UNION ALL
  SELECT term2 AS term, pubDate, sentiment FROM news_data WHERE term2 IS NOT NULL)
"""

TOP_TERMS_SQL = _TERMS_CTE + """
SELECT row_number() OVER (ORDER BY mentions DESC, term) AS rank, term, mentions FROM (
  SELECT term, count(*) AS mentions FROM mentions
  WHERE pubDate BETWEEN DATE '2024-03-06' - 7 AND DATE '2024-03-06' GROUP BY term)
ORDER BY mentions DESC, term LIMIT 20
"""


def term_daily_trend(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily mentions of every tag term over the thirty days up to ``as_of``."""
    return ops.term_daily_trend(read_table(spark, data_dir, "news_data"), as_of)


TERM_DAILY_TREND_SQL = _TERMS_CTE + """
SELECT term, pubDate, count(*) AS mentions FROM mentions
WHERE pubDate BETWEEN DATE '2024-03-06' - 30 AND DATE '2024-03-06' GROUP BY term, pubDate
"""


def term_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each tag term splits across labels over the whole serving table."""
    return ops.term_sentiment_mix(read_table(spark, data_dir, "news_data"))


TERM_SENTIMENT_MIX_SQL = _TERMS_CTE + """
SELECT term, sentiment, mentions, mentions / sum(mentions) OVER (PARTITION BY term) AS share FROM (
  SELECT term, lower(trim(sentiment)) AS sentiment, count(*) AS mentions FROM mentions GROUP BY 1, 2)
"""


def hourly_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication volume by Asia/Kolkata hour of day."""
    return ops.hourly_headlines(read_table(spark, data_dir, "news_data"))


HOURLY_HEADLINES_SQL = """
SELECT CAST(hour(timezone('Asia/Kolkata', pub_date)) AS INTEGER) AS hour,
       count(DISTINCT unique_id) AS headlines, count(*) AS rows
FROM news_data WHERE pub_date IS NOT NULL GROUP BY 1
"""


def headlines_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headlines per source and byline."""
    return ops.headlines_per_author(read_table(spark, data_dir, "news_data"))


HEADLINES_PER_AUTHOR_SQL = """
SELECT source, trim(author) AS author, count(DISTINCT unique_id) AS headlines, min(pub_date) AS first_pub
FROM news_data WHERE author IS NOT NULL AND author <> 'nan' GROUP BY 1, 2
"""


def source_daily_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headlines per source and publication day, with a running total."""
    return ops.source_daily_headlines(read_table(spark, data_dir, "news_data"))


SOURCE_DAILY_HEADLINES_SQL = """
SELECT source, pubDate, headlines,
       sum(headlines) OVER (PARTITION BY source ORDER BY pubDate ROWS UNBOUNDED PRECEDING) AS cumulative
FROM (SELECT source, pubDate, count(DISTINCT unique_id) AS headlines FROM news_data
      WHERE pubDate IS NOT NULL GROUP BY 1, 2)
"""


def negative_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's weekly share of negative stories and its change."""
    return ops.negative_share_weekly(read_table(spark, data_dir, "news_data"))


NEGATIVE_SHARE_WEEKLY_SQL = """
WITH w AS (
  SELECT source, CAST(date_trunc('week', pubDate) AS DATE) AS week, count(*) AS rows,
         count(*) FILTER (WHERE lower(trim(sentiment)) = 'negative') AS negative
  FROM news_data WHERE pubDate IS NOT NULL GROUP BY 1, 2)
SELECT a.source, a.week, a.rows, a.negative, a.negative / a.rows AS share,
       a.negative / a.rows - b.negative / b.rows AS change
FROM w a LEFT JOIN w b ON a.source = b.source AND b.week = a.week - 7
"""


def future_dated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows whose publication day lies after their load day."""
    return ops.future_dated_entries(read_table(spark, data_dir, "news_data"))


FUTURE_DATED_ENTRIES_SQL = """
SELECT DISTINCT unique_id, source, title, pubDate, load_date,
       CAST(pubDate - load_date AS INTEGER) AS days_ahead
FROM news_data WHERE pubDate IS NOT NULL AND pubDate > load_date
"""


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix of published stories by the registered language of their feed."""
    return ops.sentiment_by_language(read_table(spark, data_dir, "news_data"), read_table(spark, data_dir, "feeds"))


SENTIMENT_BY_LANGUAGE_SQL = """
SELECT lang, sentiment, rows, stories, rows / sum(rows) OVER (PARTITION BY lang) AS share FROM (
  SELECT f.lang, lower(trim(n.sentiment)) AS sentiment, count(*) AS rows, count(DISTINCT n.unique_id) AS stories
  FROM news_data n JOIN feeds f ON n.source = f.source GROUP BY 1, 2)
"""


def source_sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and week, each label's share and its change from the week before."""
    return ops.source_sentiment_drift(read_table(spark, data_dir, "news_data"))


SOURCE_SENTIMENT_DRIFT_SQL = """
WITH c AS (
  SELECT source, CAST(date_trunc('week', pubDate) AS DATE) AS week, lower(trim(sentiment)) AS sentiment,
         count(*) AS rows
  FROM news_data WHERE pubDate IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, rows / sum(rows) OVER (PARTITION BY source, week) AS share FROM c),
weeks AS (SELECT DISTINCT source, week FROM c)
SELECT a.source, a.week, a.sentiment, a.rows, a.share,
       CASE WHEN p.week IS NOT NULL THEN a.share - coalesce(b.share, 0) END AS change
FROM w a
LEFT JOIN w b ON b.source = a.source AND b.week = a.week - 7 AND b.sentiment IS NOT DISTINCT FROM a.sentiment
LEFT JOIN weeks p ON p.source = a.source AND p.week = a.week - 7
"""


def sentiment_by_author(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each byline's label mix over the thirty days up to ``as_of``."""
    return ops.sentiment_by_author(read_table(spark, data_dir, "news_data"), as_of)


SENTIMENT_BY_AUTHOR_SQL = """
SELECT source, author, sentiment, rows, rows / sum(rows) OVER (PARTITION BY source, author) AS share FROM (
  SELECT source, trim(author) AS author, lower(trim(sentiment)) AS sentiment, count(*) AS rows FROM news_data
  WHERE pubDate BETWEEN DATE '2024-03-06' - 30 AND DATE '2024-03-06' AND author IS NOT NULL AND author <> 'nan'
  GROUP BY 1, 2, 3)
"""
