"""Data-quality and operations report jobs, with DuckDB SQL stating the answer where SQL can."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import reports as ops
from newslake.sources.tables import read_table

LAYER_TABLES = {"bronze": "bronze_entries", "silver": "silver_entries", "gold": "gold_entries", "serving": "news_data"}

# DuckDB form of the publication-time rule, over a column named ``published``.
PUB_DATE_SQL = """
CASE WHEN published IS NULL OR trim(published) = 'nan' THEN NULL ELSE coalesce(
  try_strptime(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(trim(published), '^[A-Za-z]+,\\s*', ''),
      '\\s(GMT|UTC|UT|Z)$', ' +0000'), '\\sIST$', ' +0530'), '\\s([+-]\\d\\d):(\\d\\d)$', ' \\1\\2'), '^\\s+', ''),
    ['%d %b %Y %H:%M:%S %z', '%d %b %Y %H:%M %z', '%B %d, %Y %H:%M %z', '%B %d, %Y %H:%M:%S %z']),
  CASE WHEN regexp_matches(trim(published), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})$')
       THEN try_cast(trim(published) AS TIMESTAMPTZ) END,
  CASE WHEN regexp_matches(trim(published), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?$')
       THEN timezone('Asia/Kolkata', try_cast(trim(published) AS TIMESTAMP)) END) END
"""


def _layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {layer: read_table(spark, data_dir, table) for layer, table in LAYER_TABLES.items()}


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids pending for, and orphaned in, each pair of adjacent layers."""
    return ops.layer_reconciliation(_layers(spark, data_dir))


LAYER_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT DISTINCT 'bronze' AS layer, unique_id FROM bronze_entries WHERE unique_id IS NOT NULL UNION ALL
  SELECT DISTINCT 'silver', unique_id FROM silver_entries WHERE unique_id IS NOT NULL UNION ALL
  SELECT DISTINCT 'gold', unique_id FROM gold_entries WHERE unique_id IS NOT NULL UNION ALL
  SELECT DISTINCT 'serving', unique_id FROM news_data WHERE unique_id IS NOT NULL),
pairs(upstream, downstream) AS (VALUES ('bronze', 'silver'), ('silver', 'gold'), ('gold', 'serving'))
SELECT upstream, downstream,
  (SELECT count(*) FROM ids WHERE layer = upstream) AS upstream_ids,
  (SELECT count(*) FROM ids WHERE layer = downstream) AS downstream_ids,
  (SELECT count(*) FROM ids u WHERE u.layer = upstream
     AND NOT EXISTS (SELECT 1 FROM ids d WHERE d.layer = downstream AND d.unique_id = u.unique_id)) AS pending,
  (SELECT count(*) FROM ids d WHERE d.layer = downstream
     AND NOT EXISTS (SELECT 1 FROM ids u WHERE u.layer = upstream AND u.unique_id = d.unique_id)) AS orphans
FROM pairs
"""


def duplicate_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id stored more than once in a layer, with copies and variants."""
    return ops.duplicate_ids_report(_layers(spark, data_dir))


DUPLICATE_IDS_REPORT_SQL = """
SELECT 'bronze' AS layer, unique_id, count(*) AS copies, count(DISTINCT t) AS variants,
       min(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS first_load,
       max(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS last_load
FROM bronze_entries t GROUP BY unique_id HAVING count(*) >= 2
UNION ALL
SELECT 'silver', unique_id, count(*), count(DISTINCT t), min(load_date_time), max(load_date_time)
FROM silver_entries t GROUP BY unique_id HAVING count(*) >= 2
UNION ALL
SELECT 'gold', unique_id, count(*), count(DISTINCT t), min(load_date_time), max(load_date_time)
FROM gold_entries t GROUP BY unique_id HAVING count(*) >= 2
UNION ALL
SELECT 'serving', unique_id, count(*), count(DISTINCT t), min(load_date_time), max(load_date_time)
FROM news_data t GROUP BY unique_id HAVING count(*) >= 2
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered feed: polls, failures, retries, last success and error rate."""
    return ops.feed_health(read_table(spark, data_dir, "feeds"), read_table(spark, data_dir, "feed_polls"))


FEED_HEALTH_SQL = """
WITH p AS (SELECT DISTINCT poll_id, source, fetched_at, http_status, attempts FROM feed_polls),
s AS (
  SELECT source, count(*) AS polls,
         count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
         count(*) FILTER (WHERE attempts > 1) AS retried,
         max(fetched_at) FILTER (WHERE http_status BETWEEN 200 AND 299) AS last_success
  FROM p GROUP BY source)
SELECT f.source, coalesce(s.polls, 0) AS polls, coalesce(s.failed, 0) AS failed,
       coalesce(s.retried, 0) AS retried, s.last_success,
       CASE WHEN coalesce(s.polls, 0) > 0 THEN s.failed / s.polls END AS error_rate
FROM feeds f LEFT JOIN s ON f.source = s.source
"""


def stale_feeds(spark: SparkSession, data_dir: str, as_of_ts: str = "2024-03-31 17:00:00+00:00") -> DataFrame:
    """Active feeds with no successful poll in the 24 hours before ``as_of_ts``."""
    return ops.stale_feeds(read_table(spark, data_dir, "feeds"), read_table(spark, data_dir, "feed_polls"), as_of_ts)


STALE_FEEDS_SQL = """
WITH s AS (
  SELECT source, max(fetched_at) AS last_success FROM feed_polls
  WHERE http_status BETWEEN 200 AND 299 AND fetched_at <= TIMESTAMPTZ '2024-03-31 17:00:00+00'
  GROUP BY source)
SELECT f.source, f.url, s.last_success FROM feeds f LEFT JOIN s ON f.source = s.source
WHERE f.active AND (s.last_success IS NULL
                    OR s.last_success < TIMESTAMPTZ '2024-03-31 17:00:00+00' - INTERVAL 24 HOURS)
"""


def registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry addresses with edge blanks, without https, or shared by several feeds."""
    return ops.registry_check(read_table(spark, data_dir, "feeds"))


REGISTRY_CHECK_SQL = """
SELECT source, url, issue FROM (
  SELECT source, url, CASE
    WHEN url <> trim(url) THEN 'blank'
    WHEN NOT starts_with(url, 'https://') THEN 'not_https'
    WHEN count(*) OVER (PARTITION BY regexp_replace(lower(trim(url)), '^[a-z][a-z0-9+.\\-]*://', '')) > 1
      THEN 'shared' END AS issue
  FROM feeds)
WHERE issue IS NOT NULL
"""


def cross_source_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines carried by two or more sources."""
    return ops.cross_source_headlines(read_table(spark, data_dir, "bronze_entries"))


CROSS_SOURCE_HEADLINES_SQL = """
SELECT trim(title, ' ') AS title, count(DISTINCT source) AS sources, count(DISTINCT unique_id) AS ids,
       min(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS first_load
FROM bronze_entries
WHERE title IS NOT NULL AND trim(title, ' ') NOT IN ('', 'nan')
GROUP BY 1 HAVING count(DISTINCT source) >= 2
"""


def headline_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids shared by different stories of one source because the headline repeated."""
    return ops.headline_id_collisions(read_table(spark, data_dir, "bronze_entries"))


HEADLINE_ID_COLLISIONS_SQL = """
SELECT unique_id, min(source) AS source, min(title) AS title,
       count(DISTINCT link) AS links, count(*) AS rows
FROM bronze_entries GROUP BY unique_id HAVING count(DISTINCT link) >= 2
"""


def summary_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how often the headline replaces the summary as sentiment input."""
    return ops.summary_fallback_rate(read_table(spark, data_dir, "gold_entries"))


SUMMARY_FALLBACK_RATE_SQL = """
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE summary IS NULL OR summary = '' OR contains(summary, 'href')) AS fallbacks,
       fallbacks / rows AS share
FROM gold_entries GROUP BY source
"""


def load_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids landed in bronze per scheduled run and source."""
    return ops.load_run_metrics(read_table(spark, data_dir, "bronze_entries"))


LOAD_RUN_METRICS_SQL = """
SELECT timezone('Asia/Kolkata', time_bucket(INTERVAL 30 MINUTES, CAST(load_date_time AS TIMESTAMP))) AS run_start,
       source, count(*) AS rows, count(DISTINCT unique_id) AS ids
FROM bronze_entries GROUP BY 1, 2
"""


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication day, stories that reached bronze only after that day."""
    return ops.late_entries(read_table(spark, data_dir, "bronze_entries"))


LATE_ENTRIES_SQL = """
WITH first AS (
  SELECT unique_id, arg_min(published, CAST(load_date_time AS TIMESTAMP)) AS published,
         min(CAST(load_date_time AS TIMESTAMP)) AS loaded
  FROM bronze_entries GROUP BY unique_id),
days AS (
  SELECT CAST(timezone('Asia/Kolkata', """ + PUB_DATE_SQL + """) AS DATE) AS pub_day,
         CAST(loaded AS DATE) AS load_day FROM first)
SELECT pub_day, count(*) AS entries, count(*) FILTER (WHERE load_day > pub_day) AS late,
       max(load_day - pub_day) AS max_delay_days
FROM days WHERE pub_day IS NOT NULL GROUP BY pub_day
"""


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication texts in bronze that yield no instant."""
    return ops.unparseable_dates(read_table(spark, data_dir, "bronze_entries"))


UNPARSEABLE_DATES_SQL = """
SELECT published, count(*) AS rows, count(DISTINCT source) AS sources FROM bronze_entries
WHERE (""" + PUB_DATE_SQL + """) IS NULL GROUP BY published
"""


def malformed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag texts in bronze that hold content but give no tag terms."""
    return ops.malformed_tags(read_table(spark, data_dir, "bronze_entries"))


def feed_freshness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and local publication hour, approximate median and p90 delay to landing."""
    return ops.feed_freshness_by_hour(read_table(spark, data_dir, "bronze_entries"))


def republished_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that reappear in one source under two or more headlines."""
    return ops.republished_stories(read_table(spark, data_dir, "bronze_entries"))


REPUBLISHED_STORIES_SQL = """
SELECT source, link, count(DISTINCT title) AS titles, count(DISTINCT unique_id) AS ids,
       min(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS first_load,
       max(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS last_load
FROM bronze_entries WHERE link IS NOT NULL AND link NOT IN ('', 'nan')
GROUP BY source, link HAVING count(DISTINCT title) >= 2
"""


def poll_schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the share of polls started within five minutes of a scheduled half-hour slot."""
    return ops.poll_schedule_adherence(read_table(spark, data_dir, "feed_polls"))


POLL_SCHEDULE_ADHERENCE_SQL = """
WITH p AS (
  SELECT DISTINCT poll_id, source, timezone('Asia/Kolkata', fetched_at) AS wall FROM feed_polls),
m AS (SELECT source, hour(wall) * 60 + minute(wall) AS mod FROM p)
SELECT source, count(*) AS polls,
       count(*) FILTER (WHERE mod BETWEEN 600 AND 1354 AND (mod - 600) % 30 < 5) AS on_schedule,
       on_schedule / polls AS share
FROM m GROUP BY source
"""


def feed_language_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, stories whose headline script differs from the feed's registered language."""
    return ops.feed_language_mismatch(read_table(spark, data_dir, "bronze_entries"), read_table(spark, data_dir, "feeds"))


FEED_LANGUAGE_MISMATCH_SQL = """
WITH r AS (
  SELECT b.source, f.lang, b.unique_id,
         CASE WHEN regexp_matches(b.title, '[\\x{0900}-\\x{097F}]') THEN 'Devanagari'
              WHEN regexp_matches(b.title, '[\\x{0B80}-\\x{0BFF}]') THEN 'Tamil'
              WHEN regexp_matches(b.title, '[A-Za-z]') THEN 'Latin' END AS script,
         CASE f.lang WHEN 'en' THEN 'Latin' WHEN 'hi' THEN 'Devanagari' WHEN 'mr' THEN 'Devanagari'
                     WHEN 'ta' THEN 'Tamil' END AS expected
  FROM bronze_entries b JOIN feeds f ON b.source = f.source WHERE f.lang IS NOT NULL)
SELECT source, lang, count(DISTINCT unique_id) AS stories,
       count(DISTINCT unique_id) FILTER (WHERE script IS NOT NULL AND script IS DISTINCT FROM expected) AS mismatched,
       mismatched / stories AS share
FROM r GROUP BY source, lang
"""
