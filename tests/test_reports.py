"""Report jobs agree with SQL stating their answers, or with a brute-force Python rule."""

import ast
import collections

import duckdb
import pytest

from newslake.plans import reports as jobs
from newslake.sources.tables import table_path
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (jobs.layer_reconciliation, jobs.LAYER_RECONCILIATION_SQL),
    (jobs.duplicate_ids_report, jobs.DUPLICATE_IDS_REPORT_SQL),
    (jobs.feed_health, jobs.FEED_HEALTH_SQL),
    (jobs.stale_feeds, jobs.STALE_FEEDS_SQL),
    (jobs.registry_check, jobs.REGISTRY_CHECK_SQL),
    (jobs.cross_source_headlines, jobs.CROSS_SOURCE_HEADLINES_SQL),
    (jobs.headline_id_collisions, jobs.HEADLINE_ID_COLLISIONS_SQL),
    (jobs.summary_fallback_rate, jobs.SUMMARY_FALLBACK_RATE_SQL),
    (jobs.load_run_metrics, jobs.LOAD_RUN_METRICS_SQL),
    (jobs.late_entries, jobs.LATE_ENTRIES_SQL),
    (jobs.unparseable_dates, jobs.UNPARSEABLE_DATES_SQL),
    (jobs.republished_stories, jobs.REPUBLISHED_STORIES_SQL),
    (jobs.poll_schedule_adherence, jobs.POLL_SCHEDULE_ADHERENCE_SQL),
    (jobs.feed_language_mismatch, jobs.FEED_LANGUAGE_MISMATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def python_terms(text):
    """Brute-force tag rule with the Python literal parser."""
    if text is None:
        return None, None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None, None
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None, None
    terms = [v["term"] for v in value if "term" in v]
    return (terms[0] if terms else None, terms[1] if len(terms) > 1 else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_malformed_tags_brute_force(spark, scale):
    data_dir = scale_dir(scale)
    rows = duckdb.sql(f"SELECT tags, source FROM read_parquet('{table_path(data_dir, 'bronze_entries')}')").fetchall()
    counts, sources = collections.Counter(), collections.defaultdict(set)
    for tags, source in rows:
        if tags is None or tags in ("nan", "No Tag") or tags.replace(" ", "") == "[]":
            continue
        if python_terms(tags) == (None, None):
            counts[tags] += 1
            sources[tags].add(source)
    want = sorted((t, n, len(sources[t])) for t, n in counts.items())
    got = sorted(tuple(r) for r in jobs.malformed_tags(spark, data_dir).collect())
    assert got == want


def test_feed_freshness_within_rank_error(spark):
    import math

    data_dir = scale_dir("sf0.01")
    con = duck(data_dir)
    delays = {}
    for source, hour, delay in con.execute(
        f"""
        WITH first AS (
          SELECT unique_id, arg_min(source, CAST(load_date_time AS TIMESTAMP)) AS source,
                 arg_min(published, CAST(load_date_time AS TIMESTAMP)) AS published,
                 min(timezone('Asia/Kolkata', CAST(load_date_time AS TIMESTAMP))) AS loaded
          FROM bronze_entries GROUP BY unique_id),
        p AS (SELECT source, loaded, {jobs.PUB_DATE_SQL} AS pub FROM first)
        SELECT source, hour(timezone('Asia/Kolkata', pub)), (epoch_us(loaded) - epoch_us(pub)) / 60000000.0
        FROM p WHERE pub IS NOT NULL"""
    ).fetchall():
        delays.setdefault((source, hour), []).append(delay)
    rows = jobs.feed_freshness_by_hour(spark, data_dir).collect()
    assert {(r.source, r.hour) for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[(r.source, r.hour)])
        assert r.stories == len(values)
        for q, est in ((0.5, r.median_delay_minutes), (0.9, r.p90_delay_minutes)):
            n = len(values)
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-9 <= est <= hi + 1e-9
