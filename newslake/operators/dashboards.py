"""Dashboard questions over the serving table (``news_data`` shape).

Every function takes a DataFrame in serving shape and returns the answer as a
DataFrame; nothing is collected.  Date windows follow the dashboards' SQL:
``pubDate >= as_of - n`` is inclusive and, unless stated, has no upper bound.
Labels are compared in lower case because legacy rows hold ``Positive``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake import DEFAULT_TZ
from newslake.functions.dates import local_hour
from newslake.functions.text import lower_label
from newslake.operators.incremental import broadcast_if_small

DateLike = str | dt.date


def _date(value: DateLike) -> Column:
    return F.lit(str(value)).cast("date")


def _since(days: int, as_of: DateLike) -> Column:
    return F.col("pubDate") >= F.date_sub(_date(as_of), days)


def _between(days: int, as_of: DateLike) -> Column:
    return F.col("pubDate").between(F.date_sub(_date(as_of), days), _date(as_of))


def term_mentions(df: DataFrame, *keep: str) -> DataFrame:
    """One row per non-NULL ``term1``/``term2`` value, with the ``keep`` columns."""
    return (
        df.select(*keep, F.explode(F.array("term1", "term2")).alias("term"))
        .where(F.col("term").isNotNull())
    )


def sentiment_distribution(news: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows published on ``as_of`` per lower-case label, largest first."""
    return (
        news.where(F.col("pubDate") == _date(as_of))
        .groupBy(lower_label(F.col("sentiment")).alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_first("sentiment"))
    )


def headlines_per_source(news: DataFrame, date_from: DateLike, date_to: DateLike) -> DataFrame:
    """Distinct ids per source published in ``[date_from, date_to]``, largest first."""
    return (
        news.where(F.col("pubDate").between(_date(date_from), _date(date_to)))
        .groupBy("source")
        .agg(F.count_distinct("unique_id").alias("headlines"))
        .orderBy(F.desc("headlines"), F.asc("source"))
    )


def top_scored(news: DataFrame, as_of: DateLike, sentiment: str, k: int, columns: list[str]) -> DataFrame:
    """The ``k`` highest scores of one label from ``as_of - 7`` onward, ties by id.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge
    of ``k`` rows per task, so no full sort or shuffle of the rows happens.
    """
    label = lower_label(F.col("sentiment"))
    chosen = news.where(_since(7, as_of) & (label == sentiment.lower()) & F.col("score").isNotNull())
    cols = [label.alias("sentiment") if c == "sentiment" else F.col(c) for c in columns]
    extra = [] if "unique_id" in columns else [F.col("unique_id")]
    top = chosen.select(*cols, *extra).orderBy(F.desc("score"), F.asc("unique_id")).limit(k)
    return top.select(*columns)


def top_stories(news: DataFrame, as_of: DateLike, sentiment: str, k: int = 50) -> DataFrame:
    """The ``k`` highest scores of one label from ``as_of - 7`` onward, over all sources."""
    return top_scored(news, as_of, sentiment, k, ["source", "title", "link", "pub_date", "sentiment", "score"])


def sentiment_mix(news: DataFrame) -> DataFrame:
    """Rows per lower-case label over all days."""
    return news.groupBy(lower_label(F.col("sentiment")).alias("sentiment")).agg(F.count(F.lit(1)).alias("cnt"))


def daily_headline_trend(news: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Rows per publication day from ``as_of - days`` onward, oldest first."""
    return (
        news.where(_since(days, as_of))
        .groupBy("pubDate")
        .agg(F.count(F.lit(1)).alias("headlines"))
        .orderBy("pubDate")
    )


def top_stories_per_source(news: DataFrame, as_of: DateLike, sentiment: str, n: int = 10) -> DataFrame:
    """Each source's ``n`` best-scored stories of one label in ``[as_of - 7, as_of]``.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so a source holding a large share of rows ships only ``n`` rows
    per task.
    """
    rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("score"), F.asc("unique_id"), F.asc("load_date_time"))
    )
    return (
        news.where(_between(7, as_of) & (lower_label(F.col("sentiment")) == sentiment.lower()) & F.col("score").isNotNull())
        .select("source", "unique_id", "title", "score", "load_date_time")
        .withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("source", "rank", "unique_id", "title", "score")
    )


def sentiment_by_source(news: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Each source's label mix in ``[as_of - days, as_of]``, as counts and shares."""
    counts = (
        news.where(_between(days, as_of))
        .groupBy("source", lower_label(F.col("sentiment")).alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("rows") / total)


def daily_sentiment_trend(news: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Stories and mean confidence per day and label in ``[as_of - days, as_of]``."""
    return (
        news.where(_between(days, as_of) & F.col("sentiment").isNotNull())
        .groupBy("pubDate", lower_label(F.col("sentiment")).alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"))
    )


def top_terms(news: DataFrame, as_of: DateLike, k: int = 20, days: int = 7) -> DataFrame:
    """The ``k`` most mentioned tag terms in ``[as_of - days, as_of]``."""
    counts = term_mentions(news.where(_between(days, as_of))).groupBy("term").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    top = counts.orderBy(F.desc("mentions"), F.asc("term")).limit(k)
    # The ranking window sees only the k rows left after the top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("mentions"), F.asc("term")))
    return top.select(rank.alias("rank"), "term", "mentions")


def term_daily_trend(news: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Mentions of every tag term per publication day in ``[as_of - days, as_of]``."""
    return (
        term_mentions(news.where(_between(days, as_of)), "pubDate")
        .groupBy("term", "pubDate")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def term_sentiment_mix(news: DataFrame) -> DataFrame:
    """How each tag term's mentions split across lower-case labels."""
    counts = (
        term_mentions(news.select("term1", "term2", lower_label(F.col("sentiment")).alias("sentiment")), "sentiment")
        .groupBy("term", "sentiment")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return counts.withColumn("share", F.col("mentions") / F.sum("mentions").over(Window.partitionBy("term")))


def hourly_headlines(news: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Publication volume by hour of day on the clock of ``tz``."""
    return (
        news.where(F.col("pub_date").isNotNull())
        .groupBy(local_hour(F.col("pub_date"), tz).alias("hour"))
        .agg(F.count_distinct("unique_id").alias("headlines"), F.count(F.lit(1)).alias("rows"))
    )


def headlines_per_author(news: DataFrame) -> DataFrame:
    """Distinct stories and first publication per source and trimmed byline."""
    return (
        news.where(F.col("author").isNotNull() & (F.col("author") != "nan"))
        .groupBy("source", F.trim("author").alias("author"))
        .agg(F.count_distinct("unique_id").alias("headlines"), F.min("pub_date").alias("first_pub"))
    )


def source_daily_headlines(news: DataFrame) -> DataFrame:
    """Distinct stories per source and day, with a running total per source."""
    daily = (
        news.where(F.col("pubDate").isNotNull())
        .groupBy("source", "pubDate")
        .agg(F.count_distinct("unique_id").alias("headlines"))
    )
    running = Window.partitionBy("source").orderBy("pubDate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("headlines").over(running))


def negative_share_weekly(news: DataFrame) -> DataFrame:
    """Weekly (Monday-based) share of negative stories per source and its change."""
    weekly = (
        news.where(F.col("pubDate").isNotNull())
        .groupBy("source", F.date_trunc("week", F.col("pubDate")).cast("date").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lower_label(F.col("sentiment")) == "negative", 1)).alias("negative"),
        )
        .withColumn("share", F.col("negative") / F.col("rows"))
    )
    order = Window.partitionBy("source").orderBy("week")
    previous_week = F.lag("week").over(order)
    previous_share = F.lag("share").over(order)
    change = F.when(previous_week == F.date_sub("week", 7), F.col("share") - previous_share)
    return weekly.withColumn("change", change)


def future_dated_entries(news: DataFrame) -> DataFrame:
    """Stories whose publication day lies after their load day."""
    return (
        news.where(F.col("pubDate").isNotNull() & (F.col("pubDate") > F.col("load_date")))
        .select("unique_id", "source", "title", "pubDate", "load_date")
        .distinct()
        .withColumn("days_ahead", F.datediff("pubDate", "load_date"))
    )


def sentiment_by_language(news: DataFrame, feeds: DataFrame) -> DataFrame:
    """Label mix by the registered language of each story's feed.

    The registry (one row per feed) is counted first and broadcast when it
    is small, so the serving rows are never shuffled for the join and a
    source holding a third of them cannot skew it; a larger registry takes
    the shuffle join.
    """
    registry = broadcast_if_small(feeds.select("source", "lang"))
    joined = news.select("source", "unique_id", "sentiment").join(registry, "source")
    counts = joined.groupBy("lang", lower_label(F.col("sentiment")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("stories")
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("lang")))


def source_sentiment_drift(news: DataFrame) -> DataFrame:
    """Per source, week (Monday) and label: rows, the label's share of that week, and its change.

    ``change`` is the share minus the same label's share in the source's
    previous calendar week (0 when that week had rows but none of the
    label), and NULL when the source had no rows that week.
    """
    labeled = news.where(F.col("pubDate").isNotNull()).select(
        "source",
        F.date_trunc("week", F.col("pubDate")).cast("date").alias("week"),
        lower_label(F.col("sentiment")).alias("sentiment"),
    )
    counts = labeled.groupBy("source", "week", "sentiment").agg(F.count(F.lit(1)).alias("rows"))
    weekly = counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("source", "week")))
    weeks = counts.select("source", "week").distinct()
    previous = weekly.select(
        "source",
        F.date_add("week", 7).alias("week"),
        "sentiment",
        F.col("share").alias("prev_share"),
    )
    had_rows = weeks.select("source", F.date_add("week", 7).alias("week"), F.lit(True).alias("prev_week"))
    on_label = (weekly["source"] == previous["source"]) & (weekly["week"] == previous["week"]) & weekly[
        "sentiment"
    ].eqNullSafe(previous["sentiment"])
    joined = (
        weekly.join(previous, on_label, "left")
        .select(weekly["*"], previous["prev_share"])
        .join(had_rows, ["source", "week"], "left")
    )
    change = F.when(F.col("prev_week"), F.col("share") - F.coalesce(F.col("prev_share"), F.lit(0.0)))
    return joined.select("source", "week", "sentiment", "rows", "share", change.alias("change"))


def sentiment_by_author(news: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Label mix per source and trimmed byline in ``[as_of - days, as_of]``, as counts and shares."""
    rows = news.where(_between(days, as_of) & F.col("author").isNotNull() & (F.col("author") != "nan"))
    counts = rows.groupBy(
        "source", F.trim("author").alias("author"), lower_label(F.col("sentiment")).alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("source", "author"))
    return counts.withColumn("share", F.col("rows") / total)
