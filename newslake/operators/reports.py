"""Data-quality and operations reports over the layers and the feed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake import DEFAULT_TZ
from newslake.functions.dates import local_date, parse_load_time, parse_published, wall_to_instant
from newslake.functions.tags import tag_terms
from newslake.functions.text import nan_to_null, summary_falls_back
from newslake.operators.incremental import broadcast_if_small, keep_first

LAYERS = ("bronze", "silver", "gold", "serving")


def load_instant(df: DataFrame, tz: str = DEFAULT_TZ) -> Column:
    """``load_date_time`` as an instant, whether stored typed or as wall-clock text."""
    field = df.schema["load_date_time"].dataType.simpleString()
    col = F.col("load_date_time")
    return parse_load_time(col, tz) if field == "string" else col


def failed_poll(status: Column) -> Column:
    """A poll failed when it got no status or one outside 200-299."""
    return status.isNull() | ~status.between(200, 299)


def layer_reconciliation(layers: dict[str, DataFrame]) -> DataFrame:
    """Ids waiting for the next layer and ids the next layer holds without a source.

    ``layers`` maps layer names, in order, to DataFrames with ``unique_id``.
    All layers' ids go through a single shuffle on ``unique_id`` that folds
    each id's membership into a bit mask; one global aggregation then
    counts every pair.
    """
    names = list(layers)
    ids = None
    for i, name in enumerate(names):
        part = layers[name].select("unique_id").where(F.col("unique_id").isNotNull()).withColumn("bit", F.lit(1 << i))
        ids = part if ids is None else ids.unionByName(part)
    masks = ids.groupBy("unique_id").agg(F.bit_or("bit").alias("mask"))

    def has(i: int) -> Column:
        return (F.col("mask").bitwiseAND(1 << i)) != 0

    aggs, rows = [], []
    for i in range(len(names) - 1):
        up, down = has(i), has(i + 1)
        aggs += [
            F.count(F.when(up, 1)).alias(f"u{i}"),
            F.count(F.when(down, 1)).alias(f"d{i}"),
            F.count(F.when(up & ~down, 1)).alias(f"p{i}"),
            F.count(F.when(down & ~up, 1)).alias(f"o{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(names[i]).alias("upstream"),
                F.lit(names[i + 1]).alias("downstream"),
                F.col(f"u{i}").alias("upstream_ids"),
                F.col(f"d{i}").alias("downstream_ids"),
                F.col(f"p{i}").alias("pending"),
                F.col(f"o{i}").alias("orphans"),
            )
        )
    return masks.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def row_fingerprint(df: DataFrame) -> Column:
    """Fingerprint of a whole row: two independent hashes of all columns and the NULL pattern.

    Hash functions skip NULLs, so the NULL pattern is part of the print;
    rows are only ever compared with other copies of the same id, where a
    96-bit collision is out of reach.  Hashing stays in generated code, with
    no per-row text building.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(*cols).alias("h64"), F.hash(*cols).alias("h32"), nulls.alias("nulls"))


def duplicate_ids(layer: str, df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Ids stored more than once in one layer, with copies and distinct variants.

    Variants are counted through a row fingerprint so the shuffle carries an
    id, a fingerprint and a time per row instead of whole rows.
    """
    return (
        df.select("unique_id", row_fingerprint(df).alias("fp"), load_instant(df, tz).alias("loaded"))
        .groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("fp").alias("variants"),
            F.min("loaded").alias("first_load"),
            F.max("loaded").alias("last_load"),
        )
        .where(F.col("copies") >= 2)
        .select(F.lit(layer).alias("layer"), "unique_id", "copies", "variants", "first_load", "last_load")
    )


def duplicate_ids_report(layers: dict[str, DataFrame], tz: str = DEFAULT_TZ) -> DataFrame:
    """:func:`duplicate_ids` for every layer, stacked."""
    out = None
    for name, df in layers.items():
        part = duplicate_ids(name, df, tz)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Poll outcomes without the body, one row per ``poll_id`` (copies are identical)."""
    return polls.select("poll_id", "source", "url", "fetched_at", "http_status", "attempts", "error").dropDuplicates(
        ["poll_id"]
    )


def feed_health(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Per registered feed: polls, failures, retries, last success and error rate."""
    failed = failed_poll(F.col("http_status"))
    stats = (
        distinct_polls(polls)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(failed, 1)).alias("failed"),
            F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
            F.max(F.when(~failed, F.col("fetched_at"))).alias("last_success"),
        )
    )
    joined = feeds.select("source").join(stats, "source", "left")
    polls_n = F.coalesce(F.col("polls"), F.lit(0))
    return joined.select(
        "source",
        polls_n.alias("polls"),
        F.coalesce(F.col("failed"), F.lit(0)).alias("failed"),
        F.coalesce(F.col("retried"), F.lit(0)).alias("retried"),
        "last_success",
        F.when(polls_n > 0, F.col("failed") / polls_n).alias("error_rate"),
    )


def stale_feeds(feeds: DataFrame, polls: DataFrame, as_of_ts: str, hours: int = 24) -> DataFrame:
    """Active feeds with no successful poll in the ``hours`` before ``as_of_ts``."""
    as_of = F.lit(as_of_ts).cast("timestamp")
    last = (
        polls.where(F.col("http_status").between(200, 299) & (F.col("fetched_at") <= as_of))
        .groupBy("source")
        .agg(F.max("fetched_at").alias("last_success"))
    )
    return (
        feeds.where(F.col("active"))
        .select("source", "url")
        .join(last, "source", "left")
        .where(F.col("last_success").isNull() | (F.col("last_success") < as_of - F.expr(f"INTERVAL {hours} HOURS")))
    )


def normalized_url(url: Column) -> Column:
    """Feed address without edge blanks, case or scheme, for spotting repeats."""
    return F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://", "")


def registry_check(feeds: DataFrame) -> DataFrame:
    """Registry rows needing cleanup: edge blanks, not https, or an address shared with another feed."""
    shared = F.count(F.lit(1)).over(Window.partitionBy(normalized_url(F.col("url")))) > 1
    issue = (
        F.when(F.col("url") != F.trim("url"), "blank")
        .when(~F.col("url").startswith("https://"), "not_https")
        .when(F.col("shared"), "shared")
    )
    return (
        feeds.select("source", "url", shared.alias("shared"))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("source", "url", "issue")
    )


def cross_source_headlines(bronze: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Trimmed headlines carried by two or more sources."""
    title = F.trim("title")
    return (
        bronze.select(title.alias("title"), "source", "unique_id", load_instant(bronze, tz).alias("loaded"))
        .where(F.col("title").isNotNull() & (F.col("title") != "") & (F.col("title") != "nan"))
        .groupBy("title")
        .agg(
            F.count_distinct("source").alias("sources"),
            F.count_distinct("unique_id").alias("ids"),
            F.min("loaded").alias("first_load"),
        )
        .where(F.col("sources") >= 2)
    )


def headline_id_collisions(bronze: DataFrame) -> DataFrame:
    """Ids whose rows carry two or more distinct links: a repeated headline hid a story."""
    return (
        bronze.groupBy("unique_id")
        .agg(
            F.min("source").alias("source"),
            F.min("title").alias("title"),
            F.count_distinct("link").alias("links"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("links") >= 2)
    )


def summary_fallback_rate(gold: DataFrame) -> DataFrame:
    """Per source, how often the headline replaces the summary as sentiment input."""
    return (
        gold.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(summary_falls_back(F.col("summary")), 1)).alias("fallbacks"),
        )
        .withColumn("share", F.col("fallbacks") / F.col("rows"))
    )


def half_hour_start(ts_wall: Column) -> Column:
    """Wall-clock time floored to the half hour."""
    hour = F.date_trunc("hour", ts_wall)
    return F.when(F.minute(ts_wall) >= 30, hour + F.expr("INTERVAL 30 MINUTES")).otherwise(hour)


def load_run_metrics(bronze: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows and distinct ids landed per scheduled run (half hour) and source."""
    wall = F.trim("load_date_time").try_cast("timestamp_ntz")
    if bronze.schema["load_date_time"].dataType.simpleString() != "string":
        wall = F.convert_timezone(F.current_timezone(), F.lit(tz), F.col("load_date_time").cast("timestamp_ntz"))
    run_start = wall_to_instant(half_hour_start(wall).cast("timestamp_ntz"), tz)
    return bronze.groupBy(run_start.alias("run_start"), "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("ids")
    )


def late_entries(bronze: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per publication day: stories, those landed after that day, and the largest delay."""
    first = keep_first(
        bronze.select("unique_id", "published", load_instant(bronze, tz).alias("loaded")), "unique_id", ["loaded"]
    )
    pub_day = local_date(parse_published(nan_to_null(F.col("published")), tz), tz)
    load_day = local_date(F.col("loaded"), tz)
    return (
        first.select(pub_day.alias("pub_day"), load_day.alias("load_day"))
        .where(F.col("pub_day").isNotNull())
        .groupBy("pub_day")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("load_day") > F.col("pub_day"), 1)).alias("late"),
            F.max(F.datediff("load_day", "pub_day")).alias("max_delay_days"),
        )
    )


def unparseable_dates(bronze: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Publication texts that give no instant, with rows and sources carrying each."""
    parsed = parse_published(nan_to_null(F.col("published")), tz)
    return (
        bronze.where(parsed.isNull())
        .groupBy("published")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source").alias("sources"))
    )


def malformed_tags(bronze: DataFrame) -> DataFrame:
    """Tag texts with content that give no tag terms."""
    tags = F.col("tags")
    content = tags.isNotNull() & ~tags.isin("nan", "No Tag") & ~tags.rlike(r"^\s*\[\s*\]\s*$")
    terms = tag_terms(tags)
    return (
        bronze.where(content & terms["term1"].isNull() & terms["term2"].isNull())
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source").alias("sources"))
    )


def feed_freshness_by_hour(bronze: DataFrame, tz: str = DEFAULT_TZ, accuracy: int = 10_000) -> DataFrame:
    """Per source and local hour of publication: stories, and approximate median and p90 landing delay.

    The delay is minutes from publication to an id's first landing in
    bronze; it shows when each feed publishes late, to tune poll times.
    """
    first = keep_first(
        bronze.select("unique_id", "source", "published", load_instant(bronze, tz).alias("loaded")),
        "unique_id",
        ["loaded"],
    )
    pub = parse_published(nan_to_null(F.col("published")), tz)
    delay = (F.unix_micros("loaded") - F.unix_micros("pub")) / F.lit(60_000_000.0)
    rows = first.withColumn("pub", pub).where(F.col("pub").isNotNull())
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        rows.groupBy("source", F.hour(F.convert_timezone(F.current_timezone(), F.lit(tz), F.col("pub").cast("timestamp_ntz"))).alias("hour"))
        .agg(F.count(F.lit(1)).alias("stories"), q.alias("q"))
        .select("source", "hour", "stories", F.col("q")[0].alias("median_delay_minutes"), F.col("q")[1].alias("p90_delay_minutes"))
    )


def republished_stories(bronze: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Links that reappear in one source under two or more headlines, each stored as a new story."""
    link = F.col("link")
    rows = bronze.where(link.isNotNull() & ~link.isin("", "nan"))
    return (
        rows.select("source", "link", "title", "unique_id", load_instant(bronze, tz).alias("loaded"))
        .groupBy("source", "link")
        .agg(
            F.count_distinct("title").alias("titles"),
            F.count_distinct("unique_id").alias("ids"),
            F.min("loaded").alias("first_load"),
            F.max("loaded").alias("last_load"),
        )
        .where(F.col("titles") >= 2)
    )


def poll_schedule_adherence(
    polls: DataFrame, tz: str = DEFAULT_TZ, first_slot: str = "10:00", last_slot: str = "22:30", grace_minutes: int = 5
) -> DataFrame:
    """Per feed: distinct polls, those started within ``grace_minutes`` of a half-hour slot, and the share.

    Slots are every 30 minutes from ``first_slot`` to ``last_slot`` on the
    clock of ``tz``.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), F.col("fetched_at").cast("timestamp_ntz"))
    minute_of_day = F.hour(wall) * 60 + F.minute(wall)
    first = int(first_slot[:2]) * 60 + int(first_slot[3:])
    last = int(last_slot[:2]) * 60 + int(last_slot[3:])
    on_time = (
        minute_of_day.between(first, last + grace_minutes - 1)
        & ((minute_of_day - first) % 30 < grace_minutes)
    )
    return (
        distinct_polls(polls)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("polls"), F.count(F.when(on_time, 1)).alias("on_schedule"))
        .withColumn("share", F.col("on_schedule") / F.col("polls"))
    )


# Script expected for each registered feed language.
LANGUAGE_SCRIPTS = {"en": "Latin", "hi": "Devanagari", "mr": "Devanagari", "ta": "Tamil"}


def headline_script(title: Column) -> Column:
    """Writing system of a headline: Devanagari, Tamil or Latin letters, else NULL."""
    return (
        F.when(title.rlike("[\\u0900-\\u097F]"), "Devanagari")
        .when(title.rlike("[\\u0B80-\\u0BFF]"), "Tamil")
        .when(title.rlike("[A-Za-z]"), "Latin")
    )


def feed_language_mismatch(bronze: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed with a registered language: stories, and those whose headline script differs from it."""
    expected = F.create_map(*[F.lit(x) for pair in LANGUAGE_SCRIPTS.items() for x in pair])
    registry = broadcast_if_small(feeds.where(F.col("lang").isNotNull()).select("source", "lang"))
    rows = bronze.select("source", "unique_id", headline_script(F.col("title")).alias("script")).join(registry, "source")
    mismatch = F.col("script").isNotNull() & ~F.col("script").eqNullSafe(expected[F.col("lang")])
    return (
        rows.groupBy("source", "lang")
        .agg(
            F.count_distinct("unique_id").alias("stories"),
            F.count_distinct(F.when(mismatch, F.col("unique_id"))).alias("mismatched"),
        )
        .withColumn("share", F.col("mismatched") / F.col("stories"))
    )
