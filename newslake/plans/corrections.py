"""Jobs that correct what is already stored, in every layer at once.

Ordinary runs only append.  These jobs write the corrected rows of all layers to new
folders and then switch the lake to them in one step, so the next run builds on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import DEFAULT_TZ, schemas
from newslake.functions.dates import local_date, parse_published
from newslake.functions.sentiment import default_scorer
from newslake.functions.tags import tag_terms
from newslake.functions.text import analysis_text, nan_to_null, nulls_for_nan
from newslake.operators.incremental import keep_first
from newslake.operators.maintenance import current_pub_date
from newslake.operators.withdrawals import WITHDRAWALS, withdrawn_rows, without_withdrawn
from newslake.plans.pipeline import (
    LAYERS,
    RUN_TS,
    Lake,
    bronze_stage,
    conform_gold,
    conform_serving,
    conform_silver,
    counts_frame,
    cycle,
    to_bronze,
    unify_bronze_rows,
    with_tone,
)
from newslake.session import new_run_folder, staged
from newslake.sources import feed_parser
from newslake.sources.tables import read_table


# ---------------------------------------------------------------- withdrawals

def take_down(spark: SparkSession, lake: Lake, source: str, word: str) -> dict[str, int]:
    """Withdraw the stories of ``source`` whose headline holds ``word``; rows removed per layer.

    The withdrawal is stored first, and every stage heeds it from then on.  If the job
    dies before the layers are switched, running it again finishes the work.
    """
    rules = spark.createDataFrame([(source, word)], "source string, word string")
    stored = lake.withdrawn(spark)
    if stored is None or rules.join(stored, ["source", "word"], "left_anti").count():
        noted = rules.withColumn("withdrawn_at", F.current_timestamp()).select(*[c.split()[0] for c in WITHDRAWALS.split(", ")])
        noted.write.mode("append").parquet(lake.withdrawals)

    removed = dict.fromkeys(LAYERS, 0)

    def remove_from(layer: str):
        def remaining(part: DataFrame) -> DataFrame | None:
            hits = withdrawn_rows(part.select("source", "title"), rules).count()
            removed[layer] += hits
            return without_withdrawn(part, rules) if hits else None

        return remaining

    lake.rewrite(spark, {layer: remove_from(layer) for layer in LAYERS})
    return removed


def take_down_stories(
    spark: SparkSession, data_dir: str, source: str = "Kavrel_Ledger", word: str = "court", run_ts: str = RUN_TS, lake: Lake | None = None
) -> DataFrame:
    """Withdraw stories, then do a scheduled run over all polls, which must not bring them back.

    Returns per layer the rows removed, the rows that run appended and the rows left.
    """
    lake = lake or Lake.at(new_run_folder(spark, "take-down"), legacy_dir=data_dir)
    removed = take_down(spark, lake, source, word)
    appended = {r.layer: r.appended for r in cycle(spark, read_table(spark, data_dir, "feed_polls"), lake, run_ts)}
    now = lake.current(spark)
    left = {layer: getattr(now, layer).read(spark) for layer in LAYERS}
    rows = [(layer, removed[layer], appended[layer], left[layer].count() if left[layer] else 0) for layer in LAYERS]
    return counts_frame(spark, rows, "layer string, removed bigint, appended bigint, rows_left bigint")


# ---------------------------------------------------------------- repairs carried downstream

REPAIRED = ("pub_date", "term1", "term2")


def silver_values(silver: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Publication time and tag terms of each (unique_id, link) by the current rules, from its earliest load."""
    terms = tag_terms(F.col("tags"))
    first = keep_first(
        silver.select("unique_id", "link", "published", "tags", "load_date_time"),
        ["unique_id", "link"],
        ["load_date_time", "published", "tags"],
    )
    return first.select(
        F.col("unique_id").alias("silver_id"),
        F.col("link").alias("silver_link"),
        current_pub_date(tz).alias("new_pub_date"),
        terms["term1"].alias("new_term1"),
        terms["term2"].alias("new_term2"),
    )


def _same_story() -> Column:
    return (F.col("unique_id") == F.col("silver_id")) & F.col("link").eqNullSafe(F.col("silver_link"))


def _differs(columns: list[str], tz: str) -> Column:
    """Whether a row joined with its silver values has another value stored in any of ``columns``."""
    new = {name: F.col(f"new_{name}") for name in REPAIRED} | {"pubDate": local_date(F.col("new_pub_date"), tz)}
    out = F.lit(False)
    for name in columns:
        out = out | ~F.col(name).eqNullSafe(new[name])
    return out


def carry_repairs(spark: SparkSession, lake: Lake, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring gold and serving in line with silver; returns the rows that changed.

    Only values that change a stored row are sent to the rewrite, and a layer without such
    rows is left alone.
    """
    now = lake.current(spark)
    silver = now.silver.read(spark, conform_silver)
    report = spark.createDataFrame([], "layer string, unique_id string, old_pub_date timestamp, pub_date timestamp, old_term1 string, term1 string, old_term2 string, term2 string, pubDate date")
    if silver is None:
        return report
    values = staged(silver_values(silver, tz), "silver-values")
    changes = {}
    for layer, conform in (("gold", conform_gold), ("serving", conform_serving)):
        stored = getattr(now, layer).read(spark)
        if stored is None:
            continue
        compared = [*REPAIRED, *(["pubDate"] if layer == "serving" else [])]
        rows = conform(stored).select("unique_id", "link", *compared)
        changed = staged(rows.join(values, _same_story()).where(_differs(compared, tz)), f"{layer}-repairs")
        if changed.isEmpty():
            continue
        new_day = local_date(F.col("new_pub_date"), tz) if layer == "serving" else F.lit(None).cast("date")
        pairs = [c for name in REPAIRED for c in (F.col(name).alias(f"old_{name}"), F.col(f"new_{name}").alias(name))]
        report = report.union(changed.select(F.lit(layer), "unique_id", *pairs, new_day))
        changes[layer] = _repair(changed.select(*values.columns).distinct(), compared, tz)
    lake.rewrite(spark, changes)
    return report


def _repair(values: DataFrame, columns: list[str], tz: str):
    """A rewrite that sets ``columns`` of the rows that ``values`` names and leaves all else as stored."""

    def repaired(part: DataFrame) -> DataFrame:
        joined = part.join(values, _same_story(), "left")
        named = F.col("silver_id").isNotNull()
        new = {name: F.col(f"new_{name}") for name in REPAIRED} | {"pubDate": local_date(F.col("new_pub_date"), tz)}
        return joined.select(*[F.when(named, new[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in part.columns])

    return repaired


def propagate_repairs(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Carry publication times and tag terms by today's rules from silver into gold and serving."""
    return carry_repairs(spark, lake or Lake.at(new_run_folder(spark, "propagate-repairs"), legacy_dir=data_dir))


# ---------------------------------------------------------------- stories read anew from the archive

# What a stored story takes from its feed entry; title, source and link identify it.
PARSED = ("summary", "author", "published", "tags", "media_content")


def archived_values(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """What the feeds said of each (unique_id, link) when it was first seen, as today's parser reads it."""
    parsed = feed_parser.entries(feed_parser.parse_items(feed_parser.split_items(polls)), ("extras",))
    first = keep_first(parsed, ["unique_id", "link"], ["fetched_at", "poll_id", "entry_pos"])
    terms = tag_terms(F.col("tags"))
    return nulls_for_nan(to_bronze(first, tz)).select(
        F.col("unique_id").alias("story_id"),
        F.col("link").alias("story_link"),
        *[F.col(name).alias(f"new_{name}") for name in PARSED],
        parse_published(F.col("published"), tz).alias("new_pub_date"),
        terms["term1"].alias("new_term1"),
        terms["term2"].alias("new_term2"),
    )


def _is_archived() -> Column:
    return (F.col("unique_id") == F.col("story_id")) & nan_to_null(F.col("link")).eqNullSafe(F.col("story_link"))


def _reparse(layer: str, values: DataFrame, scorer, tz: str):
    """A rewrite that gives the rows of ``layer`` their archived values and scores texts that change."""

    def reparsed(part: DataFrame) -> DataFrame | None:
        new = {name: F.col(f"new_{name}") for name in (*PARSED, *REPAIRED)}
        new["pubDate"] = local_date(F.col("new_pub_date"), tz)
        new["text_for_analysis"] = analysis_text(F.col("title"), F.col("new_summary"))
        if layer != "bronze":
            new["tags"] = F.coalesce(F.col("new_tags"), F.lit("No Tag"))
        new = {name: value for name, value in new.items() if name in part.columns}
        differs = F.lit(False)
        for name, value in new.items():
            differs = differs | ~F.col(name).eqNullSafe(value)
        if part.join(values, _is_archived()).where(differs).isEmpty():
            return None
        rows = part.join(values, _is_archived(), "left")
        known = F.col("story_id").isNotNull()
        if "text_for_analysis" in new:
            text = new["text_for_analysis"]
            rewritten = known & ~F.col("text_for_analysis").eqNullSafe(text)
            rows = with_tone(rows.withColumns({"_rewritten": rewritten, "_text": F.when(rewritten, text)}), "_text", scorer)
        out = {name: F.when(known, value).otherwise(F.col(name)) for name, value in new.items()}
        if "text_for_analysis" in new:
            out |= {name: F.when(F.col("_rewritten"), F.col(f"_tone.{name}")).otherwise(F.col(name)) for name in ("sentiment", "score")}
        return rows.select(*[out.get(name, F.col(f"`{name}`")).alias(name) for name in part.columns])

    return reparsed


def reparse(spark: SparkSession, lake: Lake, polls: DataFrame, scorer=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Correct stored stories in every layer from archived polls; returns the matched rows with their new values.

    Ids, titles, links and load stamps stay, as do stories that no poll holds.  Parts of a
    layer in which nothing changes are not written again.
    """
    now = lake.current(spark)
    values = staged(archived_values(polls, tz), "archived-values")
    scorer = scorer or default_scorer(spark)
    lake.rewrite(spark, {layer: _reparse(layer, values, scorer, tz) for layer in LAYERS})
    report = spark.createDataFrame([], "layer string, unique_id string, link string, summary string, author string, pub_date timestamp, term1 string, term2 string")
    for layer in LAYERS:
        keys = [] if layer == "serving" else [lambda part: part.select("unique_id", "link")]
        stored = getattr(now, layer).read(spark, *keys)
        if stored is not None:
            matched = stored.select("unique_id", "link").join(values, _is_archived())
            named = [F.col(f"new_{name}").alias(name) for name in ("summary", "author", *REPAIRED)]
            report = report.union(matched.select(F.lit(layer), "unique_id", F.col("story_link"), *named))
    return report


def reparse_stories(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Read all archived feed bodies anew and correct the stories that the layers hold, after a parser fix."""
    lake = lake or Lake.at(new_run_folder(spark, "reparse-stories"), legacy_dir=data_dir)
    return reparse(spark, lake, read_table(spark, data_dir, "feed_polls"))


# ---------------------------------------------------------------- one schema for bronze

def unify_bronze(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land new entries, then bring all of bronze into one layer with one schema; returns its rows.

    Fields without a column of their own are kept in ``extras`` by name.
    """
    lake = lake or Lake.at(new_run_folder(spark, "unify-bronze"), legacy_dir=data_dir)
    bronze_stage(spark, read_table(spark, data_dir, "feed_polls"), lake)
    rows = lake.current(spark).bronze.read(spark, unify_bronze_rows)
    lake.replace_layer(spark, "bronze", rows)
    return lake.current(spark).bronze.read(spark).select(*schemas.names(schemas.BRONZE_STORED))
