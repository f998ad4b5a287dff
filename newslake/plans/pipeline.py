"""The incremental pipeline: feed polls -> bronze -> silver -> gold -> serving.

Every stage appends only rows whose ``unique_id`` its target has never
held, so any stage can be rerun, and a run that stopped between stages heals
on the next one.  Each stage stages its batch once in the run's working
folder (cutting lineage, so parsing and scoring never run twice and a lost
executor recomputes nothing), then appends it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import DEFAULT_TZ, schemas
from newslake.functions.dates import local_date, parse_load_date, parse_load_time, parse_published
from newslake.functions.identity import stable_id
from newslake.functions.sentiment import default_scorer
from newslake.functions.tags import list_as_json, tag_terms
from newslake.functions.text import analysis_text, nan_to_null, nulls_for_nan
from newslake.functions.trained_tone import TrainedScorer
from newslake.operators.entries import flatten_entries, stringify_columns
from newslake.operators.incremental import keep_first, new_rows_only
from newslake.operators.withdrawals import WITHDRAWALS, without_withdrawn
from newslake.session import new_run_folder
from newslake.sources import feed_parser
from newslake.sources.layers import Layer, conform, read_parquet_if_exists, stage_counted
from newslake.sources.serving import JdbcServingTable, ParquetServingTable
from newslake.sources.tables import read_table, table_path
from newslake.sources.versions import current_layout, rewrite_parts, switch_layout

RUN_TS = "2024-04-01 04:30:00+00:00"
# Where a malformed item came from, and its text.
QUARANTINE = "poll_id bigint, entry_pos int, source string, raw string"
LAYERS = ("bronze", "silver", "gold", "serving")


@dataclass(frozen=True)
class Lake:
    """Where each layer lives, the serving table, and a working folder for staged batches.

    Rewrites move layers to new folders (see :mod:`newslake.sources.versions`); every stage
    starts from :meth:`current`, which knows where they are now.
    """

    bronze: Layer
    silver: Layer
    gold: Layer
    serving: ParquetServingTable | JdbcServingTable
    quarantine: str
    work: str
    root: str

    @property
    def versions(self) -> str:
        return f"{self.root}/_versions"

    @property
    def withdrawals(self) -> str:
        """Stories that no stage may bring back."""
        return f"{self.root}/withdrawals"

    @classmethod
    def at(cls, root: str, legacy_dir: str | None = None, serving: JdbcServingTable | None = None) -> "Lake":
        """A lake appending under ``root``; ``legacy_dir`` holds older tables read as part of each layer.

        Stories are published to ``serving``, by default a Parquet table under ``root``.
        """

        def old(name: str) -> tuple[str, ...]:
            return (table_path(legacy_dir, name),) if legacy_dir else ()

        return cls(
            bronze=Layer(f"{root}/bronze", ("load_date", "source"), old("bronze_entries"), schemas.ddl(schemas.BRONZE_STORED)),
            silver=Layer(f"{root}/silver", ("transform_date",), old("silver_entries"), schemas.ddl(schemas.SILVER)),
            gold=Layer(f"{root}/gold", ("transform_date",), old("gold_entries"), schemas.ddl(schemas.GOLD)),
            serving=serving or ParquetServingTable(f"{root}/news_data", old("news_data")),
            quarantine=f"{root}/quarantine",
            work=f"{root}/_staging",
            root=root,
        )

    def current(self, spark: SparkSession) -> "Lake":
        """The lake with every layer where the last rewrite left it."""
        _, layout = current_layout(spark, self.versions)
        moved = {
            name: replace(getattr(self, name), root=paths["root"], legacy=tuple(paths["legacy"])) for name, paths in layout.items()
        }
        return replace(self, **moved)

    def rewrite(self, spark: SparkSession, changes: dict[str, Callable[[DataFrame], DataFrame | None]]) -> None:
        """Change stored rows of several layers, then switch to all of them in one step.

        Each function takes a stored part of its layer and returns its new rows, or ``None``
        to leave it as it is.
        """
        now = self.current(spark)
        tables = {name: getattr(now, name) for name in changes}
        sql = [name for name, table in tables.items() if isinstance(table, JdbcServingTable)]
        new = {name: rewrite_parts(spark, tables[name], changes[name], self._new_folder(name)) for name in changes if name not in sql}
        self._switch(spark, {name: layer for name, layer in new.items() if layer != tables[name]})
        for name in sql:  # a database switches its own table
            tables[name].rewrite(spark, changes[name], self.staging(name))

    def replace_layer(self, spark: SparkSession, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of layer ``name``."""
        layer = replace(getattr(self, name), root=self._new_folder(name), legacy=())
        layer.append(rows)
        self._switch(spark, {name: layer})

    def adopt(self, spark: SparkSession, name: str, path: str) -> None:
        """Make the table stored at ``path`` the whole content of layer ``name``; later runs append beside it."""
        self._switch(spark, {name: replace(getattr(self, name), root=self._new_folder(name), legacy=(path,))})

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def _switch(self, spark: SparkSession, layers: dict) -> None:
        if layers:
            number, layout = current_layout(spark, self.versions)
            moved = {name: {"root": layer.root, "legacy": list(layer.legacy)} for name, layer in layers.items()}
            switch_layout(spark, self.versions, number + 1, layout | moved)

    def withdrawn(self, spark: SparkSession) -> DataFrame | None:
        """The stored withdrawals, ``None`` if there are none."""
        return read_parquet_if_exists(spark, self.withdrawals, WITHDRAWALS)

    def staging(self, label: str) -> str:
        return f"{self.work}/{label}-{uuid.uuid4().hex[:12]}"

    def drop_staging(self, spark: SparkSession) -> None:
        """Delete the staged batches this lake object wrote under its working folder."""
        from newslake.sources.layers import delete_path

        delete_path(spark, self.work)


def _run_instant(run_ts: str | None):
    """The run's instant: a fixed ``run_ts`` text, or the current time when ``None``."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


# ---------------------------------------------------------------- conforming

def conform_bronze(df: DataFrame, tz: str = DEFAULT_TZ, schema=schemas.BRONZE) -> DataFrame:
    """Bronze rows in the typed bronze shape; stored ``nan`` text becomes NULL."""
    typed = conform(
        df,
        schema,
        {"load_date_time": lambda c: parse_load_time(c, tz), "load_date": parse_load_date},
    )
    return nulls_for_nan(typed)


def unify_bronze_rows(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bronze rows as stored today; older ones keep their further columns in ``extras`` and lists become JSON."""
    if "extras" in df.columns:
        return df.select(*schemas.names(schemas.BRONZE_STORED))
    flat = stringify_columns(flatten_entries(df), keep=("load_date_time", "load_date"))
    others = [name for name in flat.columns if name not in schemas.names(schemas.BRONZE)]
    fields = F.array(*[F.struct(F.lit(name), nan_to_null(F.col(f"`{name}`"))) for name in others])
    extras = F.map_filter(F.map_from_entries(fields.cast("array<struct<key:string,value:string>>")), lambda _, value: value.isNotNull())
    flat = flat.withColumns({name: list_as_json(F.col(name)) for name in ("tags", "media_content") if name in flat.columns})
    return conform_bronze(flat.withColumn("extras", extras), tz, schemas.BRONZE_STORED)


def conform_silver(df: DataFrame) -> DataFrame:
    return conform(df, schemas.SILVER)


def conform_gold(df: DataFrame) -> DataFrame:
    return conform(df, schemas.GOLD)


def conform_serving(df: DataFrame) -> DataFrame:
    return conform(df, schemas.SERVING)


# ---------------------------------------------------------------- row rules

def to_bronze(entries: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Parsed entries in bronze shape: nested fields as JSON text, load stamps from the poll."""
    shaped = entries.select(
        "unique_id", "source", "title", "link", "summary", "published", "author", "id", "tags", "media_content",
        F.col("fetched_at").alias("load_date_time"),
        local_date(F.col("fetched_at"), tz).alias("load_date"),
        "extras",
    )
    return stringify_columns(shaped, keep=("load_date_time", "load_date", "extras"))


def to_silver(bronze: DataFrame, run_ts: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed silver rows: tag default, publication instant, first two tag terms, run day."""
    terms = tag_terms(F.col("tags"))
    return bronze.select(
        "unique_id", "source", "title", "link", "summary", "author", "media_content",
        F.coalesce(F.col("tags"), F.lit("No Tag")).alias("tags"),
        "id", "published", "load_date_time", "load_date",
        parse_published(F.col("published"), tz).alias("pub_date"),
        terms["term1"].alias("term1"),
        terms["term2"].alias("term2"),
        local_date(_run_instant(run_ts), tz).alias("transform_date"),
    )


def with_tone(df: DataFrame, text_column: str, scorer) -> DataFrame:
    """Add ``_tone``, the struct of sentiment and score that the scorer gives a text; null for a null text."""
    if isinstance(scorer, TrainedScorer):
        return scorer.add_tone(df, text_column, "_tone")
    return df.withColumn("_tone", scorer(F.col(text_column)))


def with_sentiment(df: DataFrame, scorer) -> DataFrame:
    """Add ``text_for_analysis`` and the scorer's ``sentiment`` and ``score``."""
    text = analysis_text(F.col("title"), F.col("summary"))
    scored = with_tone(df.withColumn("text_for_analysis", text), "text_for_analysis", scorer)
    return scored.withColumn("sentiment", F.col("_tone.sentiment")).withColumn(
        "score", F.col("_tone.score")
    ).drop("_tone")


def to_gold(silver: DataFrame, run_ts: str, scorer, tz: str = DEFAULT_TZ) -> DataFrame:
    """Gold rows: silver stamped with the run day, plus sentiment of the analysis text."""
    stamped = silver.withColumn("transform_date", local_date(_run_instant(run_ts), tz))
    return with_sentiment(stamped, scorer).select(*schemas.names(schemas.GOLD))


def to_serving(gold: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Gold rows in serving shape: without tags, id and published, plus the local publication day."""
    return gold.withColumn("pubDate", local_date(F.col("pub_date"), tz)).select(*schemas.names(schemas.SERVING))


def entries_to_stories(entries: DataFrame, scorer, tz: str = DEFAULT_TZ) -> DataFrame:
    """Entries (``entry_pos``, ``source``, ``title``, ``summary``, ``published``) as scored stories.

    Each story gets its stable id; of entries sharing an id the one with the
    smallest ``entry_pos`` is kept; the publication text becomes ``pub_date``
    and the local ``pubDate``; the analysis text is scored.  The result
    answers the dashboard questions directly, without landing any layer.
    """
    with_id = entries.withColumn("unique_id", stable_id(F.col("title"), F.col("source")))
    first = keep_first(with_id, "unique_id", ["entry_pos"])
    dated = first.withColumn("pub_date", parse_published(F.col("published"), tz)).withColumn(
        "pubDate", local_date(F.col("pub_date"), tz)
    )
    return with_sentiment(dated, scorer)


# ---------------------------------------------------------------- stages

@dataclass
class StageResult:
    layer: str
    rows: DataFrame
    appended: int


def bronze_stage(spark: SparkSession, polls: DataFrame, lake: Lake, tz: str = DEFAULT_TZ) -> StageResult:
    """Land every parsed entry whose id bronze has never held, earliest sighting first.

    Items that are not well-formed XML go to the quarantine with their poll
    and position.
    """
    lake = lake.current(spark)
    tasks = feed_parser.parse_tasks(spark, polls.count())
    items = feed_parser.parse_items(feed_parser.split_items(polls, tasks))
    parsed, seen = stage_counted(spark, items, lake.staging("parsed"), corrupt=F.col("corrupt"))
    if seen["corrupt"]:
        corrupt = feed_parser.corrupt_items(parsed)
        held = read_parquet_if_exists(spark, lake.quarantine, QUARANTINE)
        if held is not None:
            corrupt = corrupt.join(held.select("poll_id", "entry_pos"), ["poll_id", "entry_pos"], "left_anti")
        corrupt.write.mode("append").parquet(lake.quarantine)
    entries = without_withdrawn(feed_parser.entries(parsed, ("extras",)), lake.withdrawn(spark))
    new = new_rows_only(entries, lake.bronze.ids(spark), batch_keys=seen["rows"] - seen["corrupt"])
    first = keep_first(new, "unique_id", ["fetched_at", "poll_id", "entry_pos"])
    batch, seen = stage_counted(spark, to_bronze(first, tz), lake.staging("bronze"))
    appended = seen["rows"]
    if appended:
        lake.bronze.append(batch, appended)
    return StageResult("bronze", batch, appended)


def _waiting(spark: SparkSession, source: Layer, target_ids: DataFrame | None, conform: Callable, arrived: StageResult | None):
    """Rows whose id the target lacks, ``None`` if there are none: of the whole source, or of those that just ``arrived`` there."""
    if arrived is None:
        return source.pending(spark, target_ids, conform)
    if not arrived.appended:
        return None
    return new_rows_only(conform(arrived.rows), target_ids, batch_keys=arrived.appended)


def silver_stage(
    spark: SparkSession, lake: Lake, run_ts: str = RUN_TS, tz: str = DEFAULT_TZ, arrived: StageResult | None = None
) -> StageResult:
    """Conform and type every bronze entry whose id silver lacks (earliest load per id).

    Only bronze partitions holding ids silver lacks are read in full, or none at all where
    the rows that just ``arrived`` in bronze are given.
    """
    lake = lake.current(spark)
    new = _waiting(spark, lake.bronze, lake.silver.ids(spark), lambda df: conform_bronze(df, tz), arrived)
    if new is None:
        return StageResult("silver", spark.createDataFrame([], schemas.ddl(schemas.SILVER)), 0)
    first = keep_first(without_withdrawn(new, lake.withdrawn(spark)), "unique_id", ["load_date_time"])
    batch, seen = stage_counted(spark, to_silver(first, run_ts, tz), lake.staging("silver"))
    appended = seen["rows"]
    if appended:
        lake.silver.append(batch, appended)
    return StageResult("silver", batch, appended)


def gold_stage(
    spark: SparkSession, lake: Lake, run_ts: str = RUN_TS, scorer=None, tz: str = DEFAULT_TZ, arrived: StageResult | None = None
) -> StageResult:
    """Score every silver entry whose id gold lacks, or of those that just ``arrived``; only new rows reach the model."""
    lake = lake.current(spark)
    new = _waiting(spark, lake.silver, lake.gold.ids(spark), conform_silver, arrived)
    if new is None:
        return StageResult("gold", spark.createDataFrame([], schemas.ddl(schemas.GOLD)), 0)
    first = keep_first(without_withdrawn(new, lake.withdrawn(spark)), "unique_id", ["load_date_time"])
    scorer = scorer or default_scorer(spark)
    batch, seen = stage_counted(spark, to_gold(first, run_ts, scorer, tz), lake.staging("gold"))
    appended = seen["rows"]
    if appended:
        lake.gold.append(batch, appended)
    return StageResult("gold", batch, appended)


def publish_stage(spark: SparkSession, lake: Lake, tz: str = DEFAULT_TZ, arrived: StageResult | None = None) -> StageResult:
    """Append every gold row whose id the serving table lacks, repeats included, or of those that just ``arrived``."""
    lake = lake.current(spark)
    new = _waiting(spark, lake.gold, lake.serving.ids(spark), conform_gold, arrived)
    if new is None:
        return StageResult("serving", spark.createDataFrame([], schemas.ddl(schemas.SERVING)), 0)
    rows = to_serving(without_withdrawn(new, lake.withdrawn(spark)), tz)
    batch, seen = stage_counted(spark, rows, lake.staging("serving"))
    appended = seen["rows"]
    if appended:
        lake.serving.append(batch, appended)
    return StageResult("serving", batch, appended)


def cycle(
    spark: SparkSession, polls: DataFrame, lake: Lake, run_ts: str = RUN_TS, scorer=None, tz: str = DEFAULT_TZ, heal: bool = True
) -> list[StageResult]:
    """One scheduled run: bronze, silver, gold and serving in order.

    Each stage takes all that waits in the layer before it, so a run also finishes what an
    earlier one left.  Without ``heal`` it takes only the rows that this run appended
    there and never compares whole layers; that is right after a run that finished.
    """
    bronze = bronze_stage(spark, polls, lake, tz)
    silver = silver_stage(spark, lake, run_ts, tz, None if heal else bronze)
    gold = gold_stage(spark, lake, run_ts, scorer, tz, None if heal else silver)
    return [bronze, silver, gold, publish_stage(spark, lake, tz, None if heal else gold)]


def counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report of per-stage counts (a handful of rows made on the driver)."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- jobs

def _lake(spark: SparkSession, data_dir: str, label: str) -> Lake:
    return Lake.at(new_run_folder(spark, label), legacy_dir=data_dir)


def parse_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry row per well-formed item of every successful poll, with its stable id."""
    return feed_parser.parse_feeds(read_table(spark, data_dir, "feed_polls"))


def corrupt_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items that are not well-formed XML, with their poll and position."""
    polls = read_table(spark, data_dir, "feed_polls")
    return feed_parser.corrupt_items(feed_parser.parse_items(feed_parser.split_items(polls)))


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen parsed entries to bronze; returns the appended rows."""
    lake = _lake(spark, data_dir, "load-bronze")
    return bronze_stage(spark, read_table(spark, data_dir, "feed_polls"), lake).rows.select(*schemas.names(schemas.BRONZE))


def load_silver(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Append unseen bronze entries to silver, typed; returns the appended rows."""
    return silver_stage(spark, _lake(spark, data_dir, "load-silver"), run_ts).rows


def load_gold(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Score unseen silver entries and append them to gold; returns the appended rows."""
    return gold_stage(spark, _lake(spark, data_dir, "load-gold"), run_ts).rows


def publish_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unpublished gold rows to the serving table; returns the appended rows."""
    return publish_stage(spark, _lake(spark, data_dir, "publish")).rows


def initial_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the serving table from the whole gold layer; returns its rows."""
    lake = Lake.at(new_run_folder(spark, "initial-publish"), legacy_dir=None)
    gold = conform_gold(read_table(spark, data_dir, "gold_entries"))
    if lake.serving.read(spark) is None:
        lake.serving.append(to_serving(gold))
    return conform_serving(lake.serving.read(spark))


def run_cycle(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """One offline scheduled run over the polls; rows appended per layer."""
    lake = _lake(spark, data_dir, "run-cycle")
    results = cycle(spark, read_table(spark, data_dir, "feed_polls"), lake, run_ts)
    return counts_frame(spark, [(r.layer, r.appended) for r in results], "layer string, rows_appended bigint")


def run_until_stable(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, max_runs: int = 5) -> DataFrame:
    """Repeat the scheduled run on unchanged input until one appends nothing."""
    lake = _lake(spark, data_dir, "run-until-stable")
    polls = read_table(spark, data_dir, "feed_polls")
    rows = []
    for run in range(1, max_runs + 1):
        results = cycle(spark, polls, lake, run_ts)
        rows += [(run, r.layer, r.appended) for r in results]
        if all(r.appended == 0 for r in results):
            break
    else:
        raise RuntimeError(f"still appending after {max_runs} runs")
    return counts_frame(spark, rows, "run int, layer string, rows_appended bigint")


def rebuild_silver(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, lake: Lake | None = None) -> DataFrame:
    """Recompute silver from all of bronze and replace the layer by it; returns its rows."""
    lake = lake or _lake(spark, data_dir, "rebuild-silver")
    bronze = lake.current(spark).bronze.read(spark, conform_bronze)
    first = keep_first(bronze, "unique_id", ["load_date_time"])
    lake.replace_layer(spark, "silver", to_silver(first, run_ts))
    return lake.current(spark).silver.read(spark, conform_silver)


_SERVING_COLUMNS = """unique_id, source, title, link, summary, author, media_content, load_date_time, load_date,
       pub_date, term1, term2, transform_date, text_for_analysis, sentiment, score,
       CAST(timezone('Asia/Kolkata', pub_date) AS DATE) AS pubDate"""

PUBLISH_NEWS_SQL = f"""
SELECT {_SERVING_COLUMNS}
FROM gold_entries g
WHERE NOT EXISTS (SELECT 1 FROM news_data n WHERE n.unique_id = g.unique_id)
"""

INITIAL_PUBLISH_SQL = f"SELECT {_SERVING_COLUMNS} FROM gold_entries"
