"""Sentiment jobs: score silver, rescore gold, and compare fresh labels with stored ones.

The scorer is the session's configured tone model (see
:func:`newslake.functions.sentiment.default_scorer`).  Only the analysis
text crosses into Python, in Arrow batches; everything else stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.sentiment import default_scorer
from newslake.functions.text import lower_label
from newslake.functions.trained_tone import TrainedScorer, train
from newslake.plans.maintenance import write_version
from newslake.plans.pipeline import conform_gold, conform_silver, with_sentiment
from newslake.session import new_run_folder
from newslake.sources.tables import read_table


def score_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Score every silver row's analysis text, without writing a layer."""
    silver = conform_silver(read_table(spark, data_dir, "silver_entries"))
    scored = with_sentiment(silver, scorer or default_scorer(spark))
    return scored.select("unique_id", "text_for_analysis", "sentiment", "score")


def rescore(gold: DataFrame, scorer) -> DataFrame:
    """Gold rows with text, label and score recomputed, and whether the label changed."""
    stored = gold.withColumnRenamed("sentiment", "stored_sentiment").drop("text_for_analysis", "score")
    fresh = with_sentiment(stored, scorer)
    changed = ~lower_label(F.col("stored_sentiment")).eqNullSafe(F.col("sentiment"))
    return fresh.withColumn("changed", changed)


def rescore_gold(spark: SparkSession, data_dir: str, scorer=None, table: str | None = None) -> DataFrame:
    """Re-score all of gold, write it as a new gold version, and return the new scores.

    With a catalog ``table``, the table is pointed at the new version once it is complete.
    """
    gold = conform_gold(read_table(spark, data_dir, "gold_entries"))
    fresh = rescore(gold, scorer or default_scorer(spark))
    path = write_version(spark, fresh, "rescore-gold", ("transform_date",), table=table)
    return spark.read.parquet(path).select(
        "unique_id", "source", "text_for_analysis", "sentiment", "score", "changed"
    )


def sentiment_agreement(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Per source, how often a fresh model run agrees with the stored gold label."""
    gold = conform_gold(read_table(spark, data_dir, "gold_entries")).where(F.col("sentiment").isNotNull())
    fresh = rescore(gold, scorer or default_scorer(spark))
    return (
        fresh.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col("changed"), 1)).alias("agree"))
        .withColumn("share", F.col("agree") / F.col("rows"))
    )


def train_tone_classifier(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train a tone classifier on gold's labels; returns its labels for the texts held out from training.

    About an eighth of all texts, picked by their hash, is held out.  ``folder`` gets the
    classifier under ``model``, which ``load_gold`` uses once
    ``spark.newslake.sentiment.trainedModel`` names it, and under ``accuracy`` its accuracy on
    held-out rows beside the share of their commonest label.  Without training rows nothing
    is saved, and labels and scores are null.
    """
    gold = conform_gold(read_table(spark, data_dir, "gold_entries"))
    labelled = gold.select("text_for_analysis", lower_label(F.col("sentiment")).alias("stored")).dropna()
    held_out = F.substring(F.sha2("text_for_analysis", 256), 1, 1).isin("0", "1")
    model = train(labelled.where(~held_out), "text_for_analysis", "stored")
    rows = labelled.where(held_out).groupBy("text_for_analysis", "stored").count()
    texts = rows.select("text_for_analysis").distinct()
    if model is None:
        return texts.select("*", F.lit(None).cast("string").alias("sentiment"), F.lit(None).cast("double").alias("score"))
    folder = folder or new_run_folder(spark, "tone-classifier")
    model.save(f"{folder}/model")
    scored = TrainedScorer(f"{folder}/model").add_tone(texts, "text_for_analysis", "tone").select("text_for_analysis", "tone.*")
    by_label = rows.join(scored, "text_for_analysis").groupBy("stored").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("stored") == F.col("sentiment"), F.col("count")).otherwise(0)).alias("right")
    )
    accuracy = by_label.agg(
        F.sum("rows").alias("rows"),
        F.try_divide(F.sum("right"), F.sum("rows")).alias("accuracy"),
        F.try_divide(F.max("rows"), F.sum("rows")).alias("commonest_share"),
    )
    accuracy.write.parquet(f"{folder}/accuracy")
    return scored
