"""The trained tone classifier: accuracy with and without telling words, odd rows, and its use for gold."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from newslake.functions.trained_tone import TrainedScorer
from newslake.plans.pipeline import Lake, gold_stage
from newslake.plans.sentiment import train_tone_classifier
from newslake.sources.tables import read_table
from tests.conftest import scale_dir

LABELS = ("positive", "negative", "neutral")


def gold_folder(spark, tmp_path, rows):
    spark.createDataFrame(rows, "text_for_analysis string, sentiment string").write.parquet(str(tmp_path / "gold_entries.parquet"))
    return str(tmp_path)


def held_out(text):
    return hashlib.sha256(text.encode()).hexdigest()[0] in "01"


@pytest.mark.parametrize("telling", [True, False])
def test_accuracy(spark, tmp_path, telling):
    # Texts of random words made up for the test; in half of the cases one word settles the label.
    rng = random.Random(7)
    words, signs = [f"word{i}" for i in range(3000)], [f"चिह्न{i}" for i in range(36)]
    rows = []
    for _ in range(7000):
        sign = rng.choice(signs)
        label = LABELS[signs.index(sign) % 3] if telling else rng.choices(LABELS, (5, 3, 2))[0]
        text = [*rng.choices(words, k=20), sign]
        rng.shuffle(text)
        rows.append((" ".join(text), label.capitalize()))
    got = train_tone_classifier(spark, gold_folder(spark, tmp_path, rows), str(tmp_path / "tone")).collect()
    found = {r.text_for_analysis: r for r in got}
    kept = [(text, label.lower()) for text, label in rows if held_out(text)]
    assert len(got) == len(found) and set(found) == {text for text, _ in kept}
    assert all(r.sentiment in LABELS and 1 / 3 <= r.score <= 1 for r in got)
    accuracy = sum(found[text].sentiment == label for text, label in kept) / len(kept)
    common = max(sum(label == known for _, known in kept) for label in LABELS) / len(kept)
    assert accuracy >= (0.9 if telling else common - 0.05)
    report = spark.read.parquet(str(tmp_path / "tone" / "accuracy")).first()
    assert report.rows == len(kept)
    assert report.accuracy == pytest.approx(accuracy) and report.commonest_share == pytest.approx(common)


def test_one_label_and_no_rows(spark, tmp_path):
    texts = [f"text {i}" for i in range(60)] + ["", "।", "…"]
    one = train_tone_classifier(spark, gold_folder(spark, tmp_path / "one", [(t, "Neutral") for t in texts])).collect()
    assert {r.text_for_analysis for r in one} == {t for t in texts if held_out(t)}
    assert all(r.sentiment == "neutral" and r.score == 1 for r in one)
    nothing = gold_folder(spark, tmp_path / "none", [(t, None) for t in texts] + [(None, "positive")])
    assert train_tone_classifier(spark, nothing).count() == 0


def test_gold_is_scored_by_the_saved_classifier(spark, tmp_path):
    data = scale_dir("odd")
    train_tone_classifier(spark, scale_dir("sf0.01"), str(tmp_path / "tone"))
    lake = Lake.at(str(tmp_path / "lake"), legacy_dir=data)
    rows = gold_stage(spark, lake, scorer=TrainedScorer(str(tmp_path / "tone" / "model"))).rows
    labelled = rows.where(F.col("text_for_analysis").isNotNull())
    stored = read_table(spark, scale_dir("sf0.01"), "gold_entries").select(F.lower("sentiment")).distinct().dropna()
    assert rows.count() > 0 and labelled.where("sentiment IS NULL OR score IS NULL").isEmpty()
    assert {r[0] for r in labelled.select("sentiment").distinct().collect()} <= {r[0] for r in stored.collect()}
