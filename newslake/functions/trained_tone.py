"""A tone classifier trained on labelled stories: which words a text holds, weighed by logistic regression.

Training and scoring run as Spark ML stages in the JVM.  Words are runs of letters, marks and
digits in any script, so one classifier serves feeds of several languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT, LABEL, WORDS, FEATURES, PROBABILITY = "_tone_text", "_tone_label", "_tone_words", "_tone_features", "_tone_probability"
BEST = "_tone_best"
# Words are told apart by hash; more slots mean fewer words that share a weight.
HASH_SLOTS = 1 << 16
# A word's link with a label seen in n texts is chance up to about this much over the root of n.
CHANCE = 1.4


def train(labelled: DataFrame, text_column: str, label_column: str) -> PipelineModel | None:
    """A classifier of texts into the labels of ``labelled``; ``None`` if no row has both.

    The penalty on word weights falls with the number of different texts, so that words
    linked to a label by chance alone get no weight and texts that say nothing about tone
    get the commonest label.
    """
    rows = labelled.select(F.col(text_column).alias(TEXT), F.col(label_column).alias(LABEL)).dropna()
    texts = rows.agg(F.approx_count_distinct(F.xxhash64(TEXT))).first()[0]
    if not texts:
        return None
    labels = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    stages = [
        RegexTokenizer(inputCol=TEXT, outputCol=WORDS, pattern=r"[^\p{L}\p{M}\p{N}]+"),
        HashingTF(inputCol=WORDS, outputCol=FEATURES, numFeatures=HASH_SLOTS, binary=True),
        LogisticRegression(
            featuresCol=FEATURES, probabilityCol=PROBABILITY, predictionCol=BEST, rawPredictionCol="_tone_raw",
            elasticNetParam=1.0, regParam=CHANCE / math.sqrt(texts), maxIter=50,
        ),
        IndexToString(inputCol=BEST, outputCol=LABEL, labels=labels.labels),
    ]
    return Pipeline(stages=stages).fit(labels.transform(rows).drop(LABEL))


@dataclass(frozen=True)
class TrainedScorer:
    """Score with a classifier that :func:`train` made and ``save`` stored at ``path``."""

    path: str

    def add_tone(self, df: DataFrame, text_column: str, tone_column: str) -> DataFrame:
        """``df`` with the struct of sentiment and score in ``tone_column``; null for a null text."""
        model = PipelineModel.load(self.path)
        scored = model.transform(df.withColumn(TEXT, F.coalesce(F.col(text_column), F.lit(""))))
        score = F.array_max(vector_to_array(PROBABILITY))
        tone = F.when(F.col(text_column).isNotNull(), F.struct(F.col(LABEL).alias("sentiment"), score.alias("score")))
        return scored.select(*(F.col(f"`{name}`") for name in df.columns), tone.alias(tone_column))
