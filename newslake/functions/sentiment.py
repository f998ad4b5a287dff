"""Sentiment scoring: a pluggable tone model applied as a column.

A scorer turns a text column into ``struct<sentiment string, score double>``
with a lower-case label (positive, negative or neutral) and the confidence in
that label.  NULL text gives NULL outputs.

* :class:`ModelScorer` runs a tone classifier in an iterator pandas UDF: the
  model loads once per Python worker, Arrow batches are cut into model-sized
  batches, and the tokenizer cuts each text to the model's token limit.  Backends are an
  ONNX export of the classifier (``onnxruntime`` + ``tokenizers``) or the
  ``transformers`` pipeline, both imported lazily on executors.
* :class:`LexiconScorer` is a word-count rule built from column expressions.
  It needs no model and stays in the JVM; it is a stand-in when no model is
  configured, not an approximation of one.
* :class:`~newslake.functions.trained_tone.TrainedScorer` is a classifier trained on stored labels.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newslake.functions.trained_tone import TrainedScorer

RESULT_TYPE = "struct<sentiment:string,score:double>"

# Labels of the financial-tone classifier, by output index.
TONE_LABELS = ("neutral", "positive", "negative")

# Spark settings that choose the scorer.
CONF_ONNX_DIR = "spark.newslake.sentiment.onnxDir"
CONF_HF_MODEL = "spark.newslake.sentiment.transformersModel"
CONF_TRAINED = "spark.newslake.sentiment.trainedModel"
CONF_BATCH = "spark.newslake.sentiment.batchSize"


@dataclass(frozen=True)
class LexiconScorer:
    """Label by counting positive and negative words among ``[a-z]+`` tokens.

    ``positive`` when more positive words occur, ``negative`` when more
    negative ones do, else ``neutral``.  The score is
    ``(1 + max(p, n)) / (prior + p + n)``.
    """

    positive: Sequence[str]
    negative: Sequence[str]
    prior: float = 3.0

    def counts(self, text: Column) -> tuple[Column, Column]:
        tokens = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
        pos = F.array(*[F.lit(w) for w in self.positive])
        neg = F.array(*[F.lit(w) for w in self.negative])
        p = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t)))
        n = F.size(F.filter(tokens, lambda t: F.array_contains(neg, t)))
        return p, n

    def __call__(self, text: Column) -> Column:
        p, n = self.counts(text)
        label = F.when(p > n, "positive").when(p < n, "negative").otherwise("neutral")
        score = (F.greatest(p, n) + 1) / (F.lit(self.prior) + p + n)
        return F.when(
            text.isNotNull(), F.struct(label.alias("sentiment"), score.cast("double").alias("score"))
        ).cast(RESULT_TYPE)


# A small tone word list of our own for the no-model stand-in.
STAND_IN_POSITIVE = (
    "gain", "gains", "rise", "rises", "rally", "boost", "boosts", "growth", "profit", "record",
    "surge", "win", "wins", "approves", "unveils", "restores", "backs", "doubles", "lifts",
)
STAND_IN_NEGATIVE = (
    "loss", "losses", "fall", "falls", "decline", "cut", "cuts", "crash", "halts", "blocks",
    "delays", "rejects", "disputed", "protest", "strike", "fraud", "slump", "warns",
)


class ToneModel:
    """A classifier from a list of texts to (labels, confidences).

    Models truncate their own input to their token limit; texts reach them whole.
    """

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        raise NotImplementedError


class OnnxToneModel(ToneModel):
    """An ONNX export of a BERT-style tone classifier with its ``tokenizer.json``."""

    def __init__(self, model_dir: str, max_tokens: int = 512):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(os.path.join(model_dir, "model.onnx"))
        self.tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def predict(self, texts):
        import numpy as np

        enc = self.tokenizer.encode_batch(texts)
        feed = {
            "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
            "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
            "token_type_ids": np.array([e.type_ids for e in enc], dtype=np.int64),
        }
        logits = self.session.run(None, {k: v for k, v in feed.items() if k in self.inputs})[0]
        z = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = z / z.sum(axis=1, keepdims=True)
        best = probs.argmax(axis=1)
        return [TONE_LABELS[i] for i in best], [float(probs[r, i]) for r, i in enumerate(best)]


class LexiconToneModel(ToneModel):
    """The :class:`LexiconScorer` rule as a Python model, for running the UDF path without weights."""

    def __init__(self, positive: Sequence[str], negative: Sequence[str], prior: float = 3.0):
        import re

        self.positive, self.negative, self.prior = frozenset(positive), frozenset(negative), prior
        self.word = re.compile("[a-z]+")

    def predict(self, texts):
        labels, scores = [], []
        for text in texts:
            tokens = self.word.findall(text.lower())
            p = sum(t in self.positive for t in tokens)
            n = sum(t in self.negative for t in tokens)
            labels.append("Positive" if p > n else "Negative" if p < n else "Neutral")
            scores.append((1 + max(p, n)) / (self.prior + p + n))
        return labels, scores


class TransformersToneModel(ToneModel):
    """The ``transformers`` text-classification pipeline for a named model."""

    def __init__(self, name: str):
        from transformers import pipeline

        self.pipe = pipeline("text-classification", model=name, truncation=True)

    def predict(self, texts):
        out = self.pipe(texts)
        return [o["label"] for o in out], [float(o["score"]) for o in out]


# Models already loaded in this Python worker, by (kind, parameters).
_MODELS: dict[tuple, ToneModel] = {}


def _load(kind: str, where) -> ToneModel:
    key = (kind, where)
    if key not in _MODELS:
        if kind == "onnx":
            _MODELS[key] = OnnxToneModel(where)
        elif kind == "transformers":
            _MODELS[key] = TransformersToneModel(where)
        elif kind == "lexicon":
            _MODELS[key] = LexiconToneModel(*where)
        else:
            raise ValueError(f"unknown tone model kind {kind!r}")
    return _MODELS[key]


@dataclass(frozen=True)
class ModelScorer:
    """Score with a tone model inside an iterator pandas UDF.

    ``kind`` is ``onnx`` (``where`` is a folder with ``model.onnx`` and
    ``tokenizer.json``), ``transformers`` (``where`` is a model name) or
    ``lexicon`` (``where`` is ``(positive, negative, prior)``).
    """

    kind: str
    where: object
    batch_size: int = 64

    def __call__(self, text: Column) -> Column:
        from newslake.session import ship_package

        active = SparkSession.getActiveSession()
        if active is not None:
            ship_package(active)
        kind, where, batch_size = self.kind, self.where, self.batch_size

        @F.pandas_udf(RESULT_TYPE)
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _load(kind, where)
            for texts in batches:
                labels = pd.Series([None] * len(texts), dtype=object)
                scores = pd.Series([None] * len(texts), dtype=object)
                present = texts.notna().to_numpy().nonzero()[0]
                for start in range(0, len(present), batch_size):
                    rows = present[start : start + batch_size]
                    chunk = [str(texts.iloc[r]) for r in rows]
                    got_labels, got_scores = model.predict(chunk)
                    labels.iloc[rows] = [lab.strip().lower() for lab in got_labels]
                    scores.iloc[rows] = got_scores
                yield pd.DataFrame({"sentiment": labels, "score": scores.astype("float64")})

        return score(text)


def model_scorer(spark: SparkSession) -> ModelScorer | TrainedScorer | None:
    """The tone model that the session's settings name, ``None`` if they name none."""
    conf = spark.sparkContext.getConf()
    batch = int(conf.get(CONF_BATCH, "64"))
    if conf.get(CONF_ONNX_DIR, None):
        return ModelScorer("onnx", conf.get(CONF_ONNX_DIR), batch)
    if conf.get(CONF_HF_MODEL, None):
        return ModelScorer("transformers", conf.get(CONF_HF_MODEL), batch)
    if conf.get(CONF_TRAINED, None):
        return TrainedScorer(conf.get(CONF_TRAINED))
    return None


def chosen_scorer(spark: SparkSession, choice: str):
    """``model`` is the tone model of the session's settings, which must name one; ``words`` counts words."""
    scorer = model_scorer(spark) if choice == "model" else LexiconScorer(STAND_IN_POSITIVE, STAND_IN_NEGATIVE)
    if scorer is None:
        raise ValueError(f"set {CONF_ONNX_DIR}, {CONF_HF_MODEL} or {CONF_TRAINED}, or choose to score by words")
    return scorer


def default_scorer(spark: SparkSession):
    """The scorer the session's settings name, else the lexicon stand-in."""
    return model_scorer(spark) or chosen_scorer(spark, "words")
