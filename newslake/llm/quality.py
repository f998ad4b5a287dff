"""Document quality from a conditional random field over lines.

Every line is good or bad.  A line's evidence is its own make-up of characters and that
of the lines next to it; a linear chain ties neighbouring lines together.  Forward and
backward passes give each line's probability of being good, and a document's score is
their mean, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.samples import texts_per_class
from newslake.llm.shingles import CHUNK_BYTES, text_chunks, word_hashes
from newslake.llm.workers import prepare_workers
from newslake.sources.tables import read_table

# Labelled documents of each class that the model is fitted on, picked by hash.
DOCUMENTS_PER_CLASS = 2_000
STEPS, LEARNING_RATE, WEIGHT_DECAY = 150, 0.15, 1e-4
# Share of good documents at which a score counts as good.
GOOD_FROM = 0.3

_CLASSES = ["upper", "lower", "digit", "blank", "stop", "bar", "shout", "symbol"]
_CLASS_OF = np.array(
    [
        3 if b <= 32 else 0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b > 127 else 2 if 48 <= b <= 57
        else 5 if b == ord("|") else 6 if b == ord("!") else 4 if chr(b) in ".,;:'\"-?()" else 7
        for b in range(256)
    ],
    np.int64,
)


def _characters_and_words(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of each class in every line, and each word's line and hash.

    Works through ``data`` in blocks that end between words, as numbers for every single
    character take many times the memory of the text.
    """
    edges = np.concatenate(([0], np.cumsum(lengths)))
    counts, lines, words = np.zeros(len(lengths) * 8, np.int64), [], []
    blanks, first = np.flatnonzero(data <= 32), 0
    while first < len(data) or not words:
        at = np.searchsorted(blanks, first + CHUNK_BYTES)
        last = int(blanks[at]) if at < len(blanks) else len(data)
        line_of = np.repeat(np.arange(len(lengths)), np.diff(edges.clip(first, last)))
        counts += np.bincount(line_of * 8 + _CLASS_OF[data[first:last]], minlength=len(counts))
        starts, hashes = word_hashes(data[first:last])
        lines.append(line_of[starts])
        words.append(hashes)
        first = last
    return counts.reshape(-1, 8), np.concatenate(lines), np.concatenate(words)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes and the lines of each text.

    Own features are shares of character classes, word length, line length, the share of
    words that repeat the word before them, and whether the text had the same line before;
    those of the lines before and after follow.
    """
    lines = [text.split(b"\n") for text in texts]
    per_text = np.array([len(own) for own in lines])
    repeated = [line in seen or bool(seen.add(line)) for own, seen in ((own, set()) for own in lines) for line in own]
    lengths = np.array([len(line) for own in lines for line in own])
    data = np.frombuffer(b"".join(line for own in lines for line in own), np.uint8)
    counts, line_of, words = _characters_and_words(data, lengths)
    share = counts / np.maximum(lengths, 1)[:, None]
    word_length = lengths / (counts[:, 3] + 1)
    words += line_of.astype(np.uint64)  # words joined across a line's end never count as repeats
    again = np.bincount(line_of[1:], weights=words[1:] == words[:-1], minlength=len(lengths))
    again = again / np.maximum(np.bincount(line_of, minlength=len(lengths)), 1)
    own = np.column_stack([
        share * 4,
        np.sqrt(share),
        np.minimum(word_length, 20) / 5,
        np.log1p(lengths) / 4,
        again * 4,
        np.array(repeated, float) * (lengths > 0),
        lengths == 0,
    ])
    first = np.zeros(len(lengths), bool)
    first[np.cumsum(per_text) - per_text] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.roll(first, -1)[:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(lengths)), own, before, after, first]), lengths, per_text


def chain_marginals(odds: np.ndarray, per_text: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected moves between the states (bad, good) in each text.

    ``odds`` is each line's own log odds of being good; ``move`` holds the log weights of
    passing from one state to the next.  All texts advance together, longest first.
    """
    order = np.argsort(-per_text, kind="stable")
    starts, sizes = (np.cumsum(per_text) - per_text)[order], per_text[order]
    own = np.column_stack([np.zeros(len(odds)), odds.clip(-30, 30)])
    own = np.exp(own - own.max(axis=1, keepdims=True))
    step = np.exp(move)
    forward, backward = own / own.sum(axis=1, keepdims=True), np.ones_like(own)
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=1) + 1), side="right")
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        message = (forward[at - 1] @ step) * own[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        message = (backward[at] * own[at]) @ step.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(odds), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (own[at] * backward[at])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, transition weights, and the line that maps mean line odds to document odds."""

    weights: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def line_shares(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted share of good lines in each text."""
        features, lengths, per_text = line_features(texts)
        good, _ = chain_marginals(features @ self.weights, per_text, self.move)
        starts = np.cumsum(per_text) - per_text
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        parts = [self.line_shares(chunk) for _, chunk in text_chunks(texts)]
        return _sigmoid(self.slope * _logit(np.concatenate([np.zeros(0), *parts])) + self.shift)


def _logit(p: np.ndarray) -> np.ndarray:
    p = p.clip(1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _adam(parameters: np.ndarray, gradient_of, steps: int, rate: float) -> np.ndarray:
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = gradient_of(parameters)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters


def train_quality_model(texts: list[str], good: np.ndarray) -> QualityModel:
    """Fit the field to documents whose lines all carry the document's label, then the document odds."""
    if not len(texts):
        return QualityModel(np.zeros(len(line_features([b""])[0][0])), np.zeros((2, 2)))
    encoded = [text.encode("utf-8", "replace") for text in texts]
    features, lengths, per_text = line_features(encoded)
    label = np.repeat(good.astype(float), per_text)
    # A document weighs the same however many lines it has.
    weight = (lengths + 1.0) / np.repeat(np.add.reduceat(lengths + 1.0, np.cumsum(per_text) - per_text), per_text) / len(texts)
    stay = np.array([[(~good.astype(bool) * (per_text - 1)).sum(), 0], [0, (good * (per_text - 1)).sum()]]) / per_text.sum()
    width = features.shape[1]

    def gradient(parameters: np.ndarray) -> np.ndarray:
        odds, move = features @ parameters[:width], parameters[width:].reshape(2, 2)
        marginal, moves = chain_marginals(odds, per_text, move)
        by_feature = ((label - marginal) * weight) @ features
        return np.append(by_feature, 0.1 * (stay - moves / per_text.sum())) - WEIGHT_DECAY * parameters

    fitted = _adam(np.zeros(width + 4), gradient, STEPS, LEARNING_RATE)
    model = QualityModel(fitted[:width], fitted[width:].reshape(2, 2))
    odds = _logit(np.concatenate([model.line_shares(chunk) for _, chunk in text_chunks(texts)]))

    def line_gradient(line: np.ndarray) -> np.ndarray:
        error = good - _sigmoid(line[0] * odds + line[1])
        return np.array([(error * odds).mean(), error.mean()])

    slope, shift = _adam(np.array([1.0, 0.0]), line_gradient, 300, 0.05)
    return QualityModel(model.weights, model.move, float(max(slope, 0.0)), float(shift))


def quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """A model of the 0/1 marks in ``labels``, from a bounded sample of the documents they cover."""
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("class")).where("class IN (0, 1)")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts_per_class(texts.join(marks, "id"), DOCUMENTS_PER_CLASS)
    return train_quality_model(sample["text"].tolist(), sample["class"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from a score of 0.3 on).

    Only the whole text counts; a null text is scored as an empty one.  Rows and other
    columns stay; columns of those two names are replaced.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([text if isinstance(text, str) else None for text in texts]))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*kept, score(F.col(text_column).cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of all ``documents``; one in five by a hash of its id is never learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = quality_model(docs.where("NOT held_out"), read_table(spark, data_dir, "labels"))
    return score_quality(docs.select("doc_id", "held_out", "text"), model).drop("text")
