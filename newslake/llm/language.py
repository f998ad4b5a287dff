"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, over hashed byte
trigrams, says which half of the languages a text belongs to.  A language's distance is
the sum of the classifiers' losses against its codeword, each weighted by how reliable
its bit proved in training; the nearest codeword wins.  A few wrong bits do not change the
winner, and a text about as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.samples import texts_per_class
from newslake.llm.shingles import text_chunks
from newslake.llm.workers import prepare_workers
from newslake.sources.tables import read_table

UNKNOWN = "und"
# Texts of each language that the classifiers are fitted on, picked by hash.
TEXTS_PER_LANGUAGE = 600
# Code bits for up to four languages; more languages get more.
BITS = 15
HASH_BITS = 16
AMBIGUOUS_BELOW = 0.6

# ASCII letters in lower case, other ASCII as a blank, the bytes of all other letters as they are.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; number signs such as a raised two are none."""
    return any(map(str.isalpha, text))


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each byte trigram and where each text's trigrams start; blank trigrams are hash 0."""
    data = _LETTERS[np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)]
    packed = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    hashed = (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
    hashed[packed == 0x202020] = 0
    return hashed, np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])


def code_bits(languages: int) -> int:
    """Length of the codewords, in proportion to the logarithm of the number of languages."""
    return math.ceil(BITS * max(1.0, math.log2(max(1, languages)) / 2))


def codewords(languages: int, seed: int = 4) -> np.ndarray:
    """One row of +1 and -1 per language, as far apart as many random draws find; no bit is constant."""
    rng, best, apart, bits = np.random.default_rng(seed), None, -1, code_bits(languages)
    for _ in range(max(20, min(2000, 100_000 // languages))):
        code = rng.choice([-1, 1], size=(languages, bits))
        constant = np.flatnonzero(np.abs(code.sum(axis=0)) == languages)
        if languages > 1:
            code[rng.integers(languages, size=len(constant)), constant] *= -1
        signs = code.astype(np.float32)
        alike = signs @ signs.T
        np.fill_diagonal(alike, -bits)
        distance = int(bits - alike.max()) // 2
        if distance > apart:
            best, apart = code, distance
        if languages == 1:
            break
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Trigram weights of each bit's classifier, the languages' codewords and each bit's reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def margins(self, texts: list[bytes]) -> np.ndarray:
        hashed, starts = _trigrams(texts)
        sums = np.add.reduceat(self.weights[hashed], starts, axis=0)
        counts = np.add.reduceat(hashed != 0, starts)
        return sums / np.maximum(counts, 1)[:, None] * self.scale

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its probability."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        likely /= likely.sum(axis=1, keepdims=True)
        return likely.argmax(axis=1), likely.max(axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first, chunk in text_chunks(texts) if self.languages else ():
            best, score = self.decode(self.margins(chunk))
            for i, (language, likely) in enumerate(zip(best, score, strict=True), first):
                if texts[i] and has_letter(texts[i]):
                    names[i], scores[i] = self.languages[language], likely
        return names, scores


def train_language_model(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit every bit's classifier as smoothed log odds of trigrams between the two halves of the languages."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], *(np.zeros(0),) * 4)
    place = {name: i for i, name in enumerate(names)}
    counts = np.ones((len(names), 1 << HASH_BITS)) * 0.05
    for name, text in zip(languages, texts, strict=True):
        hashed, _ = _trigrams([text.encode("utf-8", "replace")])
        counts[place[name]] += np.bincount(hashed, minlength=1 << HASH_BITS) / np.sqrt(len(hashed))
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(names))
    sides = [np.stack([shares[code[:, bit] == side].mean(axis=0) if (code[:, bit] == side).any() else shares.mean(axis=0) for bit in range(code.shape[1])]) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1]).T.astype(np.float32)
    weights[0] = 0
    model = LanguageModel(names, code, weights, np.ones(code.shape[1]), np.ones(code.shape[1]))
    margins = np.concatenate([model.margins(chunk) for _, chunk in text_chunks(texts)])
    truth = code[[place[name] for name in languages]]
    right = (np.sign(margins) == truth).mean(axis=0).clip(0.5, 0.999)
    return LanguageModel(names, code, weights, 3 / np.abs(margins).mean(axis=0).clip(1e-6), np.log(right / (1 - right)) / 4)


def language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model of the languages that ``docs`` are marked with, from a bounded sample of each."""
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("class")
    )
    sample = texts_per_class(rows, TEXTS_PER_LANGUAGE)
    return train_language_model(sample["text"].tolist(), sample["class"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous, each from the whole text alone.

    Texts that are null or hold no letter get ``und`` with score 0, as does every text when
    no language was learned.  Rows, their order and other columns stay; columns of those
    three names are replaced.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict([text if isinstance(text, str) else None for text in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = predict(F.col(text_column).cast("string"))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*kept, found.alias("_found")).select(
        *kept, "_found.lang_pred", "_found.score", ((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") < AMBIGUOUS_BELOW)).alias("ambiguous")
    )


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``; one in four by a hash of its id is never learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
