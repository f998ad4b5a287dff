"""Language and quality models on held-out documents and odd texts."""

import tracemalloc
import zlib

import numpy as np

from newslake.llm.language import document_languages, identify_languages, language_model, train_language_model
from newslake.llm.quality import chain_marginals, document_quality, quality_model, score_quality, train_quality_model
from newslake.sources.tables import read_table
from tests.conftest import scale_dir

ODD_TEXTS = [None, "", "123 !? 🙂", "a", "\n\n\n", "word " * 30_000, "퟿ ß 你好"]


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in read_table(spark, scale_dir("sf0.01"), "documents").select("doc_id", "lang").collect()}
    rows = document_languages(spark, scale_dir("sf0.01")).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held_out = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert len(held_out) > 100 and np.mean(held_out) > 0.97


def test_every_marked_language_is_learned(spark):
    # Languages made up for the test: each has letter frequencies and words of its own.
    rng = np.random.default_rng(6)
    rows = []
    for language in range(90):
        letters = rng.dirichlet(np.full(26, 0.5))
        words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9), p=letters)) for _ in range(200)]
        rows += [(len(rows) + i, " ".join(rng.choice(words, 80)), f"l{language:02}") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_model(df.where("doc_id % 4 > 0"))
    assert len(model.languages) == 90
    found = identify_languages(df.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert np.mean([r.ambiguous for r in found]) < 0.05


def test_languages_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score double")
    model = train_language_model(["the cat and the dog", "le chat et le chien"] * 3, ["en", "fr"] * 3)
    found = {r.doc_id: r for r in identify_languages(df, model).collect()}
    assert [found[i].lang_pred == "und" for i in range(len(ODD_TEXTS))] == [True, True, True, False, True, False, False]
    assert all(r.score == 0 and not r.ambiguous for r in found.values() if r.lang_pred == "und")
    nothing = train_language_model([], [])
    assert {r.lang_pred for r in identify_languages(df, nothing).collect()} == {"und"}
    assert identify_languages(df.limit(0), model).count() == 0


def test_marginals_equal_those_of_all_labelings():
    rng = np.random.default_rng(2)
    odds, move, sizes = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([1, 4, 2])
    good, moves = chain_marginals(odds, sizes, move)
    expected, expected_moves, at = [], np.zeros((2, 2)), 0
    for size in sizes:
        weights = {}
        for labels in np.ndindex(*(2,) * size):
            steps = sum(move[a, b] for a, b in zip(labels, labels[1:]))
            weights[labels] = np.exp(steps + sum(odds[at + i] for i in range(size) if labels[i]))
        total = sum(weights.values())
        expected += [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(size)]
        for labels, w in weights.items():
            for a, b in zip(labels, labels[1:]):
                expected_moves[a, b] += w / total
        at += size
    assert np.allclose(good, expected) and np.allclose(moves, expected_moves)


def test_quality_of_held_out_documents(spark):
    marks = {r.doc_id: r.quality for r in read_table(spark, scale_dir("sf0.1"), "labels").collect()}
    rows = document_quality(spark, scale_dir("sf0.1")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    judged = [(r.predicted, marks[r.doc_id]) for r in rows if r.held_out and r.doc_id in marks]
    assert len(judged) > 500
    assert np.mean([p for p, mark in judged if mark == 1]) > 0.97
    assert np.mean([p for p, mark in judged if mark == 0]) < 0.1


def test_quality_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, predicted int")
    labels = spark.createDataFrame([(0, 1), (3, 1), (4, 0), (5, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        rows = score_quality(df, quality_model(df, marks)).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(df.limit(0), quality_model(df, labels)).count() == 0


def test_number_signs_are_no_letters():
    from newslake.llm.language import has_letter

    assert [has_letter(text) for text in ("²³ ½ Ⅷ 12 _", "", "1 é", "-ष", "ª")] == [False, False, True, True, True]


def test_quality_training_memory_is_bounded_by_its_texts():
    # Texts made up for the test: 64 of 128 kB, in lines of 1 kB.
    texts = [("\n".join((word * 250)[:1023] for _ in range(128))) for word in ("good words. ", "B@D||!! ") * 32]
    tracemalloc.start()
    try:
        model = train_quality_model(texts, np.array([1, 0] * 32))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 14 * sum(map(len, texts))
    good, bad = model.scores(texts[:2])
    assert good > 0.9 and bad < 0.1
