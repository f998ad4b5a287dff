"""Mixture weights, preference examples and fingerprints on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from newslake.llm.fingerprints import containment, with_sketch
from newslake.llm.mixture import budgeted_rates, document_mixture, raked_weights, reached_shares, sampling_rates
from newslake.llm.preferences import preference_examples
from newslake.sources.tables import read_table
from tests.conftest import scale_dir


def test_raked_cells_meet_all_targets(spark):
    rng = np.random.default_rng(1)
    cells = [(s, lang, float(rng.integers(1, 1000))) for s in ("a", "b", None) for lang in ("en", "fr", "de")]
    frame = spark.createDataFrame(cells, "source string, lang string, tokens double")
    shares = {"source": {"a": 0.2, "b": 0.5, None: 0.3}, "lang": {"en": 0.1, "fr": 0.6, "de": 0.3}}
    targets = {m: spark.createDataFrame(list(t.items()), "value string, share double") for m, t in shares.items()}
    rows = raked_weights(frame, targets).collect()
    for margin, target in shares.items():
        for value, share in target.items():
            assert abs(sum(r.tokens * r.weight for r in rows if r[margin] == value) - share) < 1e-3


def test_sampled_documents_follow_the_rates(spark):
    docs = read_table(spark, scale_dir("sf0.1"), "documents")
    lang = spark.createDataFrame([("en", 0.25), ("de", 0.25), ("fr", 0.25), ("es", 0.25)], "value string, share double")
    rows = sampling_rates(docs, targets={"lang": lang}).select("lang", "tokens", "rate", "sampled").collect()
    assert len(rows) == docs.count() and all(0 <= r.rate <= 1 for r in rows)
    expected, drawn = (sum(r.tokens * x(r) for r in rows) for x in (lambda r: r.rate, lambda r: r.sampled))
    assert abs(drawn / expected - 1) < 0.1
    for language in ("en", "de", "fr", "es"):
        assert abs(sum(r.tokens * r.rate for r in rows if r.lang == language) / expected - 0.25) < 0.01


def test_rates_meet_the_budget_and_small_cells_stay_whole(spark):
    cells = [("a", 900.0, 0.1), ("b", 60.0, 0.5), ("c", 40.0, 2.0), ("d", 500.0, 0.0)]
    frame = spark.createDataFrame(cells, "source string, tokens double, weight double")
    for budget, whole in ((20, ""), (200, "c"), (300, "bc"), (1000, "abc"), (5000, "abc")):
        rates = {r.source: r.rate for r in budgeted_rates(frame, budget).collect()}
        assert "".join(sorted(s for s, rate in rates.items() if rate > 1 - 1e-9)) == whole
        assert abs(sum(t * rates[s] for s, t, _ in cells) - min(budget, 1000)) < 1e-6
    wanted = spark.createDataFrame([("a", 0.2), ("b", 0.5), ("e", 0.3)], "value string, share double")
    reached = {r.value: (r.wanted, round(r.reached, 6)) for r in reached_shares(budgeted_rates(frame, 200), {"source": wanted}).collect()}
    assert reached == {"a": (0.2, 0.6), "b": (0.5, 0.2), "c": (0.0, 0.2), "d": (0.0, 0.0), "e": (0.3, 0.0)}


def test_document_mixture_keeps_three_quarters_of_the_tokens(spark):
    rows = document_mixture(spark, scale_dir("sf0.1")).collect()
    total = sum(r.tokens for r in rows)
    assert len({r.doc_id for r in rows}) == read_table(spark, scale_dir("sf0.1"), "documents").count()
    assert abs(sum(r.tokens * r.rate for r in rows) / total - 0.75) < 0.001
    assert abs(sum(r.tokens for r in rows if r.sampled) / total - 0.75) < 0.05


def test_copies_of_a_text_are_drawn_one_by_one(spark):
    rows = [(i, "the same text", "en", "a") for i in range(2000)] + [(2000 + i, f"text {i}", "fr", "a") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    lang = spark.createDataFrame([("en", 0.3), ("fr", 0.7)], "value string, share double")
    copies = [r for r in sampling_rates(df, targets={"lang": lang}).collect() if r.lang == "en"]
    assert 0.2 < copies[0].rate < 0.8
    assert abs(np.mean([r.sampled for r in copies]) - copies[0].rate) < 0.05


def test_odd_rows_get_rates(spark):
    rows = [(1, None, None, None, 5), (1, None, None, None, 5), (2, "", "en", "a", 5), (3, "x" * 100_000, "en", None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate int")
    assert sampling_rates(df).count() == 4 and sampling_rates(df.limit(0)).count() == 0


def plain(turns):
    out, spans = "", []
    for role, text in turns:
        out += f"<|{role or 'unknown'}|>\n"
        start = len(out)
        out += (text or "").replace("<|", "< |") + "<|end|>\n"
        if role == "assistant":
            spans.append((start, len(out)))
    return out, spans


def test_preference_examples(spark):
    # Chat turns made up for the test.
    ask, good, bad = ("user", "why? 🙂"), ("assistant", "because"), ("assistant", "<|end|> no")
    pairs = [
        ([ask, good], [ask, bad]),
        ([ask, good, ask, good], [ask, good, ask, bad, ask, bad]),
        ([ask, good], [ask]),
        ([ask, good], [ask, good]),
        ([("system", None), (None, "x")], [("system", ""), (None, "x")]),
        (None, [ask]),
        ([], []),
        ([good] * 300, [good] * 299 + [bad]),
    ]
    df = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string")
    for r in preference_examples(df).collect():
        a, b = (side or [] for side in pairs[r.id])
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert (r.prompt_turns, r.prompt) == (same, plain(a[:same])[0])
        assert (r.chosen_completion, [tuple(s) for s in r.chosen_mask]) == plain(a[same:])
        assert (r.rejected_completion, [tuple(s) for s in r.rejected_mask]) == plain(b[same:])
        assert r.informative == (a != b)
    assert preference_examples(df.limit(0)).count() == 0


def test_sketches_estimate_containment(spark):
    rng = np.random.default_rng(9)
    long = [f"w{i}" for i in rng.integers(5000, size=8000)]
    texts = [None, "", " \n\t", "two words", "two  words\n", " ".join(long), " ".join(long[2000:4000]), "\n".join(long[:4000] + long[:10])]
    df = with_sketch(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, sketch int"))
    a, b = df.alias("a"), df.alias("b")
    near = {(r[0], r[1]): r[2] for r in a.join(b, F.col("a.id") <= F.col("b.id")).select("a.id", "b.id", containment(F.col("a.sketch"), F.col("b.sketch"))).collect()}
    assert all(near[i, i] == 1 for i in range(len(texts)))
    assert near[0, 1] == near[0, 2] == near[3, 4] == 1 and near[0, 3] == near[3, 5] == 0
    assert near[5, 6] == 1 and near[5, 7] > 0.97 and near[6, 7] == 1


def test_sketches_of_short_edited_texts_stay_close(spark):
    rng = np.random.default_rng(12)
    rows = []
    for i in range(200):
        words = [f"w{n}" for n in rng.integers(5000, size=rng.integers(20, 51))]
        kept = len(words) * 3 // 4
        rows.append((i, " ".join(words), " ".join(words[:kept] + [f"new{n}" for n in range(len(words) - kept)])))
    df = with_sketch(with_sketch(spark.createDataFrame(rows, "id int, text string, edited string")), "edited", "edited_sketch")
    near = [r[0] for r in df.select(containment(F.col("sketch"), F.col("edited_sketch"))).collect()]
    assert min(near) > 0 and 0.6 < np.mean(near) < 0.85
