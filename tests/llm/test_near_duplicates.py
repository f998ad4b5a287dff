"""Dart signatures and near-duplicate groups against brute force."""

from collections import Counter

import numpy as np

from newslake.llm import near_duplicates
from newslake.llm.near_duplicates import (
    COORDINATES,
    dart_signatures,
    duplicate_documents,
    near_duplicate_documents,
    weighted,
    weighted_jaccard,
)
from newslake.llm.shingles import shingles
from newslake.sources.tables import read_table
from tests.conftest import scale_dir
from tests.llm.test_embedding_duplicates import components_of


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for length in (3, 7, 60, 400, 3000):
        words = rng.choice(vocabulary, length).tolist()
        changed = [w if rng.random() > 0.03 else "new" for w in words]
        texts += [" ".join(words), "\n".join(changed)]
    texts += ["again and again and " * 40, "again and again and " * 60, "", " \t"]
    strips, owner = weighted(*shingles([t.encode() for t in texts]))
    values = dart_signatures(strips, owner, len(texts))
    for i in range(0, len(texts), 2):
        exact = jaccard(bag(texts[i]), bag(texts[i + 1]))
        assert abs(weighted_jaccard(strips[owner == i], strips[owner == i + 1]) - exact) < 1e-9
        if texts[i].strip():
            assert abs((values[i] == values[i + 1]).mean() - exact) < 4.5 * (0.25 / COORDINATES) ** 0.5
            assert (values[i] != 0).all()
    assert (values[0] == values[2]).mean() < 0.1


def groups_by_brute_force(rows):
    bags = {i: (text or "", bag(text)) for i, text in rows}
    ids, where = sorted(bags), {}
    for i in ids:
        for shingle in bags[i][1]:
            where.setdefault(shingle, []).append(i)
    candidates = {(a, b) for found in where.values() for a in found for b in found if a < b}
    links = [(a, b) for a, b in candidates if jaccard(bags[a][1], bags[b][1]) >= 0.8]
    by_text = {}
    for i in ids:
        links.append((by_text.setdefault(bags[i][0], i), i))
    return components_of(links)


def check(df, rows):
    found = df.collect()
    assert len(found) == len({i for i, _ in rows if i is not None})
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)
    assert {r.doc_id: r.class_id for r in found} == groups_by_brute_force([r for r in rows if r[0] is not None])


def test_odd_rows_and_a_group_around_one_text(spark):
    # Word texts made up for the test: edited copies of one text, some too far from each other to link.
    rng = np.random.default_rng(8)
    base = [f"w{n}" for n in rng.integers(900, size=200)]
    rows = [(i, " ".join(w if rng.random() > share else f"x{rng.integers(9999)}" for w in base)) for i, share in enumerate(rng.uniform(0, 0.05, 120), 10)]
    rows += [(200, " ".join(base)), (201, " ".join(base)), (202, None), (203, ""), (204, "one"), (205, "one"), (206, "  one"), (207, "\n")]
    rows += [(None, "one"), (5, " ".join(base)), (5, " ".join(base))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bucket int")
    check(near_duplicate_documents(df), rows)
    assert near_duplicate_documents(df.limit(0)).count() == 0


def test_links_among_many_texts_just_too_far_apart(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 15)
    # Word texts made up for the test: copies of one text with three of 40 places rewritten.  Only
    # the few copies that share two places are similar enough; all others seem so by signature.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(80):
        places = rng.choice(40, 3, replace=False) * 5 + 2
        rows.append((i, " ".join(f"x{i}" if n in places else f"w{n}" for n in range(200))))
    assert len(set(groups_by_brute_force(rows).values())) > 40
    check(near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string")), rows)


def test_sample_documents(spark):
    rows = [tuple(r) for r in read_table(spark, scale_dir("sf0.01"), "documents").select("doc_id", "text").collect()]
    check(duplicate_documents(spark, scale_dir("sf0.01")), rows)
