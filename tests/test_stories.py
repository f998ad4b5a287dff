"""Revisions, rollover gaps, clusters and bylines against plain Python."""

import re
import unicodedata
from collections import defaultdict
from itertools import groupby

import pytest

from newslake.operators import clusters
from newslake.plans.pipeline import parse_feeds
from tests.conftest import scale_dir

SCALES = ["sf0.01", "odd"]


def sighted(spark, scale):
    """Entries that name a link, in order of their polls."""
    rows = [r for r in parse_feeds(spark, scale_dir(scale)).collect() if r.link]
    return sorted(rows, key=lambda r: (r.fetched_at, r.poll_id, r.entry_pos))


def brute_clusters(rows):
    titles, sources = defaultdict(set), defaultdict(set)
    for unique_id, source, title in rows:
        runs = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (title or "").lower()).split()
        titles[unique_id].add(frozenset(runs))
        sources[unique_id].add(source)
    root = {i: i for i in titles}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    held = defaultdict(set)
    for i, own in titles.items():
        for words in own - {frozenset()}:
            held[words].add(i)
    sets = sorted(held, key=len)
    for at, a in enumerate(sets):
        for b in sets[at:]:
            if len(a) * 5 < len(b) * 4:
                break
            if len(a & b) * 5 >= len(a | b) * 4:
                for i in held[a] | held[b]:
                    low, high = sorted((find(i), find(min(held[a]))))
                    root[high] = low
    members = defaultdict(set)
    for i in titles:
        members[find(i)].add(i)
    return {(i, c, len(own), len(set().union(*(sources[j] for j in own)))) for c, own in members.items() for i in own}


def test_clusters_of_every_length_with_a_common_word(spark):
    import random

    draw = random.Random(4)
    rows = [(f"{i:04}", "s", " ".join(["the", *draw.choices("abcdefgh", k=draw.randint(0, 7))])) for i in range(150)]
    for size in range(3, 34):  # headlines that lose, gain and swap a few words
        base = [f"w{size}x{i}" for i in range(size)]
        for copy in range(4):
            changed = draw.sample(base, size - draw.randint(0, size // 5)) + [f"n{copy}{i}" for i in range(draw.randint(0, size // 6))]
            rows.append((f"{size}-{copy}", f"s{copy}", "The " + ", ".join(changed).upper()))
    rows += [("0001", "t", rows[200][2]), ("none", "s", None), ("none", "s", " ?! "), ("void", None, "")]
    df = spark.createDataFrame(rows, "unique_id string, source string, title string")
    got = {tuple(r) for r in clusters.story_clusters(df).collect()}
    expected = brute_clusters([(i, s, t) for i, s, t in rows if s])
    assert {r for r in got if r[0] != "void"} == expected
    assert clusters.story_clusters(df.limit(0)).count() == 0


def author_of(byline, desks):
    def tidy(text):
        return re.sub(r"\s+", " ", text.lower()).strip()

    text, names = tidy(byline), {tidy(d) for d in desks} - {""}
    while True:
        shorter = []
        for i, mark in enumerate(text):
            rest = text[i + 1 :]
            if mark == "(":
                rest = rest[:-1] if rest.endswith(")") else ""
            if mark in ",|-(" and tidy(rest) in names and text[:i].strip():
                shorter.append(text[:i].strip())
        if not shorter:
            return text
        text = min(shorter, key=len)


def test_suffixes_go_one_by_one(spark):
    from newslake.operators.bylines import authors

    desks = ["Desk", "Q - R", "r", "P", "City\tDesk", " "]
    texts = ["N, P - Q - R", "Ann (City  Desk) | desk", "desk", ", desk", "(desk)", "Ann-Desk-", "Ann Lee ,Desk", "A (desk", "A - (r)"]
    got = authors(spark.createDataFrame([(t,) for t in [*texts, None, " \t"]], "byline string"), spark.createDataFrame([(d,) for d in desks], "desk string"))
    assert {tuple(r) for r in got.collect()} == {(t, author_of(t, desks)) for t in texts}
