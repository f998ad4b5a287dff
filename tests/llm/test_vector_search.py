"""Nearest vectors against brute force in whole numbers of any size."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import newslake.llm.vector_search as search
from newslake.sources.tables import read_table
from tests.conftest import scale_dir


def brute(rows, is_query, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v:
            vectors[i] = min(vectors.get(i, v), v)
    found = set()
    for q in filter(is_query, vectors):
        scored = [
            (-max(-search.LARGEST, min(search.LARGEST, sum(x * y for x, y in zip(vectors[q], v, strict=True)))), i)
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        ]
        found |= {(q, rank, i, -worse) for rank, (worse, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_ties_repeats_odd_lengths_and_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VECTORS", 25)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(search, "MERGED_LISTS", 2)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, size=4).tolist()) for i in range(-100, 300)]
    rows += [(i, [1, 2, 3, 4]) for i in range(300, 420)]  # a large group of equal vectors
    rows += [(420, None), (430, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (440, []), (441, []), (450, [5, 5]), (460, [7] * 5), (300, [0, 9, 9, 9])]
    rows += [(470, [1 << 62, 1, 0, 0]), (471, [1 << 62, 2, 0, 0]), (472, [-(1 << 62), 1, 0, 0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, query string")
    got = found(search.nearest_vectors(df, F.col("vec_id") % 10 == 0, k=7))
    assert got == brute(rows, lambda i: i % 10 == 0, 7)
    assert search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_embeddings(spark, scale):
    rows = []
    for r in read_table(spark, scale_dir(scale), "embeddings").collect():
        fine = r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
        rows.append((r.vec_id, [math.floor(1024 * x) for x in r.embedding] if fine else None))
    assert found(search.nearest_embeddings(spark, scale_dir(scale))) == brute(rows, lambda i: i % 100 == 0, 10)
