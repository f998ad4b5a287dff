"""Components and vector links against brute force."""

import numpy as np

from newslake.llm.embedding_duplicates import duplicate_embeddings, near_duplicate_vectors
from newslake.operators.components import connected_components
from newslake.sources.tables import read_table
from tests.conftest import scale_dir


def components_of(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_components_of_chains_hubs_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 112)]
    hub = [(7, i) for i in range(1000, 1200)]
    pairs = chain + hub + [(5, 5), (2, 3), (3, 2), (2, 3), (112, 1)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == components_of(p for p in pairs if p[0] != p[1])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute(rows, threshold=0.98):
    valid = [
        (i, label, np.array(v, float))
        for i, v, label in rows
        if label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    unit = np.array([v / np.linalg.norm(v) for _, _, v in valid])
    labels = np.array([label for _, label, _ in valid])
    near = (unit @ unit.T >= threshold) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    ids = [i for i, _, _ in valid]
    root = components_of((ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True))
    links = dict(zip(ids, near.sum(axis=1).tolist(), strict=True))
    return {i: (links.get(i, 0), root.get(i, i), root.get(i, i) == i) for i, _, _ in rows}


def found(df):
    rows = df.collect()
    assert len(rows) == len({r.vec_id for r in rows})
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}


def test_odd_vectors_and_a_large_group_link_as_brute_force_does(spark, monkeypatch):
    import newslake.llm.embedding_duplicates as module

    monkeypatch.setattr(module, "VECTORS_PER_CELL", 40)
    monkeypatch.setattr(module, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(size=8) * 0.12).tolist(), 1) for i in range(300)]
    rows += [(i, rng.normal(size=8).tolist(), i % 3) for i in range(300, 600)]
    rows += [(i, rows[i - 600][1], 1 if i < 620 else 2) for i in range(600, 640)]
    rows += [
        (700, None, 1),
        (701, [0.0] * 8, 1),
        (702, [float("nan")] + [1.0] * 7, 1),
        (703, [None] + [1.0] * 7, 1),
        (704, rows[0][1], None),
        (705, [float("inf")] + [1.0] * 7, 1),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, cell string")
    expected = brute(rows)
    assert sum(n for n, _, _ in expected.values()) > 1000
    assert found(near_duplicate_vectors(df)) == expected
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_sample_embeddings(spark):
    for scale in ("sf0.01", "odd"):
        rows = [tuple(r) for r in read_table(spark, scale_dir(scale), "embeddings").select("vec_id", "embedding", "label").collect()]
        assert found(duplicate_embeddings(spark, scale_dir(scale))) == brute(rows)
