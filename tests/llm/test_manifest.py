"""The manifest of small tables against plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from newslake.llm.manifest import folded, leaf_digest, merkle_manifest


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [digest(digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0]


def test_groups_of_every_depth_with_nulls_and_repeats(spark):
    rows = [(i, "big", f"text {i}") for i in range(600)] + [(i, f"small {i}", "é ₹") for i in range(40)]
    rows += [(1, None, None), (None, None, ""), (7, "", "-"), (8, "big", "same id"), (8, "big", "text 8"), *[(i, "run", "x") for i in range(17)]]
    df = spark.createDataFrame(rows, "id long, name string, text string").withColumn("leaf", leaf_digest(F.col("id"), F.col("text")))
    got = merkle_manifest(df, "id", "name").withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()

    def leaf(row):
        return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2]))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault("" if row[1] is None else "=" + row[1], []).append(leaf(row))
    subroots = {name: root_of(leaves) for name, leaves in groups.items()}
    root = root_of([subroots[name] for name in sorted(subroots, key=str.encode)])
    assert sorted((r.id is None, r.id, r.leaf, r.subroot) for r in got) == sorted(
        (r[0] is None, r[0], leaf(r), subroots["" if r[1] is None else "=" + r[1]]) for r in rows
    )
    assert {r.root for r in got} == {r.again for r in got} == {root}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(3, "a", "leaf")], "id long, name string, leaf string")
    row = merkle_manifest(one, "id", "name").first()
    assert (row.subroot, row.root, row.path) == ("leaf", "leaf", [])
    assert merkle_manifest(one.limit(0), "id", "name").count() == 0
