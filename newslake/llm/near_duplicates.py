"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: its five-word shingles, each weighing as often as it
occurs.  Picture a strip for every unit of weight, and darts that land on the strips at
places fixed by hashing.  Each dart has a rank and belongs to one signature coordinate;
the dart of lowest rank on the document's own strips is that coordinate's value.  Two
documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity.  Only the few hundred darts below a rank limit are ever looked at, whatever
the document's length.

Signatures are cut into bands; documents that agree in a band meet in a bucket.  There they
are first compared with the bucket's most central member, which settles most buckets in
linear work.  Where a bucket still holds several groups, all members outside the central
one's group are compared with each other and with that group, in blocks and by their
shingles.  A block gives one row for each linked member and never a row for each pair.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.shingles import mix, shingles, text_chunks
from newslake.llm.workers import prepare_workers
from newslake.operators.components import connected_components
from newslake.session import staged
from newslake.sources.tables import read_table

THRESHOLD = 0.8
BANDS, ROWS = 20, 5
COORDINATES = BANDS * ROWS
# Members of a bucket, and shingles in all of them, that one block takes.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000
# Cells of a table of members by shingles that are filled at a time.
TABLE_CELLS = 1 << 23
# Shares into which the copies of one text are split when they learn their class.
COPY_SHARES = 16

_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])


def weighted(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per unit of weight: the n-th occurrence of a shingle in a text is a strip of its own."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(values))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(values + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), owner


def dart_signatures(strips: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """``COORDINATES`` 32-bit values for each text; rows of texts without strips stay zero."""
    values = np.zeros((texts, COORDINATES), np.uint32)
    weight = np.bincount(owner, minlength=texts)
    darts = COORDINATES * math.log(COORDINATES) + 2 * COORDINATES
    open_texts = weight > 0
    limit = darts / np.maximum(weight, 1)
    while open_texts.any():
        rows = np.flatnonzero(open_texts[owner])
        cells = np.ceil(limit[owner[rows]]).astype(np.int64)
        own = np.repeat(rows, cells)
        cell = np.arange(len(own)) - np.repeat(np.cumsum(cells) - cells, cells)
        seed = mix(strips[own] ^ mix(cell.astype(np.uint64) + np.uint64(1)))
        thrown = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * 2.0**-53, side="right")
        dart = np.arange(thrown.sum()) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        hashed = mix(np.repeat(seed, thrown) + (dart.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        rank = np.repeat(cell, thrown) + (hashed >> np.uint64(11)) * 2.0**-53
        text = np.repeat(owner[own], thrown)
        hit = rank < limit[text]
        hashed, rank, text = mix(hashed[hit]), rank[hit], text[hit]
        slot = text * COORDINATES + (hashed % np.uint64(COORDINATES)).astype(np.int64)
        earliest = np.full(texts * COORDINATES, np.inf)
        np.minimum.at(earliest, slot, rank)
        first = rank == earliest[slot]
        values.reshape(-1)[slot[first]] = (hashed[first] >> np.uint64(32)).astype(np.uint32)
        open_texts &= np.isinf(earliest.reshape(texts, COORDINATES)).any(axis=1)
        limit[open_texts] *= 2
    return values


def _signatures(batches):
    for batch in batches:
        texts = batch["text"].tolist()
        keys = [hashlib.md5((text or "").encode("utf-8", "replace")).digest() for text in texts]
        rows, sizes = [np.zeros((0, COORDINATES), np.uint32)], []
        for _, chunk in text_chunks(texts):
            strips, owner = weighted(*shingles(chunk))
            rows.append(dart_signatures(strips, owner, len(chunk)))
            sizes += np.bincount(owner, minlength=len(chunk)).tolist()
        values = np.concatenate(rows)
        yield pd.DataFrame({"id": batch["id"], "text_key": keys, "shingles": sizes, "signature": [row.tobytes() for row in values]})


def _bands(batches):
    """Bucket keys of each representative; texts without words have none."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
        for row in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, row])
        used = np.repeat(values.any(axis=(1, 2)), BANDS)
        own = {name: np.repeat(batch[name].to_numpy(), BANDS)[used] for name in ("id", "shingles")}
        yield pd.DataFrame({"id": own["id"], "bucket": key.reshape(-1).view(np.int64)[used], "shingles": own["shingles"]})


def _strips(batches):
    """The strips of each text, as bytes."""
    for batch in batches:
        rows = []
        for _, chunk in text_chunks(batch["text"].tolist()):
            strips, owner = weighted(*shingles(chunk))
            rows += [own.tobytes() for own in np.split(strips, np.searchsorted(owner, np.arange(1, len(chunk))))]
        yield pd.DataFrame({"id": batch["id"], "strips": rows})


def near_members(members: list[np.ndarray]) -> np.ndarray:
    """Which members, given as distinct strips, are similar enough to each other."""
    sizes = np.array([len(own) for own in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    _, column, count = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    # Strips of one member alone are shared with nobody.
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(members), len(members)))
    width = max(1, TABLE_CELLS // len(members))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        own = slice(*np.searchsorted(column, [first, first + width]))
        table = np.zeros((len(members), width), np.float32)
        table[owner[own], column[own] - first] = 1
        common += table @ table.T
    return common / np.maximum(1, sizes[:, None] + sizes[None] - common) >= THRESHOLD


def _links_in_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """For two blocks of some buckets, the smallest id that each linked member reaches there."""
    group = group.sort_values("bucket", kind="stable")
    ids, component, strips = (group[c].to_numpy() for c in ("id", "component", "strips"))
    edges = np.flatnonzero(np.diff(group["bucket"].to_numpy())) + 1
    found = [np.zeros((2, 0), np.int64)]
    for start, end in zip([0, *edges], [*edges, len(ids)], strict=True):
        rows = slice(start, end)
        if (component[rows] == component[start]).all():
            continue
        near = near_members([np.frombuffer(own, np.uint64) for own in strips[rows]])
        root = ids[rows]
        while True:
            lower = np.minimum(root, np.where(near, root[None], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        found.append(np.stack([ids[rows], root])[:, root != ids[rows]])
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1]})


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two multisets given as distinct strips."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def _similar_pairs(batches):
    for batch in batches:
        linked = []
        for first, chunk in text_chunks([text for pair in zip(batch["text_a"], batch["text_b"], strict=True) for text in pair]):
            strips, owner = weighted(*shingles(chunk))
            linked += np.split(strips, np.searchsorted(owner, np.arange(1, len(chunk))))
        keep = [weighted_jaccard(linked[i], linked[i + 1]) >= THRESHOLD for i in range(0, len(linked), 2)]
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough."""
    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return staged(pairs.join(a, "a").join(b, "b").mapInPandas(_similar_pairs, "a long, b long"), "text-links")


def _links_between_groups(entries: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of different groups in the buckets of ``entries``.

    ``entries`` holds id, bucket, the bucket's head and the id's number of shingles.  The
    head's own group needs no comparison within itself, so it only meets the blocks of others.
    """
    component = groups.withColumnRenamed("node", "id")
    of_head = component.toDF("head", "head_component")
    grouped = (
        entries.join(component, "id", "left")
        .join(of_head, "head", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("main", F.col("component") == F.coalesce("head_component", "head"))
        .select("id", "bucket", "shingles", "component", "main")
    )

    def blocks(condition: str):
        share = F.sum(F.expr(f"IF({condition}, 1 / {BLOCK_ROWS} + shingles / {BLOCK_SHINGLES}, 0)"))
        return F.ceil(share).cast("int")

    mixed = grouped.groupBy("bucket").agg(blocks("NOT main").alias("others"), blocks("main").alias("mains")).where("others > 0")
    members = staged(grouped.join(mixed, "bucket"), "mixed-buckets")
    strips = texts.join(members.select("id").distinct(), "id", "left_semi").mapInPandas(_strips, "id long, strips binary")
    # Small buckets share a group, so that each group has about as many rows as a block.
    load = members.agg(F.sum(F.expr(f"1 / {BLOCK_ROWS} + shingles / {BLOCK_SHINGLES}"))).first()[0] or 0
    return staged(
        members.join(staged(strips, "strips"), "id")
        .withColumn("block", F.expr("IF(main, others + pmod(xxhash64(id), mains), pmod(xxhash64(id), others))"))
        .withColumn("other", F.expr("explode(sequence(0, IF(main, others, others + mains) - 1))"))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .groupBy(F.pmod("bucket", F.lit(int(load) + 1)), "left", "right")
        .applyInPandas(_links_in_blocks, "a long, b long"),
        "group-links",
    )


def near_duplicate_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are equal or at least 0.8 similar in five-word shingles.

    A null text counts as empty.  Equal texts always share a group; a text without words
    has no other partners.  Groups are closed under links.  Rows without an id are left
    out, and rows that repeat an id are one document.  Other columns are ignored, and an
    empty table gives no rows.

    Returns doc_id, class_id (the smallest id of the group) and kept, true for that one.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where(
        "id IS NOT NULL"
    )
    signatures = staged(texts.mapInPandas(_signatures, "id long, text_key binary, shingles long, signature binary"), "signatures")
    # Equal texts are one entry from here on, so their number costs nothing.
    copies = signatures.groupBy("text_key").agg(F.min("id").alias("class"), F.count("*").alias("n")).where("n > 1").drop("n")
    shares = copies.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(COPY_SHARES - 1))))
    share = F.pmod(F.xxhash64("id"), F.lit(COPY_SHARES)).cast("int")
    classed = signatures.withColumn("share", share).join(shares, ["text_key", "share"], "left").withColumn("class", F.coalesce("class", "id"))
    classed = staged(classed.select("id", "class", "shingles", "signature"), "copies")
    members = classed.select("id", "class").distinct()
    representatives = classed.where("id = class").drop("class")

    entries = representatives.mapInPandas(_bands, "id long, bucket long, shingles long")
    entries = staged(entries, "bands")
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(entries.join(sizes, "bucket").distinct(), "buckets")
    central = shared.groupBy("id").agg(F.sum("size").alias("met"))
    heads = shared.join(central, "id").groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "id")).alias("head"))
    with_heads = staged(shared.join(heads.select("bucket", F.col("head.id").alias("head")), "bucket"), "bucket-heads")
    pairs = staged(with_heads.where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct(), "pairs")
    met = staged(texts.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "met-texts")
    links = _links(pairs, met)
    links = links.union(_links_between_groups(with_heads, connected_components(links), met))
    groups = connected_components(links)

    classes = groups.select(F.col("node").alias("class"), "component")
    return members.join(classes, "class", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("component", "class").alias("class_id"),
        (F.coalesce("component", "class") == F.col("id")).alias("kept"),
    )


def duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_documents(read_table(spark, data_dir, "documents"))
