"""Near-duplicate vectors by spherical k-means cells and exact cosines.

Cells keep the comparison local, and a bound keeps it whole.  If ``y`` lives in cell
``c`` and ``x`` in cell ``h``, then ``y`` is no closer to ``h`` than to ``c``; so when
``x`` and ``y`` are within distance ``d`` of each other, ``x.c >= x.h - d * |c - h|``.
A vector visits exactly the cells for which this holds, and no link is lost however
the cells fall.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.workers import prepare_workers
from newslake.operators.components import connected_components
from newslake.session import staged
from newslake.sources.tables import read_table

THRESHOLD = 0.98
# Cells are fitted on this many vectors at most; all vectors are assigned and compared.
SAMPLE_VECTORS = 20_000
VECTORS_PER_CELL = 2_000
MOST_CELLS = 1_024
ITERATIONS = 12
# Rows of a cell that are compared with each other at a time.
BLOCK_ROWS = 2_000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """``cells`` unit centroids; an emptied cell moves to the row that its centroid fits worst."""
    centroids = rows[np.random.default_rng(seed).choice(len(rows), cells, replace=False)]
    for _ in range(ITERATIONS):
        scores = rows @ centroids.T
        home = scores.argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, rows)
        lengths = np.linalg.norm(sums, axis=1)
        empty = np.flatnonzero(lengths < 1e-9)
        sums[empty] = rows[np.argsort(scores.max(axis=1))[: len(empty)]]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _visits(centroids: np.ndarray, threshold: float):
    """A ``mapInPandas`` function giving each vector its own cell and the earlier cells it must visit.

    A pair from two cells meets in the earlier one alone, so it is counted once.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)

    def visits(batches):
        for batch in batches:
            if not len(batch):
                continue
            scores = unit_rows(batch["vector"]) @ centroids.T
            home = scores.argmax(axis=1)
            near = scores >= scores.max(axis=1)[:, None] - reach * apart[home]
            near &= np.arange(len(centroids)) <= home[:, None]
            row, cell = np.nonzero(near)
            yield batch.iloc[row].assign(cell=cell.astype("int32"), visitor=cell != home[row])

    return visits


def _links_in_block(threshold: float):
    """An ``applyInPandas`` function comparing two blocks of a cell, or one with itself."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        first = group["block"].to_numpy() == group["left"].iat[0]
        same = group["left"].iat[0] == group["right"].iat[0]
        ids, visitor, rows = group["id"].to_numpy(), group["visitor"].to_numpy(), unit_rows(group["vector"])
        near = rows @ rows.T >= threshold
        near &= ~(visitor[:, None] & visitor[None])
        np.fill_diagonal(near, False)
        if not same:  # pairs within a block are met where that block is compared with itself
            near &= first[:, None] != first[None]
        counts = near.sum(axis=1)
        linked = np.flatnonzero(counts)
        near, root = near[np.ix_(linked, linked)], ids[linked]
        while len(root):
            lower = np.minimum(root, np.where(near, root[None], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"id": ids[linked], "links": counts[linked], "root": root})

    return links


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Vectors that are null, zero, or hold a null or non-finite component link with
    nothing, nor do those without a label.  Vectors must otherwise have one length.  Of
    rows that repeat an id the smallest counts; rows without an id are left out.  Other
    columns are ignored, and an empty table gives no rows.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    id reachable by links) and kept, true for one representative of each component.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = (
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.struct(F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")).alias("v"),
        )
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("v").alias("v"))
        .select("id", "v.label", "v.vector")
    )
    rows = staged(rows, "vectors")
    usable = rows.where(
        "label IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    total = usable.count()
    if not total:
        return rows.select(
            F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    sample = usable.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    cells = max(1, min(MOST_CELLS, total // VECTORS_PER_CELL, len(sample) // 8))
    centroids = spherical_kmeans(unit_rows(sample["vector"]), cells)

    visits = staged(
        usable.mapInPandas(_visits(centroids, threshold), "id long, label string, vector array<double>, cell int, visitor boolean"),
        "cells",
    )
    blocks = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (
        visits.join(blocks, ["label", "cell"])
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .groupBy("label", "cell", "left", "right")
        .applyInPandas(_links_in_block(threshold), "id long, links long, root long")
    )
    met = staged(met, "vector-links")
    links = met.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(met.selectExpr("id AS a", "root AS b")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return rows.select("id").join(links, "id", "left").join(components, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
