"""Exact nearest vectors by inner product.

Query vectors are dealt into blocks and all vectors into shards.  Every block meets every
shard in a tile: one matrix product, from which each query keeps its best few.  These short
lists are then merged like a tree, a few shards at a time, so no query's lists are ever
gathered in one place whatever the number of shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.workers import prepare_workers
from newslake.session import staged
from newslake.sources.tables import read_table

# Queries and vectors that meet in one tile.
BLOCK_QUERIES, SHARD_VECTORS = 2_048, 8_192
# Scores of a tile that are looked at together.
TILE_SCORES = 1 << 21
# Shards whose lists are merged at a time.
MERGED_LISTS = 16
LARGEST = (1 << 63) - 1


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits are held at the ends of the range."""
    bound = int(np.abs(queries.astype(float)).max()) * int(np.abs(vectors.astype(float)).max()) * queries.shape[1]
    if bound < 1 << 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return np.clip(queries.astype(object) @ vectors.astype(object).T, -LARGEST, LARGEST).astype(np.int64)


def _best_of_tile(k: int):
    """An ``applyInPandas`` function: each query's ``k`` best vectors of a tile."""

    def best(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        found = []
        for _, same_length in tile.groupby(tile["vector"].map(len)):
            query = same_length["query"].to_numpy()
            ids, rows = same_length["id"].to_numpy(), np.stack(same_length["vector"].to_numpy())
            queries, vectors, vector_ids = rows[query], rows[~query], ids[~query]
            if not len(queries) or not len(vectors):
                continue
            step = max(1, TILE_SCORES // len(vectors))
            for first in range(0, len(queries), step):
                own = ids[query][first : first + step]
                scores = _scores(queries[first : first + step], vectors) if rows.shape[1] else np.zeros((len(own), len(vectors)), np.int64)
                other = own[:, None] != vector_ids[None]
                # The k-th best score of each query; of the vectors that reach it, the first k by id count.
                ranked = np.where(other, scores, -LARGEST - 1)
                least = np.partition(ranked, -k, axis=1)[:, -k] if k < len(vectors) else np.full(len(own), -LARGEST - 1)
                above, equal = ranked > least[:, None], (ranked == least[:, None]) & other
                room = k - above.sum(axis=1)
                row, column = np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room[:, None])))
                found.append(pd.DataFrame({"query_id": own[row], "worse": -scores[row, column], "vec_id": vector_ids[column]}))
        if not found:
            return pd.DataFrame({"query_id": [], "shard": [], "best": []})
        lists = pd.concat(found)
        lists["best"] = list(zip(lists["worse"].tolist(), lists["vec_id"].tolist(), strict=True))
        return lists.groupby("query_id")["best"].agg(list).reset_index().assign(shard=tile["shard"].iat[0])[["query_id", "shard", "best"]]

    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``is_query`` marks.

    Vectors are arrays of whole numbers.  Null vectors and vectors that hold a null take no
    part, nor do rows without an id; of rows that repeat an id the smallest vector counts.
    Every vector but the query's own is a candidate, and vectors are compared with those of
    their own length.  Equal scores go to the smaller id, and scores beyond 64 bits are
    held at the ends of that range.  Other columns are ignored; a query without candidates
    and an empty table give no rows.

    Returns query_id, rank (from 1), vec_id and score.
    """
    prepare_workers(vectors.sparkSession)
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    ).where("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows = staged(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")), "search-vectors")
    sizes = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-sizes[0] // SHARD_VECTORS)), max(1, -(-sizes[1] // BLOCK_QUERIES))

    place = F.xxhash64("id")
    shard, block = F.pmod(place, F.lit(shards)).alias("shard"), F.pmod(place, F.lit(blocks)).alias("block")
    every_shard = F.expr(f"explode(sequence(0L, {shards - 1}L)) AS shard")
    every_block = F.expr(f"explode(sequence(0L, {blocks - 1}L)) AS block")
    candidates = rows.select("id", "vector", F.lit(False).alias("query"), shard, every_block)
    queries = rows.where("query").select("id", "vector", "query", every_shard, block)
    tiles = candidates.unionByName(queries).groupBy("shard", "block")
    lists = tiles.applyInPandas(_best_of_tile(k), "query_id long, shard long, best array<struct<worse:long,vec_id:long>>")
    lists = staged(lists, "tile-lists")
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / MERGED_LISTS).alias("shard")).agg(merged.alias("best"))
        shards = -(-shards // MERGED_LISTS)
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.worse")).alias("score")
    )


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth one, in steps of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    return nearest_vectors(rows, F.col("vec_id") % 100 == 0)
