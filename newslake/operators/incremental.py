"""Keep-first deduplication and the anti join that makes every stage rerunnable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (ties broken arbitrarily).

    ``row_number() == 1`` is planned as a window group limit, so each task
    keeps one row per key before the shuffle; unlike ``dropDuplicates`` the
    surviving row is the one ``order`` names.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


# Largest batch, in keys, whose key set is broadcast to probe the target's history.
BROADCAST_KEYS_LIMIT = 500_000


def new_rows_only(
    batch: DataFrame, target_ids: DataFrame | None, key: str = "unique_id", batch_keys: int | None = None
) -> DataFrame:
    """Rows of ``batch`` whose ``key`` the target has never held.

    ``target_ids`` is the target's key column (``None`` when the target does
    not exist yet).  A left anti join reads only the target's key; unlike SQL
    ``NOT IN`` a NULL key in the target does not empty the result.

    Spark can only broadcast the right side of an anti join, which here is
    the ever-growing history.  When the caller knows the batch holds at most
    ``BROADCAST_KEYS_LIMIT`` keys, the batch's keys are broadcast instead: the
    history is semi-joined against them map-side (no shuffle of the history),
    and the batch is anti-joined with that small result.  Larger or unknown
    batches take the shuffle join, which adaptive execution may still turn
    into a broadcast at run time.
    """
    if target_ids is None:
        return batch
    history = target_ids.select(key).where(F.col(key).isNotNull())
    if batch_keys is not None and batch_keys <= BROADCAST_KEYS_LIMIT:
        keys = batch.select(key).distinct()
        # Matched history ids number at most the batch's keys times their stored copies.
        seen = history.join(F.broadcast(keys), key, "left_semi")
        return batch.join(F.broadcast(seen), key, "left_anti")
    return batch.join(history, key, "left_anti")


# Largest lookup table, in rows, that is broadcast (a feed registry is a few hundred rows).
BROADCAST_LOOKUP_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when a count proves it holds at most ``max_rows`` rows.

    A larger table is returned unmarked and joins by shuffle.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
