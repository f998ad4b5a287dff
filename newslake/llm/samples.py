"""Bounded training samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def texts_per_class(rows: DataFrame, per_class: int) -> pd.DataFrame:
    """Up to ``per_class`` rows of every class, picked by a hash of their ids, with whole texts.

    ``rows`` has columns id, text and class.  A share of each class that holds about twice as
    many rows is cut out by a hash first, so ranking sees a bounded number of ids and only
    the chosen texts ever move.
    """
    known = rows.where("id IS NOT NULL AND text IS NOT NULL AND class IS NOT NULL")
    shares = known.groupBy("class").agg((F.lit(2.0 * per_class) / F.count("*")).alias("share"))
    order = Window.partitionBy("class").orderBy(F.xxhash64("id"), "id")
    thinned = known.select("id", "class").join(F.broadcast(shares), "class").where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40) < F.col("share"))
    ranked = thinned.withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= per_class).select("id").distinct()
    picked = known.join(F.broadcast(chosen), "id", "left_semi")
    return picked.toPandas().drop_duplicates("id").sort_values("id", ignore_index=True)
