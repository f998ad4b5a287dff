"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed once per cell, a combination of source, language and topic.  Raking then
multiplies the cells' weights so that each margin in turn meets its target shares, until all
do.  Documents are sampled with probabilities in proportion to their cell's weight, scaled to
a token budget; cells that would need more tokens than they have are kept whole.  Only the
small table of cells is ever iterated over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.session import staged
from newslake.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
# Exponent below 1 that lifts small shares when no explicit targets are given.
TEMPERATURE = 0.9
# Share of all tokens that a training corpus keeps.
TOKEN_SHARE = 0.75
TOLERANCE = 1e-4
ROUNDS_PER_CHECK, MOST_CHECKS = 4, 10


def layout_topic(text: Column) -> Column:
    """A coarse topic from a text's layout: tabular, listing (many short lines), note (brief) or prose."""
    length = F.char_length(text)
    bars = length - F.char_length(F.replace(text, F.lit("|"), F.lit("")))
    lines = length - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    return (
        F.when(bars * 50 > length, "tabular").when(lines * 80 > length, "listing").when(length < 600, "note").otherwise("prose")
    )


def estimated_tokens(text: Column) -> Column:
    """About four characters a token, and one to end the document."""
    return F.floor(F.char_length(text) / 4) + 1


def tempered_targets(cells: DataFrame, margin: str, temperature: float = TEMPERATURE) -> DataFrame:
    """value and share: each value's share of all tokens raised to ``temperature`` and scaled to sum to 1."""
    shares = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("share"))
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.withColumn("share", F.col("share") / total)


def raked_weights(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with weight, the factor by which each cell's tokens must grow to meet every target.

    ``targets`` holds value and share for each margin.  Null is a value like any other.  A
    value without a target gets weight 0.  Where no weights can meet all targets at once,
    fitting stops after 40 rounds with the last margin met; :func:`reached_shares` shows by
    how much the others are missed.
    """
    weighted = cells.withColumn("weight", F.lit(1.0))
    for margin, target in targets.items():
        shares = target.select(F.col("value").alias("_value"), F.col("share").alias(f"_share_{margin}"))
        weighted = weighted.join(shares, weighted[margin].eqNullSafe(shares["_value"]), "left").drop("_value")
        weighted = weighted.fillna(0.0, [f"_share_{margin}"])
    for _ in range(MOST_CHECKS):
        for _ in range(ROUNDS_PER_CHECK):
            for margin in targets:
                held = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin))
                weighted = weighted.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"_share_{margin}") / held).otherwise(0.0))
        weighted = staged(weighted, "raked-cells")
        misses = [
            F.abs(F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin)) - F.col(f"_share_{margin}"))
            for margin in targets
        ]
        off = weighted.select(F.array_max(F.array(*misses)).alias("off")).agg(F.max("off")).first()[0]
        if (off or 0.0) <= TOLERANCE:
            break
    return weighted.drop(*(f"_share_{margin}" for margin in targets))


def budgeted_rates(weights: DataFrame, budget: float) -> DataFrame:
    """``weights`` with rate, in proportion to weight but at most 1, so that about ``budget`` tokens are kept.

    Each pass caps the cells that would need more tokens than they have and scales the others
    up to what is left of the budget, until no further cell is capped.
    """
    scale, before = 0.0, -1.0
    while scale > before * (1 + 1e-12):
        capped = F.col("weight") * scale >= 1
        whole, shared = weights.where("weight > 0").agg(
            F.sum(F.when(capped, F.col("tokens"))), F.sum(F.when(~capped, F.col("tokens") * F.col("weight")))
        ).first()
        before, scale = scale, max(scale, (budget - (whole or 0.0)) / shared) if shared else scale
    return weights.withColumn("rate", F.least(F.col("weight") * scale, F.lit(1.0)))


def reached_shares(rated: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """margin, value, wanted and reached: each target share beside the one that the rates are expected to give.

    ``rated`` holds the margins, tokens and rate, for cells or for single documents.
    """
    out = None
    for margin, target in targets.items():
        kept = rated.groupBy(F.col(margin).alias("_value")).agg(F.sum(F.col("tokens") * F.col("rate")).alias("kept"))
        total = kept.agg(F.sum("kept")).first()[0] or 1.0
        both = target.join(kept, target["value"].eqNullSafe(kept["_value"]), "full")
        rows = both.select(
            F.lit(margin).alias("margin"),
            F.coalesce("value", "_value").alias("value"),
            F.coalesce("share", F.lit(0.0)).alias("wanted"),
            F.coalesce(F.col("kept") / total, F.lit(0.0)).alias("reached"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def sampling_rates(
    docs: DataFrame,
    text_column: str = "text",
    targets: dict[str, DataFrame] | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    token_share: float | None = None,
) -> DataFrame:
    """``docs`` with topic, tokens, rate and sampled, calibrated to target shares of tokens.

    ``targets`` maps any of source, lang and topic to a table of value and share; margins
    without one aim at tempered shares.  ``token_share`` is the share of all tokens to keep;
    cells too small for their part of it are kept whole, see :func:`reached_shares`.  By
    default as much is kept as meets all targets, so that only the most wanted cell is kept
    whole.  ``rate`` is the probability that a document is kept, and
    ``sampled`` draws it by a hash of the row's id, source, language and whole text, so a
    rerun keeps the same documents and copies of a text are drawn one by one.  Only equal
    rows without an id stay together.  A null text counts as empty.  Rows and other columns
    stay; columns of those four names are replaced, but for a topic column, which is used
    where there is one.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    topic = F.col("topic").cast("string") if "topic" in docs.columns else layout_topic(text)
    rows = docs.drop("tokens", "rate", "sampled").withColumns({"topic": topic, "tokens": estimated_tokens(text)})
    cells = staged(rows.groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("tokens")), "cells")
    wanted = {margin: (targets or {}).get(margin) for margin in MARGINS}
    wanted = {margin: tempered_targets(cells, margin) if target is None else target for margin, target in wanted.items()}
    weights = raked_weights(cells, wanted)
    if token_share is None:
        most = weights.agg(F.max("weight")).first()[0] or 1.0
        rated = weights.withColumn("rate", F.col("weight") / most)
    else:
        rated = budgeted_rates(weights, token_share * (cells.agg(F.sum("tokens")).first()[0] or 0.0))
    rates = rated.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), "rate")
    same_cell = [rows[m].eqNullSafe(rates[f"_{m}"]) for m in MARGINS]
    own = [id_column] if id_column in docs.columns else []
    drawn = F.pmod(F.xxhash64(*own, "source", "lang", text, F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    joined = rows.join(rates, same_cell).drop(*(f"_{m}" for m in MARGINS))
    return joined.withColumn("sampled", drawn < F.col("rate"))


def document_mixture(spark, data_dir: str) -> DataFrame:
    """Sampling rate and draw of all ``documents`` for a mixture that lifts small sources, languages and topics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return sampling_rates(docs, token_share=TOKEN_SHARE).drop("text")
