"""Stories that a publisher has withdrawn, told by source and a word of the headline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import nan_to_null

WITHDRAWALS = "source string, word string, withdrawn_at timestamp"


def _matches(rules: DataFrame) -> tuple[DataFrame, Column]:
    rules = rules.select(F.col("source").alias("withdrawn_source"), F.lower("word").alias("withdrawn_word"))
    title = F.lower(nan_to_null(F.col("title")))
    return rules, (F.col("source") == F.col("withdrawn_source")) & title.contains(F.col("withdrawn_word"))


def withdrawn_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of a withdrawn source whose headline holds the word anywhere, in any case."""
    rules, matches = _matches(rules)
    return rows.join(rules, matches, "left_semi")


def without_withdrawn(rows: DataFrame, rules: DataFrame | None) -> DataFrame:
    """All other rows; those without a headline always stay."""
    if rules is None:
        return rows
    rules, matches = _matches(rules)
    return rows.join(rules, matches, "left_anti")
