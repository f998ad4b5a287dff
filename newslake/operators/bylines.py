"""One spelling for each reporter: bylines without case, odd blanks and desk suffixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.session import staged

# Every place where a desk may begin: after a comma, bar or hyphen, or inside brackets that end the text.
_SUFFIXES = """
filter(
  transform(
    filter(sequence(1, char_length(author)), i -> instr(',|-(', substr(author, i, 1)) > 0),
    i -> struct(
      rtrim(left(author, i - 1)) AS before,
      trim(IF(substr(author, i, 1) <> '(', substr(author, i + 1),
              IF(author LIKE '%)', substr(author, i + 1, char_length(author) - i - 1), ''))) AS desk)),
  suffix -> suffix.before <> '' AND suffix.desk <> '')
"""


def tidy(text: Column) -> Column:
    """Lower case, with one blank for each run of white space and none at the edges."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def authors(bylines: DataFrame, desks: DataFrame) -> DataFrame:
    """The author behind each distinct non-blank ``byline``; returns byline and author.

    Desk suffixes are removed one at a time, the longest first, until none is left.  Each
    step looks up all possible suffixes at once, so neither table has to be small.
    """
    names = desks.select(tidy(F.col("desk")).alias("desk")).where("desk <> ''").distinct()
    spelt = staged(bylines.select("byline", tidy(F.col("byline")).alias("tidied")).where("tidied <> ''").distinct(), "bylines")
    open_texts = spelt.select("tidied", F.col("tidied").alias("author")).distinct()
    done = None
    while True:
        shorter = (
            open_texts.select("tidied", F.explode(F.expr(_SUFFIXES)).alias("suffix"))
            .select("tidied", "suffix.*")
            .join(names, "desk", "left_semi")
            .groupBy("tidied")
            .agg(F.min_by("before", F.char_length("before")).alias("author"))
        )
        shorter = staged(shorter, "shorter-bylines")
        finished = open_texts.join(shorter, "tidied", "left_anti")
        done = finished if done is None else done.union(finished)
        if shorter.isEmpty():
            return spelt.join(done, "tidied").select("byline", "author")
        open_texts = shorter
