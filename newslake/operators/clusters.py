"""Stories whose headlines say the same in nearly the same words.

Two headlines match if they share at least four fifths of their distinct words.  For sets
of ``m`` and ``n`` words that leaves room for ``(m + n) / 9`` words that only one of them
has: two at most while ``m + n`` is below 27.  So up to 14 words, a set is entered under
itself, under itself less any one word and less any two.  Matching sets meet under what
they share, and what they share tells whether all that meet there match.  A common word
therefore never gathers the headlines that hold it, and a group of any size gives one link
for each member.

Longer headlines are rare.  They meet under their rarest words, as many as one of two
matching sets must share, and are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.components import connected_components
from newslake.session import staged

SHORT_WORDS = 14
# Sizes from which a long set may match another one: the smaller has 12 words where both have 27.
LONG_WORDS = 12

_SUBSETS = f"""
concat(
  array(struct(0 AS missing, words AS shared)),
  transform(words, x -> struct(1 AS missing, array_remove(words, x) AS shared)),
  IF(size(words) < 10, array(), flatten(transform(words, x ->
    transform(filter(words, y -> y > x), y -> struct(2 AS missing, array_except(words, array(x, y)) AS shared))))))
"""


def words(text: Column) -> Column:
    """The distinct words of a text in lower case, sorted; a word is a run of letters, marks and numbers."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))


def _short_links(sets: DataFrame) -> DataFrame:
    """Links between sets of up to ``SHORT_WORDS`` words, as many as there are members."""
    entered = sets.where(F.size("words") <= SHORT_WORDS).select("id", F.explode(F.expr(_SUBSETS)).alias("subset"))
    # One word more than what is shared matches it from 4 words up; two more, or one each, from 8 up.
    entered = entered.select("id", "subset.missing", F.size("subset.shared").alias("size"), F.md5(F.array_join("subset.shared", " ")).alias("shared"))
    entered = staged(entered.where("size >= 8 OR (missing < 2 AND size >= 4)"), "word-subsets")
    centres = entered.groupBy("shared").agg(
        F.min(F.expr("IF(missing = 0, id, NULL)")).alias("whole"), F.min(F.expr("IF(missing = 1 AND size >= 8, id, NULL)")).alias("one")
    )
    met = entered.where("missing > 0").join(centres, "shared")
    centre = F.coalesce("whole", F.when(F.col("missing") == 1, F.col("one")))
    return met.select(F.col("id").alias("a"), centre.alias("b")).where("b IS NOT NULL AND a <> b")


def _long_links(sets: DataFrame) -> DataFrame:
    """Links between sets of which at least one has more than ``SHORT_WORDS`` words or both nearly so."""
    long_sets = sets.where(F.size("words") >= LONG_WORDS)
    each = long_sets.select("id", F.explode("words").alias("word"))
    rarity = each.join(each.groupBy("word").agg(F.count(F.lit(1)).alias("found")), "word")
    place = F.row_number().over(Window.partitionBy("id").orderBy("found", "word"))
    rare = rarity.withColumn("place", place).join(long_sets, "id").where("place <= size(words) - ceil(size(words) * 4 / 5) + 1")
    a = rare.select("word", F.col("id").alias("a"), F.col("words").alias("words_a"))
    b = rare.select("word", F.col("id").alias("b"), F.col("words").alias("words_b"))
    near = "a < b AND size(words_a) * 5 >= size(words_b) * 4 AND size(words_b) * 5 >= size(words_a) * 4"
    alike = "size(array_intersect(words_a, words_b)) * 5 >= size(array_union(words_a, words_b)) * 4"
    return a.join(b, "word").where(near).where(alike).select("a", "b").distinct()


def story_clusters(news: DataFrame) -> DataFrame:
    """The cluster of each story: all stories joined by chains of matching headlines.

    A story is a distinct ``unique_id`` and may have several headlines; those that are NULL
    or have no words match nothing.  Returns unique_id, cluster (its smallest unique_id),
    stories and sources (how many of each the cluster has).
    """
    titled = staged(news.select("unique_id", words(F.col("title")).alias("words")).where("size(words) > 0").distinct(), "headline-words")
    # Equal sets are one from here on; the smallest story that has the set stands for it.
    sets = staged(titled.groupBy("words").agg(F.min("unique_id").alias("id")), "word-sets")
    same = titled.join(sets, "words").select(F.col("unique_id").alias("a"), F.col("id").alias("b"))
    links = same.union(_short_links(sets)).union(_long_links(sets))
    clusters = connected_components(links).withColumnRenamed("node", "unique_id")
    stories = news.select("unique_id", "source").distinct().join(clusters, "unique_id", "left")
    stories = staged(stories.select("unique_id", "source", F.coalesce("component", "unique_id").alias("cluster")), "story-clusters")
    sizes = stories.groupBy("cluster").agg(F.count_distinct("unique_id").alias("stories"), F.count_distinct("source").alias("sources"))
    return stories.select("unique_id", "cluster").distinct().join(sizes, "cluster").select("unique_id", "cluster", "stories", "sources")
