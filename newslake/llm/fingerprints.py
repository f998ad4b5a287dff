"""Document fingerprints that stay comparable between texts of very different length.

A fingerprint keeps every five-word shingle hash below one fixed fraction of the hash
range.  It grows with the text, so the share of a short text that a long one contains can
be read off the two, and fingerprints of parts merge by union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
# One shingle in so many is kept; texts of a few dozen words need this many to stay comparable.
SCALE = 2
_LIMIT = -(1 << 63) + (1 << 64) // SCALE


def shingle_sketch(text: Column) -> Column:
    """Kept shingle hashes of a text, ascending and distinct.

    Words are parted by white space.  A text of fewer words is one shingle.  A text none of
    whose hashes is low enough keeps its lowest, so that only texts without words, null
    included, have an empty sketch.
    """
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\r\t", "   "), " "), lambda w: w != "")

    def sketch(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WORDS + 1, F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WORDS)))
        return F.struct(F.size(words).alias("words"), F.array_min(hashes).alias("lowest"), F.filter(hashes, lambda h: h < _LIMIT).alias("kept"))

    # A one-element array binds the words, and then the hashes, to a name, so that each is computed once.
    found = F.transform(F.array(words), sketch)
    return F.flatten(
        F.transform(
            found,
            lambda s: F.when(s["words"] == 0, F.array().cast("array<bigint>"))
            .when(F.size(s["kept"]) == 0, F.array(s["lowest"]))
            .otherwise(F.array_sort(F.array_distinct(s["kept"]))),
        )
    )


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that the larger one holds: 0 to 1, and 1 for two empty ones."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def sketch_text(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by dots."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ".")


def with_sketch(docs: DataFrame, text_column: str = "text", sketch_column: str = "sketch") -> DataFrame:
    """``docs`` with the sketch of each whole text; a column of that name is replaced."""
    return docs.withColumn(sketch_column, shingle_sketch(F.col(text_column).cast("string")))
