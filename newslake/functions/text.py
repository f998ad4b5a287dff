"""Text rules shared by the layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The older pandas job stringified every cell, turning missing values into this text.
MISSING_TEXT = "nan"


def nan_to_null(col: Column) -> Column:
    """Map the stringified-missing marker ``nan`` to a real NULL."""
    return F.when(col == F.lit(MISSING_TEXT), F.lit(None).cast("string")).otherwise(col)


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every string column of ``df``."""
    return df.select(
        *[
            nan_to_null(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def summary_falls_back(summary: Column) -> Column:
    """True when the headline must replace the summary as sentiment input.

    That is when the summary is NULL, exactly empty, or contains ``href``
    (case-sensitive), i.e. it is only a link.
    """
    return summary.isNull() | (summary == F.lit("")) | summary.contains("href")


def analysis_text(title: Column, summary: Column) -> Column:
    """The text a sentiment model reads: the summary, else the headline."""
    return F.when(summary_falls_back(summary), title).otherwise(summary)


def lower_label(label: Column) -> Column:
    """Sentiment labels compare and report in lower case without edge blanks."""
    return F.lower(F.trim(label))
