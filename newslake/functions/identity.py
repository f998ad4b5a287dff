"""Stable story identity."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(title: Column | str, source: Column | str) -> Column:
    """Lower-case SHA-256 hex of the UTF-8 text ``title || source``.

    There is no separator, trimming or case folding, so one headline in two
    sources gives two ids.  A missing title hashes as the text ``nan``, which
    keeps ids compatible with layers written by the older pandas job.
    """
    title = F.col(title) if isinstance(title, str) else title
    source = F.col(source) if isinstance(source, str) else source
    return F.sha2(F.concat(F.coalesce(title, F.lit("nan")), source), 256)
