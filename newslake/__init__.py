"""newslake: news-feed ingestion and analytics as Spark jobs.

Feeds are polled and parsed into entries, landed incrementally through bronze,
silver and gold Parquet layers (each id stored once per layer, so every stage
can be rerun), scored for sentiment and published to a serving table that
answers dashboard questions.  Every step is a DataFrame transformation so that
Catalyst plans it and Spark distributes it.
"""

DEFAULT_TZ = "Asia/Kolkata"

__all__ = ["DEFAULT_TZ"]
