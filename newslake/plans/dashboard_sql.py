"""The four dashboard questions as parameterized Spark SQL, for SQL users.

Register a serving table (for example ``lake.serving.read(spark)``) as the
view ``news_data`` and run ``spark.sql(TEXT, args={...})``; named parameters
are bound by Spark, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENTIMENT_DISTRIBUTION = """
SELECT lower(trim(sentiment)) AS sentiment, count(*) AS cnt
FROM news_data WHERE pubDate = :as_of
GROUP BY 1 ORDER BY cnt DESC, sentiment ASC NULLS FIRST
"""

HEADLINES_PER_SOURCE = """
SELECT source, count(DISTINCT unique_id) AS headlines
FROM news_data WHERE pubDate BETWEEN :date_from AND :date_to
GROUP BY source ORDER BY headlines DESC, source
"""

TOP_STORIES = """
SELECT source, title, link, pub_date, lower(trim(sentiment)) AS sentiment, score
FROM news_data
WHERE pubDate >= date_sub(:as_of, 7) AND lower(trim(sentiment)) = :sentiment AND score IS NOT NULL
ORDER BY score DESC, unique_id LIMIT 50
"""

DAILY_HEADLINE_TREND = """
SELECT pubDate, count(*) AS headlines FROM news_data
WHERE pubDate >= date_sub(:as_of, 30) GROUP BY pubDate ORDER BY pubDate
"""


def run(spark: SparkSession, news: DataFrame, text: str, **args) -> DataFrame:
    """Run one dashboard text over ``news`` with its parameters bound."""
    news.createOrReplaceTempView("news_data")
    return spark.sql(text, args=args)
