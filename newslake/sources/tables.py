"""Reading the named Parquet tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

# Tables of a newslake data folder, one Parquet file or directory each.
TABLES = ("feeds", "feed_polls", "bronze_entries", "silver_entries", "gold_entries", "news_data")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
