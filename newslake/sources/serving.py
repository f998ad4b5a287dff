"""The serving table that dashboards read: over JDBC, or a Parquet table."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from newslake.schemas import SERVING, ddl
from newslake.sources.layers import partition_for_write, read_parquet_if_exists, stage

# Settings that name a SQL serving table.  Spark hides the password in its logs.
CONF_URL = "spark.newslake.serving.url"
CONF_TABLE = "spark.newslake.serving.table"
CONF_USER = "spark.newslake.serving.user"
CONF_PASSWORD = "spark.newslake.serving.password"

# How databases say that a table is missing.  An unknown host or database is another matter.
MISSING_TABLE = re.compile(
    r"\b(table|relation|view)\b[^\n]*(does not exist|doesn't exist|not found)|invalid object name", re.IGNORECASE
)


@dataclass(frozen=True)
class JdbcServingTable:
    """A SQL table reached over JDBC (``url``, ``table`` and driver ``properties``).

    ``unique_id`` is created as ``VARCHAR(64)`` so the database can index it;
    create a unique index on it to make retried inserts fail instead of
    duplicating rows.
    """

    url: str
    table: str = "news_data"
    properties: dict = field(default_factory=dict)
    write_partitions: int = 8
    batch_rows: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        except Exception as err:
            if MISSING_TABLE.search(str(err)):
                return None
            raise

    def ids(self, spark: SparkSession) -> DataFrame | None:
        df = self.read(spark)
        return None if df is None else df.select("unique_id").where("unique_id IS NOT NULL")

    def append(self, rows: DataFrame, count: int | None = None) -> None:
        """Insert ``rows``; at most ``write_partitions`` connections, ``batch_rows`` rows per round trip."""
        (
            rows.write.mode("append")
            .option("createTableColumnTypes", "unique_id VARCHAR(64)")
            .option("numPartitions", self.write_partitions)
            .option("batchsize", self.batch_rows)
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame | None], folder: str) -> None:
        """Replace the table's rows by ``change(rows)``, staged in ``folder`` first; ``None`` leaves them.

        The table is emptied and filled again, which keeps its indexes and grants.
        """
        rows = self.read(spark)
        changed = None if rows is None else change(rows)
        if changed is not None:
            staged = stage(spark, changed, folder)
            writer = staged.write.mode("overwrite").option("truncate", True).option("numPartitions", self.write_partitions)
            writer.option("batchsize", self.batch_rows).jdbc(self.url, self.table, properties=self.properties)


@dataclass(frozen=True)
class ParquetServingTable:
    """A serving table kept as Parquet: an append root plus older tables read with it.

    The root is partitioned by publication day, so dashboard filters on
    ``pubDate`` prune whole directories.
    """

    root: str
    legacy: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ("pubDate",)
    # Columns of the rows under ``root``, as DDL; older tables keep their own.
    schema: str = ddl(SERVING)

    def read(self, spark: SparkSession) -> DataFrame | None:
        out = None
        for path, schema in (*((old, None) for old in self.legacy), (self.root, self.schema)):
            df = read_parquet_if_exists(spark, path, schema)
            if df is not None:
                out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out

    def ids(self, spark: SparkSession) -> DataFrame | None:
        df = self.read(spark)
        return None if df is None else df.select("unique_id").where("unique_id IS NOT NULL")

    def append(self, rows: DataFrame, count: int | None = None) -> None:
        writer = partition_for_write(rows, self.partition_by, count)
        writer.write.mode("append").partitionBy(*self.partition_by).parquet(self.root)


def configured_serving(spark: SparkSession) -> JdbcServingTable | None:
    """The SQL serving table that the session's settings name, ``None`` without a URL."""
    conf = spark.sparkContext.getConf()
    if not conf.get(CONF_URL, None):
        return None
    login = {"user": conf.get(CONF_USER, None), "password": conf.get(CONF_PASSWORD, None)}
    given = {key: value for key, value in login.items() if value is not None}
    return JdbcServingTable(conf.get(CONF_URL), conf.get(CONF_TABLE, "news_data"), given)
