"""What the corpus operators ask of Spark's Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from newslake.session import ship_package

# Rows handed to a worker at a time.  Texts can be long, and a batch is held in memory whole.
ROWS_PER_BATCH = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and keep the session's Arrow batches small enough for rows of text."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, str(ROWS_PER_BATCH))
