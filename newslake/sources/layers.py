"""Parquet layers: reading a layer's files, staging a batch and appending it.

A layer is an append root plus, optionally, older tables that still hold
part of its rows (for example files left by an earlier job).  Reading a layer
unions all of them by column name, each conformed to the layer's shape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from newslake.session import staged


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; only for folders the caller made in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read ``path``, or ``None`` when nothing has been written there yet.

    With ``schema``, columns and partition values have its types and no file is opened to
    learn them.  Without one, the columns of all files are merged.
    """
    if not path_exists(spark, path):
        return None
    if schema:
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


# Largest batch, in rows, whose directories are dealt over all cores whatever their size.
SMALL_BATCH_ROWS = 50_000


def partition_for_write(batch: DataFrame, partition_by: Sequence[str], rows: int | None = None) -> DataFrame:
    """Arrange ``batch`` by partition directory; a directory with many rows is written by several tasks.

    Adaptive execution sizes tasks by bytes, so one task would write the many tiny files of a
    small batch one after another.  A batch known to have few ``rows`` goes to all cores instead.
    """
    if not partition_by:
        return batch
    if rows is not None and rows <= SMALL_BATCH_ROWS:
        return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, *partition_by)
    return batch.hint("rebalance", *partition_by)


@dataclass(frozen=True)
class Layer:
    """An append root partitioned by ``partition_by``, plus older tables read with it."""

    root: str
    partition_by: tuple[str, ...]
    legacy: tuple[str, ...] = field(default_factory=tuple)
    # Columns of the rows under ``root``, as DDL; older tables keep their own.
    schema: str | None = None

    def parts(self, spark: SparkSession) -> list[DataFrame]:
        found = [read_parquet_if_exists(spark, p) for p in self.legacy]
        found.append(read_parquet_if_exists(spark, self.root, self.schema))
        return [df for df in found if df is not None]

    def read(self, spark: SparkSession, conform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """All rows of the layer, each part passed through ``conform``; ``None`` if empty."""
        out = None
        for df in self.parts(spark):
            df = conform(df) if conform else df
            out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out

    def ids(self, spark: SparkSession, key: str = "unique_id") -> DataFrame | None:
        """Only the key column of every part: the scan reads that one column."""
        return self.read(spark, lambda df: df.select(key))

    def pending(
        self,
        spark: SparkSession,
        target_ids: DataFrame | None,
        conform: Callable[[DataFrame], DataFrame] | None = None,
        key: str = "unique_id",
    ) -> DataFrame | None:
        """Rows of the layer whose ``key`` is not among ``target_ids``.

        Pending keys are found from the key column alone and staged.  Spark then knows
        their size: the few keys of a usual run are sent to the rows, and the history's
        full rows are never shuffled.  ``None`` if nothing is pending.
        """
        from newslake.operators.incremental import new_rows_only

        out = None
        for df in self.parts(spark):
            if target_ids is not None:
                waiting = staged(new_rows_only(df.select(key), target_ids, key).distinct(), "pending-ids")
                if waiting.isEmpty():
                    continue
                df = df.join(waiting, key, "left_semi")
            df = conform(df) if conform else df
            out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out

    def append(self, batch: DataFrame, rows: int | None = None) -> None:
        """Append ``batch``, of ``rows`` rows if known, under the root, one directory per partition value.

        Adaptive execution sizes the files evenly and splits a partition value that
        holds much of the batch, such as its only day, over several tasks.
        """
        writer = partition_for_write(batch, self.partition_by, rows)
        writer.write.mode("append").partitionBy(*self.partition_by).parquet(self.root)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back.

    Staging cuts the lineage: the batch is computed once (parsing, scoring),
    later actions and a lost executor never recompute it, and the rows a
    stage appends stay available after the target has changed.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_counted(spark: SparkSession, df: DataFrame, path: str, **counts) -> tuple[DataFrame, dict]:
    """:func:`stage`, also returning named counts observed while writing (no extra job).

    ``counts`` maps a name to a boolean column; each count is the number of
    rows where it holds.  ``rows`` (all rows) is always included.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count(F.when(c, 1)).alias(n) for n, c in counts.items()]
    df.observe(seen, *metrics).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), seen.get


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], casts: dict[str, Callable] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order; absent ones become typed NULLs.

    ``casts`` maps a column name to a function of the stored column giving
    the typed value, used where older tables store text.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for name, dtype in schema:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        col = F.col(f"`{name}`")
        stored = df.schema[name].dataType.simpleString()
        if casts and name in casts and stored != dtype:
            col = casts[name](col)
        cols.append(col.cast(dtype).alias(name))
    return df.select(*cols)
