"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every newslake session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast
# conversion), UTC as the reporting zone, Arrow for pandas UDF transfer.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "newslake", conf: dict | None = None
) -> SparkSession:
    """Create or reuse a session with the newslake defaults and any extra ``conf``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and layers they create for a run there, so
    that every executor can read them and a lost executor loses nothing.  Only
    a local-mode session with no setting gets a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="newslake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`checkpoint_root` for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    This cuts lineage: what was computed is never computed again, and a lost
    executor loses none of it.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``newslake`` importable in Python workers (what ``--py-files`` does at submit time).

    Python UDFs and ``mapInPandas`` functions refer to newslake modules.  The
    package is zipped once per application into a temporary file beside the
    driver program; Spark itself serves it to the executors, so no folder needs
    to be shared and any kind of checkpoint URI works.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="newslake-"), "newslake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
