"""One switch for all layers of a lake: a numbered note of the folders that hold their current rows.

A rewrite first writes its new folders in full and then adds the next note.  Readers look
for the newest note, so they see all layers as before the rewrite or all as after it, and a
rewrite that dies half-way changes nothing.  Old folders stay until they are cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from newslake.sources.layers import partition_for_write, path_exists, read_parquet_if_exists


def _store(spark: SparkSession, folder: str):
    """The Hadoop path of ``folder`` and the file system that serves it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_layout(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the newest note in ``folder``; 0 and nothing before the first rewrite."""
    if not path_exists(spark, folder):
        return 0, {}
    path, files = _store(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)]
    number = max((int(name.removesuffix(".json")) for name in names if name[0].isdigit()), default=0)
    if not number:
        return 0, {}
    jvm = spark.sparkContext._jvm
    stream = files.open(jvm.org.apache.hadoop.fs.Path(path, f"{number:08d}.json"))
    try:
        return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch_layout(spark: SparkSession, folder: str, number: int, layout: dict) -> None:
    """Make ``layout`` the current one, as note ``number``; fails if that number is taken."""
    path, files = _store(spark, folder)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    written, note = new(path, f".{uuid.uuid4().hex}"), new(path, f"{number:08d}.json")
    stream = files.create(written)
    stream.write(bytearray(json.dumps(layout, indent=1).encode()))
    stream.close()
    if files.exists(note) or not files.rename(written, note):
        raise RuntimeError(f"another rewrite has already switched the layers to version {number}")


def rewrite_parts(spark: SparkSession, table, change: Callable[[DataFrame], DataFrame | None], folder: str):
    """``table`` with the stored parts that ``change`` returns anew, written to ``folder``.

    A part is the append root or an older table.  Each keeps its own columns, and parts
    for which ``change`` returns ``None`` stay where they are.
    """
    moved = {}
    for i, path in enumerate((*table.legacy, table.root)):
        is_root = path == table.root
        part = read_parquet_if_exists(spark, path, table.schema if is_root else None)
        changed = None if part is None else change(part)
        if changed is None:
            continue
        moved[path] = f"{folder}/{i}"
        if is_root:
            partition_for_write(changed, table.partition_by).write.partitionBy(*table.partition_by).parquet(moved[path])
        else:
            changed.write.parquet(moved[path])
    return replace(table, root=moved.get(table.root, table.root), legacy=tuple(moved.get(p, p) for p in table.legacy))
