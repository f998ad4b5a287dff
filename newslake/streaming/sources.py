"""Streaming reads of landed feed polls and of layer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.sources.tables import table_path

# Schema of a landed feed poll, one row per fetch of one feed.
POLL_SCHEMA = (
    "poll_id bigint, source string, url string, fetched_at timestamp, http_status int, "
    "attempts int, error string, content_type string, body binary"
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``) as a stream.

    ``schema`` is a DDL string or a ``StructType``; file streams never infer it.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def poll_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None):
    """Feed polls landing in ``folder`` as a stream."""
    return file_stream(spark, folder, POLL_SCHEMA, glob, max_files_per_trigger)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema=POLL_SCHEMA) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream, whether it is one Parquet file or a folder of them."""
    # A file stream takes a plain path for a folder; a pattern (here with one choice) also finds a single file.
    return file_stream(spark, table_path(data_dir, f"{{{name}}}"), schema)
