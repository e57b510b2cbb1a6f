"""Readers for the activity log and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schema import LOG_SCHEMA, TABLE_SCHEMAS


def read_event_log(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read the raw action log at ``path`` with the declared log schema.

    ``fmt`` is ``"json"`` for newline-delimited JSON (the collectors' format) or
    any other file format Spark reads, such as ``"parquet"``. No inference pass
    runs: every value keeps its stored text, the empty ``userId`` stays distinct
    from null, and repeated or late rows are all kept.
    """
    reader = spark.read.schema(LOG_SCHEMA)
    if fmt == "json":
        # Keep malformed records as all-null rows instead of failing the read; the
        # validation job reports them.
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``table_dir``.

    The three project tables are read with their declared schemas; other tables
    use the schema stored in the files.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))


def source(reader, path: str):
    """Streaming Parquet source over a folder of files, or over one file.

    A file stream source watches folders; a single file is given as a glob
    that matches exactly that file, so its folder is watched for it alone.
    """
    import os

    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = os.path.split(path)
        return reader.parquet(f"{folder}/{{{name}}}")
    return reader.parquet(path)
