"""Keyed tables that are kept current bucket by bucket.

A change rewrites only the buckets it touches; the files of all others stay as they are. A
small list names the folder in which each bucket now lies. It is written last, as a new
committed version, so that readers see either all of a change or nothing of it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.tables import child_names, new_id, read_latest, write_version

#: One row per bucket, and one without a bucket that has the name of the change and the schema of the rows.
PLACES = "bucket long, folder string, change string, columns string"


def _places(spark: SparkSession, path: str) -> list:
    return read_latest(spark, path, T.StructType.fromDDL(PLACES)).collect()


def last_change(spark: SparkSession, path: str) -> str | None:
    """The name given to the latest change of the table, None if it has none."""
    return next((p.change for p in _places(spark, path) if p.bucket is None), None)


def buckets_of(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that `rows` fall into; there are no more than the table's list has lines."""
    return sorted(r[0] for r in rows.select(bucket).distinct().collect())


def read_buckets(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The current rows of the table at `path`, or those of some buckets `only`."""
    places, wanted = _places(spark, path), None if only is None else set(only)
    folders = sorted(f"{p.folder}/bucket={p.bucket}" for p in places if p.bucket is not None and (wanted is None or p.bucket in wanted))
    schema = next(T.StructType.fromJson(json.loads(p.columns)) for p in places if p.bucket is None)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_buckets(rows: DataFrame, path: str, bucket: Column, replaced: list[int], change: str | None = None) -> None:
    """Make `rows` the whole content of the buckets `replaced` of the table at `path`.

    `bucket` gives the bucket of a row, a number that is never null. Large buckets are spread over several files.
    """
    spark = rows.sparkSession
    folder = f"{path.rstrip('/')}/data={new_id()}"
    rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    gone = set(replaced)
    places = [(p.bucket, p.folder, None, None) for p in _places(spark, path) if p.bucket is not None and p.bucket not in gone]
    places += [(int(name.removeprefix("bucket=")), folder, None, None) for name in child_names(spark, folder, "bucket=")]
    places.append((None, None, change, rows.schema.json()))
    write_version(spark.createDataFrame(places, PLACES).coalesce(1), path)
