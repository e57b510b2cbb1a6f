"""Check the raw log and split it into a clean log and a quarantine.

Every action is tagged with the first rule it breaks. The tagged log is
written once, as one committed version partitioned into ``part=clean`` (valid
actions, the clean log) and ``part=quarantine`` (failing actions with their
reason); readers of either table prune to their partition, so the log is
validated and written in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.cleaning import validate_events
from churnwise.sources.schema import LOG_COLUMNS
from churnwise.sources.tables import open_files, read_latest, write_version

#: The clean log and the quarantine are written side by side, one file each per task.
PARTS = 2


def validate_log(events: DataFrame, table_path: str) -> DataFrame:
    """Write the tagged log and return it, read back from the written version."""
    tagged = validate_events(events)
    part = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with open_files(events.sparkSession, PARTS + 1):
        write_version(tagged.withColumn("part", part), table_path, partition_by=["part"])
    return read_latest(events.sparkSession, table_path)


def clean_log(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path).where(F.col("part") == "clean").select(*LOG_COLUMNS)


def quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path).where(F.col("part") == "quarantine").select(*LOG_COLUMNS, "reason")
