"""Continuous ingest of the JSON feed into the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.plans.ingest import ingest
from churnwise.sources.log import source
from churnwise.sources.schema import FEED_SCHEMA
from churnwise.sources.tables import staging


def feed_stream(
    spark: SparkSession,
    feed_path: str,
    log: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start ingesting every feed file under ``feed_path`` as it arrives.

    Each micro-batch runs the batch ingest with the batch id as its key, so a
    replayed batch after a restart appends nothing new; lines that arrive late
    are still compared with everything appended before. Returns the streaming
    query; with ``availableNow`` it stops once the files present are read.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = source(reader, feed_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with staging():
            ingest(batch, log, log_path, quarantine_path, batch_id=str(batch_id))

    return (
        lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
