"""One alert per account the first time its cancellation arrives in the feed.

Valid feed lines whose page is a cancellation confirmation are aggregated per
account in the state store (earliest action time, the tier on that line, the
smallest offset). Each micro-batch appends the updated aggregates, and appends
an alert only for accounts that have none yet, so an account is alerted once,
also across restarts; repeated lines change nothing since the aggregates are
minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import CHURN_PAGE
from churnwise.sources.feed import parse_feed
from churnwise.sources.log import source
from churnwise.sources.schema import FEED_SCHEMA
from churnwise.sources.tables import append_batch, read_batches

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("cancelled_at", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("first_offset", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField("_batch", T.LongType())])


def cancellations(lines: DataFrame) -> DataFrame:
    """Per account with a valid cancellation line: earliest time, its tier
    (ties to the smaller offset) and the smallest offset."""
    parsed = parse_feed(lines)
    cancels = parsed.where(
        F.col("reason").isNull() & (F.col("page") == CHURN_PAGE) & F.col("userId").isNotNull() & (F.col("userId") != "")
    )
    agg = cancels.groupBy("userId").agg(
        F.min(F.struct("ts", "msgOffset", "level")).alias("_first"), F.min("msgOffset").alias("first_offset")
    )
    return agg.select(
        "userId",
        F.timestamp_millis(F.col("_first.ts")).alias("cancelled_at"),
        F.col("_first.level").alias("level"),
        "first_offset",
    )


def alert_stream(
    spark: SparkSession,
    feed_path: str,
    state_path: str,
    alerts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = cancellations(source(reader, feed_path))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        append_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), state_path, key)
        alerted = read_batches(spark, alerts_path, ALERT_SCHEMA).select("userId")
        append_batch(batch.join(alerted, "userId", "left_anti"), alerts_path, key)

    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_cancellations(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest aggregate per account, over everything read so far."""
    rows = read_batches(spark, state_path, STATE_SCHEMA)
    latest = rows.groupBy("userId").agg(
        F.max_by(F.struct("cancelled_at", "level", "first_offset"), F.col("_batch")).alias("_l")
    )
    return latest.select("userId", "_l.cancelled_at", "_l.level", "_l.first_offset")


def emitted_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_batches(spark, alerts_path, ALERT_SCHEMA)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named event_lines.


def _alerts_sql() -> str:
    from churnwise.sources.feed import FEED_PARSE_CTES

    return f"""{FEED_PARSE_CTES}
SELECT userId, make_timestamp(min(ts) * 1000) AS cancelled_at,
       first(level ORDER BY ts, msgOffset) AS level, min(msgOffset) AS first_offset
FROM valid WHERE page = 'Cancellation Confirmation' AND userId <> ''
GROUP BY userId"""


STREAMING_CANCELLATION_ALERTS_SQL = _alerts_sql()
