"""One alert each time an account falls silent without having cancelled.

The stream keeps, per account, only its action times: those of the feed and the last one of the
log's history. A silence is due for an alert once the feed is so far ahead that late lines can no
longer end it. Times and alerts are written as committed batches, so a restart raises no alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.columns import CHURN_PAGE
from churnwise.operators.subscriptions import account_actions
from churnwise.sources.feed import FEED_PARSE_CTES, parse_feed
from churnwise.sources.log import source
from churnwise.sources.schema import FEED_SCHEMA
from churnwise.sources.tables import append_batch, materialize, read_batches, staging

HOUR = 3_600_000
#: Silence that an alert is raised for, and the further time that late lines get.
SILENCE, LATENESS = 72 * HOUR, 48 * HOUR
TIMES = "userId string, ts long, cancels boolean"
ALERTS = "userId string, last_seen timestamp"


def action_times(actions: DataFrame) -> DataFrame:
    """The distinct times at which accounts acted, and whether they cancelled then."""
    cancels = F.max(F.coalesce(F.col("page") == CHURN_PAGE, F.lit(False)))
    return account_actions(actions).groupBy("userId", "ts").agg(cancels.alias("cancels"))


def last_times(log: DataFrame) -> DataFrame:
    """Per account the time of its last action in the log, and whether it cancelled then."""
    cancels = F.coalesce(F.col("page") == CHURN_PAGE, F.lit(False))
    last = account_actions(log).groupBy("userId").agg(F.max(F.struct("ts", cancels.alias("cancels"))).alias("last"))
    return last.select("userId", "last.*")


def silences(times: DataFrame, history: DataFrame, newest: int | None) -> DataFrame:
    """Alerts that are due when the feed has reached `newest`.

    `times` may repeat and be in any order; those up to the account's last one in `history` only
    tell whether it cancelled then. An account's times are first reduced to the first and last of each
    hour: a silence lies between hours, so a very active account is never ordered action by action.
    """
    known = history.select("userId", F.col("ts").alias("known"))
    later = times.join(known, "userId", "left").where("known is null or ts >= known").drop("known").unionByName(history)
    hourly = later.groupBy("userId", F.floor(F.col("ts") / HOUR).alias("hour")).agg(
        F.min("ts").alias("first"), F.max(F.struct("ts", "cancels")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("userId").orderBy("hour"))
    quiet = hourly.withColumn("next", following).where(f"next is null or next - last.ts >= {SILENCE}")
    due = quiet.where(F.lit(newest) - F.col("last.ts") >= SILENCE + LATENESS).where("not last.cancels")
    return due.select("userId", F.timestamp_millis("last.ts").alias("last_seen"))


def inactivity_stream(
    spark: SparkSession, feed_path: str, log: DataFrame, folder: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start raising alerts from every feed file under `feed_path` as it arrives; tables and progress lie in `folder`."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    history = last_times(log)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with staging():
            valid = materialize(parse_feed(batch).where("reason is null").select("userId", "ts", "page"), "valid_lines")
            # The newest time counts all valid lines, also those of no account.
            reached = valid.agg(F.max("ts").alias("ts")).select(F.lit(None).cast("string").alias("userId"), "ts", F.lit(False).alias("cancels"))
            append_batch(action_times(valid).unionByName(reached), f"{folder}/times", str(batch_id))
        times = read_batches(spark, f"{folder}/times", TIMES)
        newest = times.agg(F.max("ts")).first()[0]
        raised = read_batches(spark, f"{folder}/alerts", ALERTS)
        due = silences(times.where("userId is not null"), history, newest)
        append_batch(due.join(raised, ["userId", "last_seen"], "left_anti"), f"{folder}/alerts", str(batch_id))

    return (
        source(reader, feed_path).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def standing_alerts(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """The raised alerts, but for those that a line even later than the time allowed has disproved."""
    times = read_batches(spark, f"{folder}/times", TIMES)
    due = silences(times.where("userId is not null"), last_times(log), times.agg(F.max("ts")).first()[0])
    return read_batches(spark, f"{folder}/alerts", ALERTS).join(due, ["userId", "last_seen"], "left_semi")


# ---------------------------------------------------------------------------
# The same result stated in SQL (DuckDB dialect), run by the tests, over views event_lines and listen_events.

STREAMING_INACTIVITY_ALERTS_SQL = f"""{FEED_PARSE_CTES},
known AS (SELECT userId, max(ts) AS ts FROM listen_events WHERE ts IS NOT NULL AND userId <> '' GROUP BY userId),
times AS (
  SELECT userId, ts FROM known
  UNION
  SELECT v.userId, v.ts FROM valid v LEFT JOIN known k USING (userId) WHERE v.userId <> '' AND (k.ts IS NULL OR v.ts > k.ts)
),
followed AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS next FROM times),
cancelled AS (
  SELECT userId, ts FROM listen_events WHERE page = 'Cancellation Confirmation'
  UNION
  SELECT userId, ts FROM valid WHERE page = 'Cancellation Confirmation'
)
SELECT userId, make_timestamp(ts * 1000) AS last_seen FROM followed
WHERE (next IS NULL OR next - ts >= 72 * 3600000) AND (SELECT max(ts) FROM valid) - ts >= 120 * 3600000
  AND (userId, ts) NOT IN (SELECT userId, ts FROM cancelled WHERE userId IS NOT NULL AND ts IS NOT NULL)
"""
