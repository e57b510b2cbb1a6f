"""Session roll-ups kept current while the activity log arrives as a stream.

The stream itself holds no state. Each micro-batch drops the actions that came before, rolls the
new ones up and merges them into a table with one row per session, so an action that arrives
days late still updates its session. What came before is known from a 16-byte digest per
action, stored by the day of the action: copies of an action share its day, so only the
days of the batch are read. A batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.operators.cleaning import distinct_actions, prepare_actions
from churnwise.operators.session_parts import as_sessions, merge_parts, session_parts
from churnwise.operators.sessions import ROLLUP_COLUMNS
from churnwise.sources.buckets import buckets_of, last_change, read_buckets, replace_buckets
from churnwise.sources.log import source
from churnwise.sources.schema import LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources.tables import append_batch, committed_batches, has_version, materialize, staging

KEYS = ["userId", "sessionId"]
DAY = 86_400_000
#: Session ids per bucket of the table. Ids rise with time, so a batch touches the latest few buckets.
BUCKET_IDS = 1_000_000


def unseen_actions(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The distinct actions of a batch that no earlier batch had, with their `day` and `digest`."""
    spark = batch.sparkSession
    day = F.coalesce(F.floor(F.col("ts") / DAY), F.lit(-1)).alias("day")
    digest = F.unhex(F.md5(F.to_json(F.struct(*LOG_COLUMNS)))).alias("digest")
    actions = distinct_actions(batch.where(F.col("userId").isNotNull())).select("*", day, digest)
    earlier = [b for b in committed_batches(spark, seen_path) if f"/batch={batch_id}." not in b]
    if not earlier:
        return actions
    days = [r.day for r in batch.select(day).distinct().collect()]
    seen = spark.read.schema("digest binary, day long").option("basePath", seen_path).parquet(*earlier)
    return actions.join(seen.where(F.col("day").isin(days)).select("day", "digest"), ["day", "digest"], "left_anti")


def session_stream(
    spark: SparkSession,
    log_path: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    bucket_ids: int = BUCKET_IDS,
) -> StreamingQuery:
    """Start merging every log file under `log_path` into the sessions; the table and the progress lie in `folder`."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table, seen = f"{folder}/sessions", f"{folder}/seen"
    bucket = F.coalesce(F.floor(F.col("sessionId") / bucket_ids), F.lit(-1))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if int(last_change(spark, table) or -1) >= batch_id:
            return
        with staging():
            actions = materialize(unseen_actions(batch, batch_id, seen), "unseen_actions")
            digests = actions.select("digest", "day").hint("rebalance", "day")
            append_batch(digests, seen, str(batch_id), partition_by=["day"])
            parts = materialize(session_parts(prepare_actions(actions), KEYS, counts=False), "session_parts")
            touched = buckets_of(parts, bucket)
            every = read_buckets(spark, table, touched).unionByName(parts) if has_version(spark, table) else parts
            replace_buckets(merge_parts(every, KEYS), table, bucket, touched, str(batch_id))

    return (
        source(reader, log_path).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up of every session of accounts with a paid action."""
    every = read_buckets(spark, f"{folder}/sessions")
    paid = every.where(F.col("_paid") == 1).select("userId").distinct()
    return as_sessions(every.join(paid, "userId", "left_semi")).select(*ROLLUP_COLUMNS)
