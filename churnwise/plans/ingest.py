"""Append new actions from the raw JSON feed to the activity log.

The log is append-only: each ingest writes one committed batch of actions that
are neither in the base log nor in an earlier batch, so a rerun or a restart
adds nothing twice. Invalid lines go to a quarantine table with their offset
and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.ordering import WIDE_BROADCAST_ROWS
from churnwise.sources.feed import parse_feed
from churnwise.sources.schema import LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources.tables import append_batch, materialize, read_batches

ACTION_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("msgOffset", T.LongType(), True)])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msgOffset", T.LongType(), True),
        T.StructField("receivedAt", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def without_known(
    candidates: DataFrame,
    known: DataFrame,
    columns: list[str] = LOG_COLUMNS,
    broadcast_rows: int = WIDE_BROADCAST_ROWS,
) -> DataFrame:
    """Candidates that match no row of ``known`` on all ``columns`` (nulls equal).

    A match needs an equal ``ts``, so ``known`` is first cut to the candidates'
    time range; that filter reaches the Parquet scan and skips row groups of a
    time-ordered log. When the candidates are few (counted, and well under
    the broadcast limit for whole actions), they are broadcast and the known rows are scanned once without being
    shuffled; otherwise both sides meet in a shuffled anti join.
    """
    bounds = candidates.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return candidates
    if bounds["lo"] is not None and candidates.where(F.col("ts").isNull()).limit(1).count() == 0:
        known = known.where(F.col("ts").between(bounds["lo"], bounds["hi"]))
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"c.{c}")) for c in columns]
    if bounds["n"] <= broadcast_rows:
        keys = F.broadcast(candidates.select(*columns).alias("c"))
        found = known.select(*columns).alias("k").join(keys, cond, "left_semi")
        found_cond = [F.col(f"f.{c}").eqNullSafe(F.col(f"c.{c}")) for c in columns]
        return candidates.alias("c").join(found.alias("f"), found_cond, "left_anti")
    return candidates.alias("c").join(known.select(*columns).alias("k"), cond, "left_anti")


def feed_actions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid actions (with their smallest offset) and invalid lines."""
    parsed = materialize(parse_feed(lines), "feed")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("msgOffset", "receivedAt", "line", "reason")
    actions = (
        parsed.where(F.col("reason").isNull())
        .groupBy(*LOG_COLUMNS)
        .agg(F.min("msgOffset").alias("msgOffset"))
    )
    return actions, quarantine


def ingest(
    lines: DataFrame, log: DataFrame, log_path: str, quarantine_path: str, batch_id: str | None = None
) -> bool:
    """Append the new actions of ``lines`` to the table at ``log_path``.

    Known actions are those of the base ``log`` and of every batch already in
    ``log_path``; with ``batch_id`` the batch is written at most once.
    """
    spark = lines.sparkSession
    actions, quarantine = feed_actions(lines)
    appended = read_batches(spark, log_path, ACTION_SCHEMA)
    known = log.select(*LOG_COLUMNS).unionByName(appended.select(*LOG_COLUMNS))
    new = materialize(without_known(materialize(actions, "feed_actions"), known), "new_actions")
    seen_bad = read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).select("msgOffset")
    bad = quarantine.join(seen_bad, "msgOffset", "left_anti")
    nothing = batch_id is None and new.isEmpty()  # a numbered batch is written in any case, as a mark
    wrote = not nothing and append_batch(new.select(*ACTION_SCHEMA.fieldNames()), log_path, batch_id)
    append_batch(bad, quarantine_path, batch_id)
    return wrote


def full_log(log: DataFrame, log_path: str) -> DataFrame:
    """The base log together with every appended action."""
    appended = read_batches(log.sparkSession, log_path, ACTION_SCHEMA)
    return log.select(*LOG_COLUMNS).unionByName(appended.select(*LOG_COLUMNS))


def appended_actions(log: DataFrame, log_path: str) -> DataFrame:
    """Every appended action that the base log does not hold. Actions that reached the log by
    another way after they were appended are left out."""
    appended = read_batches(log.sparkSession, log_path, ACTION_SCHEMA)
    return without_known(appended, log).select(*ACTION_SCHEMA.fieldNames())
