"""Session and account features of the cleaned activity log.

Grain: one row per (userId, sessionId). Two accounts that reuse a session id
give two sessions.

Plan shape, chosen for a log where one account can hold a large share of all
actions:

* ``sessions_from_log`` hash-partitions the raw log once by (userId, sessionId).
  Deduplication of redelivered actions and the session roll-up (with every page
  and status count fused into the same aggregate) both run on that one
  partitioning, so the raw log crosses the network once, and the semi join
  that keeps paying accounts runs at session grain.
* Everything after that works on sessions. Ordering an account's sessions
  (recency, positions, labels) never puts one account into one task: sessions
  are partitioned by (userId, UTC day), and a small per-(account, day) table
  carries row offsets and the last start of the previous day across day
  boundaries. An account's sessions per day are bounded by the clock, so every
  window partition is bounded whatever the account's total activity.
* Per-account statistics are grouped with map-side partial aggregation and
  attached through the same (account, day) table, so the session table is not
  reshuffled by account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import (
    CANCEL_PAGE,
    FEATURE_PAGES,
    STATUSES,
    page_column,
    second_timestamp,
    status_column,
    utc_day,
)
from churnwise.operators.cleaning import distinct_actions, prepare_actions
from churnwise.sources.tables import materialize

# Day key of sessions without a start time: after every real day, so such
# sessions come last in an account's timeline.
NO_DAY = 1 << 62

PAGE_COLUMNS = [page_column(p) for p in FEATURE_PAGES]
STATUS_COLUMNS = [status_column(s) for s in STATUSES]
ACTIVITY_PAGE_COLUMNS = [c for c in PAGE_COLUMNS if c != page_column(CANCEL_PAGE)]

ROLLUP_COLUMNS = [
    "userId",
    "sessionId",
    "itemInSession",
    "length",
    "numberOfSongs",
    "ts",
    "gender",
    "level",
    "registration",
    "platform",
]
FIRST_VALUE_COLUMNS = ["gender", "level", "registration", "platform"]

SESSION_FEATURE_COLUMNS = (
    [
        "userId",
        "sessionId",
        "gender",
        "level",
        "platform",
        "itemInSession",
        "length",
        "numberOfSongs",
        "total_sessions",
        "avg_session_length",
        "avg_songs_per_session",
        "deviation_from_avg_length",
        "deviation_from_avg_songs",
    ]
    + ACTIVITY_PAGE_COLUMNS
    + STATUS_COLUMNS
    + [
        "registration_date",
        "activity_date",
        "tenure",
        "activity_recency",
        "avg_session_interval",
        "stddev_session_interval",
        "normalized_length",
    ]
)



def _day_order():
    """One account's sessions of one UTC day, in timeline order."""
    return Window.partitionBy("userId", "_day").orderBy(F.col("activity_date").asc_nulls_last(), "sessionId")


def _day_sequence():
    """One account's days in order (one row per day in the per-day table)."""
    return Window.partitionBy("userId").orderBy("_day")


def first_value_key(column: str) -> Column:
    """A key that is smallest on the session's first action, with its value of ``column`` as
    field ``v``: order by ts, then itemInSession (nulls last), remaining ties by the smaller value."""
    return F.struct(
        F.col("ts").isNull().alias("a"),
        F.col("ts").alias("b"),
        F.col("itemInSession").isNull().alias("c"),
        F.col("itemInSession").alias("d"),
        F.col(column).isNull().alias("e"),
        F.col(column).alias("v"),
    )


def _first_of_session(column: str) -> Column:
    return F.min(first_value_key(column)).getField("v").alias(column)


def rollup_aggregates(page_counts: bool = True, status_counts: bool = True) -> list[Column]:
    """Per-session aggregates: size, play time, songs, start, first profile values
    and (optionally) one count per page and per status, all in one pass."""
    aggs = [
        F.max("itemInSession").alias("itemInSession"),
        F.sum("length").alias("length"),
        F.count("song").alias("numberOfSongs"),
        F.min("ts").alias("ts"),
    ] + [_first_of_session(c) for c in FIRST_VALUE_COLUMNS]
    if page_counts:
        aggs += [F.count_if(F.col("page") == p).alias(page_column(p)) for p in FEATURE_PAGES]
    if status_counts:
        aggs += [F.count_if(F.col("status") == s).alias(status_column(s)) for s in STATUSES]
    return aggs


def rollup_sessions(clean: DataFrame) -> DataFrame:
    """Roll cleaned actions up to sessions with page and status counts."""
    return clean.groupBy("userId", "sessionId").agg(*rollup_aggregates())


def rolled_sessions(events: DataFrame) -> DataFrame:
    """Every session's roll-up with a ``_paid`` flag (1 when the session has a
    registered paid action). Deduplication and roll-up share one exchange."""
    prepared = prepare_actions(distinct_actions(events)).where(F.col("userId").isNotNull())
    return prepared.groupBy("userId", "sessionId").agg(
        *rollup_aggregates(), F.max((F.col("level") == "paid").cast("int")).alias("_paid")
    )


def sessions_from_log(events: DataFrame) -> DataFrame:
    """Raw log to the session table of paying accounts, in one shuffle of the log.

    Equal to ``rollup_sessions(clean_events(events))``: duplicates are removed on
    all 18 columns, the rows are cleaned, and only sessions of accounts with a
    paid, registered action are kept. The roll-up of every session is written
    once (with a per-session paid flag) before the paid accounts are picked, so
    the optimizer cannot push that semi join back onto the raw actions, which
    would scan and shuffle the log a second time.
    """
    every = materialize(rolled_sessions(events), "all_sessions")
    paid = every.where(F.col("_paid") == 1).select("userId").distinct()
    return every.join(paid, "userId", "left_semi").drop("_paid")


def activity_matrix(sessions: DataFrame) -> DataFrame:
    """Sessions with their page counts (Cancel left out) and status counts."""
    return sessions.select(*ROLLUP_COLUMNS, *ACTIVITY_PAGE_COLUMNS, *STATUS_COLUMNS)


def add_timestamps(sessions: DataFrame) -> DataFrame:
    """Session start and registration as UTC timestamps truncated to seconds."""
    return sessions.withColumns(
        {
            "activity_date": second_timestamp(F.col("ts")),
            "registration_date": second_timestamp(F.col("registration")),
        }
    )


def add_tenure(sessions: DataFrame) -> DataFrame:
    """Calendar days (UTC) from registration date to session date."""
    tenure = utc_day(F.col("activity_date")) - utc_day(F.col("registration_date"))
    return sessions.withColumn("tenure", tenure.cast("int"))


def _day_keys(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_day", F.coalesce(utc_day(F.col("activity_date")), F.lit(NO_DAY)))


def user_timeline(sessions: DataFrame) -> DataFrame:
    """Order each account's sessions by (activity_date, sessionId), nulls last.

    Adds ``_day`` (partition key), ``_pos`` (1-based place in the account's
    timeline), ``activity_recency`` (minutes since the previous session's start,
    0.0 for the first session or a missing time) and the account statistics
    ``total_sessions``, ``avg_session_length`` and ``avg_songs_per_session``.
    """
    s = _day_keys(sessions)
    per_day = s.groupBy("userId", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.max("activity_date").alias("_day_last")
    )
    per_day = per_day.withColumns(
        {
            "_offset": F.coalesce(
                F.sum("_n").over(_day_sequence().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_prev_last": F.lag("_day_last").over(_day_sequence()),
        }
    )
    per_user = s.groupBy("userId").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.avg("length").alias("avg_session_length"),
        F.avg("numberOfSongs").alias("avg_songs_per_session"),
    )
    carry = per_day.join(per_user, "userId").drop("_n", "_day_last")
    t = s.join(carry, ["userId", "_day"])
    rank = F.row_number().over(_day_order())
    previous = F.when(rank == 1, F.col("_prev_last")).otherwise(F.lag("activity_date").over(_day_order()))
    gap = (F.unix_seconds(F.col("activity_date")) - F.unix_seconds(previous)) / 60.0
    return t.withColumns({"_pos": F.col("_offset") + rank, "activity_recency": F.coalesce(gap, F.lit(0.0))}).drop(
        "_offset", "_prev_last"
    )


def attach_per_account(timeline: DataFrame, per_account: DataFrame) -> DataFrame:
    """Join per-account values onto sessions through the (account, day) keys.

    Sessions are joined on (userId, _day), so a heavy account's sessions stay
    spread over its days instead of meeting in one join partition; only the
    small table of (account, day) keys meets the per-account values on userId.
    """
    keys = timeline.select("userId", "_day").distinct()
    return timeline.join(keys.join(per_account, "userId"), ["userId", "_day"])


def add_deviation(t: DataFrame) -> DataFrame:
    return t.withColumns(
        {
            "deviation_from_avg_length": F.col("length") - F.col("avg_session_length"),
            "deviation_from_avg_songs": F.col("numberOfSongs") - F.col("avg_songs_per_session"),
        }
    )


def interval_stats(t: DataFrame) -> DataFrame:
    """Per account: mean and sample deviation of its non-zero session gaps."""
    gap = F.when(F.col("activity_recency") != 0, F.col("activity_recency"))
    return t.groupBy("userId").agg(
        F.avg(gap).alias("avg_session_interval"), F.stddev_samp(gap).alias("stddev_session_interval")
    )


def add_interval_stats(t: DataFrame) -> DataFrame:
    return attach_per_account(t, interval_stats(t))


def global_mean_interval(t: DataFrame) -> DataFrame:
    """One row: mean gap over all sessions of multi-session accounts, zeros
    included; 0.0 when no account has two sessions."""
    value = F.avg(F.when(F.col("total_sessions") > 1, F.col("activity_recency")))
    return t.agg(F.coalesce(value, F.lit(0.0)).alias("global_avg_interval"))


def global_mean_value(t: DataFrame) -> float:
    """The global mean gap as a number: one aggregate row, so collecting it is
    bounded."""
    return float(global_mean_interval(t).first()[0])


def impute_intervals(t: DataFrame, global_mean: float) -> DataFrame:
    """Missing mean gap becomes the global mean, missing deviation 0.0."""
    return t.withColumns(
        {
            "avg_session_interval": F.coalesce(F.col("avg_session_interval"), F.lit(global_mean)),
            "stddev_session_interval": F.coalesce(F.col("stddev_session_interval"), F.lit(0.0)),
        }
    )


def add_normalized_length(t: DataFrame) -> DataFrame:
    ratio = F.try_divide(F.col("length"), F.col("avg_session_length"))
    return t.withColumn("normalized_length", F.coalesce(ratio, F.lit(0.0)))


def _written_timeline(sessions: DataFrame) -> DataFrame:
    return materialize(user_timeline(add_tenure(add_timestamps(sessions))), "timeline")


def _account_features(timeline: DataFrame) -> DataFrame:
    return add_normalized_length(add_deviation(add_interval_stats(timeline)))


def unimputed_feature_frame(sessions: DataFrame) -> DataFrame:
    """All session features with interval statistics still missing where an
    account has no gap, plus the internal ``_day`` and ``_pos`` keys."""
    return _account_features(_written_timeline(sessions))


def session_feature_frame(sessions: DataFrame) -> DataFrame:
    """All session features, plus the internal ``_day`` and ``_pos`` keys that
    label and split jobs reuse. ``sessions`` is the output of
    ``sessions_from_log`` (or ``rollup_sessions``). The global mean gap is read
    from the written timeline, which already holds every gap."""
    timeline = _written_timeline(sessions)
    return impute_intervals(_account_features(timeline), global_mean_value(timeline))


def session_features(sessions: DataFrame) -> DataFrame:
    return session_feature_frame(sessions).select(*SESSION_FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.


def _first_sql(column: str) -> str:
    return f"first({column} ORDER BY ts NULLS LAST, itemInSession NULLS LAST, {column} NULLS LAST) AS {column}"


_PAGE_COUNTS_SQL = ",\n    ".join(
    f"count(*) FILTER (WHERE page = '{p}') AS {page_column(p)}" for p in FEATURE_PAGES
)
_STATUS_COUNTS_SQL = ",\n    ".join(
    f"count(*) FILTER (WHERE status = {s}) AS {status_column(s)}" for s in STATUSES
)


def _feature_ctes() -> str:
    from churnwise.operators.cleaning import CLEAN_EVENTS_SQL

    return f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
rollup AS (
  SELECT userId, sessionId, max(itemInSession) AS itemInSession, sum(length) AS length,
    count(song) AS numberOfSongs, min(ts) AS ts,
    {_first_sql('gender')}, {_first_sql('level')}, {_first_sql('registration')}, {_first_sql('platform')},
    {_PAGE_COUNTS_SQL},
    {_STATUS_COUNTS_SQL}
  FROM clean GROUP BY userId, sessionId
),
stamped AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS activity_date,
            make_timestamp((registration // 1000) * 1000000) AS registration_date
  FROM rollup
),
timeline AS (
  SELECT *,
    count(*) OVER u AS total_sessions,
    avg(length) OVER u AS avg_session_length,
    avg(numberOfSongs) OVER u AS avg_songs_per_session,
    CAST(date_diff('day', CAST(registration_date AS DATE), CAST(activity_date AS DATE)) AS INTEGER) AS tenure,
    coalesce((epoch(activity_date) - epoch(lag(activity_date) OVER o)) / 60.0, 0.0) AS activity_recency
  FROM stamped
  WINDOW u AS (PARTITION BY userId),
         o AS (PARTITION BY userId ORDER BY activity_date NULLS LAST, sessionId)
),
intervals AS (
  SELECT *,
    avg(nullif(activity_recency, 0.0)) OVER (PARTITION BY userId) AS raw_avg_interval,
    stddev_samp(nullif(activity_recency, 0.0)) OVER (PARTITION BY userId) AS raw_stddev_interval
  FROM timeline
),
global_interval AS (
  SELECT coalesce(avg(activity_recency) FILTER (WHERE total_sessions > 1), 0.0) AS global_avg_interval
  FROM timeline
),
features AS (
  SELECT i.*,
    coalesce(raw_avg_interval, g.global_avg_interval) AS avg_session_interval,
    coalesce(raw_stddev_interval, 0.0) AS stddev_session_interval,
    length - avg_session_length AS deviation_from_avg_length,
    numberOfSongs - avg_songs_per_session AS deviation_from_avg_songs,
    CASE WHEN avg_session_length = 0 OR avg_session_length IS NULL OR length IS NULL THEN 0.0
         ELSE length / avg_session_length END AS normalized_length
  FROM intervals i CROSS JOIN global_interval g
)"""


SESSION_FEATURE_CTES = _feature_ctes()


def _select(columns: list[str], source: str = "features") -> str:
    return f"{SESSION_FEATURE_CTES}\nSELECT {', '.join(columns)} FROM {source}"


SESSION_ROLLUP_SQL = _select(ROLLUP_COLUMNS, "rollup")
PAGE_COUNTS_SQL = _select(["userId", "sessionId"] + PAGE_COLUMNS, "rollup")
STATUS_COUNTS_SQL = _select(["userId", "sessionId"] + STATUS_COLUMNS, "rollup")
SESSION_ACTIVITY_MATRIX_SQL = _select(ROLLUP_COLUMNS + ACTIVITY_PAGE_COLUMNS + STATUS_COLUMNS, "rollup")
USER_SESSION_STATS_SQL = _select(
    [
        "userId",
        "sessionId",
        "length",
        "numberOfSongs",
        "avg_session_length",
        "total_sessions",
        "avg_songs_per_session",
    ]
)
SESSION_DEVIATION_SQL = _select(["userId", "sessionId", "deviation_from_avg_length", "deviation_from_avg_songs"])
SESSION_TIMESTAMPS_SQL = _select(["userId", "sessionId", "activity_date", "registration_date"], "stamped")
TENURE_DAYS_SQL = _select(["userId", "sessionId", "tenure"])
SESSION_RECENCY_SQL = _select(["userId", "sessionId", "activity_date", "activity_recency"])
SESSION_INTERVAL_STATS_SQL = _select(
    [
        "userId",
        "sessionId",
        "raw_avg_interval AS avg_session_interval",
        "raw_stddev_interval AS stddev_session_interval",
    ]
)
GLOBAL_MEAN_INTERVAL_SQL = f"{SESSION_FEATURE_CTES}\nSELECT global_avg_interval FROM global_interval"
IMPUTE_INTERVALS_SQL = _select(["userId", "sessionId", "avg_session_interval", "stddev_session_interval"])
NORMALIZED_LENGTH_SQL = _select(["userId", "sessionId", "normalized_length"])
SESSION_FEATURES_SQL = _select(SESSION_FEATURE_COLUMNS)
