"""Cleaning of the raw activity log.

The churn study only looks at accounts that paid at least once and carry a
registration time. These operators turn the raw log into that cleaned table,
and also check, deduplicate and describe the raw log.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``listen_events``; the tests run it in DuckDB against the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import STATUSES, VALID_PAGES, platform_of, safe_name
from churnwise.sources.schema import DISCARDED_COLUMNS, LOG_COLUMNS

CLEAN_COLUMNS = [
    "ts",
    "userId",
    "sessionId",
    "itemInSession",
    "page",
    "status",
    "level",
    "song",
    "length",
    "registration",
    "gender",
    "platform",
]


def prune_columns(events: DataFrame) -> DataFrame:
    """Drop the six profile and request columns; absent ones are ignored."""
    return events.drop(*DISCARDED_COLUMNS)


def with_platform(events: DataFrame, agent_col: str = "userAgent", target: str = "platform") -> DataFrame:
    """Add the operating-system family of each action's browser string."""
    return events.withColumn(target, platform_of(F.col(agent_col)))


def fill_missing(events: DataFrame) -> DataFrame:
    """Null gender and userAgent become 'Missing'; a null length becomes 0.0.

    Only columns present in ``events`` are filled; all others are unchanged.
    """
    fills = {"gender": F.lit("Missing"), "userAgent": F.lit("Missing"), "length": F.lit(0.0)}
    present = {c: F.coalesce(F.col(c), v) for c, v in fills.items() if c in events.columns}
    return events.withColumns(present)


def registered_events(events: DataFrame) -> DataFrame:
    """Keep the actions that carry a registration time."""
    return events.where(F.col("registration").isNotNull())


def paid_accounts(events: DataFrame, registered_only: bool = False) -> DataFrame:
    """Distinct non-null accounts with at least one action on the paid tier
    (with a registration time when ``registered_only``). Only three columns
    are read and the distinct is taken map-side, so the shuffle is tiny."""
    cond = (F.col("level") == "paid") & F.col("userId").isNotNull()
    if registered_only:
        cond = cond & F.col("registration").isNotNull()
    return events.where(cond).select("userId").distinct()


def _keep_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Semi join on userId. The account list is broadcast when its counted size
    is under the limit, so the actions are filtered where they are read and
    never shuffled by account (a heavy account would land in one task)."""
    from churnwise.operators.ordering import BROADCAST_ROWS

    side = F.broadcast(accounts) if accounts.count() <= BROADCAST_ROWS else accounts
    return events.where(F.col("userId").isNotNull()).join(side, "userId", "left_semi")


def ever_paid_cohort(events: DataFrame) -> DataFrame:
    """Every action of accounts that were on the paid tier at least once."""
    return _keep_accounts(events, paid_accounts(events)).select(*events.columns)


def distinct_actions(events: DataFrame) -> DataFrame:
    """Rows identical in all 18 log columns count once.

    Redelivered copies are rare, so a map-side partial deduplication would
    hash nearly every row for nothing. Copies share their (userId, sessionId),
    so the log is hash-partitioned on those two columns and deduplicated after
    the exchange; later session work reuses the same partitioning.
    """
    return events.repartition("userId", "sessionId").dropDuplicates(LOG_COLUMNS)


def prepare_actions(events: DataFrame) -> DataFrame:
    """Column work of the cleaning: prune, platform instead of userAgent, fill,
    drop unregistered rows. Row-local, so it can run before or after a shuffle."""
    pruned = prune_columns(events)
    shaped = with_platform(pruned).drop("userAgent")
    filled = fill_missing(shaped)
    return registered_events(filled).select(*CLEAN_COLUMNS)


def clean_events(events: DataFrame) -> DataFrame:
    """The cleaned action table of paying accounts, one row per distinct action.

    Deduplication and cleaning change no account's paid, registered actions,
    so the qualifying accounts are read from the raw log directly; the log is
    then shuffled once, for deduplication.
    """
    prepared = prepare_actions(distinct_actions(events))
    return _keep_accounts(prepared, paid_accounts(events, registered_only=True)).select(*CLEAN_COLUMNS)


def validate_events(events: DataFrame) -> DataFrame:
    """Tag each action with the first log rule it breaks, or null when valid."""
    page, song, length, status = F.col("page"), F.col("song"), F.col("length"), F.col("status")
    is_next = page == "NextSong"
    song_mismatch = F.when(is_next, song.isNull() | length.isNull()).otherwise(song.isNotNull())
    reason = (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(F.col("userId").isNull(), "null_user")
        .when(status.isNull() | ~status.isin(*STATUSES), "bad_status")
        .when(page.isNull() | ~page.isin(*VALID_PAGES), "unknown_page")
        .when(song_mismatch, "song_mismatch")
        .when(length < 0, "negative_length")
    )
    return events.withColumn("reason", reason)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct action with its number of stored copies.

    Copies share their (userId, sessionId), so the log is hash-partitioned on
    those and counted after the exchange, as in ``distinct_actions``.
    """
    by_session = events.repartition("userId", "sessionId")
    return by_session.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def page_vocabulary(clean: DataFrame) -> DataFrame:
    """Distinct page and status values with their safe count-column names.

    Both value counts come from one pass over the actions (grouping sets on
    page and on status). ``collides`` flags values that map to the same
    column name, such as 'Thumbs Up' and 'thumbs up'; the value table is
    tiny, so counting names per column name is cheap.
    """
    counted = clean.groupingSets([["page"], ["status"]], "page", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g")
    )
    is_page = F.col("_g") == 1
    vocab = counted.select(
        F.when(is_page, F.lit("page")).otherwise(F.lit("status")).alias("kind"),
        F.when(is_page, F.col("page")).otherwise(F.col("status").cast("string")).alias("value"),
        "rows",
    ).withColumn("column_name", safe_name(F.col("kind"), F.col("value")))
    names = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_names"))
    return vocab.join(names, "column_name").select(
        "kind", "value", "column_name", "rows", (F.col("n_names") > 1).alias("collides")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.

READ_EVENT_LOG_SQL = "SELECT * FROM listen_events"

PRUNE_COLUMNS_SQL = """
SELECT ts, userId, sessionId, itemInSession, page, status, level, song, length,
       registration, gender, userAgent
FROM listen_events
"""

PLATFORM_CASE_SQL = """CASE WHEN contains(userAgent, 'Mac') THEN 'Mac'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'Other' END"""

CLASSIFY_PLATFORM_SQL = f"""
SELECT ts, userId, sessionId, itemInSession, userAgent, {PLATFORM_CASE_SQL} AS platform
FROM listen_events
"""

FILL_MISSING_SQL = """
SELECT ts, userId, sessionId, itemInSession, page, auth, method, status, level, song, artist,
       coalesce(length, 0.0) AS length, registration, coalesce(gender, 'Missing') AS gender,
       firstName, lastName, location, coalesce(userAgent, 'Missing') AS userAgent
FROM listen_events
"""

REGISTERED_EVENTS_SQL = "SELECT * FROM listen_events WHERE registration IS NOT NULL"

EVER_PAID_COHORT_SQL = """
SELECT * FROM listen_events
WHERE userId IN (SELECT userId FROM listen_events WHERE level = 'paid' AND userId IS NOT NULL)
"""

CLEAN_EVENTS_SQL = f"""
WITH prepared AS (
  SELECT ts, userId, sessionId, itemInSession, page, status, level, song,
         coalesce(length, 0.0) AS length, registration, coalesce(gender, 'Missing') AS gender,
         {PLATFORM_CASE_SQL} AS platform
  FROM (SELECT DISTINCT * FROM listen_events)
  WHERE registration IS NOT NULL
)
SELECT * FROM prepared
WHERE userId IN (SELECT userId FROM prepared WHERE level = 'paid' AND userId IS NOT NULL)
"""

EVENT_LOG_VALIDATION_SQL = """
SELECT ts, userId, sessionId, itemInSession, page,
  CASE WHEN ts IS NULL THEN 'null_ts'
       WHEN userId IS NULL THEN 'null_user'
       WHEN status IS NULL OR status NOT IN (200, 307, 404) THEN 'bad_status'
       WHEN page IS NULL OR page NOT IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Home',
         'Add to Playlist', 'Add Friend', 'Roll Advert', 'Logout', 'Downgrade', 'Settings',
         'Help', 'Upgrade', 'About', 'Save Settings', 'Error', 'Submit Upgrade',
         'Submit Downgrade', 'Cancel', 'Cancellation Confirmation', 'Login', 'Register',
         'Submit Registration') THEN 'unknown_page'
       WHEN (page = 'NextSong' AND (song IS NULL OR length IS NULL))
         OR (page <> 'NextSong' AND song IS NOT NULL) THEN 'song_mismatch'
       WHEN length < 0 THEN 'negative_length'
  END AS reason
FROM listen_events
"""

EVENT_DEDUP_SQL = "SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL"

PAGE_VOCABULARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
vals AS (
  SELECT 'page' AS kind, page AS value, count(*) AS rows FROM clean GROUP BY page
  UNION ALL
  SELECT 'status' AS kind, CAST(status AS VARCHAR) AS value, count(*) AS rows FROM clean GROUP BY status
),
named AS (
  SELECT kind, value, rows,
         CASE WHEN value IS NULL THEN kind || '_null'
              ELSE kind || '_' || trim(regexp_replace(lower(value), '[^a-z0-9]+', '_', 'g'), '_') END
           AS column_name
  FROM vals
)
SELECT kind, value, column_name, rows, count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM named
"""
