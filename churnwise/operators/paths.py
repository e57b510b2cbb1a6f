"""Steps between pages inside sessions, for accounts that cancel and accounts that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import CHURN_PAGE
from churnwise.operators.ordering import BROADCAST_ROWS


def session_page_paths(clean: DataFrame) -> DataFrame:
    """Per pair of consecutive pages the sessions of cancelling and of staying accounts that make that step.

    ``clean`` holds distinct, cleaned actions. A session counts once for a step it repeats. Steps are
    found and reduced to one per session where the session lies after its deduplication, so
    that only their counts travel on.
    """
    in_order = Window.partitionBy("userId", "sessionId").orderBy("itemInSession", F.col("ts").asc_nulls_last(), "page")
    steps = clean.select("userId", "sessionId", F.col("page").alias("from_page"), F.lead("page").over(in_order).alias("to_page"))
    made = steps.where("to_page is not null").dropDuplicates(["userId", "sessionId", "from_page", "to_page"])
    per_account = made.groupBy("userId", "from_page", "to_page").agg(F.count("*").alias("sessions"))
    cancelling = clean.where(F.col("page") == CHURN_PAGE).select("userId").distinct().withColumn("cancels", F.lit(True))
    if cancelling.count() <= BROADCAST_ROWS:
        cancelling = F.broadcast(cancelling)
    cancels = F.col("cancels").isNotNull()
    counts = [F.sum(F.when(x, F.col("sessions")).otherwise(0)).alias(name) for name, x in (("cancelling_sessions", cancels), ("staying_sessions", ~cancels))]
    return per_account.join(cancelling, "userId", "left").groupBy("from_page", "to_page").agg(*counts)


# ---------------------------------------------------------------------------
# The same result stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.


def _paths_sql() -> str:
    from churnwise.operators.cleaning import CLEAN_EVENTS_SQL

    return f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
steps AS (
  SELECT userId, sessionId, page AS from_page,
    lead(page) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts NULLS LAST, page) AS to_page
  FROM clean
),
made AS (
  SELECT DISTINCT s.*, userId IN (SELECT userId FROM clean WHERE page = 'Cancellation Confirmation') AS cancels
  FROM steps s WHERE to_page IS NOT NULL
)
SELECT from_page, to_page, count(*) FILTER (WHERE cancels) AS cancelling_sessions,
  count(*) FILTER (WHERE NOT cancels) AS staying_sessions
FROM made GROUP BY from_page, to_page
"""


SESSION_PAGE_PATHS_SQL = _paths_sql()
