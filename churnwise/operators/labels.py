"""Churn labels over each account's session timeline.

A churn session holds at least one cancellation confirmation. With
``direction="before"`` a session is positive when its account cancels in it or
in one of its next ``horizon`` sessions: the sessions that lead up to a
cancellation, which is what a churn model should learn to flag. With
``direction="after"`` the cancelling session and the ``horizon`` sessions after
it are positive instead.

The label needs the nearest churn session ahead of (or behind) each session.
Inside one (account, day) partition a window finds it; across days a small
per-(account, day) table carries the first (or last) churn position of the
following (or preceding) days, so no window spans a whole account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import page_column, CHURN_PAGE
from churnwise.operators.sessions import user_timeline

CHURN_COUNT = page_column(CHURN_PAGE)



def _day_order():
    return Window.partitionBy("userId", "_day").orderBy("_pos")


def _day_sequence():
    return Window.partitionBy("userId").orderBy("_day")


def churn_labels(
    frame: DataFrame, direction: str = "before", horizon: int = 3, churn_count: str = CHURN_COUNT
) -> DataFrame:
    """Add an int ``churn`` label to sessions.

    ``frame`` holds one row per session with ``churn_count`` and either the
    timeline keys ``_day``/``_pos`` (as ``session_feature_frame`` gives) or
    ``activity_date`` to compute them from.
    """
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    if horizon < 0:
        raise ValueError("horizon must be at least 0")
    t = frame if "_pos" in frame.columns else user_timeline(frame)
    churn_pos = F.when(F.col(churn_count) > 0, F.col("_pos"))
    if direction == "before":
        per_day = t.groupBy("userId", "_day").agg(F.min(churn_pos).alias("_edge"))
        later = _day_sequence().rowsBetween(1, Window.unboundedFollowing)
        carry = per_day.withColumn("_carry", F.min("_edge").over(later)).drop("_edge")
        inside = F.min(churn_pos).over(_day_order().rowsBetween(0, Window.unboundedFollowing))
        nearest = F.coalesce(inside, F.col("_carry"))
        hit = (nearest - F.col("_pos")) <= horizon
    else:
        per_day = t.groupBy("userId", "_day").agg(F.max(churn_pos).alias("_edge"))
        earlier = _day_sequence().rowsBetween(Window.unboundedPreceding, -1)
        carry = per_day.withColumn("_carry", F.max("_edge").over(earlier)).drop("_edge")
        inside = F.max(churn_pos).over(_day_order().rowsBetween(Window.unboundedPreceding, 0))
        nearest = F.coalesce(inside, F.col("_carry"))
        hit = (F.col("_pos") - nearest) <= horizon
    labelled = t.join(carry, ["userId", "_day"])
    return labelled.withColumn("churn", F.coalesce(hit, F.lit(False)).cast("int")).drop("_carry")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.


def _label_sql(frame: str) -> str:
    from churnwise.operators.sessions import SESSION_FEATURE_CTES

    return f"""{SESSION_FEATURE_CTES},
labelled AS (
  SELECT *, max(CASE WHEN page_cancellation_confirmation > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY userId ORDER BY activity_date NULLS LAST, sessionId ROWS BETWEEN {frame}) AS churn
  FROM features
)"""


LABELLED_BEFORE_CTES = _label_sql("CURRENT ROW AND 3 FOLLOWING")
LABELLED_AFTER_CTES = _label_sql("3 PRECEDING AND CURRENT ROW")

CHURN_LABELS_SQL = f"{LABELLED_BEFORE_CTES}\nSELECT userId, sessionId, activity_date, churn FROM labelled"
CHURN_LABELS_AFTER_SQL = f"{LABELLED_AFTER_CTES}\nSELECT userId, sessionId, activity_date, churn FROM labelled"

LABELLED_SESSION_BUILD_SQL = f"""{LABELLED_BEFORE_CTES}
SELECT userId, sessionId, gender, level, platform, itemInSession, length, numberOfSongs, total_sessions,
  avg_session_length, avg_songs_per_session, deviation_from_avg_length, deviation_from_avg_songs,
  page_about, page_add_friend, page_add_to_playlist, page_downgrade, page_error, page_help, page_home,
  page_logout, page_nextsong, page_roll_advert, page_save_settings, page_settings, page_submit_downgrade,
  page_submit_upgrade, page_thumbs_down, page_thumbs_up, page_upgrade, status_200, status_307, status_404,
  registration_date, activity_date, tenure, activity_recency, avg_session_interval, stddev_session_interval,
  normalized_length, churn
FROM labelled"""
