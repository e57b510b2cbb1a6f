"""How long accounts subscribe: tier periods, weekly movements and survival by tenure.

One account may hold a large share of the log. Its actions are therefore never ordered in
one task: they are first folded hour by hour into runs on the same tier, and only these runs,
a few per hour at most, are joined up per account. Most hours have one tier and no cancellation,
so their run follows from sums; only the actions of the other hours are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import CHURN_PAGE, utc_day
from churnwise.operators.economics import PRICE
from churnwise.operators.ordering import BROADCAST_ROWS
from churnwise.sources.tables import materialize

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
#: Days in a month of tenure.
MONTH_DAYS = 30
#: 1 January 1970 was a Thursday: days from the Monday before it.
DAYS_AFTER_MONDAY = 3


def week_index(day: Column) -> Column:
    """Number of the week (Monday to Sunday) that a day since 1970-01-01 lies in."""
    return F.floor((day + DAYS_AFTER_MONDAY) / 7).cast("long")


def monday(week: Column) -> Column:
    """The date on which a week of ``week_index`` starts."""
    return F.date_from_unix_date((week * 7 - DAYS_AFTER_MONDAY).cast("int"))


def account_actions(events: DataFrame) -> DataFrame:
    """Actions with a time that belong to an account."""
    return events.where(F.col("ts").isNotNull() & (F.col("userId") != ""))


def _ordered_runs(rows: DataFrame) -> DataFrame:
    """The runs of hours whose actions have to be put in order."""
    in_order = Window.partitionBy("userId", "hour").orderBy("ts", "sessionId", "itemInSession", "page", "level")
    returns = F.lag("confirms").over(in_order) & ~F.col("confirms")
    changes = ~F.col("level").eqNullSafe(F.lag("level").over(in_order))
    starts = (F.row_number().over(in_order) == 1) | changes | returns
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    last = F.struct("ts", "sessionId", "itemInSession", "page")
    return numbered.groupBy("userId", "hour", "run").agg(
        F.first("level").alias("level"),
        F.min("ts").alias("started"),
        F.min(F.when(F.col("confirms"), F.col("ts"))).alias("confirmed_at"),
        F.min_by("confirms", last).alias("first_confirms"),
        F.max_by("confirms", last).alias("last_confirms"),
    )


def _tier_runs(events: DataFrame) -> DataFrame:
    """Stretches of one account's actions in one hour without a change of tier or a return.

    ``confirmed_at`` is the first cancellation confirmation in the stretch; the flags say
    whether its first and last actions are confirmations.
    """
    rows = account_actions(events).select(
        "userId", F.floor(F.col("ts") / MS_PER_HOUR).alias("hour"), "ts", "sessionId", "itemInSession", "page", "level",
        F.coalesce(F.col("page") == CHURN_PAGE, F.lit(False)).alias("confirms"),
    )
    hours = rows.groupBy("userId", "hour", "level").agg(F.min("ts").alias("started"), F.max("confirms").alias("confirms"))
    hours = materialize(hours, "tier-hours")
    mixed = hours.groupBy("userId", "hour").agg(F.count("*").alias("tiers"), F.max("confirms").alias("confirms"))
    mixed = materialize(mixed.where("tiers > 1 or confirms").select("userId", "hour"), "mixed-hours")
    # Either way the hours are looked up in a hash table: a merge join would sort the whole log to find them.
    mixed = mixed.hint("broadcast" if mixed.count() <= BROADCAST_ROWS else "shuffle_hash")
    plain = hours.join(mixed, ["userId", "hour"], "left_anti").select(
        "userId", "hour", F.lit(1).cast("long").alias("run"), "level", "started", F.lit(None).cast("long").alias("confirmed_at"),
        F.lit(False).alias("first_confirms"), F.lit(False).alias("last_confirms"),
    )
    return plain.unionByName(_ordered_runs(rows.join(mixed, ["userId", "hour"], "left_semi")))


def subscription_periods(events: DataFrame) -> DataFrame:
    """Each account's unbroken periods on one tier and how each ended.

    A period ends when the tier changes ('switched') or when the account acts again after a
    cancellation confirmation ('cancelled'); the last one is open unless it was cancelled.
    Repeated actions and the order of the log change nothing.
    """
    runs = _tier_runs(events)
    in_order = Window.partitionBy("userId").orderBy("hour", "run")
    returns = F.lag("last_confirms").over(in_order) & ~F.col("first_confirms")
    changes = ~F.col("level").eqNullSafe(F.lag("level").over(in_order))
    starts = (F.row_number().over(in_order) == 1) | changes | returns
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order).cast("int"))
    periods = numbered.groupBy("userId", "period").agg(
        F.first("level").alias("level"), F.min("started").alias("started"), F.min("confirmed_at").alias("confirmed_at")
    )
    following = F.lead("started").over(Window.partitionBy("userId").orderBy("period"))
    reason = F.when(F.col("confirmed_at").isNotNull(), "cancelled").when(following.isNotNull(), "switched")
    return periods.select(
        "userId",
        "period",
        "level",
        F.timestamp_millis("started").alias("started_at"),
        F.timestamp_millis(F.coalesce("confirmed_at", following)).alias("ended_at"),
        reason.alias("end_reason"),
    )


def subscriber_movements(events: DataFrame, price: float = PRICE) -> DataFrame:
    """Paying accounts won and lost in each week of the log, and the monthly revenue that remains.

    An account pays at a Monday 00:00 if a paid period started before it and is open or ended no
    earlier. Only the weeks in which a paid period starts or ends can change that, so each
    period gives two rows, not one per week; totals are summed over the weeks.
    """
    paid = subscription_periods(events).where("level = 'paid'")
    first = F.min("started_at").over(Window.partitionBy("userId"))
    start, end = (week_index(utc_day(F.col(c))) for c in ("started_at", "ended_at"))
    spans = paid.select("userId", "period", "end_reason", week_index(utc_day(first)).alias("first_week"), start.alias("start"), end.alias("end"))
    touched = spans.withColumn("week", F.explode(F.array_compact(F.array_distinct(F.array("start", "end")))))
    per_account = touched.groupBy("week", "userId").agg(
        F.max((F.col("start") < F.col("week")) & (F.col("end") == F.col("week"))).alias("before"),
        F.max((F.col("start") == F.col("week")) & (F.col("end").isNull() | (F.col("end") > F.col("week")))).alias("after"),
        F.max_by("end_reason", "period").alias("reason"),
        F.min("first_week").alias("first_week"),
    )
    won, lost = F.col("after") & ~F.col("before"), F.col("before") & ~F.col("after")
    known = F.col("first_week") < F.col("week")
    moves = {
        "joined": won & ~known, "returned": won & known,
        "downgraded": lost & (F.col("reason") == "switched"), "cancelled": lost & (F.col("reason") == "cancelled"),
    }
    counted = per_account.groupBy("week").agg(*[F.count_if(x).alias(name) for name, x in moves.items()])
    week = week_index(F.floor(F.col("ts") / MS_PER_DAY))
    span = account_actions(events).agg(F.min(week).alias("low"), F.max(week).alias("high")).where("low is not null")
    weeks = span.select(F.explode(F.sequence("low", "high")).alias("week")).join(counted, "week", "left").fillna(0, list(moves))
    change = F.col("joined") + F.col("returned") - F.col("downgraded") - F.col("cancelled")
    paying = F.sum(change).over(Window.orderBy("week"))  # one row per week of the log
    return weeks.withColumn("paying_after", paying).select(
        monday(F.col("week")).alias("week_start"),
        (F.col("paying_after") - change).alias("paying_before"),
        *moves,
        "paying_after",
        (F.col("paying_after") * price).cast("double").alias("monthly_revenue"),
    )


def observed_accounts(events: DataFrame) -> DataFrame:
    """Per paying account its registration, first and last action and first cancellation.

    Only smallest and largest values are taken, so repeated actions need no removal and each
    task sends one row per account, however active the account is.
    """
    timed = F.col("ts").isNotNull()
    known = events.where(F.col("registration").isNotNull() & F.col("userId").isNotNull())
    return known.groupBy("userId").agg(
        F.min(F.when(timed, F.col("registration"))).alias("registered"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.min(F.when(F.col("page") == CHURN_PAGE, F.col("ts"))).alias("cancelled_at"),
        F.max(F.col("level") == "paid").alias("paid"),
    ).where("paid and first is not null").drop("paid")


def subscriber_survival(events: DataFrame) -> DataFrame:
    """Share of paying accounts that still subscribe after each 30-day month of tenure.

    An account is observed from its first action, or its registration if that is later, to its
    first cancellation or else the end of the log. Its time is split over the months of its
    tenure; the share follows from the cancellations per day observed in each month.
    """
    accounts = materialize(observed_accounts(events), "observed")
    last = accounts.agg(F.max("last")).first()[0]
    spans = accounts.select(
        (F.greatest("first", "registered") - F.col("registered")).alias("start"),
        (F.coalesce("cancelled_at", F.lit(last).cast("long")) - F.col("registered")).alias("end"),
        F.col("cancelled_at").isNotNull().alias("cancels"),
    ).where("end >= start")
    length = MONTH_DAYS * MS_PER_DAY
    month = F.sequence(F.floor(F.col("start") / length), F.floor(F.col("end") / length))
    split = spans.withColumn("month", F.explode(month))
    inside = F.least(F.col("end"), (F.col("month") + 1) * length) - F.greatest(F.col("start"), F.col("month") * length)
    months = split.groupBy("month").agg(
        F.sum(inside).alias("observed"),
        F.count_if(F.col("cancels") & (F.floor(F.col("end") / length) == F.col("month"))).alias("cancelled"),
    ).where("observed > 0")
    days = F.col("observed") / MS_PER_DAY
    hazard = F.sum(MONTH_DAYS * F.col("cancelled") / days).over(Window.orderBy("month"))  # one row per month of tenure
    return months.select(
        F.col("month").cast("int").alias("tenure_month"), days.alias("observed_days"), "cancelled", F.exp(-hazard).alias("still_subscribed")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.

SUBSCRIPTION_PERIODS_SQL = """
WITH flagged AS (
  SELECT *, page = 'Cancellation Confirmation' AS confirms FROM listen_events
  WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
),
marked AS (
  SELECT *, CASE WHEN lag(userId) OVER o IS NULL OR level <> lag(level) OVER o
                   OR (lag(confirms) OVER o AND NOT confirms) THEN 1 ELSE 0 END AS starts
  FROM flagged WINDOW o AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page, level)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page, level
                              ROWS UNBOUNDED PRECEDING) AS period
  FROM marked
),
periods AS (
  SELECT userId, CAST(period AS INTEGER) AS period, any_value(level) AS level, min(ts) AS started,
         min(ts) FILTER (WHERE confirms) AS confirmed
  FROM numbered GROUP BY userId, period
)
SELECT userId, period, level, make_timestamp(started * 1000) AS started_at,
  make_timestamp(coalesce(confirmed, lead(started) OVER p) * 1000) AS ended_at,
  CASE WHEN confirmed IS NOT NULL THEN 'cancelled' WHEN lead(started) OVER p IS NOT NULL THEN 'switched' END AS end_reason
FROM periods WINDOW p AS (PARTITION BY userId ORDER BY period)
"""

SUBSCRIBER_MOVEMENTS_SQL = f"""
WITH periods AS ({SUBSCRIPTION_PERIODS_SQL}),
paid AS (SELECT * FROM periods WHERE level = 'paid'),
weeks AS (
  SELECT unnest(generate_series(date_trunc('week', make_timestamp(min(ts) * 1000)),
                                date_trunc('week', make_timestamp(max(ts) * 1000)), INTERVAL 7 DAY)) AS monday
  FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
),
states AS (
  SELECT w.monday, p.userId,
    bool_or(started_at < monday AND (ended_at IS NULL OR ended_at >= monday)) AS before,
    bool_or(started_at < monday + INTERVAL 7 DAY AND (ended_at IS NULL OR ended_at >= monday + INTERVAL 7 DAY)) AS after,
    bool_or(started_at < monday) AS known,
    arg_max(coalesce(end_reason, 'open'), period) FILTER (WHERE started_at < monday + INTERVAL 7 DAY) AS reason
  FROM weeks w CROSS JOIN paid p GROUP BY w.monday, p.userId
)
SELECT CAST(monday AS DATE) AS week_start, count(*) FILTER (WHERE before) AS paying_before,
  count(*) FILTER (WHERE after AND NOT before AND NOT known) AS joined,
  count(*) FILTER (WHERE after AND NOT before AND known) AS returned,
  count(*) FILTER (WHERE before AND NOT after AND reason = 'switched') AS downgraded,
  count(*) FILTER (WHERE before AND NOT after AND reason = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE after) AS paying_after,
  CAST(15 * count(*) FILTER (WHERE after) AS DOUBLE) AS monthly_revenue
FROM weeks LEFT JOIN states USING (monday) GROUP BY monday
"""


def _survival_sql() -> str:
    from churnwise.operators.cleaning import CLEAN_EVENTS_SQL

    return f"""
WITH clean AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE ts IS NOT NULL),
accounts AS (
  SELECT min(registration) AS registered, greatest(min(ts), min(registration)) AS started,
    coalesce(min(ts) FILTER (WHERE page = 'Cancellation Confirmation'), (SELECT max(ts) FROM clean)) AS ended,
    bool_or(page = 'Cancellation Confirmation') AS cancels
  FROM clean GROUP BY userId
),
months AS (SELECT unnest(range(0, (SELECT CAST(max(ended - registered) // 2592000000 + 1 AS BIGINT) FROM accounts))) AS m),
observed AS (
  SELECT m, sum(greatest(0, least(ended - registered, (m + 1) * 2592000000) - greatest(started - registered, m * 2592000000)))
              / 86400000.0 AS observed_days,
    count(*) FILTER (WHERE cancels AND (ended - registered) // 2592000000 = m) AS cancelled
  FROM months JOIN accounts ON ended >= started GROUP BY m
)
SELECT CAST(m AS INTEGER) AS tenure_month, observed_days, cancelled,
  exp(-sum(30 * cancelled / observed_days) OVER (ORDER BY m)) AS still_subscribed
FROM observed WHERE observed_days > 0
"""


SUBSCRIBER_SURVIVAL_SQL = _survival_sql()
