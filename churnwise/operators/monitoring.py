"""Whether the scores of a deployed model still mean what they did: drift over weeks and calibration."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import utc_day
from churnwise.operators.metrics import GROUP
from churnwise.operators.ordering import BROADCAST_ROWS, running_totals
from churnwise.sources.tables import materialize

#: The first week's scores are cut into so many parts of equal size.
PARTS = 10
#: Smallest share of a bin, so that an empty one has a logarithm.
LEAST_SHARE = 0.0001
#: Population stability index beyond which a model should be trained again.
RETRAIN_ABOVE = 0.25


def _checked(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def score_drift(scores: DataFrame, group: str = GROUP) -> DataFrame:
    """Population stability index of each week's scores against the model version's first week.

    Weeks are seven UTC days, counted from the version's first score. Cut points are exact
    tenths of the first week, found from counts per distinct score; equal ones count once.
    """
    rows = scores.distinct().select(group, utc_day(F.col("scoredAt")).alias("day"), F.col("probability_1").alias("score"))
    counts = materialize(rows.groupBy(group, "day", "score").agg(F.count("*").alias("rows")), "daily_scores")
    first_days = _checked(counts.groupBy(group).agg(F.min("day").alias("first_day")))
    week = F.floor((F.col("day") - F.col("first_day")) / 7)
    weekly = counts.join(first_days, group).withColumn("week", week)

    first = materialize(weekly.where("week = 0").groupBy(group, "score").agg(F.sum("rows").alias("scored")), "first_week")
    sizes = first.groupBy(group).agg(F.sum("scored").alias("size"))
    below = running_totals(first, [group], "score", ["scored"]).join(_checked(sizes), group)
    reached = [F.min(F.when(PARTS * F.col("cum_scored") >= k * F.col("size"), F.col("score"))) for k in range(1, PARTS)]
    cuts = below.groupBy(group).agg(F.array_distinct(F.array(*reached)).alias("cuts"))

    place = F.size(F.filter("cuts", lambda cut: cut < F.col("score")))
    binned = weekly.join(_checked(cuts), group).withColumn("bin", place)
    in_bin = [F.sum(F.when(F.col("bin") == b, F.col("rows")).otherwise(0)).alias(f"bin_{b}") for b in range(PARTS)]
    table = binned.groupBy(group, "week").agg(
        F.first("first_day").alias("first_day"), F.first(F.size("cuts")).alias("last_bin"), F.sum("rows").alias("sessions"), *in_bin
    )
    shares = [F.greatest(F.col(f"bin_{b}") / F.col("sessions"), F.lit(LEAST_SHARE)).alias(f"share_{b}") for b in range(PARTS)]
    table = materialize(table.select("*", *shares), "weekly_shares")
    start = table.where("week = 0").select(group, *[F.col(f"share_{b}").alias(f"start_{b}") for b in range(PARTS)])
    terms = [
        F.when(F.col("last_bin") >= b, (F.col(f"share_{b}") - F.col(f"start_{b}")) * F.ln(F.col(f"share_{b}") / F.col(f"start_{b}"))).otherwise(0.0)
        for b in range(PARTS)
    ]
    psi = reduce(add, terms)
    return table.join(_checked(start), group).select(
        group,
        F.date_from_unix_date((F.col("first_day") + 7 * F.col("week")).cast("int")).alias("week_start"),
        "sessions",
        psi.alias("psi"),
        (psi > RETRAIN_ABOVE).alias("retrain"),
    )


def score_calibration(scores: DataFrame, group: str = GROUP) -> DataFrame:
    """The churn rate that each score of a model version stands for.

    Of all functions that never fall as the score rises, the calibration curve fits the observed
    outcomes best (least squares). It is fitted per version on one row per distinct score.
    """
    known = scores.distinct().where(F.col("churn").isNotNull())
    counts = known.groupBy(group, "probability_1").agg(F.count("*").alias("sessions"), F.count_if(F.col("churn") == 1).alias("churned"))
    counts = materialize(counts, "outcomes_by_score")
    rated = VectorAssembler(inputCols=["probability_1"], outputCol="score").transform(counts.withColumn("rate", F.col("churned") / F.col("sessions")))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="sessions", predictionCol="calibrated")
    versions = [row[0] for row in counts.select(group).distinct().collect()]
    curves = [fit.fit(of_version).transform(of_version) for of_version in (rated.where(F.col(group) == v) for v in versions)]
    columns = [group, "probability_1", "sessions", "churned", "calibrated"]
    empty = counts.withColumn("calibrated", F.lit(0.0)).limit(0).select(*columns)
    return reduce(DataFrame.unionByName, [c.select(*columns) for c in curves], empty)


# ---------------------------------------------------------------------------
# The drift stated in SQL (DuckDB dialect), run by the tests, over a view named scored_sessions.

CHURN_SCORE_DRIFT_SQL = """
WITH rows AS (
  SELECT modelVersion, CAST(scoredAt AS DATE) AS day, probability_1 AS p FROM (SELECT DISTINCT * FROM scored_sessions)
),
weekly AS (
  SELECT *, min(day) OVER v AS first_day, (day - min(day) OVER v) // 7 AS week FROM rows WINDOW v AS (PARTITION BY modelVersion)
),
ranked AS (
  SELECT modelVersion, p, count(*) OVER (PARTITION BY modelVersion ORDER BY p) AS below, count(*) OVER (PARTITION BY modelVersion) AS size
  FROM weekly WHERE week = 0
),
cuts AS (
  SELECT DISTINCT modelVersion, min(p) AS cut FROM ranked, range(1, 10) k(k) WHERE 10 * below >= k * size GROUP BY modelVersion, k
),
bins AS (
  SELECT modelVersion, unnest(range(0, count(*) + 1)) AS bin FROM cuts GROUP BY modelVersion
),
placed AS (
  SELECT *, (SELECT count(*) FROM cuts c WHERE c.modelVersion = w.modelVersion AND c.cut < w.p) AS bin FROM weekly w
),
weeks AS (SELECT modelVersion, first_day, week, count(*) AS sessions FROM weekly GROUP BY ALL),
shares AS (
  SELECT w.*, b.bin, greatest(0.0001, (SELECT count(*) FROM placed p WHERE p.modelVersion = w.modelVersion AND p.week = w.week AND p.bin = b.bin)
                                       / w.sessions) AS share
  FROM weeks w JOIN bins b USING (modelVersion)
),
drift AS (
  SELECT s.modelVersion, s.first_day, s.week, s.sessions, sum((s.share - f.share) * ln(s.share / f.share)) AS psi
  FROM shares s JOIN shares f ON f.modelVersion = s.modelVersion AND f.bin = s.bin AND f.week = 0 GROUP BY ALL
)
SELECT modelVersion, CAST(first_day + CAST(7 * week AS INTEGER) AS DATE) AS week_start, sessions, psi, psi > 0.25 AS retrain FROM drift
"""
