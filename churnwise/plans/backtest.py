"""How the churn model would have done in use, week by week.

For every week a new model learns from the sessions as they were known on its Monday and
scores the sessions of the week as they were known at its end. The outcome is the label that
the whole log gives later.

The log is read and shuffled once: its actions are rolled up per session and week. What was
known at the end of a week is the merge of all parts up to then. All these states are built in
one pass, each with accounts of its own, so that no job runs once per week but the fit itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import utc_day
from churnwise.operators import encoding, labels, metrics, models, sessions
from churnwise.operators.cleaning import distinct_actions, prepare_actions
from churnwise.operators.session_parts import as_sessions, merge_parts, session_parts
from churnwise.operators.subscriptions import MS_PER_DAY, monday, week_index
from churnwise.sources.tables import materialize

#: Fits that run at the same time, each a distributed job.
PARALLEL_FITS = 4


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<long>")


def sessions_as_known(events: DataFrame) -> tuple[DataFrame, list[int]]:
    """Labelled sessions as they stood at the end of each week, and the weeks that have actions.

    ``known`` is the week at whose end the row stood, ``account`` the account. A row depends on no
    action after that week.
    """
    actions = prepare_actions(distinct_actions(events.where("ts is not null"))).where("userId is not null")
    weekly = actions.withColumn("_week", week_index(F.floor(F.col("ts") / MS_PER_DAY)))
    parts = materialize(session_parts(weekly, ["userId", "sessionId", "_week"]), "weekly_parts")
    weeks = sorted(row[0] for row in parts.select("_week").distinct().collect())
    later = F.filter(_longs(weeks), lambda w: w >= F.col("_week"))
    seen = parts.withColumnRenamed("userId", "account").withColumn("known", F.explode(later))
    merged = merge_parts(seen, ["known", "account", "sessionId"])
    state = F.concat_ws(":", "known", "account")
    every = materialize(as_sessions(merged).withColumn("userId", state), "sessions_as_known")
    paying = every.where("_paid = 1").select("userId").distinct()
    frame = sessions.unimputed_feature_frame(every.join(paying, "userId", "left_semi").drop("_paid"))
    labelled = materialize(labels.churn_labels(frame, "before"), "labelled_as_known", partition_by=["known"])
    means = labelled.groupBy("known").agg(
        F.coalesce(F.avg(F.when(F.col("total_sessions") > 1, F.col("activity_recency"))), F.lit(0.0)).alias("_mean")
    )  # one row per week
    return sessions.impute_intervals(labelled.join(F.broadcast(means), "known"), F.col("_mean")), weeks


def score_week(learnt: DataFrame, scored: DataFrame) -> DataFrame | None:
    """``scored`` with the probability of churn by a model fitted on ``learnt``; None if it has only one label."""
    if learnt.select("churn").distinct().count() < 2:
        return None
    vocabulary = encoding.fit_vocabulary(learnt)
    wide, names = encoding.with_slots(learnt.withColumn(models.LABEL, F.col("churn").cast("double")), vocabulary, [models.LABEL])
    model = models.unregularised_model(wide, len(names))
    return models.score(model, encoding.with_slots(scored, vocabulary, ["week", "outcome"])[0])


def churn_backtest(events: DataFrame) -> DataFrame:
    """One row per week with its training and scored sessions, later churners and area under the ROC curve."""
    states, weeks = sessions_as_known(events)
    happened = week_index(utc_day(F.col("activity_date")))
    outcomes = states.where(F.col("known") == (weeks[-1] if weeks else None)).select("account", "sessionId", F.col("churn").alias("outcome"))
    current = states.where(F.col("known") == happened).withColumn("week", F.col("known").cast("long"))
    current = materialize(current.join(outcomes, ["account", "sessionId"]), "scored_weeks", partition_by=["known"])

    before = dict(zip(weeks[1:], weeks))
    previous = F.array_max(F.filter(_longs(weeks), lambda w: w < F.col("week")))
    sizes = states.groupBy(F.col("known").cast("long").alias("learnt")).agg(F.count("*").alias("training_sessions"))
    counts = current.groupBy("week").agg(F.count("*").alias("scored_sessions"), F.count_if(F.col("outcome") == 1).alias("positives"))
    table = materialize(counts.withColumn("learnt", previous).join(sizes, "learnt"), "week_counts")
    wanted = sorted(row["week"] for row in table.collect())  # one row per week

    def scores(week: int) -> DataFrame | None:
        return score_week(states.where(F.col("known") == before[week]), current.where(F.col("known") == week))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scored = [s for s in pool.map(scores, wanted) if s is not None]
    result = ["training_sessions", "scored_sessions", "positives"]
    if not scored:
        return table.select(monday(F.col("week")).alias("week_start"), *result, F.lit(None).cast("double").alias("auc"))
    rows = reduce(DataFrame.unionByName, [s.select("week", F.col("probability_1").alias("score"), F.col("outcome").alias("label")) for s in scored])
    areas = metrics.roc_auc(metrics.score_curve(rows, "week"), "week").select("week", "auc")
    return table.join(areas, "week", "left").select(monday(F.col("week")).alias("week_start"), *result, "auc")
