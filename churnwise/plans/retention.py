"""Retention decisions from deployed-model scores.

``offer_report`` turns scores into a threshold per recall target, confusion
counts, metrics and the value of retention offers; ``offer_list`` picks the
accounts to contact. Thresholds are taken from the exact ROC curve of the
labelled rows, so the decision for unlabelled rows uses what was learnt from
labelled ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import economics, metrics
from churnwise.sources.tables import materialize, write_version

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    "modelVersion",
    "target",
    "threshold",
    "tp",
    "fp",
    "tn",
    "fn",
    "precision",
    "recall",
    "f1",
    "short_term_benefit",
    "lifetime_benefit",
    "offer_spend",
    "revenue_with_offers",
    "revenue_without_offers",
    "best",
]


def recall_thresholds(curve: DataFrame, targets: list[float] = metrics.RECALL_TARGETS) -> DataFrame:
    return metrics.threshold_for_recall(metrics.roc_points(curve), targets)


def apply_threshold(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every scored row with ``prediction`` = 1 when probability_1 >= threshold."""
    return scores.select(
        "sessionId",
        "userId",
        "modelVersion",
        "probability_1",
        "churn",
        (F.col("probability_1") >= F.lit(threshold)).cast("int").alias("prediction"),
    )


def offer_report(
    scores: DataFrame,
    targets: list[float] = metrics.RECALL_TARGETS,
    price: float = economics.PRICE,
    offer: float = economics.OFFER,
    months: int = economics.MONTHS,
    annual_rate: float = economics.ANNUAL_RATE,
) -> tuple[DataFrame, int, int]:
    """Per (model version, recall target): threshold, counts, metrics and money.

    A version without positive or without negative rows gets a null threshold
    and nothing predicted positive. Also returns the number of evaluated rows
    before thresholding and the number of row decisions after it (one per row
    and target); both come from the written evaluation rows and the small
    count table, not from another pass over the scores.
    """
    rows = materialize(metrics.labelled_scores(scores), "eval_rows")
    curve = materialize(metrics.score_curve(rows), "curve")
    totals = curve.groupBy("modelVersion").agg(F.first("P").alias("P"), F.first("N").alias("N"))
    raw = recall_thresholds(curve, targets).join(totals, "modelVersion")
    thresholds = raw.select(
        "modelVersion",
        "target",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("threshold")).alias("threshold"),
    )
    counts = materialize(metrics.confusion_at(rows, materialize(thresholds, "thresholds")), "threshold_counts")
    before = rows.count()
    after = counts.agg(F.sum(F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).first()[0] or 0
    out = metrics.positive_class_metrics(counts)
    out = economics.short_term_benefit(out, price, offer)
    out = economics.lifetime_benefit(out, price, offer, months, annual_rate)
    out = economics.revenue_scenarios(out, price, offer)
    return out.select(*REPORT_COLUMNS), before, int(after)


def offer_list(
    scores: DataFrame, model_version: str = "lr-2025.04", target: float = 0.6
) -> DataFrame:
    """Accounts whose latest score from ``model_version`` reaches the threshold
    of ``target`` recall.

    The latest row per account is a grouped max of (scoredAt, probability_1,
    sessionId), partially aggregated before the shuffle, so a heavy account
    costs one row per task. The threshold is one number.
    """
    curve = metrics.score_curve(metrics.labelled_scores(scores.where(F.col("modelVersion") == model_version)))
    found = recall_thresholds(curve, [target]).first()
    threshold = found["threshold"] if found is not None else None
    if threshold is None:
        return scores.sparkSession.createDataFrame([], "userId string, sessionId long, scoredAt timestamp, probability_1 double")
    latest = (
        scores.distinct()
        .where(F.col("modelVersion") == model_version)
        .groupBy("userId")
        .agg(F.max(F.struct("scoredAt", "probability_1", "sessionId")).alias("_l"))
    )
    chosen = latest.select("userId", "_l.sessionId", "_l.scoredAt", "_l.probability_1")
    return chosen.where(F.col("probability_1") >= F.lit(threshold))


def write_counts(spark: SparkSession, path: str, before: int, after: int) -> None:
    """Writes the numbers of rows before and after thresholding beside the table at ``path``."""
    write_version(spark.createDataFrame([(before, after)], "rows_before long, rows_after long"), f"{path}_row_counts")


def log_counts(before: int, after: int, what: str) -> None:
    log.info("%s: %s rows before thresholding, %s after", what, before, after)
