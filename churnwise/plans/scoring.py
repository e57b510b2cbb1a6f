"""Batch churn scoring of active paying accounts.

The model learns from every labelled session of the log extended with the feed's
new actions; it then scores, for each account that is still active on the paid
tier, its latest session. The result feeds retention
offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators import encoding, labels, models
from churnwise.plans.labelled_sessions import labelled_frame
from churnwise.sources.tables import materialize


def latest_active_sessions(frame: DataFrame) -> DataFrame:
    """Each account's last session in timeline order, when that session is on
    the paid tier and holds no cancellation."""
    last = frame.where(F.col("_pos") == F.col("total_sessions"))
    return last.where((F.col("level") == "paid") & (F.col(labels.CHURN_COUNT) == 0))


def score_active_accounts(full_log: DataFrame) -> DataFrame:
    train = materialize(labelled_frame(full_log), "labelled")
    vocab = encoding.fit_vocabulary(train)
    keep = ["userId", "sessionId", models.LABEL]
    wide, names = encoding.with_slots(train.withColumn(models.LABEL, F.col("churn").cast("double")), vocab, keep)
    model = models.fit(materialize(wide, "model_inputs"), len(names), "logistic_regression")
    active = latest_active_sessions(train)
    targets, _ = encoding.with_slots(active, vocab, ["userId", "sessionId", "activity_date"])
    scored = models.score(model, targets)
    return scored.select(
        "userId", "sessionId", "activity_date", "probability_1", F.col("prediction").cast("int").alias("prediction")
    )
