"""The whole churn study in one job.

Log to labelled sessions, user-grouped stratified split and folds, the
never-churns baseline, cross-validated comparison of three classifiers, tuning
of the logistic model, the final fit on all training sessions, held-out
metrics, thresholds per recall target and the value of retention offers.

The result is one small long table of (section, name, value) rows, built from
Spark results; nothing row-level is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators import encoding, metrics, models, sampling
from churnwise.plans import retention
from churnwise.plans.labelled_sessions import labelled_frame
from churnwise.sources.tables import materialize


def _long(df: DataFrame, section: Column, values: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in values])
    out = df.select(section.alias("section"), F.explode(entries).alias("_e"))
    return out.select("section", "_e.name", "_e.value")


def run_study(events: DataFrame) -> DataFrame:
    labelled = materialize(labelled_frame(events), "labelled")
    split = materialize(sampling.stratified_user_split(labelled), "split")
    train_rows = split.where(F.col("split") == "train")
    vocab = encoding.fit_vocabulary(train_rows)
    keep = ["userId", "sessionId", "churn", models.LABEL, "split", "fold"]
    wide, names = encoding.with_slots(split.withColumn(models.LABEL, F.col("churn").cast("double")), vocab, keep)
    wide = materialize(wide, "model_inputs")
    train, test = wide.where(F.col("split") == "train"), wide.where(F.col("split") == "test")
    n = len(names)

    parts = [
        _long(sampling.split_summary(split), F.concat_ws("_", F.lit("split"), "split", "stratum"),
              ["accounts", "sessions", "positive_sessions"]),
        _long(models.baseline_metrics(split.where(F.col("split") == "test")), F.lit("baseline"), ["auc", "weighted_f1"]),
        _long(models.compare_models(train, n), F.concat_ws("_", F.lit("compare"), "model"),
              ["auc_mean", "auc_std", "weighted_f1_mean", "weighted_f1_std"]),
    ]
    grid, best = models.grid_search(train, n)
    parts.append(_long(grid.where("chosen"), F.lit("tuning"), ["regParam", "elasticNetParam", "maxIter", "mean_auc"]))

    model = models.fit(train, n, "logistic_regression", best)
    scored = materialize(
        models.score(model, test).select(
            "sessionId", "userId", F.lit("final").alias("modelVersion"), F.lit(None).cast("timestamp").alias("scoredAt"),
            "probability_1", F.col("churn"), "prediction",
        ),
        "final_scores",
    )
    rows = metrics.labelled_scores(scored.drop("prediction"))
    curve = metrics.score_curve(rows)
    auc = metrics.roc_auc(curve)
    counts = metrics.default_counts(rows)
    final = auc.join(metrics.weighted_metrics(counts, ["modelVersion"]), "modelVersion").join(counts, "modelVersion")
    parts.append(_long(final, F.lit("final"),
                       ["auc", "weighted_f1", "weighted_precision", "weighted_recall", "tp", "fp", "tn", "fn"]))
    weights = models.coefficients(model, names, intercept=False)
    parts.append(weights.select(F.lit("coefficients").alias("section"), "name", F.col("coefficient").alias("value")))

    report, _, _ = retention.offer_report(scored.drop("prediction"))
    parts.append(_long(report, F.concat(F.lit("recall_"), F.col("target").cast("string")),
                       ["threshold", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "short_term_benefit",
                        "lifetime_benefit", "offer_spend", "revenue_with_offers", "revenue_without_offers"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
