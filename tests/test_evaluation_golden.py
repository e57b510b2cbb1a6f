"""Evaluation on a ranking built to reproduce published churn-model results.

353 scored sessions in descending score order, in runs of positive (P) and
negative (N) labels: 9P 27N 1P 4N 1P 26N 1P 73N 1P 96N 1P 113N. The score at
rank r is 1 - r/100 for r <= 12, else (354 - r)/1000.
"""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.plans import retention

RUNS = [(9, 1), (27, 0), (1, 1), (4, 0), (1, 1), (26, 0), (1, 1), (73, 0), (1, 1), (96, 0), (1, 1), (113, 0)]


def ranking():
    labels = [label for n, label in RUNS for _ in range(n)]
    rows = []
    for r, label in enumerate(labels, start=1):
        score = 1 - r / 100 if r <= 12 else (354 - r) / 1000
        rows.append((r, f"u{r}", "v1", score, label))
    return rows


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(
        [(r, u, v, None, s, y) for r, u, v, s, y in ranking()],
        "sessionId long, userId string, modelVersion string, scoredAt timestamp, probability_1 double, churn int",
    )


@pytest.fixture(scope="module")
def rows(scores):
    return metrics.labelled_scores(scores)


def test_exact_auc_matches_mllib_without_binning(spark, rows):
    got = metrics.roc_auc(metrics.score_curve(rows)).first()
    assert got["auc"] == pytest.approx(0.900759, abs=1e-6)
    assert (got["positives"], got["negatives"]) == (14, 339)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        rows.withColumn("label", F.col("label").cast("double"))
    )
    assert got["auc"] == pytest.approx(mllib, abs=1e-12)


def test_default_decision_metrics(rows):
    counts = metrics.default_counts(rows)
    c = counts.first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (9, 3, 336, 5)
    w = metrics.weighted_metrics(counts, ["modelVersion"]).first()
    assert w["weighted_f1"] == pytest.approx(0.976499, abs=1e-6)
    assert w["weighted_precision"] == pytest.approx(0.976004, abs=1e-6)
    assert w["weighted_recall"] == pytest.approx(0.977337, abs=1e-6)
    pred = rows.withColumns({"prediction": (F.col("score") > 0.5).cast("double"), "label": F.col("label").cast("double")})
    mllib = MulticlassClassificationEvaluator(metricName="f1", labelCol="label").evaluate(pred)
    assert w["weighted_f1"] == pytest.approx(mllib, abs=1e-12)


def test_threshold_table_and_offer_value(scores):
    report, before, after = retention.offer_report(scores)
    got = {r["target"]: r for r in report.collect()}
    expected = {
        0.6: (0.910, 9, 0, 339, 5, 45, 1613.43, 90, 5130),
        0.7: (0.317, 10, 27, 312, 4, -220, 1522.70, 370, 4865),
        0.8: (0.285, 12, 57, 282, 2, -510, 1581.24, 690, 4575),
        0.9: (0.211, 13, 130, 209, 1, -1235, 1030.51, 1430, 3850),
        1.0: (0.114, 14, 226, 113, 0, -2190, 249.77, 2400, 2895),
    }
    for target, (thr, tp, fp, tn, fn, short, life, spend, revenue) in expected.items():
        r = got[target]
        assert r["threshold"] == pytest.approx(thr)
        assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (tp, fp, tn, fn)
        assert r["short_term_benefit"] == pytest.approx(short)
        assert r["lifetime_benefit"] == pytest.approx(life, abs=0.01)
        assert r["offer_spend"] == pytest.approx(spend)
        assert r["revenue_with_offers"] == pytest.approx(revenue)
        assert r["revenue_without_offers"] == pytest.approx(5085)
    assert [t for t, r in got.items() if r["best"]] == [0.6]
    assert before == 353 and after == 5 * 353


def test_roc_curve_is_monotone_and_keeps_ends(rows):
    points = metrics.roc_points(metrics.score_curve(rows)).where("threshold IS NOT NULL").orderBy(F.desc("threshold"))
    got = points.collect()
    assert got[0]["threshold"] == pytest.approx(0.99) and got[-1]["threshold"] == pytest.approx(0.001)
    for a, b in zip(got, got[1:]):
        assert b["tpr"] >= a["tpr"] and b["fpr"] >= a["fpr"]


def test_dropped_points_can_lower_the_recall_threshold(spark):
    # Distinct scores labelled P P P P P N: the inner positives are collinear.
    df = spark.createDataFrame(
        [("v", 1.0 - i / 10, y) for i, y in enumerate([1, 1, 1, 1, 1, 0])], "modelVersion string, score double, label int"
    )
    curve = metrics.score_curve(df)
    kept = metrics.threshold_for_recall(metrics.roc_points(curve), [0.6]).first()["threshold"]
    full = metrics.threshold_for_recall(metrics.roc_points(curve, drop_intermediate=False), [0.6]).first()["threshold"]
    assert full == pytest.approx(0.8)
    assert kept == pytest.approx(0.6)


def test_one_class_and_constant_scores(spark):
    one_class = spark.createDataFrame([("v", 0.3, 1), ("v", 0.7, 1)], "modelVersion string, score double, label int")
    assert metrics.roc_auc(metrics.score_curve(one_class)).first()["auc"] is None
    ties = spark.createDataFrame([("v", 0.5, 1), ("v", 0.5, 0), ("v", 0.5, 0)], "modelVersion string, score double, label int")
    assert metrics.roc_auc(metrics.score_curve(ties)).first()["auc"] == pytest.approx(0.5)


def test_reversed_scores_give_one_minus_auc(rows):
    auc = metrics.roc_auc(metrics.score_curve(rows)).first()["auc"]
    flipped = metrics.roc_auc(metrics.score_curve(rows.withColumn("score", -F.col("score")))).first()["auc"]
    assert auc + flipped == pytest.approx(1.0)


def test_no_predicted_positives_gives_zero_precision(spark, rows):
    thresholds = spark.createDataFrame([("v1", 0.6, 2.0)], "modelVersion string, target double, threshold double")
    m = metrics.positive_class_metrics(metrics.confusion_at(rows, thresholds)).first()
    assert (m["tp"], m["fp"], m["precision"], m["recall"], m["f1"]) == (0, 0, 0.0, 0.0, 0.0)


def test_approximate_curve_bounds(rows):
    curve = metrics.score_curve(rows)
    exact = {r["threshold"]: r for r in metrics.roc_points(curve, drop_intermediate=False).collect()}
    approx = metrics.approx_roc_points(rows).orderBy(F.desc("threshold")).collect()
    assert len(approx) <= 1000
    assert approx[0]["threshold"] == max(t for t in exact if t is not None)
    assert approx[-1]["threshold"] == min(t for t in exact if t is not None)
    scores = sorted((t for t in exact if t is not None), reverse=True)
    for a, b in zip(approx, approx[1:]):
        assert (a["tpr"], a["fpr"]) == (exact[a["threshold"]]["tpr"], exact[a["threshold"]]["fpr"])
        adjacent = scores.index(b["threshold"]) == scores.index(a["threshold"]) + 1
        assert adjacent or (b["tpr"] - a["tpr"] <= 0.01 and b["fpr"] - a["fpr"] <= 0.01)
    auc = metrics.approx_roc_auc(metrics.approx_roc_points(rows)).first()["auc"]
    assert auc == pytest.approx(0.900759, abs=0.01)
    best = {r["target"]: r for r in metrics.approx_threshold_for_recall(metrics.approx_roc_points(rows)).collect()}
    full = {r["target"]: r["threshold"] for r in metrics.threshold_for_recall(metrics.roc_points(curve, drop_intermediate=False)).collect()}
    for target, r in best.items():
        assert r["tpr"] >= target
        assert r["fpr"] <= exact[full[target]]["fpr"] + 0.01
