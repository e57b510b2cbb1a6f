"""Score drift, calibration and the weekly backtest on rows with known answers."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from churnwise.operators import monitoring
from churnwise.plans import backtest
from churnwise.plans.labelled_sessions import LABELLED_COLUMNS, build_labelled_sessions
from churnwise.sources.log import read_table

from compare import table_dir

SCORES = "sessionId long, userId string, modelVersion string, scoredAt timestamp, probability_1 double, churn int"


def scores_of(spark, rows):
    """rows: (version, day, score, churn)"""
    start = datetime(2025, 3, 5, 23, 30)
    return spark.createDataFrame([(i, "u", v, start + timedelta(days=d), p, c) for i, (v, d, p, c) in enumerate(rows)], SCORES)


def test_drift_with_equal_cut_points_and_an_empty_bin(spark):
    # Nine of ten first scores are 0.2, so the cut points are 0.2 alone; the third week has none above it.
    rows = [("m", 0, 0.2, 0)] * 9 + [("m", 0, 0.9, 1)] + [("m", 7, 0.2, None)] * 2 + [("m", 7, 0.5, 0)] * 2 + [("m", 14, 0.1, 0)]
    scores = scores_of(spark, rows)
    found = monitoring.score_drift(scores.union(scores)).orderBy("week_start").collect()
    second = (0.5 - 0.9) * math.log(0.5 / 0.9) + (0.5 - 0.1) * math.log(0.5 / 0.1)
    third = (1 - 0.9) * math.log(1 / 0.9) + (0.0001 - 0.1) * math.log(0.0001 / 0.1)
    assert [r["sessions"] for r in found] == [10, 4, 1]
    assert [r["psi"] for r in found] == pytest.approx([0, second, third])
    assert [r["retrain"] for r in found] == [False, True, True]
    assert [str(r["week_start"]) for r in found] == ["2025-03-05", "2025-03-12", "2025-03-19"]


def pooled(rates):
    """Rising fit by merging neighbours that fall: (rows, churned) per score to a value per score."""
    blocks = []
    for n, k in rates:
        blocks.append([n, k, 1])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][0] >= blocks[-1][1] / blocks[-1][0]:
            n, k, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + k, blocks[-1][2] + width]
    return [k / n for n, k, width in blocks for _ in range(width)]


def test_calibration_equals_pooling(spark):
    outcomes = {0.1: [0, 0, 1], 0.2: [0, 0], 0.3: [1, 0], 0.5: [0, 1, 1], 0.8: [1], 0.9: [1, 1, 0]}
    rows = [("m", 0, p, c) for p, cs in outcomes.items() for c in cs] + [("m", 0, 0.95, None), ("n", 0, 0.5, 1)]
    scores = scores_of(spark, rows)
    found = monitoring.score_calibration(scores.union(scores)).orderBy("modelVersion", "probability_1").collect()
    expected = pooled([(len(cs), sum(cs)) for cs in outcomes.values()])
    assert [r["calibrated"] for r in found] == pytest.approx([*expected, 1.0])
    assert monitoring.score_calibration(scores.limit(0)).count() == 0


@pytest.fixture(scope="module")
def log(spark):
    return read_table(spark, table_dir("sf0.001"), "listen_events")


def test_state_of_a_week_is_a_build_on_its_actions_alone(spark, log):
    states, weeks = backtest.sessions_as_known(log)
    week = weeks[len(weeks) // 2]
    end = ((week + 1) * 7 - 3) * 86_400_000
    expected = build_labelled_sessions(log.where(F.col("ts") < end))
    found = states.where(F.col("known") == week).withColumn("userId", F.col("account")).select(*LABELLED_COLUMNS)

    def rounded(df):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())

    assert rounded(found) == rounded(expected)


def test_later_actions_change_no_earlier_score(spark):
    log = read_table(spark, table_dir("sf0.01"), "listen_events")
    states, weeks = backtest.sessions_as_known(log)
    week = weeks[4]
    end = ((week + 1) * 7 - 3) * 86_400_000
    early, _ = backtest.sessions_as_known(log.where(F.col("ts") < end))

    def scores(known):
        learnt, current = (known.where(F.col("known") == w) for w in (weeks[3], week))
        current = current.where(F.col("activity_date") >= F.timestamp_millis(F.lit(end - 7 * 86_400_000)))
        scored = backtest.score_week(learnt, current.select("*", F.col("sessionId").alias("week"), F.lit(0).alias("outcome")))
        return dict(scored.select("week", F.round("probability_1", 4)).collect())

    assert scores(states) == scores(early) != {}


def test_backtest_of_an_empty_log(spark, log):
    assert backtest.churn_backtest(log.limit(0)).count() == 0


def test_thresholding_reports_its_row_counts(spark):
    from churnwise import catalog
    from churnwise.sources.tables import read_latest

    folder = table_dir("odd")
    decided = catalog.apply_threshold(spark, folder)
    counts = read_latest(spark, f"{catalog.output_dir(spark, folder, 'churn_decisions')}_row_counts").first()
    assert tuple(counts) == (decided.count(), decided.count())
