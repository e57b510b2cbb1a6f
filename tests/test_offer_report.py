"""The offer report of a model version whose outcomes are all the same."""

import duckdb

from churnwise.operators.economics import RETENTION_OFFER_REPORT_SQL
from churnwise.plans import retention


def test_a_version_with_one_outcome_makes_no_offers(spark):
    # Made-up scores: nobody stays in one version, nobody leaves in the other.
    rows = [(i, str(i), version, 0.1 * i, churn) for i in range(1, 6) for version, churn in (("all-leave", 1), ("all-stay", 0))]
    columns = "sessionId long, userId string, modelVersion string, probability_1 double, churn int"
    scores = spark.createDataFrame(rows, columns).selectExpr("*", "timestamp'2025-04-01' AS scoredAt")
    report, _, _ = retention.offer_report(scores)
    wanted = ["modelVersion", "target", "threshold", "tp", "fp", "tn", "fn", "revenue_with_offers"]
    got = sorted(tuple(r) for r in report.select(*wanted).collect())

    base = duckdb.connect()
    base.register("scored_sessions", scores.toPandas())
    stated = sorted(base.sql(f"SELECT {', '.join(wanted)} FROM ({RETENTION_OFFER_REPORT_SQL})").fetchall())
    assert got == stated
    assert len(got) == 10 and all(r[2] is None and r[3] == r[4] == 0 for r in got)
