"""Inactivity alerts from feed lines made up for the test."""

import json
from datetime import datetime

from churnwise.sources.schema import FEED_SCHEMA
from churnwise.streaming import inactivity

from actions import DAY, HOUR, MONDAY, log_of


def test_late_lines_and_restarts(spark, tmp_path):
    log = log_of(spark, [{"userId": "a", "ts": 0}, {"userId": "b", "ts": 0, "page": "Cancellation Confirmation"}, {"userId": "c", "ts": 0}])
    feed, folder, offset = str(tmp_path / "feed"), str(tmp_path / "out"), iter(range(1000))

    def arrive(*lines):
        """lines: (account, time, page)"""
        values = [{"ts": MONDAY + t, "userId": u, "sessionId": 1, "itemInSession": 0, "page": p, "status": 200} for u, t, p in lines]
        rows = [(next(offset), datetime(2025, 3, 20), json.dumps(v)) for v in values]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        inactivity.inactivity_stream(spark, feed, log, folder, max_files_per_trigger=1).awaitTermination()
        raised = [r["userId"] for r in spark.read.parquet(f"{folder}/alerts/batch=*").collect()]
        standing = {(r["userId"], r["last_seen"]) for r in inactivity.standing_alerts(spark, log, folder).collect()}
        return sorted(raised), standing

    start = datetime(2025, 3, 10)
    assert arrive(("", 4 * DAY, "Home")) == ([], set())  # silent for long enough, but late lines may come
    # A late line of c ends its silence before the alert is due; a and b stay silent, and b has cancelled.
    assert arrive(("c", 2 * DAY, "Home"), ("", 5 * DAY, "Home")) == (["a"], {("a", start)})
    assert arrive(("c", 2 * DAY, "Home"), ("c", 2 * DAY + HOUR, "Home")) == (["a"], {("a", start)})
    # Later than the time allowed: the alert was raised, but no longer stands.
    assert arrive(("a", DAY, "Home"))[1] == set()
