"""Small activity logs, made up for the tests."""

from churnwise.sources.schema import LOG_COLUMNS, LOG_SCHEMA

HOUR = 3_600_000
DAY = 24 * HOUR
MONDAY = 1_741_564_800_000  # 10 March 2025, 00:00 UTC
DEFAULTS = {"sessionId": 1, "itemInSession": 0, "page": "Home", "auth": "Logged In", "method": "GET", "status": 200, "level": "paid"}


def log_of(spark, rows):
    """A log with the given values; `ts` and `registration` count from MONDAY."""
    full = []
    for row in rows:
        row = DEFAULTS | {"registration": 0} | row
        for name in ("ts", "registration"):
            row[name] = None if row[name] is None else MONDAY + int(row[name])
        full.append(tuple(row.get(c) for c in LOG_COLUMNS))
    return spark.createDataFrame(full, LOG_SCHEMA)
