"""Declared schemas of the activity log, the raw JSON feed and the model scores.

Reading with a declared schema avoids an inference pass over the whole log and
pins every column to one type no matter which file a partition comes from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of one logged action, in stored order.
LOG_FIELDS = [
    ("ts", T.LongType()),
    ("userId", T.StringType()),
    ("sessionId", T.LongType()),
    ("itemInSession", T.LongType()),
    ("page", T.StringType()),
    ("auth", T.StringType()),
    ("method", T.StringType()),
    ("status", T.LongType()),
    ("level", T.StringType()),
    ("song", T.StringType()),
    ("artist", T.StringType()),
    ("length", T.DoubleType()),
    ("registration", T.LongType()),
    ("gender", T.StringType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("location", T.StringType()),
    ("userAgent", T.StringType()),
]
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# Profile and request columns the churn model never uses.
DISCARDED_COLUMNS = ["auth", "firstName", "lastName", "method", "artist", "location"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msgOffset", T.LongType(), True),
        T.StructField("receivedAt", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("sessionId", T.LongType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("modelVersion", T.StringType(), True),
        T.StructField("scoredAt", T.TimestampType(), True),
        T.StructField("probability_1", T.DoubleType(), True),
        T.StructField("churn", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS = {
    "listen_events": LOG_SCHEMA,
    "event_lines": FEED_SCHEMA,
    "scored_sessions": SCORES_SCHEMA,
}
