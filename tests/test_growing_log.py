"""Jobs that keep tables current, run again after new log and feed files arrived."""

import os

from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.plans.labelled_sessions import build_labelled_sessions
from churnwise.sources.schema import LOG_COLUMNS

from compare import table_dir


def rounded(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_table_equals_a_rebuild_after_both_inputs_grew(spark, tmp_path):
    source = table_dir("sf0.001")
    log, feed = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("listen_events", "event_lines"))
    middle = log.select(F.percentile("ts", 0.7)).first()[0]
    offset = feed.select(F.percentile("msgOffset", 0.5)).first()[0]

    def add(early):
        """The earlier or the later part of both inputs, and some feed actions that reach the log as well."""
        known = (F.col("ts") < middle) if early else (F.col("ts") >= middle) | F.col("ts").isNull()
        log.where(known).write.mode("append").parquet(f"{tmp_path}/listen_events.parquet")
        feed.where((F.col("msgOffset") < offset) == early).write.mode("append").parquet(f"{tmp_path}/event_lines.parquet")

    folder = os.fspath(tmp_path)
    add(early=True)
    catalog.session_feature_upsert(spark, folder)
    taken = catalog.event_feed_ingest(spark, folder).select(*LOG_COLUMNS)
    taken.limit(5).write.mode("append").parquet(f"{folder}/listen_events.parquet")
    add(early=False)
    found = catalog.session_feature_upsert(spark, folder)

    appended = catalog.event_feed_ingest(spark, folder).select(*LOG_COLUMNS)
    full = spark.read.parquet(f"{folder}/listen_events.parquet")
    assert appended.intersect(full).isEmpty() and appended.count() > 0
    assert rounded(found) == rounded(build_labelled_sessions(full.unionByName(appended)))
    again = catalog.session_feature_upsert(spark, folder)
    assert again.inputFiles() == found.inputFiles()  # nothing new: nothing is written
