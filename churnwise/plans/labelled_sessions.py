"""Raw action log to the labelled session table, written atomically.

This is the table every churn model trains on: one row per session of a paying
account, with its behaviour features and the 'before' label (1 when the
account cancels in this session or one of its next three).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import labels, sessions
from churnwise.sources.tables import read_latest, write_version

LABELLED_COLUMNS = [c for c in sessions.SESSION_FEATURE_COLUMNS if c != labels.CHURN_COUNT] + ["churn"]


def labelled_frame(events: DataFrame, direction: str = "before", horizon: int = 3) -> DataFrame:
    """Session features with the churn label; keeps the internal timeline keys."""
    features = sessions.session_feature_frame(sessions.sessions_from_log(events))
    return labels.churn_labels(features, direction, horizon)


def build_labelled_sessions(events: DataFrame, direction: str = "before", horizon: int = 3) -> DataFrame:
    return labelled_frame(events, direction, horizon).select(*LABELLED_COLUMNS)


def write_labelled_sessions(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Write a new complete version of the labelled table and return it.

    Readers of ``table_path`` switch to the new version only once every file is
    committed; a stopped run leaves the previous version in place, and a rerun
    writes the same rows again as a newer version.
    """
    write_version(build_labelled_sessions(events), table_path)
    return read_latest(spark, table_path)
