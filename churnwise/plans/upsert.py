"""Refresh the labelled session table after new actions, account by account.

Only accounts with new actions are recomputed: their sessions, statistics,
timelines and labels depend on their own actions alone. The table lies in
buckets of accounts, and only the buckets of recomputed accounts are rewritten;
sessions that no longer qualify simply do not reappear. The one value that
depends on every account, the global mean gap that fills accounts without a
gap, is left out of the stored rows and filled in when they are read. Applying
the same actions again recomputes the same accounts from the same full log, so
it gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import labels, sessions
from churnwise.operators.ordering import BROADCAST_ROWS
from churnwise.plans.ingest import full_log
from churnwise.plans.labelled_sessions import LABELLED_COLUMNS
from churnwise.sources.buckets import buckets_of, read_buckets, replace_buckets
from churnwise.sources.schema import LOG_SCHEMA
from churnwise.sources.tables import committed_batches, file_stamps, has_version, materialize, read_latest, write_version

#: Buckets of accounts. More of them leave more files untouched by a small change.
BUCKETS = 256


def account_bucket() -> Column:
    return F.pmod(F.xxhash64("userId"), F.lit(BUCKETS))


def _accounts(rows: DataFrame) -> DataFrame:
    """Distinct accounts of ``rows``, written once; broadcast when counted small."""
    ids = materialize(rows.where(F.col("userId").isNotNull()).select("userId").distinct(), "affected_accounts")
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def stored_columns(log: DataFrame) -> DataFrame:
    """The labelled sessions of ``log`` as they are stored: without the global mean gap."""
    frame = sessions.unimputed_feature_frame(sessions.sessions_from_log(log))
    return labels.churn_labels(frame, "before").select(*LABELLED_COLUMNS)


def build_table(log: DataFrame, table_path: str) -> None:
    """Write the labelled sessions of ``log`` as the whole content of the table."""
    replace_buckets(stored_columns(log), table_path, account_bucket(), list(range(BUCKETS)))


def read_labelled_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The labelled sessions, accounts without a gap filled with the mean over all accounts."""
    stored = read_buckets(spark, table_path)
    return sessions.impute_intervals(stored, sessions.global_mean_value(stored)).select(*LABELLED_COLUMNS)


def upsert_labelled_sessions(
    spark: SparkSession, full_log: DataFrame, new_actions: DataFrame, table_path: str, base_log: DataFrame | None = None
) -> DataFrame:
    """Bring the labelled table at ``table_path`` up to date with ``full_log``.

    ``new_actions`` are the actions added since the table was built; when the
    table does not exist yet it is built from ``base_log`` (or the full log).
    """
    if not has_version(spark, table_path):
        build_table(base_log if base_log is not None else full_log, table_path)
    affected = _accounts(new_actions)
    touched = buckets_of(affected, account_bucket())
    fresh = stored_columns(full_log.join(affected, "userId", "left_semi"))
    unchanged = read_buckets(spark, table_path, touched).join(affected, "userId", "left_anti")
    replace_buckets(unchanged.select(*LABELLED_COLUMNS).unionByName(fresh), table_path, account_bucket(), touched)
    return read_labelled_sessions(spark, table_path)


def refresh_labelled_sessions(spark: SparkSession, log: DataFrame, log_source: str, appended_path: str, table_path: str) -> DataFrame:
    """Bring the labelled table up to date with the log at ``log_source`` and the actions appended to it.

    The files that a version of the table covers are recorded after it is written. Only the
    accounts in files that came since are recomputed. If a covered file has changed or gone,
    the table is built anew; if a run stops halfway, the next one repeats its accounts.
    """
    base, covered_path = file_stamps(spark, [log_source]), f"{table_path}_sources"
    current = base | file_stamps(spark, committed_batches(spark, appended_path))
    covered = dict(read_latest(spark, covered_path).collect()) if has_version(spark, covered_path) else {}
    if not covered or any(current.get(file) != stamp for file, stamp in covered.items()):
        build_table(log, table_path)
        covered = base
    if new := sorted(current.keys() - covered.keys()):
        new_actions = spark.read.schema(LOG_SCHEMA).parquet(*new)
        upsert_labelled_sessions(spark, full_log(log, appended_path), new_actions, table_path)
    if current != covered or not has_version(spark, covered_path):
        write_version(spark.createDataFrame(sorted(current.items()), "file string, stamp string"), covered_path)
    return read_labelled_sessions(spark, table_path)
