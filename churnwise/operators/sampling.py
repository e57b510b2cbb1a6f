"""User-grouped, stratified and reproducible train/test splits and folds.

Accounts, not sessions, are sampled, so all sessions of an account land on the
same side and no account's behaviour leaks from training into evaluation.
Within each churn stratum accounts are ordered by the md5 digest of
``'<seed>:' + userId`` (then userId): a pseudo-random order that depends only
on the ids, never on partitioning or row order. The first round-half-up
(fraction x n) accounts of a stratum train; training accounts are dealt
round-robin into k folds in the same order.

Ranking accounts inside a stratum is a global order over few keys, so it uses
``running_totals`` on a 60-bit prefix of the digest instead of one window per
stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import md5_order_key
from churnwise.operators.ordering import running_totals
from churnwise.sources.tables import materialize

SEED = 42
TRAIN_FRACTION = 0.8
FOLDS = 3


def user_churn_status(labelled: DataFrame, label: str = "churn") -> DataFrame:
    """One row per account: the largest label over its sessions (its stratum)."""
    return labelled.groupBy("userId").agg(F.max(label).cast("int").alias("churn"))


def rank_accounts(status: DataFrame, seed: int = SEED) -> DataFrame:
    """Per stratum, the 1-based position ``rank`` of each account in md5 order
    and the stratum size ``n``."""
    digest = md5_order_key(seed, F.col("userId"))
    keyed = status.select(
        "userId",
        F.col("churn").alias("stratum"),
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("_key"),
        digest.alias("_digest"),
    )
    keyed = materialize(keyed, "accounts")
    ranked = running_totals(keyed, ["stratum"], "_key", [], tiebreak=["_digest", "userId"])
    sizes = keyed.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(F.broadcast(sizes), "stratum").select(
        "userId", "stratum", F.col("cum_rows").alias("rank"), "n"
    )


def assign_accounts(
    status: DataFrame, fraction: float = TRAIN_FRACTION, k: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Per account: stratum, split ('train' or 'test') and fold (null on test).

    The training accounts of a stratum are its first ``round(fraction * n)``
    in md5 order, so their fold numbering follows the same ranks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = rank_accounts(status, seed)
    n_train = F.floor(F.col("n") * F.lit(fraction) + F.lit(0.5))
    train = F.col("rank") <= n_train
    return ranked.select(
        "userId",
        "stratum",
        F.when(train, "train").otherwise("test").alias("split"),
        F.when(train, ((F.col("rank") - 1) % k).cast("int")).alias("fold"),
    )


def attach_accounts(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join account assignments onto sessions.

    When the sessions carry the timeline's ``_day`` key the join goes through
    (account, day) keys, so a heavy account's sessions stay spread out.
    """
    if "_day" in labelled.columns:
        from churnwise.operators.sessions import attach_per_account

        return attach_per_account(labelled, accounts)
    return labelled.join(accounts, "userId")


def stratified_user_split(
    labelled: DataFrame, fraction: float = TRAIN_FRACTION, k: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Sessions with ``split``, ``stratum`` and ``fold`` columns added."""
    accounts = assign_accounts(user_churn_status(labelled), fraction, k, seed)
    return attach_accounts(labelled, accounts)


def fold_train_sets(split: DataFrame, k: int = FOLDS) -> DataFrame:
    """One row per (training session, round): 'validation' when the session's
    fold is the round, else 'train'."""
    train = split.where(F.col("split") == "train")
    rounds = train.withColumn("fold_round", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    role = F.when(F.col("fold") == F.col("fold_round"), "validation").otherwise("train")
    return rounds.select("userId", "sessionId", F.col("fold_round").cast("int"), role.alias("role"))


def split_summary(split: DataFrame) -> DataFrame:
    """Accounts, sessions and positive sessions per (split, stratum)."""
    return split.groupBy("split", "stratum").agg(
        F.count_distinct("userId").cast("long").alias("accounts"),
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if(F.col("churn") == 1).cast("long").alias("positive_sessions"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.


def _split_ctes() -> str:
    from churnwise.operators.labels import LABELLED_BEFORE_CTES

    return f"""{LABELLED_BEFORE_CTES},
status AS (SELECT userId, CAST(max(churn) AS INTEGER) AS stratum FROM labelled GROUP BY userId),
ranked AS (
  SELECT userId, stratum,
    row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || userId), userId) AS rnk,
    count(*) OVER (PARTITION BY stratum) AS n_accounts
  FROM status
),
assigned AS (
  SELECT userId, stratum,
    CASE WHEN rnk <= floor(n_accounts * 0.8 + 0.5) THEN 'train' ELSE 'test' END AS split,
    CASE WHEN rnk <= floor(n_accounts * 0.8 + 0.5) THEN CAST((rnk - 1) % 3 AS INTEGER) END AS fold
  FROM ranked
),
split_sessions AS (
  SELECT l.userId, l.sessionId, l.churn, a.split, a.stratum, a.fold
  FROM labelled l JOIN assigned a USING (userId)
)"""


SPLIT_CTES = _split_ctes()

USER_CHURN_STATUS_SQL = f"{SPLIT_CTES}\nSELECT userId, stratum AS churn FROM status"
STRATIFIED_USER_SPLIT_SQL = f"{SPLIT_CTES}\nSELECT userId, sessionId, churn, split FROM split_sessions"
STRATIFIED_USER_FOLDS_SQL = (
    f"{SPLIT_CTES}\nSELECT userId, sessionId, churn, fold FROM split_sessions WHERE split = 'train'"
)
FOLD_TRAIN_SETS_SQL = f"""{SPLIT_CTES}
SELECT userId, sessionId, CAST(r AS INTEGER) AS fold_round,
       CASE WHEN fold = r THEN 'validation' ELSE 'train' END AS role
FROM split_sessions, (SELECT unnest([0, 1, 2]) AS r)
WHERE split = 'train'
"""
SPLIT_SUMMARY_SQL = f"""{SPLIT_CTES}
SELECT split, stratum, CAST(count(DISTINCT userId) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS positive_sessions
FROM split_sessions GROUP BY split, stratum
"""
BASELINE_METRICS_SQL = f"""{SPLIT_CTES},
test AS (SELECT churn FROM split_sessions WHERE split = 'test'),
c AS (SELECT count(*) FILTER (WHERE churn = 0) AS n0, count(*) FILTER (WHERE churn = 1) AS n1 FROM test)
SELECT CASE WHEN n0 > 0 AND n1 > 0 THEN 0.5 END AS auc,
  CASE WHEN n0 + n1 > 0 THEN n0 * (2.0 * (n0 / (n0 + n1)) / (n0 / (n0 + n1) + 1.0)) / (n0 + n1) ELSE 0.0 END
    AS weighted_f1
FROM c
"""
