"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``listen_events.parquet``, ``event_lines.parquet``, ``scored_sessions.parquet``)
and returns the job's result as a DataFrame. Jobs that write tables put them
under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import cleaning, economics, encoding, labels, metrics, models, monitoring, paths
from churnwise.operators import sampling, sessions, subscriptions
from churnwise.sources.log import read_table, table_path
from churnwise.streaming import alerts, feed_stream, inactivity, session_stream
from churnwise.plans import backtest, ingest, labelled_sessions, offers, retention, scoring, study, upsert, validation
from churnwise.sources.schema import LOG_COLUMNS
from churnwise.sources.tables import (
    fingerprint,
    has_version,
    materialize,
    read_batches,
    read_latest,
    shared_dir,
    staging,
    write_version,
)


def _utc(spark: SparkSession) -> SparkSession:
    """All times here are UTC. The computations do not depend on the session
    time zone, but timestamps are shown and collected in it, so the jobs pin it
    to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(_utc(spark), table_dir, "listen_events")


def _feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(_utc(spark), table_dir, "event_lines")


def _scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(_utc(spark), table_dir, "scored_sessions")


def output_dir(spark: SparkSession, table_dir: str, job: str) -> str:
    """Output folder of ``job`` for the input at ``table_dir``. It stays the
    same when new data arrives, so that streams and appends resume there."""
    key = hashlib.sha1(table_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/churnwise/{job}/{key}"


def _sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return sessions.sessions_from_log(_log(spark, table_dir))


def _session_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions of paying accounts; the roll-up is written once inside, so later
    branches start from it."""
    return _sessions(spark, table_dir)


def _features(spark: SparkSession, table_dir: str) -> DataFrame:
    return sessions.session_feature_frame(_session_table(spark, table_dir))


# --- source and cleaning ----------------------------------------------------


def read_event_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw action log with its declared schema, every stored row kept."""
    return _log(spark, table_dir)


def prune_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log without the profile and request columns the model never uses."""
    return cleaning.prune_columns(_log(spark, table_dir))


def classify_platform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each action's browser string reduced to Mac, Windows, Linux or Other."""
    return cleaning.with_platform(_log(spark, table_dir)).select(
        "ts", "userId", "sessionId", "itemInSession", "userAgent", "platform"
    )


def fill_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log with missing gender and browser string set to 'Missing' and missing play length to 0.0."""
    return cleaning.fill_missing(_log(spark, table_dir))


def registered_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actions that carry a registration time."""
    return cleaning.registered_events(_log(spark, table_dir))


def ever_paid_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every action of accounts that were on the paid tier at least once."""
    return cleaning.ever_paid_cohort(_log(spark, table_dir))


def clean_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned, deduplicated actions of registered paying accounts."""
    return cleaning.clean_events(_log(spark, table_dir))


def event_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct stored action once, with its number of copies."""
    return cleaning.dedup_events(_log(spark, table_dir))


def page_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page and status values that become count columns, their safe names and name collisions."""
    return cleaning.page_vocabulary(cleaning.clean_events(_log(spark, table_dir)))


# --- session and account features --------------------------------------------


def session_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per session: size, play time, songs, start and first profile values."""
    return _sessions(spark, table_dir).select(*sessions.ROLLUP_COLUMNS)


def page_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actions per page name for each session."""
    return _sessions(spark, table_dir).select("userId", "sessionId", *sessions.PAGE_COLUMNS)


def status_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actions per HTTP status for each session."""
    return _sessions(spark, table_dir).select("userId", "sessionId", *sessions.STATUS_COLUMNS)


def session_activity_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session roll-ups with page counts (Cancel left out) and status counts."""
    return sessions.activity_matrix(_sessions(spark, table_dir))


def session_timestamps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session start and registration as UTC timestamps truncated to seconds."""
    return sessions.add_timestamps(_sessions(spark, table_dir)).select(
        "userId", "sessionId", "activity_date", "registration_date"
    )


def tenure_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar days from registration to each session."""
    s = sessions.add_tenure(sessions.add_timestamps(_sessions(spark, table_dir)))
    return s.select("userId", "sessionId", "tenure")


def _timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(sessions.user_timeline(sessions.add_timestamps(_session_table(spark, table_dir))), "timeline")


def user_session_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account's mean play time, session count and mean songs, on every session."""
    return _timeline(spark, table_dir).select(
        "userId",
        "sessionId",
        "length",
        "numberOfSongs",
        "avg_session_length",
        "total_sessions",
        "avg_songs_per_session",
    )


def session_deviation(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each session's play time and song count sit from its account's means."""
    return sessions.add_deviation(_timeline(spark, table_dir)).select(
        "userId", "sessionId", "deviation_from_avg_length", "deviation_from_avg_songs"
    )


def session_recency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Minutes since the account's previous session started."""
    return _timeline(spark, table_dir).select("userId", "sessionId", "activity_date", "activity_recency")


def session_interval_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and sample deviation of each account's non-zero gaps, before filling."""
    return sessions.add_interval_stats(_timeline(spark, table_dir)).select(
        "userId", "sessionId", "avg_session_interval", "stddev_session_interval"
    )


def global_mean_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log-wide mean gap between session starts (zeros of first sessions included)."""
    return sessions.global_mean_interval(_timeline(spark, table_dir))


def impute_intervals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Interval statistics with missing means set to the global mean and deviations to 0.0."""
    t = sessions.add_interval_stats(_timeline(spark, table_dir))
    return sessions.impute_intervals(t, sessions.global_mean_value(t)).select(
        "userId", "sessionId", "avg_session_interval", "stddev_session_interval"
    )


def normalized_length(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each session's play time relative to its account's mean."""
    return sessions.add_normalized_length(_timeline(spark, table_dir)).select(
        "userId", "sessionId", "normalized_length"
    )


def session_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The complete per-session feature table of paying accounts."""
    return _features(spark, table_dir).select(*sessions.SESSION_FEATURE_COLUMNS)


# --- labels -------------------------------------------------------------------


def churn_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """1 for a session whose account cancels in it or in one of its next three sessions."""
    return labels.churn_labels(_features(spark, table_dir), "before").select(
        "userId", "sessionId", "activity_date", "churn"
    )


def churn_labels_after(spark: SparkSession, table_dir: str) -> DataFrame:
    """1 for a cancelling session and the three sessions after it."""
    return labels.churn_labels(_features(spark, table_dir), "after").select(
        "userId", "sessionId", "activity_date", "churn"
    )


# --- subscriptions ------------------------------------------------------------


def subscription_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account's unbroken periods on the free and the paid tier, and how each ended."""
    return subscriptions.subscription_periods(_log(spark, table_dir))


def subscriber_movements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paying accounts that joined, returned, downgraded and cancelled per week, and the revenue left."""
    return subscriptions.subscriber_movements(_log(spark, table_dir))


def subscriber_survival(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of paying accounts still subscribed after each month of tenure."""
    return subscriptions.subscriber_survival(_log(spark, table_dir))


def session_page_paths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Steps between pages, with the sessions of cancelling and of staying accounts that make them."""
    return paths.session_page_paths(materialize(cleaning.clean_events(_log(spark, table_dir)), "clean"))


# --- evaluation of deployed-model scores ---------------------------------------


def _eval_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return metrics.labelled_scores(_scores(spark, table_dir))


def _curve(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(metrics.score_curve(_eval_rows(spark, table_dir)), "curve")


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model version."""
    return metrics.roc_auc(_curve(spark, table_dir))


def weighted_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Support-weighted F1, precision and recall per model version at the default decision."""
    counts = metrics.default_counts(_eval_rows(spark, table_dir))
    return metrics.weighted_metrics(counts, ["modelVersion"])


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actual-by-predicted counts per model version at the default decision."""
    return metrics.confusion_matrix(metrics.default_counts(_eval_rows(spark, table_dir)))


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC points per model version, collinear inner points dropped."""
    return metrics.roc_points(_curve(spark, table_dir))


def threshold_for_recall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest kept ROC threshold reaching each recall target."""
    return metrics.threshold_for_recall(metrics.roc_points(_curve(spark, table_dir)))


def _threshold_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = _eval_rows(spark, table_dir)
    thresholds = materialize(metrics.threshold_for_recall(metrics.roc_points(_curve(spark, table_dir))), "thresholds")
    return metrics.confusion_at(rows, thresholds)


def threshold_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Confusion counts and positive-class metrics at each recall-target threshold."""
    return metrics.positive_class_metrics(_threshold_counts(spark, table_dir))


def classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support at each recall-target threshold."""
    return metrics.classification_report(_threshold_counts(spark, table_dir), ["modelVersion", "target"])


def model_version_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC, weighted F1 and AUC rank of each model version on the sessions all versions scored."""
    keyed = _scores(spark, table_dir).distinct().where(F.col("churn").isNotNull())
    rows = keyed.select("modelVersion", "sessionId", F.col("probability_1").alias("score"), F.col("churn").alias("label"))
    return metrics.model_version_comparison(rows)


def short_term_benefit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next-month value of offers to predicted churners at each recall target."""
    return economics.short_term_benefit(_threshold_counts(spark, table_dir)).select(
        "modelVersion", "target", "tp", "fp", "short_term_benefit"
    )


def lifetime_benefit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lifetime value of offers to predicted churners at each recall target."""
    return economics.lifetime_benefit(_threshold_counts(spark, table_dir)).select(
        "modelVersion", "target", "tp", "fp", "ltv", "lifetime_benefit"
    )


def revenue_scenarios(spark: SparkSession, table_dir: str) -> DataFrame:
    """Offer spend and revenue with and without offers per recall target, best target marked."""
    return economics.revenue_scenarios(_threshold_counts(spark, table_dir)).select(
        "modelVersion", "target", "offer_spend", "revenue_with_offers", "revenue_without_offers", "best"
    )


def approx_roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """At most 1,000 exact ROC points per model version, for very large score sets."""
    return metrics.approx_roc_points(_eval_rows(spark, table_dir))


def approx_roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC per model version from the approximate ROC points."""
    return metrics.approx_roc_auc(metrics.approx_roc_points(_eval_rows(spark, table_dir)))


def approx_threshold_for_recall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recall-target thresholds read from the approximate ROC points."""
    return metrics.approx_threshold_for_recall(metrics.approx_roc_points(_eval_rows(spark, table_dir)))


def churn_score_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each week's scores have moved from the model version's first week, and whether to retrain it."""
    return monitoring.score_drift(_scores(spark, table_dir))


def churn_score_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """The observed churn rate that each score of a model version stands for."""
    return monitoring.score_calibration(_scores(spark, table_dir))


def account_offer_pricing(spark: SparkSession, table_dir: str) -> DataFrame:
    """A retention offer for every scored account, from its churn probability and its own lifetime value."""
    return offers.account_offers(_scores(spark, table_dir), _log(spark, table_dir))


# --- labelled sessions, splits and folds ----------------------------------------


def _labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(labels.churn_labels(_features(spark, table_dir), "before"), "labelled")


def _split(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(sampling.stratified_user_split(_labelled(spark, table_dir)), "split")


def user_churn_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account's churn stratum: the largest label over its sessions."""
    return sampling.user_churn_status(_labelled(spark, table_dir))


def stratified_user_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions with their account's reproducible 80/20 train/test side per stratum."""
    return _split(spark, table_dir).select("userId", "sessionId", "churn", "split")


def stratified_user_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training sessions with their account's fold (round-robin in md5 order, per stratum)."""
    train = _split(spark, table_dir).where(F.col("split") == "train")
    return train.select("userId", "sessionId", "churn", "fold")


def fold_train_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each cross-validation round, which training sessions validate and which fit."""
    return sampling.fold_train_sets(_split(spark, table_dir))


def split_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts, sessions and positive sessions per split and stratum."""
    return sampling.split_summary(_split(spark, table_dir))


def baseline_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC and weighted F1 of predicting no churn on the test sessions."""
    return models.baseline_metrics(_split(spark, table_dir).where(F.col("split") == "test"))


# --- encoding -------------------------------------------------------------------


def index_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gender, tier and platform indices, most frequent value first."""
    feats = _features(spark, table_dir)
    indexed = encoding.index_categories(feats, encoding.fit_vocabulary(feats))
    return indexed.select("userId", "sessionId", "genderIndex", "levelIndex", "platformIndex")


def one_hot_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """One indicator slot per category value, none dropped."""
    feats = _features(spark, table_dir)
    vocab = encoding.fit_vocabulary(feats)
    return encoding.one_hot_long(encoding.index_categories(feats, vocab), vocab)


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every model input of each session as named slots."""
    feats = _features(spark, table_dir)
    keep = ["userId", "sessionId"]
    wide, names = encoding.with_slots(feats, encoding.fit_vocabulary(feats), keep)
    return encoding.to_long(wide, names, keep)


def standardize_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Slots scaled with means and sample deviations of the training sessions."""
    split = _split(spark, table_dir)
    keep = ["userId", "sessionId", "split"]
    # Slots are row-local expressions over the written split, cheaper to
    # recompute for the two passes than to write.
    wide, names = encoding.with_slots(split, encoding.fit_vocabulary(split), keep)
    stats = encoding.fit_standardizer(wide.where(F.col("split") == "train"), len(names))
    long = encoding.to_long(encoding.standardize(wide, stats), names, keep)
    return long.select("userId", "sessionId", "name", "split", "value")


# --- jobs that write tables ---------------------------------------------------------


def event_log_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every action tagged with the first log rule it breaks; writes the clean log and the quarantine."""
    tagged = validation.validate_log(_log(spark, table_dir), output_dir(spark, table_dir, "event_log_validation"))
    return tagged.select("ts", "userId", "sessionId", "itemInSession", "page", "reason")


def labelled_session_build(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the labelled session table that the churn models train on, and returns it."""
    path = output_dir(spark, table_dir, "labelled_sessions")
    with staging():
        return labelled_sessions.write_labelled_sessions(spark, _log(spark, table_dir), path)


def apply_threshold(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every scored row with a churn decision at the threshold; writes it and, beside it, the
    numbers of rows before and after thresholding."""
    scores = _scores(spark, table_dir)
    path = output_dir(spark, table_dir, "churn_decisions")
    write_version(retention.apply_threshold(scores, threshold), path)
    decided = read_latest(spark, path)
    before, after = scores.count(), decided.count()
    retention.write_counts(spark, path, before, after)
    retention.log_counts(before, after, "churn decisions")
    return decided


def retention_offer_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the per-version, per-target report of thresholds, metrics and offer value."""
    path = output_dir(spark, table_dir, "retention_offer_report")
    with staging():
        report, before, after = retention.offer_report(_scores(spark, table_dir))
        write_version(report, path)
    retention.log_counts(before, after, "retention offer report")
    return read_latest(spark, path)


def retention_target_list(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the accounts to contact: latest newer-model score at or above the 0.6-recall threshold."""
    path = output_dir(spark, table_dir, "retention_targets")
    with staging():
        write_version(retention.offer_list(_scores(spark, table_dir)), path)
    return read_latest(spark, path)


# --- models ---------------------------------------------------------------------------


def _model_inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, list[str]]:
    """Wide slot table of all labelled sessions with split, fold and label; every
    category value of the log has a slot, as in the standardised features."""
    split = _split(spark, table_dir)
    vocab = encoding.fit_vocabulary(split)
    labelled = split.withColumn(models.LABEL, F.col("churn").cast("double"))
    keep = ["userId", "sessionId", "churn", models.LABEL, "split", "fold"]
    wide, names = encoding.with_slots(labelled, vocab, keep)
    return materialize(wide, "model_inputs"), names


def _train(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("split") == "train")


def logistic_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients of an unregularised logistic model fitted on the training sessions."""
    wide, names = _model_inputs(spark, table_dir)
    return models.unregularised_coefficients(_train(wide), names)


def random_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feature importances of a random forest fitted on the training sessions."""
    wide, names = _model_inputs(spark, table_dir)
    return models.importances(models.fit(_train(wide), len(names), "random_forest"), names)


def gradient_boosted_trees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feature importances of gradient-boosted trees fitted on the training sessions."""
    wide, names = _model_inputs(spark, table_dir)
    return models.importances(models.fit(_train(wide), len(names), "gradient_boosted_trees"), names)


def cross_validate(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC and weighted F1 of the logistic model per fold round, and their means."""
    wide, names = _model_inputs(spark, table_dir)
    return models.cross_validate(_train(wide), len(names), "logistic_regression")


def compare_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and spread of cross-validated AUC and weighted F1 for the three classifiers."""
    wide, names = _model_inputs(spark, table_dir)
    return models.compare_models(_train(wide), len(names))


def grid_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tune the logistic model and write the table of settings, so the final
    fit of the same input reuses the choice instead of tuning again."""
    wide, names = _model_inputs(spark, table_dir)
    table, _ = models.grid_search(_train(wide), len(names))
    path = _tuning_path(spark, table_dir, names)
    write_version(table, path)
    return read_latest(spark, path)


def _tuning_path(spark: SparkSession, table_dir: str, names: list[str]) -> str:
    """Where the tuning of this log, these feature slots and this grid is kept."""
    log = fingerprint(spark, [table_path(table_dir, "listen_events")])
    made_from = hashlib.sha1(repr((log, names, models.tuning_grid())).encode()).hexdigest()[:12]
    return f"{output_dir(spark, table_dir, 'grid_search')}/{made_from}"


def _chosen_setting(spark: SparkSession, table_dir: str, wide: DataFrame, names: list[str]) -> models.Setting:
    path = _tuning_path(spark, table_dir, names)
    if not has_version(spark, path):
        table, _ = models.grid_search(_train(wide), len(names))
        write_version(table, path)
    row = read_latest(spark, path).where(F.col("chosen")).first()
    return models.Setting(row["regParam"], row["elasticNetParam"], row["maxIter"])


def _final_model(spark: SparkSession, table_dir: str):
    wide, names = _model_inputs(spark, table_dir)
    best = _chosen_setting(spark, table_dir, wide, names)
    return wide, names, models.fit(_train(wide), len(names), "logistic_regression", best)


def fit_and_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test sessions scored by the tuned logistic model refitted on all training sessions."""
    wide, _, model = _final_model(spark, table_dir)
    scored = models.score(model, wide.where(F.col("split") == "test"))
    return scored.select("userId", "sessionId", "churn", "probability_1", F.col("prediction").cast("int"))


def feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The tuned logistic model's standardised coefficients ranked by size."""
    _, names, model = _final_model(spark, table_dir)
    return models.coefficients(model, names, intercept=False)


def churn_probability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class-1 churn probability of each test session from the default logistic model."""
    wide, names = _model_inputs(spark, table_dir)
    model = models.fit(_train(wide), len(names), "logistic_regression")
    return models.score(model, wide.where(F.col("split") == "test")).select("userId", "sessionId", "probability_1")


def churn_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well a model fitted anew each week would have told which sessions lead to a cancellation."""
    return backtest.churn_backtest(_log(spark, table_dir))


# --- the JSON feed -----------------------------------------------------------------


def _ingest_paths(spark: SparkSession, table_dir: str) -> tuple[str, str]:
    root = output_dir(spark, table_dir, "feed_ingest")
    return f"{root}/appended_actions", f"{root}/quarantine"


def event_feed_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Appends new, valid feed actions to the log once and returns every appended action."""
    log_path, quarantine_path = _ingest_paths(spark, table_dir)
    with staging():
        ingest.ingest(_feed(spark, table_dir), _log(spark, table_dir), log_path, quarantine_path)
    return ingest.appended_actions(_log(spark, table_dir), log_path)


def event_feed_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed ingest run as a restartable stream; returns every appended action."""
    root = output_dir(spark, table_dir, "feed_stream")
    log_path, quarantine_path = f"{root}/appended_actions", f"{root}/quarantine"
    query = feed_stream.feed_stream(
        spark, table_path(table_dir, "event_lines"), _log(spark, table_dir), log_path, quarantine_path,
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return ingest.appended_actions(_log(spark, table_dir), log_path)


def streaming_session_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session roll-ups kept by a restartable stream over the log; returns the current ones."""
    folder = output_dir(spark, table_dir, "session_table")
    session_stream.session_stream(spark, table_path(table_dir, "listen_events"), folder).awaitTermination()
    return session_stream.current_sessions(spark, folder)


def streaming_cancellation_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One cancellation alert per account from a restartable feed stream; returns the final ones."""
    root = output_dir(spark, table_dir, "cancellation_alerts")
    query = alerts.alert_stream(
        spark, table_path(table_dir, "event_lines"), f"{root}/state", f"{root}/alerts", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return alerts.current_cancellations(spark, f"{root}/state")


def streaming_inactivity_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert each time an account falls silent for three days, from a restartable feed stream."""
    folder, log = output_dir(spark, table_dir, "inactivity_alerts"), _log(spark, table_dir)
    inactivity.inactivity_stream(spark, table_path(table_dir, "event_lines"), log, folder).awaitTermination()
    return inactivity.standing_alerts(spark, log, folder)


def session_feature_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Brings the labelled table up to date with new feed actions, account by account."""
    log = _log(spark, table_dir)
    log_path, quarantine_path = _ingest_paths(spark, table_dir)
    with staging():
        ingest.ingest(_feed(spark, table_dir), log, log_path, quarantine_path)
    table = output_dir(spark, table_dir, "labelled_sessions_by_account")
    with staging():
        return upsert.refresh_labelled_sessions(spark, log, table_path(table_dir, "listen_events"), log_path, table)


def batch_churn_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes churn scores of each active paying account's latest session."""
    log = _log(spark, table_dir)
    log_path, quarantine_path = _ingest_paths(spark, table_dir)
    path = output_dir(spark, table_dir, "churn_scores")
    with staging():
        ingest.ingest(_feed(spark, table_dir), log, log_path, quarantine_path)
        write_version(scoring.score_active_accounts(ingest.full_log(log, log_path)), path)
    return read_latest(spark, path)


def churn_model_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the summary of the whole churn study, from log to offer value."""
    path = output_dir(spark, table_dir, "churn_study")
    with staging():
        write_version(study.run_study(_log(spark, table_dir)), path)
    return read_latest(spark, path)
