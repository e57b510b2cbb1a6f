"""Each job against SQL that states the same result, run in DuckDB on the same tables."""

import pytest

from churnwise import catalog
from churnwise.operators import cleaning, economics, encoding, labels, metrics, monitoring, paths
from churnwise.operators import sampling, sessions, subscriptions
from churnwise.sources import feed
from churnwise.streaming import alerts, inactivity

from compare import assert_same, duck, table_dir

CASES = {
    "read_event_log": cleaning.READ_EVENT_LOG_SQL,
    "prune_columns": cleaning.PRUNE_COLUMNS_SQL,
    "classify_platform": cleaning.CLASSIFY_PLATFORM_SQL,
    "fill_missing": cleaning.FILL_MISSING_SQL,
    "registered_events": cleaning.REGISTERED_EVENTS_SQL,
    "ever_paid_cohort": cleaning.EVER_PAID_COHORT_SQL,
    "clean_events": cleaning.CLEAN_EVENTS_SQL,
    "event_log_validation": cleaning.EVENT_LOG_VALIDATION_SQL,
    "event_dedup": cleaning.EVENT_DEDUP_SQL,
    "page_vocabulary": cleaning.PAGE_VOCABULARY_SQL,
    "session_rollup": sessions.SESSION_ROLLUP_SQL,
    "user_session_stats": sessions.USER_SESSION_STATS_SQL,
    "session_deviation": sessions.SESSION_DEVIATION_SQL,
    "page_counts": sessions.PAGE_COUNTS_SQL,
    "status_counts": sessions.STATUS_COUNTS_SQL,
    "session_activity_matrix": sessions.SESSION_ACTIVITY_MATRIX_SQL,
    "session_timestamps": sessions.SESSION_TIMESTAMPS_SQL,
    "tenure_days": sessions.TENURE_DAYS_SQL,
    "session_recency": sessions.SESSION_RECENCY_SQL,
    "session_interval_stats": sessions.SESSION_INTERVAL_STATS_SQL,
    "global_mean_interval": sessions.GLOBAL_MEAN_INTERVAL_SQL,
    "impute_intervals": sessions.IMPUTE_INTERVALS_SQL,
    "normalized_length": sessions.NORMALIZED_LENGTH_SQL,
    "session_features": sessions.SESSION_FEATURES_SQL,
    "churn_labels": labels.CHURN_LABELS_SQL,
    "churn_labels_after": labels.CHURN_LABELS_AFTER_SQL,
    "labelled_session_build": labels.LABELLED_SESSION_BUILD_SQL,
    "index_categories": encoding.INDEX_CATEGORIES_SQL,
    "one_hot_encode": encoding.ONE_HOT_ENCODE_SQL,
    "assemble_features": encoding.ASSEMBLE_FEATURES_SQL,
    "standardize_features": encoding.STANDARDIZE_FEATURES_SQL,
    "user_churn_status": sampling.USER_CHURN_STATUS_SQL,
    "stratified_user_split": sampling.STRATIFIED_USER_SPLIT_SQL,
    "stratified_user_folds": sampling.STRATIFIED_USER_FOLDS_SQL,
    "fold_train_sets": sampling.FOLD_TRAIN_SETS_SQL,
    "split_summary": sampling.SPLIT_SUMMARY_SQL,
    "baseline_metrics": sampling.BASELINE_METRICS_SQL,
    "roc_auc": metrics.ROC_AUC_SQL,
    "weighted_metrics": metrics.WEIGHTED_METRICS_SQL,
    "confusion_matrix": metrics.CONFUSION_MATRIX_SQL,
    "roc_curve": metrics.ROC_CURVE_SQL,
    "threshold_for_recall": metrics.THRESHOLD_FOR_RECALL_SQL,
    "apply_threshold": metrics.APPLY_THRESHOLD_SQL,
    "threshold_metrics": metrics.THRESHOLD_METRICS_SQL,
    "classification_report": metrics.CLASSIFICATION_REPORT_SQL,
    "model_version_comparison": metrics.MODEL_VERSION_COMPARISON_SQL,
    "short_term_benefit": economics.SHORT_TERM_BENEFIT_SQL,
    "lifetime_benefit": economics.LIFETIME_BENEFIT_SQL,
    "revenue_scenarios": economics.REVENUE_SCENARIOS_SQL,
    "retention_target_list": metrics.RETENTION_TARGET_LIST_SQL,
    "retention_offer_report": economics.RETENTION_OFFER_REPORT_SQL,
    "subscription_periods": subscriptions.SUBSCRIPTION_PERIODS_SQL,
    "subscriber_movements": subscriptions.SUBSCRIBER_MOVEMENTS_SQL,
    "subscriber_survival": subscriptions.SUBSCRIBER_SURVIVAL_SQL,
    "session_page_paths": paths.SESSION_PAGE_PATHS_SQL,
    "churn_score_drift": monitoring.CHURN_SCORE_DRIFT_SQL,
    "event_feed_ingest": feed.EVENT_FEED_INGEST_SQL,
    "event_feed_stream": feed.EVENT_FEED_INGEST_SQL,
    "session_feature_upsert": feed.SESSION_FEATURE_UPSERT_SQL,
    "streaming_session_rollup": sessions.SESSION_ROLLUP_SQL,
    "streaming_inactivity_alerts": inactivity.STREAMING_INACTIVITY_ALERTS_SQL,
    "streaming_cancellation_alerts": alerts.STREAMING_CANCELLATION_ALERTS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = table_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, tables, name):
    folder, con = tables
    assert_same(getattr(catalog, name)(spark, folder), CASES[name], con)
