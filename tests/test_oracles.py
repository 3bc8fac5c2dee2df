"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from compare import assert_same, sf_dir
from fraudscope.plans import evaluation, preparation, reports

CASES = {
    "read_fraud_labels": (reports.read_fraud_labels, reports.READ_FRAUD_LABELS_SQL),
    "read_mcc_codes": (reports.read_mcc_codes_job, reports.READ_MCC_CODES_SQL),
    "clean_transactions": (reports.clean_transactions, reports.CLEAN_TRANSACTIONS_SQL),
    "clean_users": (reports.clean_users, reports.CLEAN_USERS_SQL),
    "clean_cards": (reports.clean_cards, reports.CLEAN_CARDS_SQL),
    "label_transactions": (reports.label_transactions, reports.LABEL_TRANSACTIONS_SQL),
    "enrich_transactions": (reports.enrich_transactions, reports.ENRICH_TRANSACTIONS_SQL),
    "dataset_summary": (reports.dataset_summary, reports.DATASET_SUMMARY_SQL),
    "class_counts": (reports.class_counts, reports.CLASS_COUNTS_SQL),
    "fraud_rate_interval": (reports.fraud_rate_interval, reports.FRAUD_RATE_INTERVAL_SQL),
    "monthly_fraud": (reports.monthly_fraud, reports.MONTHLY_FRAUD_SQL),
    "hourly_fraud": (reports.hourly_fraud, reports.HOURLY_FRAUD_SQL),
    "weekday_fraud": (reports.weekday_fraud, reports.WEEKDAY_FRAUD_SQL),
    "refund_summary": (reports.refund_summary, reports.REFUND_SUMMARY_SQL),
    "category_fraud_rates": (reports.category_fraud_rates, reports.CATEGORY_FRAUD_RATES_SQL),
    "top_fraud_categories": (reports.top_fraud_categories, reports.TOP_FRAUD_CATEGORIES_SQL),
    "earliest_transactions": (reports.earliest_transactions, reports.EARLIEST_TRANSACTIONS_SQL),
    "data_quality_audit": (reports.data_quality_audit, reports.DATA_QUALITY_AUDIT_SQL),
    "column_profile": (reports.column_profile, reports.COLUMN_PROFILE_SQL),
    "string_cardinality": (reports.string_cardinality, reports.STRING_CARDINALITY_SQL),
    "describe_numeric": (reports.describe_numeric, reports.DESCRIBE_NUMERIC_SQL),
    "missing_share": (reports.missing_share, reports.MISSING_SHARE_SQL),
    "correlations": (reports.correlations, reports.CORRELATIONS_SQL),
    "class_histograms": (reports.class_histograms, reports.CLASS_HISTOGRAMS_SQL),
    "amount_log_histogram": (reports.amount_log_histogram, reports.AMOUNT_LOG_HISTOGRAM_SQL),
    "prepare_temporal_features": (preparation.prepare_temporal_features, preparation.PREPARE_TEMPORAL_FEATURES_SQL),
    "prepare_archive_features": (preparation.prepare_archive_features, preparation.PREPARE_ARCHIVE_FEATURES_SQL),
    "category_codebook": (preparation.category_codebook, preparation.CATEGORY_CODEBOOK_SQL),
    "imputation_medians": (preparation.imputation_medians, preparation.IMPUTATION_MEDIANS_SQL),
    "feature_missing_counts": (preparation.feature_missing_counts, preparation.FEATURE_MISSING_COUNTS_SQL),
    "time_split": (preparation.time_split, preparation.TIME_SPLIT_SQL),
    "split_summary": (preparation.split_summary, preparation.SPLIT_SUMMARY_SQL),
    "chronological_rank": (preparation.chronological_rank, preparation.CHRONOLOGICAL_RANK_SQL),
    "expanding_folds": (preparation.expanding_folds, preparation.EXPANDING_FOLDS_SQL),
    "fold_summary": (preparation.fold_summary, preparation.FOLD_SUMMARY_SQL),
    "standardization_stats": (preparation.standardization_stats, preparation.STANDARDIZATION_STATS_SQL),
    "balanced_class_weights": (preparation.balanced_class_weights, preparation.BALANCED_CLASS_WEIGHTS_SQL),
    "positive_class_weight": (preparation.positive_class_weight, preparation.POSITIVE_CLASS_WEIGHT_SQL),
    "rule_confusion_counts": (evaluation.rule_confusion_counts, evaluation.RULE_CONFUSION_COUNTS_SQL),
    "rule_threshold_metrics": (evaluation.rule_threshold_metrics, evaluation.RULE_THRESHOLD_METRICS_SQL),
    "rule_average_precision": (evaluation.rule_average_precision, evaluation.RULE_AVERAGE_PRECISION_SQL),
    "rule_roc_auc": (evaluation.rule_roc_auc, evaluation.RULE_ROC_AUC_SQL),
    "rule_class_report": (evaluation.rule_class_report, evaluation.RULE_CLASS_REPORT_SQL),
}

# The odd tables hold nulls, repeated rows and repeated keys.
ODD_CASES = [
    "clean_transactions", "label_transactions", "enrich_transactions", "monthly_fraud", "data_quality_audit",
    "column_profile", "string_cardinality", "describe_numeric", "correlations", "prepare_temporal_features",
    "expanding_folds", "rule_average_precision", "rule_roc_auc",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    job, sql = CASES[name]
    data_dir = sf_dir("sf0.001")
    assert_same(job(spark, data_dir), sql, data_dir) >= 0


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, name):
    job, sql = CASES[name]
    data_dir = sf_dir("odd")
    assert_same(job(spark, data_dir), sql, data_dir) >= 0
