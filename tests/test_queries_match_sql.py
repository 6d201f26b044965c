"""Compare every query that has an exact result with its reference SQL, run in DuckDB."""

import pytest

from loanloom.queries import (
    classification,
    cleaning,
    drop_log,
    evaluation,
    features,
    histories,
    incremental,
    joining,
    payments,
    profiling,
    sampling,
    streams,
)
from tests.comparing import assert_matches_sql, assert_rows

SQL_BY_QUERY = {
    profiling.null_profile: profiling.NULL_PROFILE_SQL,
    profiling.prune_sparse_columns: profiling.PRUNED_COLUMNS_SQL,
    profiling.column_stats: profiling.COLUMN_STATS_SQL,
    profiling.link_coverage: profiling.LINK_COVERAGE_SQL,
    profiling.duplicate_keys: profiling.DUPLICATE_KEYS_SQL,
    cleaning.category_dictionaries: cleaning.CATEGORY_DICTIONARIES_SQL,
    cleaning.encode_categories: cleaning.ENCODED_CATEGORIES_SQL,
    cleaning.impute_application_columns: cleaning.FILLED_APPLICATIONS_SQL,
    cleaning.impute_child_columns: cleaning.FILLED_CREDITS_SQL,
    histories.latest_bureau_balance: histories.LATEST_BUREAU_BALANCE_SQL,
    histories.balance_recency: histories.BALANCE_RECENCY_SQL,
    histories.latest_bureau_credit: histories.LATEST_BUREAU_CREDIT_SQL,
    histories.tied_latest_applications: histories.TIED_APPLICATIONS_SQL,
    histories.collapse_credits_mean: histories.CREDIT_MEANS_SQL,
    histories.collapse_cards_typed: histories.TYPICAL_CARD_STATEMENT_SQL,
    histories.usual_loan_statement: histories.LOAN_STATEMENT_MODES_SQL,
    joining.credits_of_repeat_borrowers: joining.REPEAT_BORROWER_CREDITS_SQL,
    joining.only_credits: joining.SINGLE_CREDITS_SQL,
    joining.all_statements: joining.ALL_STATEMENTS_SQL,
    joining.applicants_without_history: joining.WITHOUT_HISTORY_SQL,
    joining.application_prior_join: joining.APPLICATIONS_WITH_PRIOR_SQL,
    joining.attach_loan_children: joining.LOANS_WITH_CHILDREN_SQL,
    payments.missed_payment_rows: payments.MISSED_PAYMENT_ROWS_SQL,
    payments.missed_payment_count: payments.MISSED_PAYMENT_COUNT_SQL,
    payments.latest_loan_missed_payments: payments.LATEST_LOAN_SUMMARY_SQL,
    payments.applicant_payment_record: payments.PAYMENT_RECORD_SQL,
    payments.csv_type_inference: payments.INFERRED_TYPES_SQL,
    payments.payment_files_ingest: payments.INGESTED_LINES_SQL,
    sampling.class_balance: sampling.CLASS_BALANCE_SQL,
    sampling.train_test_split: sampling.SPLIT_SQL,
    sampling.split_then_oversample: sampling.OVERSAMPLED_SPLIT_SQL,
    sampling.oversample_job: sampling.OVERSAMPLED_SQL,
    sampling.undersample_job: sampling.UNDERSAMPLED_SQL,
    sampling.csv_stage_copy: sampling.UNCHANGED_APPLICATIONS_SQL,
    sampling.csv_with_inferred_types: sampling.UNCHANGED_CREDITS_SQL,
    evaluation.binary_metrics: evaluation.BINARY_METRICS_SQL,
    evaluation.best_model_per_run: evaluation.BEST_MODELS_SQL,
    evaluation.metrics_by_segment: evaluation.SEGMENT_METRICS_SQL,
    drop_log.drop_log_parse: drop_log.LISTED_FEATURES_SQL,
    drop_log.drop_tally_job: drop_log.DROP_COUNTS_SQL,
    drop_log.drop_tally_by_classifier: drop_log.DROPS_BY_CLASSIFIER_SQL,
    features.documents_per_application: features.DOCUMENT_COUNT_SQL,
    features.application_features: features.APPLICATION_FEATURES_SQL,
    features.bureau_features: features.BUREAU_FEATURES_SQL,
    features.prior_application_features: features.PRIOR_FEATURES_SQL,
    features.fill_value_report: features.FILL_VALUES_SQL,
    features.feature_table_job: features.FEATURE_TABLE_SQL,
    features.preprocess_fit_apply: features.PREPROCESSED_TEST_ROWS_SQL,
    incremental.missed_payment_merge: incremental.MERGED_COUNTS_SQL,
    incremental.latest_balance_upsert: incremental.LATEST_CARD_STATEMENTS_SQL,
    incremental.applicant_feature_refresh: incremental.FEATURE_CHANGES_SQL,
    streams.stream_missed_payments: streams.PAYMENT_TOTALS_SQL,
    streams.stream_latest_balance: streams.LATEST_BALANCES_SQL,
    streams.stream_payment_files: streams.FILE_ACCOUNTS_SQL,
    streams.stream_encode_applications: streams.ENCODED_APPLICATIONS_SQL,
    streams.stream_confusion_counts: streams.CONFUSION_TOTALS_SQL,
    streams.stream_drop_tally: streams.DROP_TOTALS_SQL,
    classification.assemble_features: classification.FEATURE_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, configure, awkward_dir, query
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.loanloom.hotKeyRows": 10}
    )
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    "wrong",
    [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (2, 0.5)], [(1, 0.5), (1, None)]],
)
def test_assert_rows_detects_mismatches(table, wrong):
    with pytest.raises(AssertionError):
        assert_rows(table("k int, x double", [(1, 0.5), (1, 0.5)]), wrong)
