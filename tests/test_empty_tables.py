"""Test that stateful jobs handle empty input tables."""

import pytest

from loanloom.queries import (
    cleaning,
    drop_log,
    features,
    incremental,
    payments,
    streams,
)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.category_dictionaries,
        drop_log.drop_tally_job,
        features.feature_table_job,
        features.preprocess_fit_apply,
        incremental.applicant_feature_refresh,
        incremental.latest_balance_upsert,
        payments.payment_files_ingest,
        streams.stream_encode_applications,
        streams.stream_latest_balance,
        streams.stream_missed_payments,
        streams.stream_payment_files,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
