import logging
import shutil
from pathlib import Path

import pytest

from loanloom.operators.columns import to_long
from loanloom.queries import classification, features, histories
from loanloom.sources import files
from tests.comparing import assert_matches_sql, assert_rows

LABELLED_SCHEMA = "sk_id_curr int, target int, note string"


def test_feature_table_has_one_row_per_application(spark, small_dir):
    wide_df = features.feature_table(spark, small_dir)
    assert {dtype for _, dtype in wide_df.drop("sk_id_curr").dtypes} == {
        "int",
        "double",
    }
    assert_matches_sql(
        to_long(wide_df, wide_df.columns[:2]), features.FEATURE_TABLE_SQL, small_dir
    )


def test_untied_latest_applications_are_saved_separately(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(histories, "scratch_folder", lambda *_: str(tmp_path))
    histories.tied_latest_applications(spark, small_dir)
    expected_sql = """
        SELECT any_value(sk_id_prev) AS sk_id_prev
        FROM (FROM prior_applications WHERE sk_id_curr IS NOT NULL
              QUALIFY days_decision = max(days_decision) OVER (PARTITION BY sk_id_curr))
        GROUP BY sk_id_curr HAVING count(*) = 1"""
    untied_df = spark.read.parquet(str(tmp_path / "single_latest_applications"))
    assert_matches_sql(untied_df.select("sk_id_prev"), expected_sql, small_dir)


def test_assemble_features_quarantines_incomplete_rows(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(classification, "scratch_folder", lambda *_: str(tmp_path))
    classification.assemble_features(spark, medium_dir)
    expected_sql = f"""
        SELECT sk_id_curr FROM applications WHERE target IN (0, 1)
        EXCEPT SELECT sk_id_curr FROM ({classification.FEATURE_VECTORS_SQL})"""
    incomplete_df = spark.read.parquet(str(tmp_path / "incomplete")).select(
        "sk_id_curr"
    )
    assert not incomplete_df.isEmpty()
    assert_matches_sql(incomplete_df, expected_sql, medium_dir)


def test_history_features_are_zero_filled_without_history(
    spark, small_dir, empty_dir, tmp_path
):
    shutil.copytree(empty_dir, tmp_path, dirs_exist_ok=True)
    shutil.copyfile(
        Path(small_dir) / "applications.parquet", tmp_path / "applications.parquet"
    )
    report = features.fill_value_report(spark, str(tmp_path))
    history_df = report.filter("source_table != 'applications'").select(
        "fill_value", "filled_rows"
    )
    application_count = spark.read.parquet(
        str(tmp_path / "applications.parquet")
    ).count()
    assert_rows(history_df.distinct(), [(0.0, application_count)])
