"""End-to-end tests for the CLI commands."""

import pandas as pd
import pytest

from loanloom.cli import main
from loanloom.sources.stage_folder import StageFolder
from loanloom.sources.tables import LENDER_TABLES
from tests.comparing import assert_rows, connect_duckdb


def run(command: str) -> None:
    main(command.split())


def test_pipeline_from_csv_export_to_scores(spark, small_dir, tmp_path, capsys):
    (tmp_path / "export").mkdir()
    with connect_duckdb(small_dir) as conn:
        for name in LENDER_TABLES:
            select_list = ", ".join(
                f"{c} AS {c.upper()}" for c in conn.table(name).columns
            )
            file_stem = "current" if name == "applications" else name
            conn.sql(f"SELECT {select_list} FROM {name}").to_csv(
                f"{tmp_path}/export/{file_stem}.csv"
            )
    features_dir = f"{tmp_path}/features"
    sampled_dir = f"{tmp_path}/sampled"

    run(
        f"features --input {tmp_path}/export --output {features_dir} --table applications=current.csv"
    )
    run(
        f"sample --input {features_dir} --output {sampled_dir} --sampling undersample --seed 3"
    )
    run(
        f"select --input {sampled_dir} --output {tmp_path}/selection --strategy baseline"
        " --metric accuracy --sampling none --classifiers decision_tree"
    )
    run(f"train --input {features_dir} --output {tmp_path}/model --drop hour_start")
    run(
        f"score --input {features_dir} --model {tmp_path}/model --output {tmp_path}/scores"
    )

    applications = pd.read_parquet(f"{small_dir}/applications.parquet")
    assert StageFolder(spark, features_dir).read().count() == len(applications)
    defaulted_df = StageFolder(spark, sampled_dir).read().where("target = 1")
    assert defaulted_df.count() == applications.target.sum()
    assert "decision_tree" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/scores").count()
        == applications.target.isna().sum()
    )


def test_tally_chart_is_sorted_by_descending_count(spark, tmp_path, capsys):
    (tmp_path / "log.txt").write_text("['age', 'income']\n[]\n['income']\n")
    run(f"tally --input {tmp_path}/log.txt")
    chart = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert chart == [["income", "2", "#" * 40], ["age", "1", "#" * 20]]


def test_quarantines_malformed_records_with_file_and_line_number(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    # The malformed record is synthetic test data.
    (tmp_path / "inbox" / "a.csv").write_text(
        "1,,1,1,-5,-4,10,10\n\n1,,1,1,-5,-4,ten,10\n"
    )
    run(f"ingest --input {tmp_path}/inbox --output {tmp_path}/batch")
    run(f"watch --input {tmp_path}/inbox --output {tmp_path}/stream")
    quarantine_df = spark.read.parquet(f"{tmp_path}/batch/quarantine")
    assert_rows(quarantine_df, [("a.csv", 3, "1,,1,1,-5,-4,ten,10", "bad_number")])
    assert spark.read.parquet(f"{tmp_path}/stream/accepted").count() == 1


def test_runs_builtin_query_by_name(spark, small_dir, capsys):
    run(f"query sampling.class_balance --input {small_dir}")
    assert "class_ratio" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "run --metric auc",
        "select --strategy greedy",
        "features --table x=y",
        "query a.b",
    ],
)
def test_exits_on_invalid_arguments(command):
    with pytest.raises(SystemExit):
        run(f"{command} --input in --output out")
