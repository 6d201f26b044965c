import csv
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from loanloom.sources import files
from loanloom.sources.csv_files import read_csv, write_csv
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    write_table,
)
from loanloom.sources.stage_folder import StageFolder
from loanloom.sources.tables import read_tables
from loanloom.threads import run_in_parallel
from tests.comparing import assert_rows

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    " a ",
    "a,b",
    '"',
    '""',
    "b\\",
    '\\"',
    "l\nf",
    "c\r\n",
    "#é",
]
NUMBERS = [None, nan, inf, -inf, -0.0, 5e-324, 0.1 + 0.2]


def test_stage_folder_round_trips_edge_case_values(spark, table, tmp_path):
    rows = [(text, number, text) for text in TEXTS for number in NUMBERS]
    folder = StageFolder(spark, str(tmp_path / "stage"))
    for _ in range(2):
        folder.write(table("a string, x double, b string", rows).repartition(3))
    assert sorted(repr(tuple(row)) for row in folder.read().collect()) == sorted(
        map(repr, rows)
    )


def test_stage_file_without_multiline_fields_is_splittable(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    df = spark.range(10_000, numPartitions=1).selectExpr(
        "id", "concat('a,\"', id) AS note"
    )
    folder = StageFolder(spark, str(tmp_path / "stage"))
    folder.write(df)
    assert folder.read().rdd.getNumPartitions() > 5
    assert_rows(folder.read(), df.collect())


def test_stage_folder_preserves_types_that_inference_would_change(
    spark, table, tmp_path
):
    df = table("small bigint, digits string", [(1, "007")])
    folder = StageFolder(spark, str(tmp_path / "stage"))
    folder.write(df)
    assert folder.read().dtypes == df.dtypes
    write_csv(df, folder.path)
    assert folder.read().dtypes == [("small", "int"), ("digits", "int")]


def test_stage_folder_round_trips_empty_table(spark, table, tmp_path):
    folder = StageFolder(spark, str(tmp_path / "stage"))
    folder.write(table("a int, b string", []))
    assert_rows(folder.read(), [])


def test_is_finished_requires_complete_output_and_matching_settings(
    spark, table, tmp_path
):
    df = table("a int, b int", [(1, 2)])
    folder = StageFolder(spark, str(tmp_path / "stage"))
    assert not folder.is_finished()
    write_csv(df, folder.path)
    assert not folder.is_finished()
    folder.write(df, {"seed": 1})
    assert folder.is_finished({"seed": 1})
    assert not folder.is_finished({"seed": 2})

    next(Path(folder.path).glob("part-*")).write_text("")
    assert not folder.is_finished({"seed": 1})
    with pytest.raises(OSError, match="lost or gained"):
        folder.read()


def test_reading_part_files_requires_success_marker(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("a,b\n1,2\n")
    with pytest.raises(OSError, match="did not finish"):
        StageFolder(spark, str(tmp_path)).read()
    (tmp_path / "_SUCCESS").touch()
    for path in (tmp_path, tmp_path / "*"):
        assert_rows(StageFolder(spark, str(path)).read(), [(1, 2)])


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_value(
    spark, tmp_path, content
):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


@pytest.mark.parametrize(
    ("note", "is_split"), [('a "quote"', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, configure, tmp_path, note, is_split
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    rows = [(row_id, note) for row_id in range(200)]
    with open(tmp_path / "rows.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    df = read_csv(spark, str(tmp_path))
    assert_rows(df, rows)
    assert (df.rdd.getNumPartitions() > 1) == is_split


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_overwrites_only_previous_output(table, tmp_path, write):
    df = table("line_text string", ["a"])
    notes_path = tmp_path / "notes.txt"
    write(df, str(tmp_path))
    write(df, str(tmp_path))
    notes_path.write_text("not ours")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write(df, str(path))
    assert notes_path.read_text() == "not ours"


def test_read_tables_supports_name_overrides_and_lowercases_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'SK_ID_CURR,NAME\r\n1,"a, b"\r\n2,\r\n')
    tables = read_tables(
        spark, str(tmp_path), ["applications"], {"applications": "export"}
    )
    assert tables["applications"].columns == ["sk_id_curr", "name"]
    assert_rows(tables["applications"], [(1, "a, b"), (2, None)])
    with pytest.raises(FileNotFoundError, match="applications"):
        read_tables(spark, str(tmp_path), ["applications"])


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"a": [1, 2')
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None
    files.write_json(spark, str(tmp_path / "cut.json"), {"a": "é"})
    assert files.read_json(spark, str(tmp_path / "cut.json")) == {"a": "é"}


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark, table):
    (file_path,) = materialize(table("a int", [1]).coalesce(1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_intermediate_tables_are_deleted_and_result_is_kept_until_scope_exit(spark):
    def exists_on_disk(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    @keeps_only_result
    def build():
        intermediates.extend(
            run_in_parallel(spark, materialize, [spark.range(2), spark.range(1)])
        )
        return intermediates[0].union(intermediates[1])

    intermediates = []
    with scratch_scope():
        result = build()
        assert not any(map(exists_on_disk, intermediates))
        assert_rows(result, [(0,), (0,), (1,)])
    assert not exists_on_disk(result)


def test_single_key_lookup_reads_one_bucket(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], "id long")
    keyed_table.upsert(spark.range(1000), "start")
    matched_df = keyed_table.read(only=table("id int", [7]))
    assert len(matched_df.inputFiles()) == 1 < len(keyed_table.read().inputFiles())
    assert_rows(matched_df, [(7,)])


def test_cluster_requires_checkpoint_dir():
    def stub_spark(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(stub_spark({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_spark({}))


def test_keyed_table_preserves_upserts_across_compactions(spark, table, tmp_path):
    schema = "k int, batch int"
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], schema, compact_every=2)
    assert_rows(keyed_table.read(), [])
    expected = []
    for batch_id, keys in enumerate([[1, 1, 2, None], [2, 3], [], [None, 1], [3, 3]]):
        rows = [(key, batch_id) for key in keys]
        assert keyed_table.upsert(table(schema, rows), f"b{batch_id}")
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_rows(keyed_table.read(), expected)
    assert not keyed_table.upsert(table(schema, [(1, 99)]), "b0")
    assert_rows(
        keyed_table.read(only=table("k int", [1, None, 8])), [(1, 3), (None, 3)]
    )


def test_keyed_table_ignores_uncommitted_batch(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], "k int, v int")
    keyed_table.upsert(table(keyed_table.schema, [(1, 1)]), "first")
    table(keyed_table.schema, [(1, -1), (2, -1)]).write.parquet(
        str(tmp_path / "rows" / "00000001")
    )
    (tmp_path / "commits" / "00000001.json").write_text(
        '{"base": 0, "batches": ["first", "sec'
    )
    assert_rows(keyed_table.read(), [(1, 1)])
    assert keyed_table.upsert(table(keyed_table.schema, [(2, 2)]), "second")
    assert_rows(keyed_table.read(), [(1, 1), (2, 2)])
