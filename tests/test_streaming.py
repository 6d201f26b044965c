"""Test stream recovery from a crash after a batch is written but before Spark commits it."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.streaming.applications import ApplicationEncoder
from loanloom.streaming.balances import LatestBalances
from loanloom.streaming.job import STATE_STORE_PROVIDER_KEY, StreamJob
from loanloom.streaming.payment_files import PaymentFileLoader, read_file_stream
from loanloom.streaming.replay import replay_files
from loanloom.streaming.totals import ConfusionTotals
from tests.comparing import assert_rows


def run_with_simulated_crash(job: StreamJob, stream) -> None:
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.start(stream).awaitTermination()
    job.store = original_store
    job.start(stream).awaitTermination()


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that runs a job on each input batch, simulating a crash on the second."""

    def run_batches(job: StreamJob, schema: str, *batches: list) -> None:
        input_dir = str(tmp_path / "inbox")
        for batch_index, rows in enumerate(batches):
            table(schema, rows).write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(schema).parquet(input_dir)
            if batch_index == 1:
                run_with_simulated_crash(job, stream)
            else:
                job.start(stream).awaitTermination()

    return run_batches


@pytest.mark.parametrize("compact_every", [1, 16])
def test_running_totals_count_each_row_exactly_once(
    spark, deliver, tmp_path, compact_every
):
    job = ConfusionTotals(spark, str(tmp_path / "job"))
    job.table = replace(job.table, compact_every=compact_every)
    schema = "model_name string, label int, prediction int"
    deliver(job, schema, [("a", 1, 1), ("b", 0, 0)], [("a", 0, 1)], [("a", 1, 0)])
    assert_rows(job.result(), [("a", 3, 1, 1, 1, 0, 0.5), ("b", 1, 0, 0, 0, 1, 0.0)])
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_latest_balances_handle_late_and_restated_statements(spark, deliver, tmp_path):
    job = LatestBalances(spark, str(tmp_path / "job"))
    deliver(
        job,
        "sk_id_prev bigint, months_balance int, sk_dpd int, cnt_instalment_future double",
        [(1, -2, 3, 1.0), (2, -2, 0, 9.0), (3, None, 0, 1.0)],
        [(1, -2, 7, 2.0), (2, -1, None, float("nan"))],
        [(1, -2, 7, 6.0), (1, -9, 3, 50.0), (2, -2, 0, 9.0)],
    )
    assert_rows(job.result(), [(1, -2, 3, 7, 3.0), (2, -1, 1, None, None)])


def test_streamed_applications_do_not_change_fitted_encoder(
    spark, table, deliver, tmp_path
):
    schema = "sk_id_curr bigint, target int, kind string, score double"
    job = ApplicationEncoder(spark, str(tmp_path / "job"))
    job.learn(
        table(schema, [(1, 0, "a", 1.0), (2, 1, "b", 3.0), (3, None, "open", 50.0)]),
        table("sk_id_curr bigint, days_credit int", [(7, -9), (7, -4), (8, None)]),
        ["kind", "score"],
    )
    deliver(
        job,
        schema,
        [(7, None, "b", 90.0)],
        [(8, None, "open", None)],
        [(9, 1, None, None)],
    )
    assert_rows(job.result(), [(7, 90.0, 1, -4), (8, 2.0, 2, 0), (9, 2.0, 2, 0)])


def test_multipart_files_preserve_unusual_names(spark, table, tmp_path):
    names = ["", " ", "é 支払.csv", "a,b;{c}*[d]?.csv", "100%", ".hidden"]
    lines = table(
        "file_name string, line_text string", [(name, "") for name in names * 3]
    )
    job = PaymentFileLoader(spark, str(tmp_path / "job"))
    assert_rows(replay_files(job, lines), [(name, 3, 3, 0, 0, 0) for name in names])


def test_byte_order_mark_in_data_is_rejected_as_in_batch_mode(spark, table, tmp_path):
    lines = table(
        "file_name string, line_text string", [("a", "\ufeff1,,,,,,,"), ("b", "\x1b")]
    )
    file_stats_df = replay_files(PaymentFileLoader(spark, str(tmp_path)), lines)
    assert_rows(file_stats_df.select("file_name", "n_rejected"), [("a", 1), ("b", 1)])


def test_plain_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = PaymentFileLoader(spark, str(tmp_path / "job"))
    stream = read_file_stream(spark, str(input_dir))
    assert_rows(job.result(), [])

    # The malformed line is synthetic test data.
    (input_dir / "first file.csv").write_bytes(b"1,,1,1,-5,-4,10,10\r\n\r\n1;2\r\n")
    job.start(stream).awaitTermination()
    (input_dir / "second.csv").write_text("2,,1,1,-5,-5,10,10\n")
    (input_dir / "still uploading.csv._COPYING_").write_text("3,,1,1")
    run_with_simulated_crash(job, stream)
    job.start(stream).awaitTermination()

    assert_rows(
        job.result(), [("first file.csv", 3, 1, 1, 1, 1), ("second.csv", 1, 0, 1, 0, 0)]
    )
    assert_rows(
        job.accepted().select("sk_id_prev", "amt_payment"), [(1, 10.0), (2, 10.0)]
    )
    assert_rows(job.quarantine(), [("first file.csv", "1;2", "field_count")])
