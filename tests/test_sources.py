"""Tests for landing folders, the message log and Kafka connector options."""

import pytest
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tests.comparing import assert_rows, assert_same_rows, collect_records
from tests.making import (
    InputStream,
    delete_checkpoint_commit,
    make_df,
    invoice,
    write_landing_file,
    message,
    messages,
)
from tillflow.operators.invoices import decode_lines
from tillflow.operators.lines import with_line_numbers
from tillflow.plans.replay import TOPIC_RESTART, TwoRuns, split_at_timestamp
from tillflow.schemas import INVOICE, MESSAGE
from tillflow.sources.files import Landing
from tillflow.sources.kafka import KafkaBroker, sasl_options
from tillflow.sources.message_log import MessageLog
from tillflow.sources.recording import RECORDED_COLUMNS, Recording
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import AVAILABLE_NOW, Trigger


def test_text_reader_splits_on_periods_and_ignores_subfolders(spark, tmp_path):
    write_landing_file(tmp_path, "one\ntwo. three")
    write_landing_file(tmp_path / "nested", "hidden")
    assert_rows(Landing(str(tmp_path)).text(spark), ("one\ntwo",), (" three",))


def test_json_reader_skips_blank_lines_and_nulls_malformed_data(spark, tmp_path):
    write_landing_file(
        tmp_path,
        invoice("A"),
        "",
        "  ",
        invoice("B")[:-9],
        invoice("C", TotalAmount="much"),
    )
    invoices = Landing(str(tmp_path)).json_lines(spark)
    assert invoices.schema == INVOICE
    assert_rows(
        invoices["InvoiceNumber", "TotalAmount"], ("A", 2.5), (None, None), ("C", None)
    )


@pytest.mark.parametrize(
    "condition", ["StoreID = 'S1'", "StoreID IS NULL", "TotalAmount > 1"]
)
def test_predicate_pushdown_matches_filter_after_parsing(spark, tmp_path, condition):
    # Synthetic invoices, one of which is truncated at every possible position.
    valid_json = invoice("A", 2)
    others = (
        invoice("B", StoreID="S2"),
        invoice("C", StoreID=None),
        invoice("D", TotalAmount="x"),
    )
    write_landing_file(
        tmp_path, *(valid_json[:end] for end in range(len(valid_json) + 1)), *others
    )
    landing = Landing(str(tmp_path))
    expected = collect_records(landing.json_lines(spark).filter(condition))
    assert_same_rows(
        collect_records(landing.json_lines(spark, condition=condition)), expected
    )


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_lines_are_numbered_per_file(spark, tmp_path, ending):
    write_landing_file(tmp_path, f"﻿one\r\n\nthree{ending}")
    write_landing_file(tmp_path, "other")
    lines = Landing(str(tmp_path)).lines(spark)
    assert_rows(
        lines["line_no", "line_text"], (1, "one"), (2, ""), (3, "three"), (1, "other")
    )
    assert lines.select("file_id").distinct().count() == 2
    assert dict(lines.dtypes) == RECORDED_COLUMNS["invoice_file_lines"]


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path, checkpoint):
    session = spark.newSession()
    landing = Landing(str(tmp_path / "in"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    texts = ["x" * (i % 7) ** 3 for i in range(40)]
    write_landing_file(landing.path, *texts)
    batches = [landing.lines(session).collect()]

    def capture_batch(batch_df, _):
        assert batch_df.select("split_start").distinct().count() > 5
        batches.append(with_line_numbers(batch_df).collect())

    lines = landing.lines(session, streaming=True)
    for_each_batch(lines, capture_batch, checkpoint, AVAILABLE_NOW).awaitTermination()
    actual = [sorted((row.line_no, row.line_text) for row in rows) for rows in batches]
    assert actual == [list(enumerate(texts, 1))] * 2


def test_both_decoders_skip_byte_order_mark(spark, tmp_path):
    bom_lines = (
        f"\ufeff{line}" for line in (invoice("A"), invoice("B"), invoice("C", CESS="x"))
    )
    landing = Landing(str(write_landing_file(tmp_path, *bom_lines).parent))
    decoded = decode_lines(landing.lines(spark)).select("invoice.*")
    for invoices in (landing.json_lines(spark), decoded):
        assert_rows(invoices.select("InvoiceNumber"), ("A",), ("B",), ("C",))


def test_micro_batch_respects_max_bytes(spark, tmp_path, checkpoint):
    for _ in range(3):
        write_landing_file(tmp_path / "in", "x" * 100)
    texts = Landing(str(tmp_path / "in"), max_bytes=250).text(spark, streaming=True)
    assert collect_batches(texts.selectExpr("0 AS offset"), checkpoint) == [[0, 0], [0]]


@pytest.mark.parametrize(
    "settings",
    [
        {"clean_up": "shred"},
        {"clean_up": "archive"},
        {"clean_up": "delete", "archive": "old"},
    ],
)
def test_rejects_invalid_clean_up_settings(settings):
    with pytest.raises(ValueError, match="clean_up"):
        Landing("landing", **settings)


def test_rejects_checkpoint_inside_landing_folder(spark, tmp_path):
    landing = Landing(str(tmp_path / "in"))
    landing.keep_apart(spark, str(tmp_path / "input-progress"))
    with pytest.raises(ValueError, match="inside the landing folder"):
        landing.keep_apart(spark, str(tmp_path / "in" / "progress"))


def test_rejects_unknown_run_mode():
    with pytest.raises(ValueError, match="run mode"):
        Trigger("streaming")


def collect_batches(stream, checkpoint) -> list[list[int]]:
    batch_offsets = []

    def capture_batch(batch_df, _):
        batch_offsets.append(sorted(row.offset for row in batch_df.collect()))

    for_each_batch(stream, capture_batch, checkpoint, AVAILABLE_NOW).awaitTermination()
    return batch_offsets


def numbered(spark, offsets):
    return messages(spark, *(message(offset, "text") for offset in offsets))


def test_log_isolates_topics_and_assigns_offsets(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path), partitions=3)
    sent = make_df(spark, "key string, value string", *[("a", "1")] * 3, (None, None))
    for topic in ("invoices", "invoices", "Invoices"):
        log.send(sent, topic)
    received = log.read("invoices")
    assert received.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE
    ]
    assert (
        received.select("partition", "offset").distinct().count()
        == received.count()
        == 8
    )
    assert (
        received.filter("key IS NOT NULL").select("partition").distinct().count() == 1
    )
    assert log.read(["invoices", "Invoices", "unused"]).count() == 12
    with pytest.raises(ValueError, match="topic name"):
        log.read("../elsewhere")


def test_log_limits_batch_size_and_replays_after_crash(spark, tmp_path, checkpoint):
    log = MessageLog(spark, str(tmp_path / "log"))

    def consume(limit: int) -> dict[int, list[int]]:
        batch_offsets = {}

        def capture_batch(batch_df, batch):
            batch_offsets[batch.number] = sorted(
                row.offset for row in batch_df.collect()
            )

        log.consume(
            "t", capture_batch, checkpoint, AVAILABLE_NOW, max_messages=limit
        ).awaitTermination()
        return batch_offsets

    log.append(numbered(spark, [2**31, 5, 0, 1]), "t")
    log.append(messages(spark, message(3, "text", partition=1)), "t")
    assert consume(3) == {0: [0, 1, 5], 1: [3, 2**31]}
    delete_checkpoint_commit(checkpoint, 0)
    log.append(numbered(spark, [2**32, 2**33]), "t")
    assert consume(1) | consume(1) == {
        0: [0, 1, 5],
        1: [3, 2**31],
        2: [2**32],
        3: [2**33],
    }


def test_latest_skips_backlog_only_on_first_start(spark, tmp_path, checkpoint):
    log = MessageLog(spark, str(tmp_path / "log"))
    log.append(numbered(spark, range(9)), "t")
    assert collect_batches(log.stream("t", checkpoint, "latest"), checkpoint) == [[]]
    log.append(numbered(spark, range(9, 12)), "t")
    log.append(messages(spark, message(0, "text", partition=1)), "t")
    assert collect_batches(log.stream("t", checkpoint, "latest"), checkpoint) == [
        [0, 9, 10, 11]
    ]


def test_options_are_passed_to_kafka_connector(
    spark, tmp_path, checkpoint, monkeypatch
):
    outgoing = InputStream(spark, tmp_path / "feed", "key string, value string").stream
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", lambda _, **options: options)
    monkeypatch.setattr(DataStreamWriter, "start", lambda _, **options: options)
    # The broker address and credentials are dummy values.
    auth = sasl_options("till", 'not "real"', "SCRAM-SHA-256")
    broker = KafkaBroker(spark, "broker.invalid:9092", auth)
    common_opts = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        **auth,
    }

    assert auth["kafka.security.protocol"] == "SASL_SSL"
    assert auth["kafka.sasl.jaas.config"].endswith(
        r'username="till" password="not \"real\"";'
    )
    assert "real" not in repr(broker)
    batch_opts = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    partition_opts = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    assert broker.read(["a", "b"]) == common_opts | batch_opts | partition_opts
    stream_opts = {
        "subscribe": "a",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }
    assert (
        broker.stream("a", checkpoint, "latest", 100)
        == common_opts | stream_opts | partition_opts
    )
    assert broker.publish(outgoing, "a", checkpoint, AVAILABLE_NOW) == common_opts | {
        "topic": "a"
    }


def test_restart_reads_only_new_rows(spark, recording, checkpoint):
    splits = split_at_timestamp(
        Recording(spark, recording).messages(), "timestamp", TOPIC_RESTART
    )
    for stream, split in zip(TwoRuns(spark, recording).messages(), splits, strict=True):
        assert collect_batches(stream, checkpoint) == [
            sorted(row.offset for row in split.collect())
        ]


def test_recording_supports_multi_file_tables(spark, recording, tmp_path, checkpoint):
    recorded = spark.read.parquet(f"{recording}/topic_messages.parquet")
    recorded.repartition(3).write.parquet(str(tmp_path / "topic_messages.parquet"))
    streams = TwoRuns(spark, str(tmp_path)).messages()
    [before_restart], [after_restart] = (
        collect_batches(stream, checkpoint) for stream in streams
    )
    assert before_restart and after_restart
    assert (
        len(before_restart + after_restart)
        == Recording(spark, recording).messages().count()
    )


def test_case_sensitive_session_reads_same_recording(spark, recording):
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    expected = Recording(spark, recording).bronze_invoices().toArrow()
    assert (
        Recording(case_sensitive_spark, recording).bronze_invoices().toArrow()
        == expected
    )
