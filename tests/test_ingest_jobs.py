"""End-to-end tests for the ingest jobs, including stop, restart and crash recovery."""

import inspect
import os
import time
from itertools import batched, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.merge import MergeIntoWriter

from tests.comparing import assert_rows
from tests.making import (
    InputStream,
    delete_checkpoint_commit,
    make_df,
    invoice,
    write_landing_file,
    message,
    messages,
    minutes_after_noon,
)
from tillflow.analytics.topics import simulate_watermark_drops
from tillflow.functions.times import event_timestamp
from tillflow.jobs import (
    corrections,
    gold,
    invoice_files,
    routing,
    topic_ingest,
    word_count,
)
from tillflow.jobs.confirmation import start_file_confirmation
from tillflow.jobs.message_table import MergeIntoTable, MessageTable
from tillflow.jobs.publishing import start_file_publisher
from tillflow.operators.invoices import decode_lines
from tillflow.operators.messages import (
    BRONZE_MESSAGE_COLUMNS,
    decode_messages,
    extract_topic_invoices,
)
from tillflow.schemas import MESSAGE
from tillflow.session import default_settings
from tillflow.sources.files import Landing
from tillflow.sources.message_log import MessageLog
from tillflow.storage.batch import Batch
from tillflow.storage.batch_files import BatchFiles
from tillflow.storage.reading import read_table
from tillflow.storage.tables import ParquetTable
from tillflow.streaming.monitoring import find_query, stop_query
from tillflow.streaming.sinks import for_each_batch, run_sql_each_batch
from tillflow.streaming.trigger import AVAILABLE_NOW, AS_SOON_AS_POSSIBLE, Trigger


@pytest.fixture
def landing(tmp_path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(str(tmp_path / "landing"))


@pytest.fixture
def log(spark, tmp_path) -> MessageLog:
    return MessageLog(spark, str(tmp_path / "log"))


def read_invoice_numbers(spark, table: str, column: str = "InvoiceNumber") -> str:
    return "".join(
        sorted(row[0] for row in read_table(spark, table).select(column).collect())
    )


@pytest.mark.parametrize(
    ("job", "interval"),
    [
        (invoice_files.start_invoice_lines, "20 seconds"),
        (invoice_files.start_bronze, "20 seconds"),
        (invoice_files.start_silver, "20 seconds"),
        (topic_ingest.start_topic_append, "10 seconds"),
        (topic_ingest.start_topic_upsert, "10 seconds"),
    ],
)
def test_jobs_run_until_stopped_by_default(job, interval):
    assert inspect.signature(job).parameters["trigger"].default == Trigger(
        "stream", interval
    )


def test_word_counts_update_while_stream_runs(spark, landing, checkpoint, table):
    query = word_count.start_word_count(spark, landing, checkpoint, table)
    for text, counts in (
        ("b a. b", [("b", 2), ("a", 1)]),
        ("A a", [("a", 3), ("b", 2)]),
    ):
        write_landing_file(landing.path, text)
        query.processAllAvailable()
        assert_rows(read_table(spark, table), *counts)
    query.stop()

    delete_checkpoint_commit(checkpoint, 1)
    word_count.start_word_count(
        spark, landing, checkpoint, table, AVAILABLE_NOW
    ).awaitTermination()
    assert_rows(read_table(spark, table), ("a", 3), ("b", 2))


def test_line_items_are_written_exactly_once_after_crash(
    spark, landing, checkpoint, table
):
    def run_job(checkpoint_dir: str) -> None:
        invoice_files.start_invoice_lines(
            spark, landing, checkpoint_dir, table, AVAILABLE_NOW
        ).awaitTermination()

    write_landing_file(landing.path, invoice("A", items=2))
    run_job(checkpoint)
    delete_checkpoint_commit(checkpoint, 0)
    write_landing_file(landing.path, invoice("B"))
    for _ in range(2):
        run_job(checkpoint)
    assert read_invoice_numbers(spark, table) == "AAB"
    with pytest.raises(ValueError, match="not written under"):
        run_job(f"{checkpoint}-other")


def test_files_are_ingested_regardless_of_age(spark, landing, checkpoint, table):
    for number, days_old in (("A", -400), ("B", 0), ("C", 9000)):
        mtime = time.time() - days_old * 86_400
        os.utime(write_landing_file(landing.path, invoice(number)), (mtime, mtime))
        invoice_files.start_bronze(
            spark, landing, checkpoint, table, AVAILABLE_NOW
        ).awaitTermination()
    assert read_invoice_numbers(spark, table) == "ABC"


@pytest.mark.parametrize(
    ("clean_up", "left", "archived"),
    [("off", 3, 0), ("delete", 1, 0), ("archive", 1, 2)],
)
def test_consumed_files_are_cleaned_up(
    spark, tmp_path, table, clean_up, left, archived
):
    landing_dir = tmp_path / "with space"
    archive_dir = tmp_path / "archive"
    landing = Landing(
        str(landing_dir), clean_up, str(archive_dir) if archived else None, max_files=1
    )
    for number in "ABC":
        write_landing_file(landing_dir, invoice(number))
    with default_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        query = invoice_files.start_bronze(
            spark, landing, str(tmp_path / "progress"), table, AVAILABLE_NOW
        )
    query.awaitTermination()
    assert read_invoice_numbers(spark, table) == "ABC"
    assert [len(list(path.rglob("*.txt"))) for path in (landing_dir, archive_dir)] == [
        left,
        archived,
    ]
    if archived:
        invoice_files.rebuild_bronze(spark, landing, f"{table}_again")
        assert read_invoice_numbers(spark, f"{table}_again") == "ABC"


def test_silver_refuses_to_reprocess_rebuilt_bronze_table(
    spark, tmp_path, checkpoint, table
):
    landing = Landing(str(tmp_path / "in"), "archive", str(tmp_path / "archive"))
    bronze = f"{table}_bronze"
    silver_checkpoint = f"{checkpoint}/silver"
    write_landing_file(landing.path, invoice("A"), invoice("B"))
    _, silver_query = invoice_files.start_medallion(
        spark, landing, checkpoint, bronze, table, AVAILABLE_NOW
    )
    silver_query.awaitTermination()
    invoice_files.rebuild_bronze(spark, landing, bronze)
    with pytest.raises(ValueError, match="was replaced"):
        invoice_files.start_silver(
            spark, silver_checkpoint, bronze, table, AVAILABLE_NOW
        )
    invoice_files.start_silver(
        spark, f"{silver_checkpoint}2", bronze, f"{table}2", AVAILABLE_NOW
    ).awaitTermination()
    assert (
        read_invoice_numbers(spark, table)
        == read_invoice_numbers(spark, f"{table}2")
        == "AB"
    )


def test_bronze_and_silver_stop_and_restart_independently(
    spark, landing, checkpoint, table
):
    bronze = f"{table}_bronze"
    invoice_files.start_medallion(
        spark, landing, checkpoint, bronze, table, AS_SOON_AS_POSSIBLE
    )
    write_landing_file(landing.path, invoice("A"))
    find_query(spark, "bronze-ingestion").processAllAvailable()
    stop_query(spark, "silver-ingestion")
    write_landing_file(landing.path, invoice("B", items=2))
    stop_query(spark, "bronze-ingestion")
    assert (
        read_invoice_numbers(spark, bronze),
        read_invoice_numbers(spark, table),
    ) == ("AB", "A")

    silver_query = invoice_files.start_silver(
        spark, f"{checkpoint}/silver", bronze, table, AVAILABLE_NOW
    )
    silver_query.awaitTermination()
    assert read_invoice_numbers(spark, table) == "ABB"
    with pytest.raises(LookupError):
        stop_query(spark, "bronze-ingestion")


def test_publisher_duplicates_messages_only_after_crash(
    spark, landing, log, checkpoint
):
    def publish() -> list[bytes]:
        query = start_file_publisher(
            spark, landing, log, checkpoint, "StoreID = 'S1'", trigger=AVAILABLE_NOW
        )
        query.awaitTermination()
        return [row.key for row in log.read("invoices").collect()]

    write_landing_file(
        landing.path,
        invoice("A"),
        invoice("B", StoreID="s1"),
        invoice("C", StoreID=None),
    )
    assert publish() == publish() == [b"S1"]
    delete_checkpoint_commit(checkpoint, 0)
    assert publish() == [b"S1", b"S1"]


@pytest.mark.parametrize(
    ("cap", "sizes"),
    [({}, [100, 100, 30]), ({"max_messages": 50}, [50, 50, 50, 50, 30])],
)
def test_micro_batches_respect_max_messages(spark, log, checkpoint, table, cap, sizes):
    log.append(
        messages(spark, *(message(n, invoice("A")) for n in range(230))), "invoices"
    )
    options = {"trigger": AVAILABLE_NOW, "record_origin": True, **cap}
    topic_ingest.start_topic_append(
        log, checkpoint, table, **options
    ).awaitTermination()
    assert_rows(read_table(spark, table).groupBy("batch_no").count(), *enumerate(sizes))


def make_decoded_messages(spark, *rows: tuple):
    return decode_messages(messages(spark, *rows)).select(*BRONZE_MESSAGE_COLUMNS)


def test_silver_receives_only_messages_inserted_by_merge(spark, table):
    bronze = MessageTable(spark, table)
    silver = f"{table}_silver"
    for batch_id, numbers in enumerate(("AA", "AB")):
        rows = (
            message(n, invoice(number), minute=batch_id)
            for n, number in enumerate(numbers)
        )
        bronze.merge(make_decoded_messages(spark, *rows), Batch("w", batch_id))
        for _ in range(2):
            bronze.refresh_silver(silver)
    assert read_invoice_numbers(spark, silver) == "AB"
    assert_rows(
        read_table(spark, table).select("timestamp").distinct(),
        (minutes_after_noon(1),),
    )


def test_replayed_merge_does_not_rewrite_files(spark, table):
    bronze = MessageTable(spark, table)
    source_df = make_decoded_messages(
        spark, message(0, invoice("A")), message(1, None, key=None)
    )
    bronze.merge(source_df, Batch("first"))
    files = set(bronze.read().inputFiles())
    bronze.merge(source_df, Batch("again"))
    assert set(bronze.read().inputFiles()) == files
    assert_rows(bronze.read()["key", "value.InvoiceNumber"], ("S1", "A"), (None, None))


@pytest.mark.parametrize(("broadcast", "filtered"), [(100, 100), (0, 100), (0, 0)])
def test_merge_rewrites_large_files_only_when_changed(
    spark, table, monkeypatch, broadcast, filtered
):
    def make_source(*numbers_and_minutes: tuple[str, int]):
        return make_decoded_messages(
            spark,
            *(
                message(0, invoice(n), minute=minute)
                for n, minute in numbers_and_minutes
            ),
        )

    monkeypatch.setattr("tillflow.storage.partitioned.SMALL_FILE_BYTES", 0)
    monkeypatch.setattr("tillflow.jobs.message_table.MAX_BROADCAST_DIGESTS", broadcast)
    monkeypatch.setattr("tillflow.jobs.message_table.MAX_FILTER_DIGESTS", filtered)
    bronze = MessageTable(spark, table)
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        bronze.load_history(make_source(("A", 5), ("A", 6), ("B", 5)))
        bronze.merge(make_source(("C", 5), ("D", 5)), Batch("w +/", 0))
    files = bronze.read().inputFiles()
    bronze.merge(make_source(("A", 1), ("C", 1), ("D", 9), ("E", 1)), Batch("w +/", 1))

    merged_df = bronze.read()
    actual_df = merged_df.select(
        "value.InvoiceNumber", "timestamp", F.input_file_name().isin(files)
    )
    changed_rows = [
        (n, minutes_after_noon(minute), False)
        for n, minute in zip("AADE", (1, 1, 9, 1), strict=True)
    ]
    assert_rows(
        actual_df,
        ("B", minutes_after_noon(5), True),
        ("C", minutes_after_noon(5), True),
        *changed_rows,
    )


def test_small_merges_compact_to_one_file_per_date(spark, table):
    bronze = MessageTable(spark, table)
    for batch_id, number in enumerate("ABC"):
        bronze.merge(
            make_decoded_messages(spark, message(batch_id, invoice(number))),
            Batch("w", batch_id),
        )
    assert read_invoice_numbers(spark, table, "value.InvoiceNumber") == "ABC"
    assert len(bronze.read().inputFiles()) == 1


def test_transactional_merge_deduplicates_source(spark, table, monkeypatch):
    sources = []
    original_init = MergeIntoWriter.__init__

    def capture_source(writer, df, *args):
        sources.append(df)
        original_init(writer, df, *args)

    monkeypatch.setattr(MergeIntoWriter, "__init__", capture_source)
    monkeypatch.setattr(MergeIntoWriter, "merge", lambda _: None)
    duplicates_df = make_decoded_messages(
        spark, *(message(n, invoice("A"), key=None, minute=-n) for n in range(3))
    )
    MergeIntoTable(table).merge(duplicates_df, Batch("w"))
    assert spark.table(table).dtypes == sources[0].dtypes == duplicates_df.dtypes
    assert_rows(sources[0]["key", "timestamp"], (None, minutes_after_noon(0)))


def test_custom_sql_reads_each_micro_batch_as_temp_view(
    spark, landing, checkpoint, table
):
    spark.sql(f"CREATE TABLE {table} (InvoiceNumber string)")
    statement = (
        f"INSERT INTO {table} SELECT InvoiceNumber FROM landed EXCEPT TABLE {table}"
    )
    for numbers in ("AA", "AB"):
        write_landing_file(landing.path, *map(invoice, numbers))
        invoices = landing.json_lines(spark, streaming=True)
        run_sql_each_batch(
            invoices, "landed", statement, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert read_invoice_numbers(spark, table) == "AB"
    assert not spark.catalog.tableExists("landed")


def test_fan_out_recovers_from_partial_write(spark, tmp_path, table, monkeypatch):
    source = InputStream(spark, tmp_path / "feed", MESSAGE)
    original_append = ParquetTable.append
    source.add(
        message(0, invoice("A", 2, DeliveryAddress={})), message(1, invoice(None))
    )
    tables = [f"{table}_{suffix}" for suffix in ("headers", "addresses", "lines")]

    def run_and_count_rows() -> list[int]:
        query = routing.start_fan_out(
            source.stream, *tables, str(tmp_path / "progress"), AVAILABLE_NOW
        )
        query.awaitTermination()
        return [read_table(spark, name).count() for name in tables]

    def fail_on_lines_table(target, df, batch):
        assert target.name != tables[2], "the disk is full"
        original_append(target, df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk"
    ):
        patch.setattr(ParquetTable, "append", fail_on_lines_table)
        run_and_count_rows()
    assert run_and_count_rows() == [1, 1, 2]


def test_new_checkpoint_cannot_double_count_deliveries(
    spark, tmp_path, checkpoint, table
):
    source = InputStream(spark, tmp_path / "feed", MESSAGE)
    source.add(message(0, invoice("A")))
    corrections.start_current_invoices(
        source.stream, table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    with pytest.raises(ValueError, match="not written under"):
        corrections.start_current_invoices(
            source.stream, table, f"{checkpoint}-other", AVAILABLE_NOW
        )


def test_expired_deduplication_state_is_evicted(spark, tmp_path, checkpoint, table):
    source = InputStream(spark, tmp_path / "feed", MESSAGE)
    for offset, (number, minute) in enumerate([("A", 0), ("A", 60), ("B", 121)]):
        source.add(message(offset, invoice(number), minute=minute))
        routing.start_resend_filter(
            source.stream, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert read_invoice_numbers(spark, table, "value.InvoiceNumber") == "AB"
    assert BatchFiles(spark, f"{checkpoint}/recent", "seen bigint").read().count() == 1


@pytest.mark.parametrize("cuts", [(), (1,), (2,), (1, 2)])
def test_resends_from_lagging_partition_are_deduplicated(
    spark, tmp_path, checkpoint, table, cuts
):
    source = InputStream(spark, tmp_path / "feed", MESSAGE)
    input_rows = [
        message(0, invoice("A")),
        message(0, invoice("B"), minute=180, partition=1),
        message(1, invoice("A"), minute=30),
    ]
    for start, end in pairwise([0, *cuts, 3]):
        source.add(*input_rows[start:end])
        routing.start_resend_filter(
            source.stream, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert read_invoice_numbers(spark, table, "value.InvoiceNumber") == "AB"


def test_extreme_amounts_are_summed_and_retracted_exactly(
    spark, tmp_path, checkpoint, table
):
    source = InputStream(
        spark,
        tmp_path / "feed",
        "row_id bigint, ingested_at timestamp, line_text string",
    )
    invoices = decode_lines(source.stream).select("row_id", "ingested_at", "invoice.*")
    totals = []
    for row_id, (number, amount) in enumerate([("A", 1e-13), ("B", 1e25), ("B", 0.0)]):
        source.add((row_id, minutes_after_noon(0), invoice(number, TotalAmount=amount)))
        gold.start_daily_store_taxes(
            invoices, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        totals += [row.total_amount for row in read_table(spark, table).collect()]
    assert totals == [1e-13, 1e25, 1e-13]


def test_simulated_drops_match_real_watermark(spark, tmp_path, checkpoint):
    event_minutes = [0, 1, -40, 2, 300, 3, 4, 270, 271, 5]
    payloads = (
        invoice("A", CreatedTime=int(minutes_after_noon(minute).timestamp()) * 1000)
        for minute in event_minutes
    )
    input_rows = [
        message(n, payload, minute=n, partition=n % 2)
        for n, payload in enumerate(payloads)
    ]
    source = InputStream(spark, tmp_path / "feed", MESSAGE)
    output_rows = []
    invoices = extract_topic_invoices(source.stream).withColumn(
        "sold_at", event_timestamp()
    )
    watermarked_df = invoices.withWatermark("sold_at", "30 minutes").dropDuplicates(
        ["offset", "sold_at"]
    )
    query = for_each_batch(
        watermarked_df,
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        checkpoint,
        AS_SOON_AS_POSSIBLE,
    )
    for batch in batched(input_rows, 2):
        source.add(*batch)
        query.processAllAvailable()
    [report] = simulate_watermark_drops(
        messages(spark, *input_rows), [30], batch_messages=2
    ).collect()
    assert report.late_invoices == len(input_rows) - len(output_rows) == 4


def test_closed_hourly_windows_are_evicted_from_state(
    spark, tmp_path, checkpoint, table
):
    schema = "ingested_at timestamp, StoreID string, TotalAmount double"
    source = InputStream(spark, tmp_path / "feed", schema)
    source.add(
        *((minutes_after_noon(minute), "S1", 2.0) for minute in (0, 59, 60, 129))
    )
    query = gold.start_closed_hours(source.stream, table, checkpoint, AVAILABLE_NOW)
    query.awaitTermination()
    assert_rows(read_table(spark, table), ("S1", minutes_after_noon(0), 2, 4.0))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_duplicates_outside_time_range_do_not_cause_join_explosion(
    spark, tmp_path, checkpoint, table
):
    num_copies = 150_000
    payload = invoice("A", items=0)
    line_schema = (
        "file_id bigint, line_no bigint, landed_at timestamp, line_text string"
    )
    topic_source = InputStream(spark, tmp_path / "t", MESSAGE)
    file_source = InputStream(spark, tmp_path / "f", line_schema)
    copy_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_copies)))
    topic_source.add_frame(
        messages(spark, message(0, payload, minute=2)).withColumn("offset", copy_ids)
    )
    early_line_df = make_df(spark, line_schema, (1, 0, minutes_after_noon(1), payload))
    file_source.add_frame(early_line_df.withColumn("line_no", copy_ids))
    query = start_file_confirmation(
        topic_source.stream, file_source.stream, table, checkpoint, AVAILABLE_NOW
    )
    assert query.awaitTermination(120)
    assert_rows(read_table(spark, table).groupBy("file_id").count(), (None, num_copies))
