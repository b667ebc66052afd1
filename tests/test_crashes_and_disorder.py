"""Test that streaming jobs produce the same tables regardless of batching, ordering and retries.

Each job receives its input in three batches and crashes after every write in the first and last
batch. Frequent keys are treated as hot keys.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.making import InputStream
from tillflow.analytics import sketches
from tillflow.functions.invoices import line_count
from tillflow.functions.times import timestamp_literal
from tillflow.jobs import activity, corrections, gold, routing, word_count
from tillflow.jobs.confirmation import start_file_confirmation
from tillflow.jobs.fan_in import start_fan_in
from tillflow.jobs.invoice_files import (
    load_bronze_history,
    start_insert_new_invoices,
    start_bronze_with_row_ids,
)
from tillflow.jobs.message_table import MessageTable
from tillflow.jobs.topic_ingest import start_topic_upsert
from tillflow.operators import sequences
from tillflow.operators.messages import spread_value
from tillflow.plans import (
    alerts_sql,
    corrections_sql,
    gold_sql,
    invoice_files_sql,
    routing_sql,
    topics_sql,
    words_sql,
)
from tillflow.plans.feeds_sql import FILE_LINES, INVOICE_COLUMNS, MESSAGES
from tillflow.plans.replay import split_offsets_at_timestamp
from tillflow.sources.recording import Recording
from tillflow.storage.batch import Batch
from tillflow.storage.batch_files import BatchFiles
from tillflow.storage.partitioned import KEY_DIGITS_CONF_KEY, PartitionedTable
from tillflow.storage.reading import read_table
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import AVAILABLE_NOW

NUM_BATCHES = 3


class Crash(Exception):
    pass


@pytest.fixture(scope="module", autouse=True)
def crash_after_every_write():
    def inject_crash(write):
        def write_and_crash(table, *arguments):
            batch = arguments[-1]
            is_new = (
                isinstance(batch, Batch)
                and batch.writer != "history"
                and not table.has(batch)
            )
            write(table, *arguments)
            if is_new and batch.number % 2 == 0:
                raise Crash

        return write_and_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchFiles, "append", inject_crash(BatchFiles.append))
        patch.setattr(BatchFiles, "replace", inject_crash(BatchFiles.replace))
        patch.setattr(
            PartitionedTable, "rewrite", inject_crash(PartitionedTable.rewrite)
        )
        patch.setattr(sequences, "LEAST_SLICE_ROWS", 1)
        yield


def split_randomly(rows: DataFrame) -> list[DataFrame]:
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_BATCHES))
    return [rows.filter(bucket == batch_id) for batch_id in range(NUM_BATCHES)]


def split_by_column(column: str, rows: DataFrame) -> list[DataFrame]:
    """Split at timestamps where edge cases cluster, so adjacent rows land in different batches."""
    before_first, before_second = (
        F.col(column) < timestamp_literal(ts)
        for ts in ("2025-03-08 12:00", "2025-03-13")
    )
    return [
        rows.filter(before_first),
        rows.filter(before_second & ~before_first),
        rows.filter(~before_second),
    ]


def split_by_offset(messages: DataFrame) -> list[DataFrame]:
    first_df, remaining_df = split_offsets_at_timestamp(messages, "2025-03-08 12:00")
    return [first_df, *split_offsets_at_timestamp(remaining_df, "2025-03-13")]


class StubBroker(NamedTuple):
    messages: DataFrame

    def consume(self, topic, write_batch, checkpoint, trigger, *_):
        return for_each_batch(self.messages, write_batch, checkpoint, trigger)


def upsert(feeds: Recording, messages, table, checkpoint, trigger):
    target = MessageTable(messages.sparkSession, table)
    target.load_history(feeds.bronze_messages())
    return start_topic_upsert(StubBroker(messages), checkpoint, target, trigger=trigger)


def insert_new(feeds: Recording, lines, table, checkpoint, trigger):
    load_bronze_history(feeds.bronze_invoices(), table)
    return start_insert_new_invoices(lines, checkpoint, table, trigger)


def customer_totals(feeds: Recording, *arguments):
    return gold.start_customer_totals(feeds.bronze_invoices(), *arguments)


def numbered_bronze(_, lines, table, checkpoint, trigger):
    return start_bronze_with_row_ids(lines, checkpoint, table, trigger)


def retried_letters(_, messages, table, checkpoint, trigger):
    bronze_table = f"{table}_other"
    dlq_table = f"{table}_letters"
    routing.start_dead_letters(
        messages, bronze_table, dlq_table, checkpoint, trigger
    ).awaitTermination()
    retry_args = dlq_table, bronze_table, table, f"{checkpoint}-retry", trigger
    return routing.start_dead_letter_retry(messages.sparkSession, *retry_args)


def make_two_stream_job(job: Callable) -> Callable:
    def start(_, union_df, *arguments):
        return job(
            union_df.filter("offset IS NOT NULL"),
            union_df.filter("offset IS NULL"),
            *arguments,
        )

    return start


def alone(job: Callable) -> Callable:
    return lambda _, *arguments: job(*arguments)


def make_second_table_job(job: Callable) -> Callable:
    """Adapt a job that writes two tables. The first table is checked against ``other_sql``."""
    return lambda _, stream, table, *rest: job(stream, f"{table}_other", table, *rest)


def both_feeds(feeds: Recording) -> list[DataFrame]:
    return split_randomly(
        feeds.messages().unionByName(feeds.invoice_file_lines(), True)
    )


def shown(*columns: str) -> Callable:
    return lambda rows: rows.selectExpr(*columns)


def inserted(rows: DataFrame) -> DataFrame:
    columns = (
        "InvoiceNumber",
        "file_id",
        "line_no",
        "CreatedTime",
        "StoreID",
        "TotalAmount",
    )
    return rows.filter("file_id IS NOT NULL").select(
        *columns, line_count().alias("line_count")
    )


ACCEPTED_LINES_SQL = f"""
SELECT {INVOICE_COLUMNS}
FROM {FILE_LINES} ANTI JOIN ({routing_sql.QUARANTINED_LINES}) USING (file_id, line_no)
WHERE NOT blank
"""
NUMBERED_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY landed_at, file_id, line_no) AS row_id, {INVOICE_COLUMNS}
FROM {FILE_LINES} WHERE NOT blank
"""
BRONZE_MESSAGE_PROJECTION = 'key, invoice AS value, topic, "timestamp"'
STORE_ID_FROM_KEY_EXPR = (
    "struct_update(invoice, StoreID := if(key != StoreID, key, StoreID))"
)
WORDS_WITH_TOTAL_SQL = f"""
SELECT words, count AS estimated_count, (sum(count) OVER ())::BIGINT AS total_words
FROM ({words_sql.WORD_COUNTS}) QUALIFY count * 1000 >= total_words
"""


def build_accepted_messages_sql(
    rejected_sql: str, columns: str = BRONZE_MESSAGE_PROJECTION
) -> str:
    return f'SELECT {columns} FROM {MESSAGES} ANTI JOIN ({rejected_sql}) USING ("partition", "offset")'


class JobCase(NamedTuple):
    start: Callable
    deliveries: Callable[[Recording], list[DataFrame]]
    sql: str
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows
    other_sql: str | None = None


def topic(feeds):
    return split_randomly(feeds.messages())


def bronze(feeds):
    return split_randomly(feeds.bronze_invoices())


def files(feeds):
    return split_randomly(feeds.invoice_file_lines())


CASES = {
    "message_upsert": JobCase(upsert, topic, topics_sql.MERGED_MESSAGES, spread_value),
    "version_history": JobCase(
        alone(corrections.start_version_history),
        topic,
        corrections_sql.INVOICE_VERSIONS,
    ),
    "file_confirmation": JobCase(
        make_two_stream_job(start_file_confirmation),
        both_feeds,
        alerts_sql.FILE_CONFIRMATIONS,
    ),
    "fan_in": JobCase(
        make_two_stream_job(start_fan_in),
        both_feeds,
        routing_sql.INVOICES_OF_BOTH_ROUTES,
    ),
    "card_hops": JobCase(
        alone(activity.start_card_hop_alerts), bronze, alerts_sql.CARD_STORE_HOPS
    ),
    "customer_totals": JobCase(customer_totals, topic, gold_sql.CUSTOMER_TOTALS),
    "current_invoices": JobCase(
        alone(corrections.start_current_invoices),
        topic,
        corrections_sql.CURRENT_INVOICES,
    ),
    "corrected_silver": JobCase(
        alone(corrections.start_corrected_silver),
        files,
        corrections_sql.CURRENT_LINE_ITEMS,
    ),
    "store_windows": JobCase(
        alone(gold.start_store_windows), topic, gold_sql.STORE_WINDOWS
    ),
    "daily_taxes": JobCase(
        alone(gold.start_daily_store_taxes), bronze, gold_sql.DAILY_STORE_TAXES
    ),
    "top_items": JobCase(alone(gold.start_top_items), bronze, gold_sql.TOP_ITEMS),
    "payment_windows": JobCase(
        alone(gold.start_payment_windows),
        topic,
        gold_sql.PAYMENT_WINDOWS,
        gold.payment_shares,
    ),
    "till_sessions": JobCase(
        alone(activity.start_till_sessions),
        bronze,
        alerts_sql.TILL_SESSIONS,
        lambda rows: rows.withColumnsRenamed(
            {"started": "first_created", "ended": "last_created"}
        ),
    ),
    "store_silences": JobCase(
        alone(activity.start_store_activity),
        lambda feeds: split_randomly(feeds.messages(["invoices", "till_heartbeats"])),
        alerts_sql.STORE_SILENCES,
        activity.store_silences,
    ),
    "trending_words": JobCase(
        alone(word_count.start_trending_words),
        lambda feeds: split_randomly(feeds.text_files()),
        words_sql.TRENDING_WORDS,
    ),
    "frequent_words": JobCase(
        alone(sketches.start_frequent_words),
        lambda feeds: split_randomly(feeds.text_files()),
        WORDS_WITH_TOTAL_SQL,
        sketches.frequent_words,
    ),
    "word_count_log": JobCase(
        make_second_table_job(word_count.start_incremental_word_count),
        lambda feeds: [
            feeds.text_files().filter(f"unix_seconds(landed_at) DIV 86400 {day_filter}")
            for day_filter in ("< 20152", "BETWEEN 20152 AND 20155", "> 20155")
        ],
        words_sql.WORD_COUNT_CHANGES,
    ),
    "quarantine": JobCase(
        make_second_table_job(routing.start_quarantine),
        files,
        routing_sql.QUARANTINED_LINES,
        other_sql=ACCEPTED_LINES_SQL,
    ),
    "dead_letters": JobCase(
        make_second_table_job(routing.start_dead_letters),
        topic,
        routing_sql.DEAD_LETTERS,
        shown("* EXCEPT (topic, timestamp)"),
        build_accepted_messages_sql(routing_sql.DEAD_LETTERS),
    ),
    "retried_letters": JobCase(
        retried_letters,
        topic,
        routing_sql.RETRIED_DEAD_LETTERS,
        other_sql=build_accepted_messages_sql(
            f"SELECT * FROM ({routing_sql.RETRIED_DEAD_LETTERS}) WHERE NOT saved",
            BRONZE_MESSAGE_PROJECTION.replace("invoice", STORE_ID_FROM_KEY_EXPR),
        ),
    ),
    "late_routing": JobCase(
        make_second_table_job(routing.start_late_routing),
        lambda feeds: split_by_offset(feeds.messages()),
        routing_sql.LATE_INVOICES,
        shown(
            "partition",
            "offset",
            "InvoiceNumber",
            "StoreID",
            "CreatedTime",
            "behind_ms",
        ),
        build_accepted_messages_sql(
            routing_sql.LATE_INVOICES,
            f'"partition", "offset", "timestamp", {INVOICE_COLUMNS}',
        ),
    ),
    "resend_filter": JobCase(
        alone(routing.start_resend_filter),
        lambda feeds: split_by_column("timestamp", feeds.messages()),
        routing_sql.UNSUPPRESSED_MESSAGES,
        shown("partition", "offset", "key", "timestamp", "value.InvoiceNumber"),
    ),
    "numbered_bronze": JobCase(
        numbered_bronze,
        lambda feeds: split_by_column("landed_at", feeds.invoice_file_lines()),
        NUMBERED_LINES_SQL,
        shown("* EXCEPT (ingested_at)"),
    ),
    "insert_new": JobCase(
        insert_new,
        lambda feeds: split_by_column("landed_at", feeds.invoice_file_lines()),
        invoice_files_sql.NEW_INVOICES,
        inserted,
    ),
}


def run_with_restarts(start_query: Callable) -> int:
    """Restart a query after each simulated crash until it completes, and return the crash count."""
    for crash_count in range(10):
        try:
            start_query().awaitTermination()
            return crash_count
        except StreamingQueryException as exc:
            if Crash.__name__ not in str(exc):
                raise
    raise AssertionError("the job makes no progress")


@pytest.mark.parametrize("name", CASES)
def test_output_matches_reference_sql_after_crashes(
    name, recording, database, outcome, tmp_path_factory
):
    base_dir = tmp_path_factory.mktemp("crashes")

    def run_case(spark, name):
        spark.conf.set(KEY_DIGITS_CONF_KEY, "2")
        case = CASES[name]
        feeds = Recording(spark, recording)
        table = f"t_{uuid4().hex}"
        batches = case.deliveries(feeds)
        source = InputStream(spark, base_dir / name / "feed", batches[0].schema)
        start_query = partial(
            case.start,
            feeds,
            source.stream,
            table,
            str(base_dir / name / "progress"),
            AVAILABLE_NOW,
        )
        crash_count = 0
        for batch_df in batches:
            source.add_frame(batch_df)
            crash_count += run_with_restarts(start_query)
        other_result = case.other_sql and read_table(spark, f"{table}_other").toArrow()
        return (
            crash_count,
            case.present(read_table(spark, table)).toArrow(),
            other_result,
        )

    crash_count, result, other_result = outcome(run_case)
    assert crash_count >= 2
    assert_matches_sql(result, database, CASES[name].sql)
    if CASES[name].other_sql:
        assert_matches_sql(other_result, database, CASES[name].other_sql)
