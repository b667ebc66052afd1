"""Plans that route the recorded feeds into accepted, rejected, late and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs.fan_in import start_fan_in
from tillflow.jobs.invoice_files import BRONZE_TABLE
from tillflow.jobs.routing import (
    start_dead_letter_retry,
    start_dead_letters,
    start_fan_out,
    start_late_routing,
    start_quarantine,
    start_resend_filter,
)
from tillflow.jobs.topic_ingest import MESSAGE_TABLE
from tillflow.plans.replay import Replay, TwoRuns, run_two_feed_job_to_table
from tillflow.sources.recording import Recording
from tillflow.streaming.trigger import AVAILABLE_NOW


def invoice_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined file lines with their source position and rejection reason."""
    with Replay(spark) as replay:
        tables = replay.table(BRONZE_TABLE), replay.table("quarantine")
        replay.play(
            TwoRuns(spark, data_dir).invoice_file_lines(),
            lambda lines: start_quarantine(
                lines, *tables, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        return replay.read("quarantine")


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages with their raw bytes and rejection reason."""
    with Replay(spark) as replay:
        tables = replay.table(MESSAGE_TABLE), replay.table("dead_letters")
        replay.play(
            TwoRuns(spark, data_dir).messages(),
            lambda messages: start_dead_letters(
                messages, *tables, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        return replay.read("dead_letters").drop("topic", "timestamp")


def topic_dead_letter_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry dead letters with relaxed validation and report whether each was written to bronze."""
    messages = Recording(spark, data_dir, streaming=True).messages()
    with Replay(spark) as replay:
        bronze_table = replay.table(MESSAGE_TABLE)
        dlq_table = replay.table("dead_letters")
        replay.finish(
            start_dead_letters(
                messages, bronze_table, dlq_table, replay.checkpoint(), AVAILABLE_NOW
            )
        )
        retry_table = replay.table("retries")
        checkpoint = replay.checkpoint("retry")
        replay.finish(
            start_dead_letter_retry(
                spark, dlq_table, bronze_table, retry_table, checkpoint, AVAILABLE_NOW
            )
        )
        return replay.read("retries")


def topic_fan_out_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice header joined to its aggregates from the address and line tables."""
    join_keys = ["partition", "offset"]
    with Replay(spark) as replay:
        tables = [replay.table(name) for name in ("headers", "addresses", "lines")]
        replay.play(
            TwoRuns(spark, data_dir).messages(),
            lambda messages: start_fan_out(
                messages, *tables, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        addresses = replay.read("addresses").groupBy(join_keys)
        lines = replay.read("lines").groupBy(join_keys)
        address_stats = addresses.agg(
            F.expr("count(*) AS addresses"), F.expr("max(City) AS City")
        )
        line_stats = lines.agg(
            F.expr("count(*) AS items"), F.expr("sum(TotalValue) AS value")
        )
        return (
            replay.read("headers")
            .join(address_stats, join_keys, "left")
            .join(line_stats, join_keys, "left")
            .selectExpr(
                *join_keys,
                "InvoiceNumber",
                "StoreID",
                "nvl(addresses, 0) AS address_rows",
                "City",
                "nvl(items, 0) AS line_rows",
                "nvl(value, 0) AS line_value",
            )
        )


def files_topic_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct invoices from the files and topic, with source flags and first-seen time."""
    return run_two_feed_job_to_table(start_fan_in, TwoRuns(spark, data_dir))


def stream_late_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that arrived over 30 minutes behind their partition's latest event time."""
    with Replay(spark) as replay:
        tables = replay.table("timely_invoices"), replay.table("late_invoices")
        replay.play(
            TwoRuns(spark, data_dir, in_order=True).messages_in_offset_order(),
            lambda messages: start_late_routing(
                messages, *tables, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        output_columns = (
            "partition",
            "offset",
            "InvoiceNumber",
            "StoreID",
            "CreatedTime",
            "behind_ms",
        )
        return replay.read("late_invoices").select(*output_columns)


def stream_suppress_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages stored after dropping those with a duplicate in the preceding hour."""
    with Replay(spark) as replay:
        table = replay.table(MESSAGE_TABLE)
        replay.play(
            TwoRuns(spark, data_dir, in_order=True).messages(),
            lambda messages: start_resend_filter(
                messages, table, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        bronze_df = replay.read(MESSAGE_TABLE)
        return bronze_df.select(
            "partition", "offset", "key", "timestamp", "value.InvoiceNumber"
        )
