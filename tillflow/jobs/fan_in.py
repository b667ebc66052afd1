"""Merge invoices from the file feed and the topic into one deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import content_digest
from tillflow.functions.times import date_to_micros_sql, sale_date
from tillflow.operators.invoices import decode_lines
from tillflow.operators.messages import extract_topic_invoices
from tillflow.operators.ranking import first_per_key
from tillflow.schemas import INVOICE_FIELDS
from tillflow.storage.batch import Batch
from tillflow.storage.keyed import KeyedTable
from tillflow.storage.partitioned import partition_by_time
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import EVERY_20_SECONDS, Trigger

_SOURCE_FLAGS = ("in_files", "in_topic")


def start_fan_in(
    messages: DataFrame,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Deduplicate invoices by content, tracking ``in_files``, ``in_topic`` and ``first_seen``.

    Invoices without a number are dropped. One query reads the union of both feeds, so an idle feed
    does not block the other. The merge only sets flags and keeps the earliest timestamp, which
    makes it idempotent and order-independent.
    """
    spark = messages.sparkSession
    dedup_keys = {"_sale_date": sale_date(), "_digest": content_digest(*INVOICE_FIELDS)}
    file_invoices = decode_lines(lines).selectExpr(
        "invoice.*", "true AS in_files", "false AS in_topic", "landed_at AS first_seen"
    )
    topic_invoices = extract_topic_invoices(messages).selectExpr(
        *INVOICE_FIELDS, "false", "true", "timestamp"
    )
    combined = (
        file_invoices.union(topic_invoices)
        .filter("InvoiceNumber IS NOT NULL")
        .withColumns(dedup_keys)
    )
    by_day = partition_by_time(spark, date_to_micros_sql("_sale_date"))
    invoices_table = KeyedTable(spark, table, combined.schema, list(dedup_keys), by_day)
    update_exprs = {flag: f"stored.{flag} OR incoming.{flag}" for flag in _SOURCE_FLAGS}
    update_exprs["first_seen"] = "least(stored.first_seen, incoming.first_seen)"

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flag_aggs = {flag: F.bool_or(flag) for flag in _SOURCE_FLAGS}
        invoices_table.merge(
            first_per_key(batch_df, list(dedup_keys), ["first_seen"], **flag_aggs),
            batch,
            update_exprs,
        )

    return for_each_batch(combined, process_batch, checkpoint, trigger)
