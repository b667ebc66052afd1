"""Reconcile the invoice topic with the file feed, which should contain a copy of every invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import HOUR_MICROS, slot
from tillflow.operators.invoices import extract_file_invoices
from tillflow.operators.joins import composite_key, semi_join, salted_left_join
from tillflow.operators.messages import numbered_topic_invoices
from tillflow.schemas import (
    FILE_ARRIVAL_ORDER,
    MESSAGE_ARRIVAL_ORDER,
    prune_invoice_schema,
)
from tillflow.storage.batch import Batch
from tillflow.storage.keyed import KeyedTable, EventHistoryTable
from tillflow.storage.partitioned import partition_by_time
from tillflow.storage.scratch import measured
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import EVERY_20_SECONDS, Trigger

_MATCH_SCHEMA = """
    partition int, offset bigint, InvoiceNumber string, timestamp timestamp,
    file_id bigint, line_no bigint, landed_at timestamp
"""


def start_file_confirmation(
    messages: DataFrame,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
    within_micros: int = 12 * HOUR_MICROS,
) -> StreamingQuery:
    """Left join messages by invoice number to file lines that land up to ``within_micros`` later.

    A message is written immediately, with null file columns until a line matches. A watermarked
    outer join would delay those rows and drop data from a lagging feed; here the feeds may
    interleave in any order.

    Both feeds are stored in ``<table>_sightings``, in time buckets of ``within_micros``. A line is
    assigned to its own bucket and the previous one, so a message is compared only with the distinct
    landing times for its invoice number and bucket. The matching lines are then fetched with an
    equi-join, so the cost of heavily duplicated invoices is bounded by the number of output pairs.
    """
    spark = messages.sparkSession
    key_schema = prune_invoice_schema("InvoiceNumber")
    bucket_keys = ["stretch", "InvoiceNumber"]
    sent_micros = F.unix_micros("timestamp")
    landed_micros = F.unix_micros("landed_at")
    landing_bucket = slot(landed_micros, within_micros)
    join_condition = (composite_key(bucket_keys) == F.col("filed")) & (
        landed_micros - sent_micros
    ).between(0, within_micros)
    combined = messages.unionByName(lines, allowMissingColumns=True)

    def extract_events(df: DataFrame) -> DataFrame:
        topic_invoices = numbered_topic_invoices(
            df.filter("offset IS NOT NULL"), key_schema
        )
        file_invoices = extract_file_invoices(df.filter("offset IS NULL"), key_schema)
        return topic_invoices.withColumn(
            "stretch", slot(sent_micros, within_micros)
        ).unionByName(
            file_invoices.withColumn(
                "stretch", F.explode(F.array(landing_bucket - 1, landing_bucket))
            ),
            allowMissingColumns=True,
        )

    by_message_time = partition_by_time(spark, "unix_micros(timestamp)")
    matches_table = KeyedTable(
        spark, table, _MATCH_SCHEMA, MESSAGE_ARRIVAL_ORDER, by_message_time
    )
    by_bucket = partition_by_time(spark, f"stretch * {within_micros}")
    history_table = EventHistoryTable(
        spark, f"{table}_sightings", extract_events(combined).schema, by_bucket
    )

    def select_messages(df: DataFrame) -> DataFrame:
        return df.filter("offset IS NOT NULL").selectExpr(
            *bucket_keys, *MESSAGE_ARRIVAL_ORDER
        )

    def select_lines(df: DataFrame) -> DataFrame:
        return df.filter("offset IS NULL").selectExpr(*bucket_keys, *FILE_ARRIVAL_ORDER)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        events = extract_events(batch_df)
        with history_table.around(
            events, events.select(bucket_keys), events.columns
        ) as candidates:
            new_events = candidates.filter("is_new")
            stored_events = candidates.filter("NOT is_new")
            affected_messages = semi_join(
                select_messages(stored_events),
                select_lines(new_events).select(bucket_keys),
            )
            landing_times = (
                select_lines(candidates)
                .select(composite_key(bucket_keys).alias("filed"), "landed_at")
                .distinct()
            )
            with_landing_times = (
                select_messages(new_events)
                .union(affected_messages)
                .join(landing_times, join_condition, "left")
                .drop("filed")
            )
            with measured(with_landing_times):
                matches_table.put(
                    salted_left_join(
                        with_landing_times,
                        select_lines(candidates),
                        [*bucket_keys, "landed_at"],
                    ),
                    batch,
                )
            # Write the event history last, so a retry treats the same events as new.
            history_table.append_new(candidates, batch)

    return for_each_batch(combined, process_batch, checkpoint, trigger)
