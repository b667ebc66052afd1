"""Reports on topics and on the bronze message table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.invoices import content_digest
from tillflow.functions.times import MINUTE_MS, event_millis
from tillflow.operators.messages import extract_topic_invoices
from tillflow.operators.sequences import (
    OFFSET_SLICE_BITS,
    slice_by_offset,
    slice_hot_keys,
    with_max_before,
    with_row_number,
    with_sum_before,
)
from tillflow.schemas import MESSAGE_ARRIVAL_ORDER, prune_invoice_schema
from tillflow.storage.scratch import materialize

PARTITION = ["topic", "partition"]
WATERMARK_MINUTES = (1, 5, 30, 60, 6 * 60, 24 * 60, 7 * 24 * 60)


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Report size, offset gaps, out-of-order timestamps and key skew per topic partition."""
    volume_stats = (
        messages.groupBy(*PARTITION, "key")
        .agg(
            F.expr("count(*) AS sent"),
            F.expr("sum(nvl(octet_length(value), 0)) AS bytes"),
        )
        .groupBy(PARTITION)
        .agg(
            F.expr("sum(sent) AS messages"),
            F.expr("sum(bytes) AS value_bytes"),
            F.expr("sum(IF(key IS NULL, sent, 0)) AS null_keys"),
            F.expr("max(IF(key IS NULL, 0, sent)) AS top_key_messages"),
        )
    )
    return volume_stats.join(
        _compute_offset_order_stats(messages), PARTITION
    ).selectExpr(
        *PARTITION,
        "messages",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - (messages - 1) AS missing_offsets",
        "value_bytes",
        "null_keys",
        "out_of_order",
        "top_key_messages",
    )


def _compute_offset_order_stats(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and its number of out-of-order timestamps.

    Consecutive messages are compared within bounded offset slices and then across slice
    boundaries, so that no task sorts a whole partition.
    """
    slice_window = "OVER (PARTITION BY topic, partition, _slice ORDER BY offset)"
    partition_window = "OVER (PARTITION BY topic, partition ORDER BY _slice)"
    return (
        slice_by_offset(messages)
        .selectExpr("*", f"timestamp < lag(timestamp) {slice_window} AS falls")
        .groupBy(*PARTITION, "_slice")
        .agg(
            F.expr("min(offset) AS first_offset"),
            F.expr("max(offset) AS last_offset"),
            F.expr("min_by(timestamp, offset) AS first_time"),
            F.expr("max_by(timestamp, offset) AS last_time"),
            F.expr("count_if(falls) AS falls"),
        )
        .selectExpr(
            "*", f"first_time < lag(last_time) {partition_window} AS falls_at_border"
        )
        .groupBy(PARTITION)
        .agg(
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("sum(falls) + count_if(falls_at_border) AS out_of_order"),
        )
    )


def compute_consumer_lag(messages: DataFrame, consumed: DataFrame) -> DataFrame:
    """Compute consumer lag per partition: the pending message count and the oldest one's timestamp.

    ``consumed`` holds the ``partition`` and ``offset`` of the ingested messages. Offsets can have
    gaps, so pending messages are counted rather than derived by subtracting offsets.
    """
    max_offsets = materialize(
        consumed.groupBy("partition").agg(F.expr("max(offset) AS stored_offset"))
    )
    return (
        messages.join(max_offsets, "partition", "left")
        .selectExpr("*", "nvl(offset > stored_offset, true) AS waits")
        .groupBy("partition", "stored_offset")
        .agg(
            F.expr("max(offset) AS last_offset"),
            F.expr("count_if(waits) AS waiting"),
            F.expr("min(timestamp) FILTER (WHERE waits) AS oldest_waiting"),
        )
    )


def simulate_watermark_drops(
    messages: DataFrame,
    delay_minutes: Sequence[int] = WATERMARK_MINUTES,
    batch_messages: int = 100,
) -> DataFrame:
    """Report the count, revenue and share of invoices dropped as late for each watermark delay.

    The simulated stream reads messages in arrival order, ``batch_messages`` at a time. Its global
    watermark is the maximum event time of all earlier micro-batches minus the delay, so a single
    fast till clock advances it. Invoices at or before the watermark are dropped.
    """
    invoices = materialize(
        extract_topic_invoices(
            messages, prune_invoice_schema("CreatedTime", "TotalAmount")
        )
    )
    batched = materialize(
        with_row_number(invoices, [], MESSAGE_ARRIVAL_ORDER)
        .filter(event_millis().isNotNull())
        .selectExpr(
            "CreatedTime", "TotalAmount", f"(place - 1) div {batch_messages} AS batch"
        )
    )
    batch_max_times = batched.groupBy("batch").agg(F.expr("max(CreatedTime) AS newest"))
    sliced = batch_max_times.withColumn(
        "_slice", F.shiftright("batch", OFFSET_SLICE_BITS)
    )
    prior_max_times = with_max_before(sliced, [], ["batch"], F.col("newest"), "reached")
    joined = batched.join(prior_max_times, "batch")
    delays = sorted(set(delay_minutes))
    watermarks = (f"greatest(reached - {delay * MINUTE_MS}, 0)" for delay in delays)
    exceeded_count_sql = " + ".join(
        f"int(CreatedTime <= {watermark})" for watermark in watermarks
    )
    return (
        joined.groupBy(F.expr(f"{exceeded_count_sql} AS exceeded"))
        .agg(F.expr("count(*) AS count"), F.expr("sum(TotalAmount) AS amount"))
        .select(
            "*", F.posexplode(F.lit(delays)).alias("shorter_delays", "delay_minutes")
        )
        .groupBy("delay_minutes")
        .agg(
            F.expr("sum(count) AS invoices"),
            F.expr("sum(IF(exceeded > shorter_delays, count, 0)) AS late_invoices"),
            F.expr(
                "nvl(sum(IF(exceeded > shorter_delays, amount, 0)), 0) AS late_revenue"
            ),
        )
        .withColumn("late_share", F.expr("late_invoices / invoices"))
    )


def preview_merge(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the rows per key that merging decoded messages into ``target`` would insert or update."""

    def select_digests(df: DataFrame, is_stored: bool) -> DataFrame:
        digest = content_digest("value").alias("digest")
        return df.select("key", digest, F.lit(is_stored).alias("is_stored"))

    return (
        select_digests(source, False)
        .unionByName(select_digests(target, True))
        .groupBy("key", "digest")
        .agg(
            F.expr("count_if(NOT is_stored) AS sent"),
            F.expr("count_if(is_stored) AS held"),
        )
        .groupBy("key")
        .agg(
            F.expr("sum(sent) AS messages"),
            F.expr("sum(sent) - count_if(sent > 0) AS repeated_messages"),
            F.expr("count_if(held = 0) AS inserted_rows"),
            F.expr("sum(IF(sent > 0, held, 0)) AS updated_rows"),
            F.expr("sum(IF(sent = 0, held, 0)) AS untouched_rows"),
        )
    )


def rank_by_recency(messages: DataFrame) -> DataFrame:
    """Rank messages from newest to oldest. ``position`` is 1 plus the number of later messages.

    Ranks are computed over slices of the distinct timestamps, which avoids a global window that
    would process the whole table in one task.
    """
    counts = materialize(messages.groupBy("timestamp").count())
    sliced = slice_hot_keys(
        counts.selectExpr("*", "-unix_micros(timestamp) AS age"), [], ["age"]
    )
    cumulative_counts = with_sum_before(sliced, [], ["age"], F.col("count"), "later")
    ranks = cumulative_counts.selectExpr("timestamp", "later + 1 AS position")
    # Also sort by input partition ID so rows with the same timestamp can be spread across tasks.
    return (
        messages.withColumn("_split", F.spark_partition_id())
        .join(ranks, "timestamp")
        .orderBy("position", "_split")
        .select("position", *messages.columns)
    )
