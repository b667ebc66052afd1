"""Plans that ingest the recorded invoice topic into bronze message tables."""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.analytics.topics import (
    compute_consumer_lag,
    preview_merge,
    rank_by_recency,
    compute_partition_health,
    simulate_watermark_drops,
)
from tillflow.functions.invoices import content_digest
from tillflow.jobs.message_table import MessageTable
from tillflow.jobs.topic_ingest import (
    MAX_MESSAGES,
    MESSAGE_TABLE,
    start_topic_append,
    start_topic_sql,
    start_topic_upsert,
)
from tillflow.operators.messages import decode_messages, spread_value
from tillflow.plans.replay import RecordedTopics, Replay, TwoRuns
from tillflow.schemas import INVOICE
from tillflow.sources.broker import INVOICE_TOPIC, Broker
from tillflow.sources.recording import Recording
from tillflow.storage.batch import Batch
from tillflow.storage.scratch import materialize
from tillflow.streaming.trigger import AVAILABLE_NOW

# When the ``topic_start_latest`` job first subscribes to the topic.
SUBSCRIPTION_START_TIME = "2025-03-08 12:00"

# EXCEPT is null-safe and deduplicates rows, so the insert is idempotent on retry.
INSERT_NEW_REFUNDS = """
    INSERT INTO {table}
    SELECT key, value FROM new_invoices WHERE value.TotalAmount < 0
    EXCEPT SELECT key, value FROM {table}
"""


def _run_append_ingest(
    replay: Replay, broker: Broker, checkpoint: str = "job", **options
) -> None:
    """Run the append ingest until it has consumed all available messages."""
    options = {"max_messages": replay.full_batch, "trigger": AVAILABLE_NOW, **options}
    table = replay.table(MESSAGE_TABLE)
    replay.finish(
        start_topic_append(broker, replay.checkpoint(checkpoint), table, **options)
    )


def _run_upsert_ingest(
    replay: Replay,
    broker: Broker,
    target: MessageTable,
    checkpoint: str = "job",
    **options,
) -> None:
    """Run the upsert ingest until it has consumed all available messages."""
    options = {"max_messages": replay.full_batch, "trigger": AVAILABLE_NOW, **options}
    replay.finish(
        start_topic_upsert(broker, replay.checkpoint(checkpoint), target, **options)
    )


def topic_batch_read(
    spark: SparkSession,
    data_dir: str,
    topic: str = INVOICE_TOPIC,
    broker: Broker | None = None,
) -> DataFrame:
    """Return all raw messages in a topic with their partition, offset and timestamp.

    Pass a ``KafkaBroker`` with its address and security options to read from Kafka instead.
    """
    return broker.read(topic) if broker else Recording(spark, data_dir).messages(topic)


def topic_to_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append ingest with one restart and return the bronze message table."""
    with Replay(spark) as replay:
        for broker in TwoRuns(spark, data_dir, in_order=True).brokers():
            _run_append_ingest(replay, broker)
        return spread_value(replay.read(MESSAGE_TABLE))


def topic_to_bronze_upsert(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Return the recorded bronze table after subscribing and upserting all subsequent messages."""
    with Replay(spark) as replay:
        target = MessageTable(spark, replay.table(MESSAGE_TABLE))
        target.load_history(Recording(spark, data_dir).bronze_messages())
        batch_limit = max_messages or replay.full_batch
        for broker in TwoRuns(spark, data_dir, in_order=True).brokers(moment=None):
            _run_upsert_ingest(
                replay, broker, target, starting="latest", max_messages=batch_limit
            )
        return spread_value(target.read())


def topic_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages ingested by starting at the latest offsets and resuming after downtime."""
    with Replay(spark) as replay:
        for broker in TwoRuns(spark, data_dir, in_order=True).brokers(
            SUBSCRIPTION_START_TIME
        ):
            _run_append_ingest(replay, broker, starting="latest", record_origin=True)
        bronze_df = replay.read(MESSAGE_TABLE)
        return bronze_df.select(
            "partition", "offset", "key", "timestamp", "value.InvoiceNumber"
        )


def topic_rate_limited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's micro-batch number after a rate-limited ingest.

    The batch limit is one eighth of the backlog or ``MAX_MESSAGES``, whichever is larger.
    """
    broker = RecordedTopics.whole(spark, data_dir)
    batch_limit = max(MAX_MESSAGES, math.ceil(broker.read(INVOICE_TOPIC).count() / 8))
    with Replay(spark) as replay:
        _run_append_ingest(replay, broker, max_messages=batch_limit, record_origin=True)
        bronze_df = replay.read(MESSAGE_TABLE)
        return bronze_df.select(
            "partition", "offset", "key", "value.InvoiceNumber", "batch_no"
        )


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag per partition accumulated since the append ingest stopped."""
    initial_broker, final_broker = TwoRuns(spark, data_dir, in_order=True).brokers()
    with Replay(spark) as replay:
        _run_append_ingest(replay, initial_broker, record_origin=True)
        return compute_consumer_lag(
            final_broker.read(INVOICE_TOPIC), replay.read(MESSAGE_TABLE)
        )


def topic_replay_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per key in an append-only table before and after replaying the topic."""
    broker = RecordedTopics.whole(spark, data_dir)
    with Replay(spark) as replay:
        _run_append_ingest(replay, broker)
        counts_before = _count_rows_per_key(replay.read(MESSAGE_TABLE))
        _run_append_ingest(replay, broker, checkpoint="again")
        distinct_count = F.count_distinct(content_digest("value")).alias(
            "distinct_values"
        )
        return _compare_before_and_after(
            counts_before, replay.read(MESSAGE_TABLE), distinct_count
        )


class _Outage(Exception):
    """Failure injected by ``topic_replay_upsert`` to exercise crash recovery."""


def _fail(batch: Batch) -> None:
    raise _Outage(f"planned failure after micro-batch {batch.number} was stored")


def topic_replay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upserted row counts per key after crash recovery and again after a full replay."""
    broker = RecordedTopics.whole(spark, data_dir)
    with Replay(spark) as replay:
        target = MessageTable(spark, replay.table(MESSAGE_TABLE))
        try:
            _run_upsert_ingest(
                replay, broker, target, starting="earliest", after_batch=_fail
            )
        except StreamingQueryException as exc:
            if _Outage.__name__ not in str(exc):
                raise
        _run_upsert_ingest(replay, broker, target, starting="earliest")
        counts_before = _count_rows_per_key(target.read())
        _run_upsert_ingest(
            replay, broker, target, checkpoint="again", starting="earliest"
        )
        timestamp_bounds = F.expr("min(timestamp) AS oldest"), F.expr(
            "max(timestamp) AS newest"
        )
        return _compare_before_and_after(
            counts_before, target.read(), *timestamp_bounds
        )


def _count_rows_per_key(df: DataFrame) -> DataFrame:
    counts = df.groupBy(F.expr("key AS counted_key")).agg(
        F.expr("count(*) AS rows_before")
    )
    return materialize(counts)


def _compare_before_and_after(
    counts_before: DataFrame, df: DataFrame, *agg_exprs
) -> DataFrame:
    counts_after = df.groupBy("key").agg(F.expr("count(*) AS rows_after"), *agg_exprs)
    joined_df = counts_after.join(counts_before, F.expr("key <=> counted_key"), "left")
    return joined_df.selectExpr(
        "key", "nvl(rows_before, 0) AS rows_before", *counts_after.columns[1:]
    )


def stream_sql_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct refunds inserted by running a SQL statement on each micro-batch."""
    with Replay(spark) as replay:
        table = replay.table("refunds")
        spark.sql(f"CREATE TABLE {table} (key string, value {INVOICE.simpleString()})")
        statement = INSERT_NEW_REFUNDS.format(table=table)
        replay.play(
            TwoRuns(spark, data_dir).messages(),
            lambda messages: start_topic_sql(
                messages, statement, replay.checkpoint(), AVAILABLE_NOW
            ),
        )
        return replay.read("refunds").select("key", "value.*")


def bronze_messages_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze messages ranked and sorted from newest to oldest."""
    return spread_value(rank_by_recency(Recording(spark, data_dir).bronze_messages()))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, offset gaps, out-of-order timestamps and key skew for each topic partition."""
    return compute_partition_health(Recording(spark, data_dir).all_messages())


def topic_watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the data dropped by event-time watermarks with delays from a minute to a week."""
    return simulate_watermark_drops(Recording(spark, data_dir).messages())


def upsert_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per key that merging the topic into bronze would insert and update."""
    recording = Recording(spark, data_dir)
    return preview_merge(
        decode_messages(recording.messages()), recording.bronze_messages()
    )
