"""Jobs that ingest the invoice topic into a bronze message table, by append or upsert."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.jobs.message_table import MergeTarget
from tillflow.operators.messages import BRONZE_MESSAGE_COLUMNS, decode_messages
from tillflow.schemas import BRONZE_MESSAGE
from tillflow.sources.broker import INVOICE_TOPIC, Broker
from tillflow.storage.batch import Batch
from tillflow.storage.tables import open_table
from tillflow.streaming.sinks import run_sql_each_batch
from tillflow.streaming.trigger import EVERY_10_SECONDS, Trigger

MESSAGE_TABLE = "kafka_invoices_bronze"
MAX_MESSAGES = 100
BATCH_VIEW = "new_invoices"


def start_topic_append(
    broker: Broker,
    checkpoint: str,
    table: str = MESSAGE_TABLE,
    topic: str = INVOICE_TOPIC,
    starting: str = "earliest",
    max_messages: int | None = MAX_MESSAGES,
    trigger: Trigger = EVERY_10_SECONDS,
    record_origin: bool = False,
) -> StreamingQuery:
    """Append every message in a topic to ``table``, with a string key and a decoded value.

    Each offset is consumed once per checkpoint, so a replay with a new checkpoint writes it again.
    If ``record_origin`` is set, rows also include ``partition``, ``offset`` and ``batch_no``.
    """
    origin_ddl = (
        ", partition int, offset bigint, batch_no bigint" if record_origin else ""
    )
    target = open_table(broker.spark, table, BRONZE_MESSAGE.toDDL() + origin_ddl)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        origin_columns = (
            ("partition", "offset", f"{batch.number}L AS batch_no")
            if record_origin
            else ()
        )
        target.append(
            decode_messages(messages).selectExpr(
                *BRONZE_MESSAGE_COLUMNS, *origin_columns
            ),
            batch,
        )

    return broker.consume(
        topic, process_batch, checkpoint, trigger, starting, max_messages
    )


def start_topic_upsert(
    broker: Broker,
    checkpoint: str,
    target: MergeTarget,
    topic: str = INVOICE_TOPIC,
    starting: str = "latest",
    max_messages: int | None = MAX_MESSAGES,
    trigger: Trigger = EVERY_10_SECONDS,
    after_batch: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Upsert a topic into ``target`` on key and value, so that redelivered messages add no rows.

    ``after_batch`` is called after each micro-batch is written, before its progress is committed.
    """

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        target.merge(decode_messages(messages).select(*BRONZE_MESSAGE_COLUMNS), batch)
        if after_batch:
            after_batch(batch)

    return broker.consume(
        topic, process_batch, checkpoint, trigger, starting, max_messages
    )


def start_topic_sql(
    messages: DataFrame,
    statement: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    view: str = BATCH_VIEW,
) -> StreamingQuery:
    """Run a SQL statement for each micro-batch, with the decoded messages exposed as ``view``."""
    decoded = decode_messages(messages).select(*BRONZE_MESSAGE_COLUMNS)
    return run_sql_each_batch(decoded, view, statement, checkpoint, trigger)
