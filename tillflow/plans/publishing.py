"""Plans that publish recorded invoices as messages and process them through to silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.invoices import content_digest, line_count
from tillflow.jobs.invoice_files import SILVER_TABLE
from tillflow.jobs.message_table import MessageTable
from tillflow.jobs.publishing import start_file_publisher, start_publisher
from tillflow.jobs.topic_ingest import (
    MESSAGE_TABLE,
    start_topic_append,
    start_topic_upsert,
)
from tillflow.operators.decoding import decode_json
from tillflow.operators.messages import encode_messages
from tillflow.plans.replay import (
    FILE_RESTART,
    Replay,
    TwoRuns,
    split_at_timestamp,
    land_lines,
)
from tillflow.schemas import BRONZE_ARRIVAL_ORDER, prune_invoice_schema
from tillflow.sources.broker import INVOICE_TOPIC, Broker
from tillflow.sources.files import Landing
from tillflow.sources.recording import Recording
from tillflow.storage.scratch import materialize
from tillflow.streaming.trigger import AVAILABLE_NOW


def _with_decoded_fields(
    messages: DataFrame, extra_field: str, output_col: Column
) -> DataFrame:
    """Add the decoded invoice number, amount and an ``output_col`` derived from ``extra_field``."""
    schema = prune_invoice_schema("InvoiceNumber", "TotalAmount", extra_field)
    decoded = decode_json(messages, F.col("value"), schema, "invoice")
    return decoded.select(
        *messages.columns, "invoice.InvoiceNumber", "invoice.TotalAmount", output_col
    )


def _with_line_count(messages: DataFrame) -> DataFrame:
    line_count_col = line_count("invoice.InvoiceLineItems").alias("line_count")
    return _with_decoded_fields(messages, "InvoiceLineItems", line_count_col)


def _read_published(broker: Broker, topic: str) -> DataFrame:
    return broker.read(topic).selectExpr(
        "string(key) AS key", "string(value) AS value", "topic"
    )


def invoice_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each invoice in a directory of JSON Lines files as a message keyed by store."""
    with Replay(spark) as replay:
        landing = Landing(f"{replay.location}/landing")
        land_lines(Recording(spark, data_dir).invoice_file_lines(), landing)
        return _with_line_count(encode_messages(landing.json_lines(spark)))


def store_invoices_publish(
    spark: SparkSession, data_dir: str, store: str = "STR6162"
) -> DataFrame:
    """Publish one store's landed invoices with one restart and return the topic's messages."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    store_filter = F.col("StoreID") == store
    with Replay(spark) as replay:
        landing = replay.landing()
        broker = replay.broker(keep=True)
        checkpoint = replay.checkpoint()
        for run_input in split_at_timestamp(lines, "landed_at", FILE_RESTART):
            land_lines(run_input, landing)
            replay.finish(
                start_file_publisher(
                    spark,
                    landing,
                    broker,
                    checkpoint,
                    store_filter,
                    trigger=AVAILABLE_NOW,
                )
            )
        return _with_line_count(_read_published(broker, INVOICE_TOPIC))


def invoices_publish_by_condition(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str = "DeliveryType = 'HOME' AND TotalAmount >= 1000",
    key: str = "CustomerCardNo",
    topic: str = "home_deliveries",
) -> DataFrame:
    """Publish bronze invoices matching ``condition`` to a downstream topic and read them back."""
    with Replay(spark) as replay:
        broker = replay.broker(keep=True)
        checkpoint = replay.checkpoint()
        replay.play(
            [
                df.drop(*BRONZE_ARRIVAL_ORDER)
                for df in TwoRuns(spark, data_dir).bronze_invoices()
            ],
            lambda df: start_publisher(
                df, broker, checkpoint, condition, key, topic, AVAILABLE_NOW
            ),
        )
        city = F.col("invoice.DeliveryAddress.City")
        return _with_decoded_fields(
            _read_published(broker, topic), "DeliveryAddress", city
        )


def files_topic_silver_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish files to a topic, upsert the messages into bronze and flatten them into silver."""
    with Replay(spark) as replay:
        landing = replay.landing()
        broker = replay.broker()
        bronze = MessageTable(spark, replay.table(MESSAGE_TABLE))
        land_lines(Recording(spark, data_dir).invoice_file_lines(), landing)
        replay.finish(
            start_file_publisher(
                spark,
                landing,
                broker,
                replay.checkpoint("publish"),
                trigger=AVAILABLE_NOW,
            )
        )
        options = {
            "starting": "earliest",
            "max_messages": replay.full_batch,
            "trigger": AVAILABLE_NOW,
        }
        replay.finish(
            start_topic_upsert(broker, replay.checkpoint("consume"), bronze, **options)
        )
        bronze.refresh_silver(replay.table(SILVER_TABLE))
        return replay.read(SILVER_TABLE)


def secured_broker_exchange(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    topic: str = INVOICE_TOPIC,
) -> DataFrame:
    """Round-trip all landed invoices through a broker and count intact messages per key.

    Pass a ``KafkaBroker`` with the address and ``sasl_options`` of a secured cluster to test that
    connection end to end. Defaults to a file-backed message log in the shared directory.
    """
    with Replay(spark) as replay:
        landing, broker = replay.landing(), broker or replay.broker()
        land_lines(Recording(spark, data_dir).invoice_file_lines(), landing)

        def consume() -> None:
            checkpoint = replay.checkpoint("consume")
            table = replay.table(MESSAGE_TABLE)
            query = start_topic_append(
                broker, checkpoint, table, topic, "latest", None, AVAILABLE_NOW
            )
            replay.finish(query)

        # Checkpoint the latest offsets first so that existing messages are not counted.
        consume()
        checkpoint = replay.checkpoint("publish")
        replay.finish(
            start_file_publisher(
                spark, landing, broker, checkpoint, topic=topic, trigger=AVAILABLE_NOW
            )
        )
        consume()
        sent = landing.json_lines(spark).selectExpr(
            "StoreID AS key", "struct(*) AS value"
        )
        received = replay.read(MESSAGE_TABLE).select("key", "value")
        return materialize(
            sent.selectExpr("*", "true AS outgoing")
            .unionByName(received.selectExpr("*", "false AS outgoing"))
            .groupBy("key", content_digest("value").alias("digest"))
            .agg(
                F.expr("count_if(outgoing) AS sent"),
                F.expr("count_if(NOT outgoing) AS received"),
            )
            .groupBy("key")
            .agg(
                F.expr("sum(sent) AS published"),
                F.expr("sum(received) AS consumed"),
                F.expr("sum(least(sent, received)) AS intact"),
            )
        )
