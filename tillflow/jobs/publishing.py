"""Jobs that publish invoices to a topic as keyed JSON messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.messages import encode_messages
from tillflow.sources.broker import INVOICE_TOPIC, Broker
from tillflow.sources.files import Landing
from tillflow.streaming.trigger import AS_SOON_AS_POSSIBLE, Trigger


def start_publisher(
    invoices: DataFrame,
    broker: Broker,
    checkpoint: str,
    condition: Column | str | None = None,
    key: str = "StoreID",
    topic: str = INVOICE_TOPIC,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
) -> StreamingQuery:
    """Publish the stream's rows that match ``condition``, keyed by column ``key`` as a string.

    A graceful stop and restart produces no duplicates, but a message may be resent after a crash.
    """
    filtered = invoices if condition is None else invoices.filter(condition)
    return broker.publish(encode_messages(filtered, key), topic, checkpoint, trigger)


def start_file_publisher(
    spark: SparkSession,
    landing: Landing,
    broker: Broker,
    checkpoint: str,
    condition: Column | str | None = None,
    key: str = "StoreID",
    topic: str = INVOICE_TOPIC,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
) -> StreamingQuery:
    """Publish invoices from JSON Lines files in the landing directory via ``start_publisher``."""
    landing.keep_apart(spark, checkpoint)
    invoices = landing.json_lines(spark, streaming=True, condition=condition)
    return start_publisher(
        invoices, broker, checkpoint, key=key, topic=topic, trigger=trigger
    )
