"""The message broker interface used by jobs."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.storage.batch import Batch
from tillflow.streaming.trigger import Trigger

Topics = str | Sequence[str]
BatchWriter = Callable[[DataFrame, Batch], None]

INVOICE_TOPIC = "invoices"
HEARTBEAT_TOPIC = "till_heartbeats"


def topic_names(topics: Topics) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics)


class Broker(Protocol):
    """Interface to named topics whose messages follow ``schemas.MESSAGE``."""

    spark: SparkSession

    def read(self, topics: Topics) -> DataFrame:
        """Read all messages currently in the topics without committing offsets."""

    def stream(
        self, topics: Topics, checkpoint: str, starting: str = "earliest"
    ) -> DataFrame:
        """Read the topics as a stream for the query that uses ``checkpoint``.

        ``starting`` is ``earliest`` or ``latest`` and only applies to a new checkpoint.
        """

    def consume(
        self,
        topic: str,
        write_batch: BatchWriter,
        checkpoint: str,
        trigger: Trigger,
        starting: str = "earliest",
        max_messages: int | None = None,
    ) -> StreamingQuery:
        """Stream a topic to ``write_batch`` in micro-batches of at most ``max_messages``."""

    def publish(
        self, messages: DataFrame, topic: str, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        """Publish a stream of ``key`` and ``value`` rows to a topic with at-least-once delivery."""
