"""Kafka source and sink using Spark's ``spark-sql-kafka-0-10`` connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.broker import BatchWriter, Topics, topic_names
from tillflow.streaming.sinks import for_each_batch, stream_writer
from tillflow.streaming.trigger import Trigger

# Kafka's login module for each SASL mechanism that uses a username and password.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


def sasl_options(
    username: str, password: str, mechanism: str = "PLAIN", protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build the connector options for SASL authentication with the given credentials."""
    if mechanism not in LOGIN_MODULES:
        raise ValueError(
            f"the mechanism must be one of {list(LOGIN_MODULES)}, not {mechanism!r}"
        )
    credentials = (
        f"username={_quote_jaas_value(username)} password={_quote_jaas_value(password)}"
    )
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": mechanism,
        "kafka.sasl.jaas.config": f"{LOGIN_MODULES[mechanism]} required {credentials};",
    }


def _quote_jaas_value(value: str) -> str:
    return (
        '"' + value.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") + '"'
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka ``Broker``. ``options`` pass through to the connector and are omitted from repr."""

    spark: SparkSession = field(repr=False)
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, topics: Topics) -> DataFrame:
        options = self._subscription(topics, "earliest") | {"endingOffsets": "latest"}
        return self.spark.read.load(format="kafka", **options)

    def stream(
        self,
        topics: Topics,
        checkpoint: str,
        starting: str = "earliest",
        max_messages: int | None = None,
    ) -> DataFrame:
        """Stream the topics. The connector checkpoints ``starting``, which may be JSON offsets."""
        rate_limit = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        options = self._subscription(topics, starting) | rate_limit
        return self.spark.readStream.load(format="kafka", **options)

    def consume(
        self,
        topic: str,
        write_batch: BatchWriter,
        checkpoint: str,
        trigger: Trigger,
        starting: str = "earliest",
        max_messages: int | None = None,
    ) -> StreamingQuery:
        messages = self.stream(topic, checkpoint, starting, max_messages)
        return for_each_batch(messages, write_batch, checkpoint, trigger)

    def publish(
        self, messages: DataFrame, topic: str, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        with stream_writer(
            messages.select("key", "value"), checkpoint, trigger
        ) as writer:
            return writer.start(format="kafka", **self._connection() | {"topic": topic})

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _subscription(self, topics: Topics, starting: str) -> dict[str, str]:
        """Build the read options. ``minPartitions`` splits a skewed partition across tasks."""
        defaults = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        names = ",".join(topic_names(topics))
        return (
            defaults
            | self._connection()
            | {"subscribe": names, "startingOffsets": starting}
        )
