"""Parquet-backed topics for running message jobs without a broker.

Spark's file source discovers new messages. Starting offsets and micro-batch size limits are
expressed as offset ranges, which are pushed down to the scan as filters.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.sequences import slice_by_offset, with_sum_before
from tillflow.schemas import MESSAGE
from tillflow.sources.broker import BatchWriter, Topics, topic_names
from tillflow.sources.files import file_stream
from tillflow.storage.batch import Batch
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import write_files
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import Trigger

# (partition, first offset, last offset), with both offsets inclusive.
OffsetRange = Sequence[int]

_PRODUCER_TASK_BITS = 12


def offset_range_predicate(ranges: Sequence[OffsetRange]) -> str:
    """Build a SQL predicate that matches messages in any of the offset ranges."""
    clauses = (
        f"partition = {p} AND offset >= {low} AND offset <= {high}"
        for p, low, high in ranges
    )
    return f"({' OR '.join(clauses) or 'false'})"


class ParquetTopics(ABC):
    """The consumer side of a ``Broker``. Within a partition, later files have higher offsets."""

    spark: SparkSession

    @abstractmethod
    def _messages(self, topic: str, streaming: bool) -> DataFrame:
        """Read one topic as a batch or streaming DataFrame."""

    def read(self, topics: Topics) -> DataFrame:
        return reduce(
            DataFrame.union, (self._messages(t, False) for t in topic_names(topics))
        )

    def stream(
        self, topics: Topics, checkpoint: str, starting: str = "earliest"
    ) -> DataFrame:
        if starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {starting!r}"
            )
        folder = Folder(self.spark, checkpoint)

        def stream_topic(topic: str) -> DataFrame:
            messages = self._messages(topic, True)
            backlog_file = f"backlog-{topic}.json"
            if not folder.exists(backlog_file):
                backlog = (
                    _offset_ranges(self.read(topic)) if starting == "latest" else {}
                )
                folder.write_text(backlog_file, json.dumps(list(backlog)))
            return messages.filter(
                f"NOT {offset_range_predicate(json.loads(folder.read_text(backlog_file)))}"
            )

        return reduce(DataFrame.union, map(stream_topic, topic_names(topics)))

    def consume(
        self,
        topic: str,
        write_batch: BatchWriter,
        checkpoint: str,
        trigger: Trigger,
        starting: str = "earliest",
        max_messages: int | None = None,
    ) -> StreamingQuery:
        """Consume a topic by streaming only the new offsets and splitting them into ranges.

        The ranges are checkpointed before processing, so a retry gets the same numbered batches.
        """
        offsets = self.stream(topic, checkpoint, starting).select("partition", "offset")
        offset_log = Folder(self.spark, f"{checkpoint}/ranges")

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            entry = str(batch.number)
            prev_entry = str(batch.number - 1)
            if not offset_log.exists(entry):
                first_id, batches = (
                    json.loads(offset_log.read_text(prev_entry))
                    if batch.number
                    else (0, [])
                )
                new_batches = _split_into_batches(batch_df, max_messages)
                offset_log.write_text(
                    entry, json.dumps([first_id + len(batches), new_batches])
                )
                if offset_log.owns(prev_entry):
                    offset_log.discard(prev_entry)
            first_id, batches = json.loads(offset_log.read_text(entry))
            messages = self.read(topic)
            for batch_id, ranges in enumerate(batches, first_id):
                write_batch(
                    messages.filter(offset_range_predicate(ranges)),
                    Batch(batch.writer, batch_id),
                )

        return for_each_batch(offsets, process_batch, checkpoint, trigger)


def _offset_ranges(messages: DataFrame) -> dict[OffsetRange, int]:
    """Map each partition's offset range to its message count."""
    stats = messages.groupBy("partition").agg(
        F.min("offset"), F.max("offset"), F.count("*")
    )
    return {row[:3]: row[3] for row in sorted(stats.collect())}


def _split_into_batches(
    offsets: DataFrame, max_messages: int | None
) -> list[list[OffsetRange]]:
    """Return offset ranges for consecutive batches, filled by row count since offsets have gaps."""
    range_counts = _offset_ranges(offsets)
    if max_messages is None or sum(range_counts.values()) <= max_messages:
        return [list(range_counts)] if range_counts else []
    prefix_sums, total = [], 0
    for (partition, *_), count in range_counts.items():
        prefix_sums.append(f"{partition}, {total}L")
        total += count
    batch_col = F.expr(
        f"(map({', '.join(prefix_sums)})[partition] + before) div {max_messages} AS batch"
    )
    sliced = slice_by_offset(offsets)
    numbered = with_sum_before(sliced, ["partition"], ["offset"], F.lit(1), "before")
    ranges_df = numbered.groupBy(batch_col, "partition").agg(
        F.min("offset"), F.max("offset")
    )
    batches = [[] for _ in range(0, total, max_messages)]
    for batch_index, *offset_range in ranges_df.collect():
        batches[batch_index].append(offset_range)
    return batches


class MessageLog(ParquetTopics):
    """A file-backed ``Broker``. ``options`` are passed to Spark's file readers and writers.

    Each topic is a directory with one numbered subdirectory per append, and supports only one
    producer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        self.spark, self._partitions = spark, partitions
        self._options = dict(options or {})
        self._folder = Folder(spark, path)

    def publish(
        self, messages: DataFrame, topic: str, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        return for_each_batch(
            messages, lambda df, _: self.send(df, topic), checkpoint, trigger
        )

    def send(self, messages: DataFrame, topic: str) -> None:
        """Append ``key`` and ``value`` rows to a topic as new messages.

        Offsets are interleaved across tasks, which avoids a shuffle and skew from hot keys.
        """
        row_in_task = "(monotonically_increasing_id() & 8589934591)"
        offset_delta = (
            f"shiftleft({row_in_task}, {_PRODUCER_TASK_BITS}) + spark_partition_id()"
        )
        records = messages.coalesce(1 << _PRODUCER_TASK_BITS).selectExpr(
            "binary(key) AS key",
            "binary(value) AS value",
            f"pmod(IF(key IS NULL, hash(value), hash(key)), {self._partitions}) AS partition",
            f"{self._free_offset(topic)}L + {offset_delta} AS offset",
            "current_timestamp() AS timestamp",
            "0 AS timestampType",
        )
        self.append(records, topic)

    def append(self, messages: DataFrame, topic: str) -> None:
        """Atomically append messages that already have a partition, offset and timestamp."""
        self._topic_path(topic)
        segment_id = len(self._folder.names(topic))
        with self._folder.draft() as staging_dir:
            write_files(
                messages.drop("topic"), self._folder / staging_dir, **self._options
            )
            self._folder.move(staging_dir, f"{topic}/{segment_id:012d}")

    def _messages(self, topic: str, streaming: bool) -> DataFrame:
        df = self._load(self._topic_path(topic), streaming)
        return df.withColumn("topic", F.lit(topic))

    def _load(self, path: str, streaming: bool = False) -> DataFrame:
        reader = file_stream(self.spark) if streaming else self.spark.read
        return reader.load(
            path, "parquet", MESSAGE, recursiveFileLookup=True, **self._options
        )

    def _free_offset(self, topic: str) -> int:
        path = self._topic_path(topic)
        for segment in reversed(self._folder.names(topic)):
            max_offset = (
                self._load(f"{path}/{segment}").select(F.max("offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _topic_path(self, topic: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", topic):
            raise ValueError(f"{topic!r} is not a valid topic name")
        return self._folder.make(topic)
