"""Harness for replaying recorded feeds through the production jobs."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import timestamp_literal
from tillflow.functions.words import RECORD_SEPARATOR
from tillflow.session import default_settings, planning_settings
from tillflow.sources.broker import INVOICE_TOPIC, Topics
from tillflow.sources.files import MAX_BATCH_BYTES, Landing, file_stream
from tillflow.sources.message_log import (
    MessageLog,
    ParquetTopics,
    offset_range_predicate,
)
from tillflow.sources.recording import Recording
from tillflow.storage.catalog import quote_sql_string
from tillflow.storage.folder import Folder
from tillflow.storage.reading import read_table
from tillflow.storage.scratch import get_checkpoint_folder, write_files
from tillflow.streaming.trigger import AVAILABLE_NOW, Trigger

# Cutoff dates at which each recorded feed is split to simulate a job restart.
TEXT_RESTART = "2025-03-06"
FILE_RESTART = "2025-03-13"
TOPIC_RESTART = "2025-03-13"
BRONZE_RESTART = "2025-02-03"

# Recorded input is available immediately, so long-running jobs poll more often than usual.
FAST_TRIGGER = Trigger("stream", "100 milliseconds")

MESSAGES_PER_CORE = 250_000

_MAX_OFFSET = (1 << 63) - 1

# Job arguments: input stream, target table name, checkpoint location and trigger.
Job = Callable[[DataFrame, str, str, Trigger], StreamingQuery]


class Replay:
    """Context manager providing an isolated database and folders under the session's shared folder.

    On exit, it stops the queries started in the ``with`` block and deletes its copies of the feeds.
    Tables are retained until the application exits because results are read from them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = get_checkpoint_folder(spark)
        self._name = self._folder.fresh_name("replay_")
        self._work = self._folder.fresh_name("feeds-")
        self._has_database = False
        self._endings = ExitStack()

    def __enter__(self) -> "Replay":
        self._endings.enter_context(
            default_settings(self.spark, planning_settings(self.spark))
        )
        self._endings.callback(self._folder.discard, self._work)
        self._endings.callback(self._folder.discard_at_exit, self._name)
        return self

    def __exit__(self, *_) -> None:
        self._endings.close()

    @property
    def location(self) -> str:
        """The folder that holds this replay's tables."""
        return self._folder / self._name

    def table(self, name: str) -> str:
        """Return the qualified table name, creating the replay database on first use."""
        if not self._has_database:
            self.spark.sql(
                f"CREATE DATABASE {self._name} LOCATION {quote_sql_string(self.location)}"
            )
            self._has_database = True
        return f"{self._name}.{name}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.table(name))

    def checkpoint(self, name: str = "job") -> str:
        return self._folder / f"{self._name}/checkpoints/{name}"

    def feed_folder(self, name: str) -> str:
        return self._folder.make(f"{self._work}/{name}")

    def landing(self, **options) -> Landing:
        """Return this replay's landing folder, which is initially empty."""
        return Landing(self.feed_folder("landing"), **options)

    def broker(self, keep: bool = False) -> MessageLog:
        """Return the initially empty message log. ``keep`` retains it until application exit."""
        folder = self._folder / f"{self._name if keep else self._work}/log"
        return MessageLog(self.spark, folder)

    @property
    def full_batch(self) -> int:
        """The message limit per micro-batch, sized to use all cores."""
        return MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def watch(self, *queries: StreamingQuery) -> None:
        """Register queries to be stopped when the replay exits."""
        for query in queries:
            self._endings.callback(_stop_if_active, query)

    def finish(self, query: StreamingQuery) -> None:
        """Wait for a batch-mode query to terminate."""
        self.watch(query)
        query.awaitTermination()

    def catch_up(self, *queries: StreamingQuery) -> None:
        """Process all available input for each long-running query in order, then stop them."""
        self.watch(*queries)
        for query in queries:
            query.processAllAvailable()
        for query in queries:
            query.stop()

    def play(
        self,
        streams: list[DataFrame],
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> None:
        """Run a job to completion on each stream in sequence."""
        for stream in streams:
            self.finish(start_query(stream))

    def play_in_turns(
        self,
        df: DataFrame,
        batch_key: Column,
        start_query: Callable[[DataFrame, Trigger], StreamingQuery],
    ) -> None:
        """Feed ``df`` to a single query as one micro-batch per ``batch_key`` value, in order."""
        feed = Folder(self.spark, self.feed_folder("turns"))
        write_files(
            df.withColumn("turn", batch_key), feed / "waiting", partitionBy="turn"
        )
        reader = (
            file_stream(self.spark)
            .schema(df.schema)
            .option("recursiveFileLookup", "true")
        )
        query = start_query(reader.parquet(feed.make("landed")), FAST_TRIGGER)
        self.watch(query)
        for partition_dir in feed.names("waiting"):
            feed.move(f"waiting/{partition_dir}", f"landed/{partition_dir}")
            query.processAllAvailable()
        query.stop()


def _stop_if_active(query: StreamingQuery) -> None:
    if query.isActive:
        query.stop()


class RecordedTopics(ParquetTopics):
    """Broker that reads recorded messages in place.

    ``batch_df`` holds the messages currently on the broker, and ``stream_df`` streams them.
    """

    def __init__(self, batch_df: DataFrame, stream_df: DataFrame):
        self.spark = batch_df.sparkSession
        self._arrived = batch_df
        self._arriving = stream_df

    @classmethod
    def whole(cls, spark: SparkSession, data_dir: str) -> "RecordedTopics":
        stream = Recording(
            spark, data_dir, streaming=True, max_bytes=None
        ).all_messages()
        return cls(Recording(spark, data_dir).all_messages(), stream)

    def _messages(self, topic: str, streaming: bool) -> DataFrame:
        return (self._arriving if streaming else self._arrived).filter(
            F.col("topic") == topic
        )


class TwoRuns:
    """Split each recorded feed into the streams a job reads before and after a restart.

    No data is copied. Each stream unions one source for rows before the cutoff with another for
    the rest, and the second source is held back during the first run. Set ``in_order`` for jobs
    that require ordered input, so that each run is a single micro-batch.
    """

    def __init__(self, spark: SparkSession, data_dir: str, in_order: bool = False):
        max_bytes = None if in_order else MAX_BATCH_BYTES
        self._open = partial(Recording, spark, data_dir, max_bytes=max_bytes)

    def text_files(self) -> list[DataFrame]:
        return self._runs(Recording.text_files, _before("landed_at", TEXT_RESTART))

    def invoice_file_lines(self) -> list[DataFrame]:
        return self._runs(
            Recording.invoice_file_lines, _before("landed_at", FILE_RESTART)
        )

    def bronze_invoices(self) -> list[DataFrame]:
        return self._runs(
            Recording.bronze_invoices, _before("ingested_at", BRONZE_RESTART)
        )

    def messages(self, topics: Topics = INVOICE_TOPIC) -> list[DataFrame]:
        return self._runs(
            lambda recording: recording.messages(topics),
            _before("timestamp", TOPIC_RESTART),
        )

    def messages_in_offset_order(self) -> list[DataFrame]:
        """Split the topic so that each partition's offsets keep increasing across the restart."""
        before_cutoff = _is_before_cutoff_offset(self._open().messages(), TOPIC_RESTART)
        return self._runs(Recording.messages, before_cutoff)

    def brokers(self, moment: str | None = TOPIC_RESTART) -> list[RecordedTopics]:
        """Return brokers with the invoice topic as of ``moment`` (empty if None) and in full."""
        messages = self._open().messages()
        before_cutoff = (
            _is_before_cutoff_offset(messages, moment) if moment else F.lit(False)
        )
        initial_stream, restart_stream = self._runs(Recording.messages, before_cutoff)
        initial_messages = messages.filter(before_cutoff)
        return [
            RecordedTopics(initial_messages, initial_stream),
            RecordedTopics(messages, restart_stream),
        ]

    def _runs(
        self, read_feed: Callable[[Recording], DataFrame], before_cutoff: Column
    ) -> list[DataFrame]:
        def read_stream(held_back: bool) -> DataFrame:
            return read_feed(self._open(streaming=True, held_back=held_back))

        initial_df = read_stream(held_back=False).filter(before_cutoff)
        return [
            initial_df.union(read_stream(held_back).filter(~before_cutoff))
            for held_back in (True, False)
        ]


def run_job_to_table(job: Job, feed: DataFrame | list[DataFrame]) -> DataFrame:
    """Run ``job`` on one stream, or on several in sequence, and return its output table."""
    streams = feed if isinstance(feed, list) else [feed]
    with Replay(streams[0].sparkSession) as replay:
        table = replay.table("result")
        replay.play(
            streams,
            lambda stream: job(stream, table, replay.checkpoint(), AVAILABLE_NOW),
        )
        return replay.read("result")


def run_two_feed_job_to_table(
    job: Callable[..., StreamingQuery], feeds: TwoRuns
) -> DataFrame:
    """Like ``run_job_to_table``, for a job that reads both messages and file lines."""
    stream_pairs = list(zip(feeds.messages(), feeds.invoice_file_lines(), strict=True))
    with Replay(stream_pairs[0][0].sparkSession) as replay:
        for streams in stream_pairs:
            replay.finish(
                job(
                    *streams, replay.table("result"), replay.checkpoint(), AVAILABLE_NOW
                )
            )
        return replay.read("result")


def split_at_timestamp(df: DataFrame, column: str, moment: str) -> list[DataFrame]:
    """Split ``df`` into rows before the UTC timestamp ``moment`` and rows at or after it."""
    before_cutoff = _before(column, moment)
    return [df.filter(before_cutoff), df.filter(~before_cutoff)]


def split_offsets_at_timestamp(messages: DataFrame, moment: str) -> list[DataFrame]:
    """Split each partition just before its first offset with a timestamp at or after ``moment``."""
    before_cutoff = _is_before_cutoff_offset(messages, moment)
    return [messages.filter(before_cutoff), messages.filter(~before_cutoff)]


def _before(column: str, moment: str) -> Column:
    return F.col(column) < timestamp_literal(moment)


def _is_before_cutoff_offset(messages: DataFrame, moment: str) -> Column:
    cutoff_offsets = (
        messages.filter(~_before("timestamp", moment))
        .groupBy("partition")
        .min("offset")
    )
    return ~F.expr(
        offset_range_predicate(
            [(*row, _MAX_OFFSET) for row in cutoff_offsets.collect()]
        )
    )


def land_texts(files: DataFrame, landing: Landing) -> None:
    """Write recorded texts into a landing folder.

    Texts are combined so that a large recording does not produce millions of small files. A period
    on each side of a text prevents its first and last words from merging with adjacent texts.
    """
    texts = files.select(F.concat(F.lit(RECORD_SEPARATOR), "file_text"))
    write_files(texts, landing.path, "text", mode="append", lineSep=RECORD_SEPARATOR)


def land_lines(lines: DataFrame, landing: Landing) -> None:
    """Write recorded lines into a landing folder, unchanged, as one JSON-lines file per task."""
    write_files(lines.select("line_text"), landing.path, "text", mode="append")


def land_files(lines: DataFrame, landing: Landing) -> None:
    """Write each recorded file to its own ``file_id=N`` partition, preserving line order."""
    sorted_lines = lines.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    texts = sorted_lines.select("file_id", "line_text")
    write_files(texts, landing.path, "text", mode="append", partitionBy="file_id")
