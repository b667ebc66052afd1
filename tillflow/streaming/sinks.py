"""Idempotent streaming sinks: retrying a micro-batch produces the same table."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.session import default_settings, planning_settings
from tillflow.storage import catalog
from tillflow.storage.batch import Batch
from tillflow.storage.description import TableMetadata, write_table_metadata
from tillflow.storage.folder import Folder
from tillflow.storage.keyed import KeyedTable
from tillflow.storage.scratch import cached
from tillflow.storage.tables import open_table
from tillflow.streaming.trigger import Trigger

Transform = Callable[[DataFrame], DataFrame]

_STREAMING = "org.apache.spark.sql.execution.streaming"

STREAMING_CONF = {
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, even a tiny cached micro-batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def stream_writer(
    stream: DataFrame, checkpoint: str, trigger: Trigger, name: str | None = None
) -> Iterator[DataStreamWriter]:
    """Yield a writer. Start it inside the context so the query captures the streaming config."""
    spark = stream.sparkSession
    writer = trigger.apply(
        stream.writeStream.option("checkpointLocation", str(checkpoint))
    )
    with default_settings(spark, STREAMING_CONF | planning_settings(spark)):
        yield writer.queryName(name) if name else writer


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: Trigger,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(df, batch)`` for every micro-batch. A retry gets the same ``batch``."""

    @cache
    def get_query_id() -> str:
        return json.loads(
            Folder(stream.sparkSession, checkpoint).read_text("metadata")
        )["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(get_query_id(), batch_id))

    with stream_writer(stream, checkpoint, trigger, name) as writer:
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def run_sql_each_batch(
    stream: DataFrame, view: str, statement: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Register each micro-batch as the temporary view ``view`` and run ``statement``.

    A retry reruns the statement, so it should be idempotent, as a ``MERGE INTO`` usually is.
    """

    def run_statement(batch_df: DataFrame, _: Batch) -> None:
        batch_df.createOrReplaceTempView(view)
        batch_df.sparkSession.sql(statement)

    return for_each_batch(stream, run_statement, checkpoint, trigger)


def check_restart_safe(
    spark: SparkSession, checkpoint: str, table: str, has_rows: bool
) -> None:
    """Raise if the table has rows but the checkpoint is new, as reprocessing would corrupt it."""
    if has_rows and not Folder(spark, checkpoint).exists("metadata"):
        raise ValueError(f"{table} holds rows that were not written under {checkpoint}")


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger,
    name: str | None = None,
) -> StreamingQuery:
    """Append to a table using Spark's native sink. This query must be the only writer.

    On Parquet, that sink hides rows from other writers and skips batch IDs already committed
    under another checkpoint, so a new query rejects a table that already contains files.
    """
    spark = stream.sparkSession
    options = {"format": "delta"}
    if not catalog.uses_delta(spark):
        find = (
            catalog.table_folder
            if spark.catalog.tableExists(table)
            else catalog.default_folder
        )
        folder = find(spark, table)
        has_rows = folder.exists("_spark_metadata") or bool(folder.names())
        check_restart_safe(spark, checkpoint, table, has_rows)
        write_table_metadata(folder, TableMetadata(stream.schema))
        options = {"format": "parquet", "path": folder.make()}
    with stream_writer(stream, checkpoint, trigger, name) as writer:
        return writer.toTable(table, outputMode="append", **options)


def append_to_shared_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger,
    name: str | None = None,
) -> StreamingQuery:
    """Append to a table, allowing for existing historical data, other writers and replays."""
    target = open_table(stream.sparkSession, table, stream.schema)
    return for_each_batch(stream, target.append, checkpoint, trigger, name)


def route_to_tables(
    stream: DataFrame,
    prepare: Transform,
    routes: Mapping[str, Transform],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Prepare each micro-batch once and append ``route(df)`` to each table, in the order given.

    After a failure between two writes, the retry skips tables that already committed the batch.
    """
    targets = [
        (open_table(stream.sparkSession, table, route(prepare(stream)).schema), route)
        for table, route in routes.items()
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            for target, route in targets:
                target.append(route(prepared_df), batch)

    return for_each_batch(stream, write_batch, checkpoint, trigger)


def replace_each_batch(
    agg_df: DataFrame,
    transform: Transform,
    table: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Apply ``transform`` to the complete aggregate and overwrite a table on every micro-batch."""
    target = open_table(agg_df.sparkSession, table, transform(agg_df).schema)

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        # A sort scans its input twice, so cache the batch to avoid updating the state store twice.
        with cached(batch_df):
            target.replace(transform(batch_df))

    return for_each_batch(
        agg_df, write_batch, checkpoint, trigger, output_mode="complete"
    )


def upsert_changed_groups(
    agg_df: DataFrame, target: KeyedTable, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Keep a keyed table in sync with a streaming aggregate by upserting only changed groups."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.has(batch):
            # The batch is already committed, but the retry must still run to rebuild the state.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            target.put(batch_df, batch)

    return for_each_batch(
        agg_df, write_batch, checkpoint, trigger, output_mode="update"
    )
