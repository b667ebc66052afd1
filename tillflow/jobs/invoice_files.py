"""Ingest landed invoice files and flatten them to line items, directly or via a bronze table."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.operators.invoices import decode_lines, flatten, extract_file_invoices
from tillflow.operators.joins import semi_join, anti_join
from tillflow.operators.lines import with_line_numbers
from tillflow.operators.ranking import first_per_key
from tillflow.operators.sequences import with_row_number
from tillflow.schemas import FILE_ARRIVAL_ORDER, INVOICE, NUMBERED_INVOICE
from tillflow.sources.files import Landing
from tillflow.sources.tables import read_table_stream
from tillflow.storage.batch import Batch
from tillflow.storage.reading import read_table
from tillflow.storage.scratch import cached, measured
from tillflow.storage.tables import open_table, replace_table
from tillflow.streaming.sinks import (
    append_to_shared_table,
    append_to_table,
    for_each_batch,
)
from tillflow.streaming.trigger import EVERY_20_SECONDS, Trigger

LINE_ITEM_TABLE = "invoice_line_items"
BRONZE_TABLE = "invoices_bronze"
SILVER_TABLE = "invoices_silver"
BRONZE_QUERY = "bronze-ingestion"
SILVER_QUERY = "silver-ingestion"


def start_invoice_lines(
    spark: SparkSession,
    landing: Landing,
    checkpoint: str,
    table: str = LINE_ITEM_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
    keep_empty: bool = False,
) -> StreamingQuery:
    """Append the line items of landed invoices to ``table``, processing each file once.

    ``trigger`` sets the run mode, which may change between runs.
    """
    landing.keep_apart(spark, checkpoint)
    line_items = flatten(landing.json_lines(spark, streaming=True), keep_empty)
    return append_to_table(line_items, table, checkpoint, trigger)


def load_bronze_history(invoices: DataFrame, table: str = BRONZE_TABLE) -> None:
    """Backfill a bronze table with historical invoices. Repeated calls add no rows."""
    open_table(invoices.sparkSession, table, invoices.schema).append(
        invoices, Batch("history")
    )


def start_bronze(
    spark: SparkSession,
    landing: Landing,
    checkpoint: str,
    table: str = BRONZE_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
    schema: StructType = INVOICE,
    record_file: bool = False,
    name: str = BRONZE_QUERY,
) -> StreamingQuery:
    """Append landed invoices to the bronze table in their raw, nested form.

    ``landing`` controls whether processed files are kept, archived or deleted. ``record_file``
    adds a ``source_file`` column. Restarting with a wider ``schema`` adds the new columns to the
    table and resumes from the same checkpoint.
    """
    landing.keep_apart(spark, checkpoint)
    invoices = landing.json_lines(spark, streaming=True, schema=schema)
    if record_file:
        invoices = invoices.withColumn("source_file", F.col("_metadata.file_path"))
    return append_to_shared_table(invoices, table, checkpoint, trigger, name)


def start_bronze_with_row_ids(
    lines: DataFrame,
    checkpoint: str,
    table: str = BRONZE_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Append invoices from ``Landing.lines`` to bronze with ``ingested_at`` and ``row_id``.

    Only arrival order distinguishes a correction from the original, so jobs that apply corrections
    need these columns. Both continue from the stored maximums, and within a micro-batch the IDs
    follow the order in which the lines landed. The job must be the table's only writer.
    """
    spark = lines.sparkSession
    target = open_table(spark, table, NUMBERED_INVOICE)
    max_exprs = "nvl(max(row_id), 0)", "nvl(unix_micros(max(ingested_at)), 0)"
    last_id, ingested_micros = read_table(spark, table).selectExpr(*max_exprs).first()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal last_id, ingested_micros
        ingested_micros = max(ingested_micros, time.time_ns() // 1000)
        metadata_exprs = (
            f"place + {last_id}L AS row_id",
            f"timestamp_micros({ingested_micros}) AS ingested_at",
        )
        decoded = decode_lines(with_line_numbers(batch_df)).filter(
            "invoice IS NOT NULL"
        )
        with cached(decoded.select(*FILE_ARRIVAL_ORDER, "invoice")) as invoices:
            numbered = with_row_number(invoices, [], FILE_ARRIVAL_ORDER)
            target.append(numbered.selectExpr(*metadata_exprs, "invoice.*"), batch)
            last_id += invoices.count()

    return for_each_batch(lines, process_batch, checkpoint, trigger)


def rebuild_bronze(
    spark: SparkSession, landing: Landing, table: str, schema: StructType = INVOICE
) -> None:
    """Rebuild ``table`` from all invoice files in the archive and landing directories.

    A wider ``schema`` recovers fields dropped by earlier ingestion runs. Stop the archiving job
    first, so that no files move during the rebuild. Downstream jobs cannot resume afterwards and
    must rebuild their own tables.
    """
    archived = landing.archived(spark).json_lines(spark, schema=schema)
    replace_table(table, archived.unionByName(landing.json_lines(spark, schema=schema)))


def read_bronze_stream(
    spark: SparkSession,
    checkpoint: str,
    table: str = BRONZE_TABLE,
    schema: StructType = INVOICE,
) -> DataFrame:
    """Read the bronze table as a stream, creating an empty table if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        open_table(spark, table, schema)
    return read_table_stream(spark, table, checkpoint)


def start_silver(
    spark: SparkSession,
    checkpoint: str,
    bronze: str = BRONZE_TABLE,
    table: str = SILVER_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
    name: str = SILVER_QUERY,
) -> StreamingQuery:
    """Stream the bronze table from the beginning and append its line items to the silver table."""
    line_items = flatten(read_bronze_stream(spark, checkpoint, bronze))
    return append_to_table(line_items, table, checkpoint, trigger, name)


def start_medallion(
    spark: SparkSession,
    landing: Landing,
    checkpoint_root: str,
    bronze: str = BRONZE_TABLE,
    silver: str = SILVER_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run bronze and silver concurrently, with separate checkpoints under ``checkpoint_root``.

    In batch mode, silver starts after bronze finishes so that it reads all the new rows.
    """
    bronze_query = start_bronze(
        spark, landing, f"{checkpoint_root}/bronze", bronze, trigger
    )
    try:
        if trigger.mode == "batch":
            bronze_query.awaitTermination()
        return bronze_query, start_silver(
            spark, f"{checkpoint_root}/silver", bronze, silver, trigger
        )
    except Exception:
        bronze_query.stop()
        raise


def start_insert_new_invoices(
    lines: DataFrame,
    checkpoint: str,
    table: str = BRONZE_TABLE,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Insert only invoices whose number is not already in the bronze table.

    Among duplicates, the first to arrive is stored, along with its ``landed_at``, ``file_id`` and
    ``line_no``. Only the ``InvoiceNumber`` column is read from the table.
    """
    spark = lines.sparkSession
    target = open_table(spark, table, extract_file_invoices(lines).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        invoices = extract_file_invoices(batch_df)
        with measured(
            first_per_key(invoices, ["InvoiceNumber"], FILE_ARRIVAL_ORDER)
        ) as deduplicated:
            stored_keys = read_table(spark, table).select("InvoiceNumber")
            matched_keys = semi_join(stored_keys, deduplicated.select("InvoiceNumber"))
            target.append(anti_join(deduplicated, matched_keys), batch)

    return for_each_batch(lines, process_batch, checkpoint, trigger)
