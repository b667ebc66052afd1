"""Table maintenance plans that run on copies of the recorded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.invoices import line_count, total
from tillflow.jobs.invoice_files import BRONZE_TABLE, SILVER_TABLE
from tillflow.jobs.maintenance import (
    backfill_silver,
    compact_date_partitions,
    erase_card_pii,
    deduplicate_table,
    start_partitioned_bronze,
)
from tillflow.jobs.topic_ingest import MESSAGE_TABLE
from tillflow.operators.invoices import decode_lines
from tillflow.operators.messages import spread_value
from tillflow.plans.replay import Replay
from tillflow.sources.recording import Recording
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import replace_table
from tillflow.streaming.trigger import AVAILABLE_NOW

APPENDS_BEFORE_COMPACTION = 4


def bronze_messages_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the bronze message table."""
    with Replay(spark) as replay:
        replace_table(
            replay.table(MESSAGE_TABLE), Recording(spark, data_dir).bronze_messages()
        )
        deduplicate_table(spark, replay.table(MESSAGE_TABLE))
        return spread_value(replay.read(MESSAGE_TABLE))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a streamed table and report totals and before/after file counts per ingest date.

    Rows are split round-robin over four micro-batches so that each writes to every date partition.
    """
    file_count_sql = "count(DISTINCT _metadata.file_path)"
    with Replay(spark) as replay:
        table = replay.table(BRONZE_TABLE)
        replay.play_in_turns(
            Recording(spark, data_dir).bronze_invoices(),
            F.pmod("row_id", F.lit(APPENDS_BEFORE_COMPACTION)),
            lambda df, trigger: start_partitioned_bronze(
                df, table, replay.checkpoint(), trigger
            ),
        )
        by_date = replay.read(BRONZE_TABLE).groupBy("ingest_date")
        file_counts_before = materialize(
            by_date.agg(F.expr(f"{file_count_sql} AS files_before"))
        )
        compact_date_partitions(spark, table)
        return (
            replay.read(BRONZE_TABLE)
            .groupBy("ingest_date")
            .agg(
                F.expr("count(*) AS row_count"),
                F.sum(line_count("InvoiceLineItems.ItemQty")).alias("item_count"),
                total("TotalAmount").alias("total_amount"),
                F.expr(f"{file_count_sql} AS files_after"),
            )
            .join(file_counts_before, "ingest_date")
            .selectExpr("* EXCEPT (files_after)", "files_after")
        )


def bronze_card_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all customer PII erasure requests and return the resulting bronze rows."""
    invoices = Recording(spark, data_dir, streaming=True).bronze_invoices()
    with Replay(spark) as replay:
        table = replay.table(BRONZE_TABLE)
        replay.finish(
            start_partitioned_bronze(
                invoices, table, replay.checkpoint(), AVAILABLE_NOW
            )
        )
        erase_card_pii(Recording(spark, data_dir).erasure_requests(), table)
        output_cols = (
            "row_id",
            "InvoiceNumber",
            "TotalAmount",
            "CustomerCardNo",
            "DeliveryAddress.*",
        )
        return replay.read(BRONZE_TABLE).select(*output_cols)


def silver_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the landed files and report before/after row counts per sale date."""
    recording = Recording(spark, data_dir)
    late_invoices = decode_lines(recording.invoice_file_lines()).select("invoice.*")
    with Replay(spark) as replay:
        table = replay.table(SILVER_TABLE)
        backfill_silver(recording.bronze_invoices(), table, load="bronze")
        for _ in range(2):
            backfill_silver(late_invoices, table, load="landed-files")
        return (
            replay.read(SILVER_TABLE)
            .groupBy("sale_date")
            .agg(
                F.expr("count_if(load = 'bronze') AS rows_before"),
                F.expr("count_if(load != 'bronze') AS rows_added"),
                F.expr("count(*) AS rows_after"),
                total("TotalValue").alias("value_after"),
            )
        )
