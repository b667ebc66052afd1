"""File ingestion pipelines, from recorded invoice files and bronze rows to line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.analytics.quality import compute_control_totals
from tillflow.functions.invoices import line_count
from tillflow.jobs.invoice_files import (
    BRONZE_QUERY,
    BRONZE_TABLE,
    LINE_ITEM_TABLE,
    SILVER_QUERY,
    SILVER_TABLE,
    load_bronze_history,
    rebuild_bronze,
    start_bronze,
    start_insert_new_invoices,
    start_invoice_lines,
    start_medallion,
    start_silver,
)
from tillflow.operators.invoices import explode_line_items
from tillflow.plans.replay import (
    FAST_TRIGGER,
    BRONZE_RESTART,
    FILE_RESTART,
    Replay,
    TwoRuns,
    split_at_timestamp,
    land_files,
    land_lines,
)
from tillflow.schemas import BRONZE_ARRIVAL_ORDER, INVOICE
from tillflow.session import default_settings
from tillflow.sources.recording import Recording
from tillflow.storage.batch import Batch
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import open_table
from tillflow.streaming.monitoring import ProgressTotals, find_query, stop_query
from tillflow.streaming.trigger import AVAILABLE_NOW

# Start dates of the scheduled runs in ``invoice_line_count_by_run``.
WEEKLY_RUN_DATES = ("2025-03-10", "2025-03-17")

INVOICE_WITH_COUPON = StructType(list(INVOICE.fields)).add("CouponCode", "string")
_COUPON_COLUMNS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "TotalAmount",
    "CouponCode",
)

# Clean up source files synchronously so that no move is still in progress when the query ends.
_SYNC_CLEANUP_SETTINGS = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}


def invoice_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming flattening job with one restart and return the line item table."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    with Replay(spark) as replay:
        landing = replay.landing()
        table = replay.table(LINE_ITEM_TABLE)
        for run_input in split_at_timestamp(lines, "landed_at", FILE_RESTART):
            land_lines(run_input, landing)
            replay.catch_up(
                start_invoice_lines(
                    spark, landing, replay.checkpoint(), table, FAST_TRIGGER
                )
            )
        return replay.read(LINE_ITEM_TABLE)


def invoice_lines_stream_or_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item table after one streaming and two batch runs on the same checkpoint."""
    early_lines, late_lines = split_at_timestamp(
        Recording(spark, data_dir).invoice_file_lines(), "landed_at", FILE_RESTART
    )
    with Replay(spark) as replay:
        landing = replay.landing()
        table = replay.table(LINE_ITEM_TABLE)
        land_lines(early_lines, landing)
        replay.catch_up(
            start_invoice_lines(
                spark, landing, replay.checkpoint(), table, FAST_TRIGGER
            )
        )
        land_lines(late_lines, landing)
        for _ in range(2):
            replay.finish(
                start_invoice_lines(
                    spark, landing, replay.checkpoint(), table, AVAILABLE_NOW
                )
            )
        return replay.read(LINE_ITEM_TABLE)


def invoice_line_count_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and added line items after each of four runs, the last with no new files."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    first, rest = split_at_timestamp(lines, "landed_at", WEEKLY_RUN_DATES[0])
    run_inputs = [
        first,
        *split_at_timestamp(rest, "landed_at", WEEKLY_RUN_DATES[1]),
        None,
    ]
    with Replay(spark) as replay:
        landing = replay.landing()
        table = replay.table(LINE_ITEM_TABLE)
        run_stats, previous_count = [], 0
        for run_no, run_input in enumerate(run_inputs, start=1):
            if run_input is not None:
                land_lines(run_input, landing)
            replay.finish(
                start_invoice_lines(
                    spark, landing, replay.checkpoint(), table, AVAILABLE_NOW
                )
            )
            row_count = replay.read(LINE_ITEM_TABLE).count()
            run_stats.append(f"({run_no}, {row_count}L, {row_count - previous_count}L)")
            previous_count = row_count
        return spark.sql(f"VALUES {', '.join(run_stats)}").toDF(
            "run_no", "table_rows", "added_rows"
        )


def invoice_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nested invoices into bronze with one restart, deleting processed source files."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    with Replay(spark) as replay:
        landing = replay.landing(clean_up="delete")
        table = replay.table(BRONZE_TABLE)
        for run_input in split_at_timestamp(lines, "landed_at", FILE_RESTART):
            land_lines(run_input, landing)
            replay.finish(
                start_bronze(spark, landing, replay.checkpoint(), table, AVAILABLE_NOW)
            )
        return replay.read(BRONZE_TABLE)


def invoice_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver incrementally from appends to bronze, restarting the job once."""
    invoices = Recording(spark, data_dir).bronze_invoices()
    with Replay(spark) as replay:
        bronze = replay.table(BRONZE_TABLE)
        silver = replay.table(SILVER_TABLE)
        bronze_table = open_table(spark, bronze, INVOICE)
        for batch_id, run_input in enumerate(
            split_at_timestamp(invoices, "ingested_at", BRONZE_RESTART)
        ):
            bronze_table.append(
                run_input.drop(*BRONZE_ARRIVAL_ORDER), Batch("history", batch_id)
            )
            replay.finish(
                start_silver(spark, replay.checkpoint(), bronze, silver, AVAILABLE_NOW)
            )
        return replay.read(SILVER_TABLE)


def medallion_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the bronze history and all files, running both stages concurrently."""
    recording = Recording(spark, data_dir)
    with Replay(spark) as replay:
        landing = replay.landing(clean_up="delete")
        bronze = replay.table(BRONZE_TABLE)
        silver = replay.table(SILVER_TABLE)
        load_bronze_history(
            recording.bronze_invoices().drop(*BRONZE_ARRIVAL_ORDER), bronze
        )
        land_lines(recording.invoice_file_lines(), landing)
        queries = start_medallion(
            spark, landing, replay.checkpoint(), bronze, silver, FAST_TRIGGER
        )
        replay.catch_up(*queries)
        return replay.read(SILVER_TABLE)


def medallion_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze and silver totals per sale date after ingesting files while silver is down."""
    recording = Recording(spark, data_dir)
    with Replay(spark) as replay:
        landing = replay.landing()
        bronze = replay.table(BRONZE_TABLE)
        silver = replay.table(SILVER_TABLE)
        load_bronze_history(
            recording.bronze_invoices().drop(*BRONZE_ARRIVAL_ORDER), bronze
        )
        replay.finish(
            start_silver(
                spark, replay.checkpoint("silver"), bronze, silver, AVAILABLE_NOW
            )
        )
        land_lines(recording.invoice_file_lines(), landing)
        replay.finish(
            start_bronze(
                spark, landing, replay.checkpoint("bronze"), bronze, AVAILABLE_NOW
            )
        )
        return compute_control_totals(
            replay.read(BRONZE_TABLE), replay.read(SILVER_TABLE)
        )


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver queries, stop them by name and report rows read and written."""
    tables = {BRONZE_QUERY: BRONZE_TABLE, SILVER_QUERY: SILVER_TABLE}
    with Replay(spark) as replay, ProgressTotals(spark) as totals:
        landing = replay.landing()
        land_lines(Recording(spark, data_dir).invoice_file_lines(), landing)
        bronze, silver = map(replay.table, tables.values())
        replay.watch(
            *start_medallion(
                spark, landing, replay.checkpoint(), bronze, silver, FAST_TRIGGER
            )
        )

        def stop_and_report(query_name: str) -> DataFrame:
            stop_query(spark, query_name)
            totals.await_last_report(query_name)
            return replay.read(tables[query_name]).selectExpr(
                f"'{query_name}' AS query_name",
                f"{totals.rows_read[query_name]}L AS rows_read",
                "count(*) AS rows_stored",
                f"{find_query(spark, query_name) is not None} AS active",
                f"{totals.micro_batches[query_name]}L AS micro_batches",
            )

        return stop_and_report(BRONZE_QUERY).unionByName(stop_and_report(SILVER_QUERY))


def invoice_files_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with archiving and report each file's bronze row count, line count and location."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    files_per_batch = max(1, (lines.select("file_id").distinct().count() + 1) // 2)

    def extract_file_id(path_col: str) -> Column:
        return (
            F.regexp_extract(path_col, r"file_id=(-?\d+)/[^/]+$", 1)
            .cast("bigint")
            .alias("file_id")
        )

    def count_lines_per_file(path: str, folder: str) -> DataFrame:
        file_lines = spark.read.option("recursiveFileLookup", "true").text(path)
        counts = file_lines.groupBy(extract_file_id("_metadata.file_path")).count()
        return counts.selectExpr(
            "file_id", "count AS kept_lines", f"'{folder}' AS folder"
        )

    with Replay(spark) as replay:
        archive = replay.feed_folder("archive")
        landing = replay.landing(
            clean_up="archive", archive=archive, max_files=files_per_batch
        )
        land_files(lines, landing)
        table = replay.table(BRONZE_TABLE)
        with default_settings(spark, _SYNC_CLEANUP_SETTINGS):
            replay.finish(
                start_bronze(
                    spark,
                    landing,
                    replay.checkpoint(),
                    table,
                    AVAILABLE_NOW,
                    record_file=True,
                )
            )
        bronze_counts = (
            replay.read(BRONZE_TABLE).groupBy(extract_file_id("source_file")).count()
        )
        return materialize(
            count_lines_per_file(archive, "archive")
            .unionByName(count_lines_per_file(landing.path, "landing"))
            .join(bronze_counts, "file_id", "left")
            .selectExpr(
                "file_id", "nvl(count, 0) AS stored_rows", "kept_lines", "folder"
            )
        )


def bronze_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into bronze in two runs, evolving the schema to add ``CouponCode`` in the second."""
    run_inputs = split_at_timestamp(
        Recording(spark, data_dir).invoice_file_lines(), "landed_at", FILE_RESTART
    )
    with Replay(spark) as replay:
        landing = replay.landing()
        table = replay.table(BRONZE_TABLE)
        for run_input, schema in zip(
            run_inputs, (INVOICE, INVOICE_WITH_COUPON), strict=True
        ):
            land_lines(run_input, landing)
            replay.finish(
                start_bronze(
                    spark, landing, replay.checkpoint(), table, AVAILABLE_NOW, schema
                )
            )
        return replay.read(BRONZE_TABLE).select(*_COUPON_COLUMNS)


def bronze_rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from the archive to recover the ``CouponCode`` field dropped at ingestion."""
    lines = Recording(spark, data_dir).invoice_file_lines()
    with Replay(spark) as replay, default_settings(spark, _SYNC_CLEANUP_SETTINGS):
        landing = replay.landing(
            clean_up="archive", archive=replay.feed_folder("archive")
        )
        table = replay.table(BRONZE_TABLE)
        for run_input in split_at_timestamp(lines, "landed_at", FILE_RESTART):
            land_lines(run_input, landing)
            replay.finish(
                start_bronze(spark, landing, replay.checkpoint(), table, AVAILABLE_NOW)
            )
        rebuild_bronze(spark, landing, table, INVOICE_WITH_COUPON)
        return replay.read(BRONZE_TABLE).select(*_COUPON_COLUMNS)


def bronze_insert_new_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert landed invoices whose number is not yet in bronze and return the inserted rows."""
    recording = Recording(spark, data_dir)
    with Replay(spark) as replay:
        table = replay.table(BRONZE_TABLE)
        load_bronze_history(recording.bronze_invoices(), table)
        replay.play(
            TwoRuns(spark, data_dir, in_order=True).invoice_file_lines(),
            lambda lines: start_insert_new_invoices(
                lines, replay.checkpoint(), table, AVAILABLE_NOW
            ),
        )
        inserted = replay.read(BRONZE_TABLE).filter("file_id IS NOT NULL")
        output_cols = (
            "InvoiceNumber",
            "file_id",
            "line_no",
            "CreatedTime",
            "StoreID",
            "TotalAmount",
        )
        return inserted.select(*output_cols, line_count().alias("line_count"))


def invoice_lines_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bronze invoices into numbered line items, keeping one row per invoice with none."""
    invoices = Recording(spark, data_dir).bronze_invoices()
    return explode_line_items(invoices, keep=["row_id"], keep_empty=True)
