"""Gold-layer aggregations and reports over the recorded invoices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics.deliveries import area_rollup
from tillflow.jobs.gold import (
    payment_shares,
    start_closed_hours,
    start_customer_totals,
    start_daily_store_taxes,
    start_payment_windows,
    start_store_windows,
    start_top_items,
)
from tillflow.jobs.invoice_files import (
    BRONZE_TABLE,
    read_bronze_stream,
    load_bronze_history,
    start_bronze_with_row_ids,
)
from tillflow.plans.replay import Replay, TwoRuns, run_job_to_table
from tillflow.sources.recording import Recording
from tillflow.streaming.trigger import AVAILABLE_NOW


def gold_daily_store_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and taxes per store, counting corrected invoices only once."""
    return run_job_to_table(
        start_daily_store_taxes, TwoRuns(spark, data_dir).bronze_invoices()
    )


def medallion_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and then the landed files into bronze, and aggregate daily store taxes."""
    history = Recording(spark, data_dir).bronze_invoices()
    lines = Recording(
        spark, data_dir, streaming=True, max_bytes=None
    ).invoice_file_lines()
    with Replay(spark) as replay:
        bronze = replay.table(BRONZE_TABLE)
        load_bronze_history(history, bronze)
        replay.finish(
            start_bronze_with_row_ids(lines, replay.checkpoint(), bronze, AVAILABLE_NOW)
        )
        checkpoint = replay.checkpoint("gold")
        invoices = read_bronze_stream(spark, checkpoint, bronze)
        replay.finish(
            start_daily_store_taxes(
                invoices, replay.table("taxes"), checkpoint, AVAILABLE_NOW
            )
        )
        return replay.read("taxes")


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per loyalty card, deduplicating invoices across the bronze history and topic."""
    job = partial(start_customer_totals, Recording(spark, data_dir).bronze_invoices())
    return run_job_to_table(job, TwoRuns(spark, data_dir).messages())


def stream_store_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct invoices and revenue per store in 15-minute event-time windows."""
    return run_job_to_table(start_store_windows, TwoRuns(spark, data_dir).messages())


def stream_payment_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice count and share per payment method in one-hour sliding event-time windows."""
    return payment_shares(
        run_job_to_table(start_payment_windows, TwoRuns(spark, data_dir).messages())
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store totals for each ingestion hour finalized by the watermark, with one restart."""
    return run_job_to_table(
        start_closed_hours, TwoRuns(spark, data_dir).bronze_invoices()
    )


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items per store, restarting the job once."""
    return run_job_to_table(start_top_items, TwoRuns(spark, data_dir).bronze_invoices())


def delivery_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up home-delivery line items by state, city and postal code, including a grand total."""
    return area_rollup(Recording(spark, data_dir).bronze_invoices())
