"""Plans that track invoice redeliveries and corrections in the recorded feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.corrections import (
    start_corrected_silver,
    start_current_invoices,
    start_version_history,
)
from tillflow.plans.replay import TwoRuns, run_job_to_table


def invoice_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest topic message and the delivery count for each invoice number."""
    return run_job_to_table(start_current_invoices, TwoRuns(spark, data_dir).messages())


def silver_lines_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of the latest version of each invoice in the files."""
    return run_job_to_table(
        start_corrected_silver, TwoRuns(spark, data_dir).invoice_file_lines()
    )


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each invoice on the topic with its validity period (SCD Type 2)."""
    return run_job_to_table(start_version_history, TwoRuns(spark, data_dir).messages())
