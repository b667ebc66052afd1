"""Sketch-based approximate analytics over the recorded feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.analytics import sketches
from tillflow.operators.messages import numbered_topic_invoices
from tillflow.plans.replay import Replay, TwoRuns, run_job_to_table
from tillflow.schemas import prune_invoice_schema
from tillflow.sources.recording import Recording
from tillflow.storage.tables import replace_table


def _stored(sketch_df: DataFrame, table_name: str) -> DataFrame:
    """Write a sketch to a table and read it back, as a later run would."""
    with Replay(sketch_df.sparkSession) as replay:
        replace_table(replay.table(table_name), sketch_df)
        return replay.read(table_name)


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loyalty cards per store and week, with rollups from stored sketches."""
    weekly_sketches = sketches.weekly_customer_sketches(
        Recording(spark, data_dir).bronze_invoices()
    )
    return sketches.estimate_distinct_customers(
        _stored(weekly_sketches, "weekly_customer_sketches")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bronze ingestion lag quantiles per store, to help choose the allowed lateness."""
    return sketches.arrival_lag_quantiles(Recording(spark, data_dir).bronze_invoices())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words (0.1% frequency threshold) in the text stream with bounded state."""
    run_inputs = TwoRuns(spark, data_dir).text_files()
    return sketches.frequent_words(
        run_job_to_table(sketches.start_frequent_words, run_inputs)
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth, to help size the streaming word count's state."""
    return sketches.estimate_vocabulary_growth(Recording(spark, data_dir).text_files())


def approx_seen_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each invoice number on the topic against a stored Bloom filter built from bronze."""
    recording = Recording(spark, data_dir)
    key_col = "InvoiceNumber"
    bloom_filter = _stored(
        sketches.build_bloom_filter(recording.bronze_invoices(), key_col),
        "seen_invoices",
    )
    incoming = numbered_topic_invoices(
        recording.messages(), prune_invoice_schema(key_col)
    )
    delivery_counts = incoming.groupBy(key_col).agg(F.expr("count(*) AS deliveries"))
    return sketches.probe_bloom_filter(delivery_counts, key_col, bloom_filter)
