"""Sessionization, alerts and checks, streamed directly from the recorded feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.activity import (
    start_card_hop_alerts,
    start_store_activity,
    start_till_sessions,
    store_silences,
)
from tillflow.jobs.confirmation import start_file_confirmation
from tillflow.jobs.lookups import (
    fit_amount_model,
    start_amount_anomalies,
    start_price_check,
    start_store_enrichment,
)
from tillflow.plans.replay import (
    Replay,
    TwoRuns,
    run_job_to_table,
    run_two_feed_job_to_table,
)
from tillflow.sources.broker import HEARTBEAT_TOPIC, INVOICE_TOPIC
from tillflow.sources.recording import Recording
from tillflow.streaming.trigger import AVAILABLE_NOW


def stream_till_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each till's invoices, ending a session after more than 15 idle minutes."""
    sessions = run_job_to_table(
        start_till_sessions, TwoRuns(spark, data_dir).bronze_invoices()
    )
    return sessions.withColumnsRenamed(
        {"started": "first_created", "ended": "last_created"}
    )


def stream_store_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a store sent no invoices or heartbeats."""
    messages = TwoRuns(spark, data_dir).messages([INVOICE_TOPIC, HEARTBEAT_TOPIC])
    return store_silences(run_job_to_table(start_store_activity, messages))


def stream_card_store_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loyalty card transactions within ten minutes of the card's use in another store."""
    return run_job_to_table(
        start_card_hop_alerts, TwoRuns(spark, data_dir).bronze_invoices()
    )


def stream_topic_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each invoice message to the file lines that confirm it within twelve hours."""
    return run_two_feed_job_to_table(start_file_confirmation, TwoRuns(spark, data_dir))


def stream_store_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice message with its store's location and format, if the store is known."""
    messages = Recording(spark, data_dir, streaming=True).messages()
    stores = Recording(spark, data_dir).stores()
    with Replay(spark) as replay:
        table = replay.table("enriched_invoices")
        replay.finish(
            start_store_enrichment(
                messages, stores, table, replay.checkpoint(), AVAILABLE_NOW
            )
        )
        return replay.read("enriched_invoices")


def stream_list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose price did not match the list price at the time of sale."""
    invoices = Recording(spark, data_dir, streaming=True).bronze_invoices()
    prices = Recording(spark, data_dir).item_prices()
    with Replay(spark) as replay:
        table = replay.table("price_exceptions")
        replay.finish(
            start_price_check(
                invoices, prices, table, replay.checkpoint(), AVAILABLE_NOW
            )
        )
        return replay.read("price_exceptions")


def stream_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages whose amount is anomalous for their store, using a model fitted on bronze."""
    messages = Recording(spark, data_dir, streaming=True).messages()
    with Replay(spark) as replay:
        model = replay.table("usual_amounts")
        table = replay.table("unusual_amounts")
        fit_amount_model(Recording(spark, data_dir).bronze_invoices(), model)
        replay.finish(
            start_amount_anomalies(
                messages, model, table, replay.checkpoint(), AVAILABLE_NOW
            )
        )
        return replay.read("unusual_amounts")
