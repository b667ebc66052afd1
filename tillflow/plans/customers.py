"""Customer, basket and demand analyses of the recorded bronze invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import baskets, customers, forecast
from tillflow.plans.replay import split_at_timestamp
from tillflow.sources.recording import Recording

# End date of the recorded bronze table. Its last weeks are held out for model evaluation.
BRONZE_END_DATE = date(2025, 3, 3)
LAST_WEEK_START = date(2025, 2, 24)
LAST_TWO_WEEKS_START = date(2025, 2, 17)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loyalty card's delivery addresses with their validity periods."""
    return customers.build_address_history(Recording(spark, data_dir).bronze_invoices())


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loyalty card to a household based on shared contact numbers."""
    return customers.assign_households(Recording(spark, data_dir).bronze_invoices())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loyalty cards into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(
        Recording(spark, data_dir).bronze_invoices(), BRONZE_END_DATE
    )


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loyalty card's repurchase probability and outcome for the last two weeks."""
    invoices = Recording(spark, data_dir).bronze_invoices()
    return customers.predict_return_probabilities(invoices, LAST_TWO_WEEKS_START)


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        Recording(spark, data_dir).bronze_invoices()
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets that are frequently bought together, along with their lift."""
    return baskets.find_frequent_itemsets(Recording(spark, data_dir).bronze_invoices())


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per loyalty card, training on all but the last week."""
    invoices = Recording(spark, data_dir).bronze_invoices()
    training, _ = split_at_timestamp(
        invoices, "ingested_at", LAST_WEEK_START.isoformat()
    )
    return baskets.recommend_items(training)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily invoice counts per known store for the last week."""
    recording = Recording(spark, data_dir)
    return forecast.forecast_demand(
        recording.bronze_invoices(), recording.stores(), LAST_WEEK_START
    )
