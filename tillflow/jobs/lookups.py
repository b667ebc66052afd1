"""Enrich and validate invoices using stream-static joins.

No join here forces a broadcast. Spark broadcasts the static side while its size is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import event_timestamp
from tillflow.operators.messages import extract_topic_invoices
from tillflow.schemas import prune_invoice_schema
from tillflow.storage.reading import read_table
from tillflow.storage.tables import replace_table
from tillflow.streaming.sinks import append_to_table
from tillflow.streaming.trigger import EVERY_10_SECONDS, EVERY_20_SECONDS, Trigger

PRICE_TOLERANCE = 0.005
MIN_STORE_INVOICES = 30


def _extract_invoice_amounts(messages: DataFrame) -> DataFrame:
    schema = prune_invoice_schema("InvoiceNumber", "StoreID", "TotalAmount")
    return extract_topic_invoices(messages, schema).drop("timestamp")


def with_store_details(invoices: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store details on ``StoreID`` and add a ``known_store`` flag."""
    detail_cols = [name for name in stores.columns if name != "StoreID"]
    joined = invoices.join(stores.selectExpr("*", "true AS _listed"), "StoreID", "left")
    return joined.selectExpr(
        *invoices.columns, "_listed IS NOT NULL AS known_store", *detail_cols
    )


def start_store_enrichment(
    messages: DataFrame,
    stores: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Append one row per message to ``table``, enriched with the store's location and format."""
    enriched = with_store_details(_extract_invoice_amounts(messages), stores)
    return append_to_table(enriched, table, checkpoint, trigger)


def price_exceptions(invoices: DataFrame, prices: DataFrame) -> DataFrame:
    """Return line items that were ``unlisted``, or ``below`` or ``above`` list price, at sale time.

    Each price is first given a ``valid_to`` timestamp, so a line item matches at most one price.
    """
    valid_to_sql = (
        "lead(valid_from) OVER (PARTITION BY ItemCode ORDER BY valid_from) AS valid_to"
    )
    price_periods = prices.selectExpr(
        "ItemCode AS listed_item", "valid_from", valid_to_sql, "list_price"
    )
    join_condition = "ItemCode = listed_item AND sold_at >= valid_from AND nvl(sold_at < valid_to, true)"
    finding_sql = f"""
        CASE WHEN list_price IS NULL THEN 'unlisted'
             WHEN list_price - ItemPrice > {PRICE_TOLERANCE} THEN 'below'
             WHEN ItemPrice - list_price > {PRICE_TOLERANCE} THEN 'above' END AS finding
    """
    return (
        invoices.withColumn("sold_at", event_timestamp())
        .selectExpr(
            "row_id",
            "sold_at",
            "InvoiceLineItems.ItemCode AS ItemCode",
            "InvoiceLineItems.ItemPrice AS ItemPrice",
        )
        .selectExpr(
            "row_id",
            "sold_at",
            "posexplode(arrays_zip(ItemCode, ItemPrice)) AS (i, item)",
        )
        .selectExpr("row_id", "sold_at", "i + 1 AS line_pos", "item.*")
        .filter(
            "sold_at IS NOT NULL AND ItemCode IS NOT NULL AND ItemPrice IS NOT NULL"
        )
        .join(price_periods, F.expr(join_condition), "left")
        .selectExpr(
            "row_id", "line_pos", "ItemCode", "ItemPrice", "list_price", finding_sql
        )
        .filter("finding IS NOT NULL")
    )


def start_price_check(
    invoices: DataFrame,
    prices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Append the ``price_exceptions`` of a stream of bronze invoices to ``table``."""
    return append_to_table(
        price_exceptions(invoices, prices), table, checkpoint, trigger
    )


def fit_amount_model(invoices: DataFrame, model_table: str) -> None:
    """Save the mean and standard deviation of ln(TotalAmount), per store and ``overall``.

    Stores with fewer than ``MIN_STORE_INVOICES`` invoices or zero variance get no per-store row.
    """
    model = (
        invoices.filter("TotalAmount > 0")
        .rollup("StoreID")
        .agg(
            F.expr("grouping(StoreID) = 1 AS overall"),
            F.expr("count(*) AS invoices"),
            F.expr("avg(ln(TotalAmount)) AS mean"),
            F.expr("stddev_samp(ln(TotalAmount)) AS deviation"),
            F.expr("min(TotalAmount) < max(TotalAmount) AS varies"),
        )
        .filter(
            f"varies AND (overall OR StoreID IS NOT NULL AND invoices >= {MIN_STORE_INVOICES})"
        )
        .drop("varies")
    )
    replace_table(model_table, model)


def start_amount_anomalies(
    messages: DataFrame,
    model_table: str,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    threshold: float = 3.0,
) -> StreamingQuery:
    """Append invoices whose absolute ``z_score`` under the stored model exceeds ``threshold``."""
    model = read_table(messages.sparkSession, model_table)
    overall_stats = model.filter("overall").first() or {"mean": None, "deviation": None}
    mean, stddev = (
        F.coalesce(name, F.lit(overall_stats[name])) for name in ("mean", "deviation")
    )
    invoices = _extract_invoice_amounts(messages).filter("TotalAmount > 0")
    anomalies = (
        invoices.join(model.filter("NOT overall"), "StoreID", "left")
        .withColumn("z_score", F.try_divide(F.ln("TotalAmount") - mean, stddev))
        .filter(F.abs("z_score") > threshold)
        .select(*invoices.columns, "z_score")
    )
    return append_to_table(anomalies, table, checkpoint, trigger)
