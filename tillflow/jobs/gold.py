"""Running aggregates for reporting. Event-time aggregates accept arbitrarily late invoices.

Jobs that deduplicate keep their state in a separate table alongside the totals. That table is
always written last, so a retried micro-batch computes the same changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import content_digest, has_card, total
from tillflow.functions.times import date_to_micros_sql, sale_date, event_timestamp
from tillflow.operators.joins import semi_join, anti_join
from tillflow.operators.messages import extract_topic_invoices
from tillflow.operators.ranking import first_per_key, last_per_key, top_per_group
from tillflow.schemas import BRONZE_ARRIVAL_ORDER, INVOICE_FIELDS, prune_invoice_schema
from tillflow.storage.batch import Batch
from tillflow.storage.description import PartitionSpec
from tillflow.storage.keyed import KeyedTable, build_additive_update
from tillflow.storage.partitioned import (
    HIDDEN_PARTITION_COLUMN,
    SUMMARY_PERIODS_PER_PARTITION,
    PartitionedTable,
    partition_by_key_range,
    partition_by_time,
)
from tillflow.storage.scratch import cached, measured
from tillflow.streaming.sinks import (
    append_to_table,
    for_each_batch,
    upsert_changed_groups,
    check_restart_safe,
)
from tillflow.streaming.trigger import EVERY_10_SECONDS, EVERY_20_SECONDS, Trigger

INVOICE_KEY = ["InvoiceNumber"]
CARD = ["CustomerCardNo"]
BOOKED_FIELDS = (*INVOICE_KEY, *CARD, "TotalAmount", "CreatedTime")

TAX_TOTALS = {
    "taxable_amount": "TaxableAmount",
    "cgst": "CGST",
    "sgst": "SGST",
    "cess": "CESS",
    "total_amount": "TotalAmount",
}

STORE_PARTITIONS = 16


def start_customer_totals(
    history: DataFrame,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain running spend per loyalty card, backfilled from the bronze ``history``.

    Only the first occurrence of an invoice number is counted and recorded in ``<table>_booked``.
    The backfill runs on the first start only, and a micro-batch merges only the affected cards.
    If a message precedes the recorded occurrence, the totals of both their cards are recomputed.
    """
    spark = messages.sparkSession
    backfill = _with_arrival_order(history, "0", "ingested_at", "0", "row_id")
    topic_invoices = extract_topic_invoices(
        messages, prune_invoice_schema(*BOOKED_FIELDS)
    )
    totals_table = KeyedTable(
        spark,
        table,
        _aggregate_by_card(backfill).schema,
        CARD,
        partition_by_key_range(spark, *CARD),
    )
    state_table = KeyedTable(
        spark,
        f"{table}_booked",
        backfill.schema,
        INVOICE_KEY,
        partition_by_key_range(spark, *INVOICE_KEY),
    )
    update_exprs = build_additive_update("invoices", "total_spend") | {
        "first_created": "least(stored.first_created, incoming.first_created)",
        "last_created": "greatest(stored.last_created, incoming.last_created)",
    }
    is_earlier = "is_new OR incoming.arrival < stored.arrival"
    old_card_sql = "stored.CustomerCardNo AS old_card"

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has(batch):
            return
        with (
            state_table.beside(
                first_per_key(batch_df, INVOICE_KEY, ["arrival"])
            ) as joined,
            cached(
                joined.filter(is_earlier).selectExpr(
                    "incoming.*", "is_new", old_card_sql
                )
            ) as first_occurrences,
        ):
            if state_table.is_new or first_occurrences.filter("NOT is_new").isEmpty():
                totals_table.merge(
                    _aggregate_by_card(first_occurrences), batch, update_exprs
                )
            else:
                affected_cards = first_occurrences.select(CARD).union(
                    first_occurrences.select("old_card")
                )
                unchanged_invoices = anti_join(
                    semi_join(state_table.read(), affected_cards),
                    first_occurrences.select(INVOICE_KEY),
                )
                recomputed_totals = _aggregate_by_card(
                    unchanged_invoices.union(
                        first_occurrences.select(unchanged_invoices.columns)
                    )
                )
                totals_table.revise(
                    totals_table.lookup(affected_cards), recomputed_totals, batch
                )
            state_table.put(first_occurrences, batch)

    process_batch(backfill, Batch("history"))
    invoices = _with_arrival_order(
        topic_invoices, "1", "timestamp", "partition", "offset"
    )
    return for_each_batch(invoices, process_batch, checkpoint, trigger)


def _with_arrival_order(invoices: DataFrame, *order_exprs: str) -> DataFrame:
    """Drop null invoice numbers and add an ``arrival`` sort key comparable across sources."""
    arrival_fields = ", ".join(
        f"{expr} AS part_{i}" for i, expr in enumerate(order_exprs)
    )
    valid_invoices = invoices.filter("InvoiceNumber IS NOT NULL")
    return valid_invoices.selectExpr(
        *BOOKED_FIELDS, f"struct({arrival_fields}) AS arrival"
    )


def _aggregate_by_card(invoices: DataFrame) -> DataFrame:
    return (
        invoices.filter(has_card())
        .groupBy(CARD)
        .agg(
            F.expr("count(*) AS invoices"),
            total("TotalAmount").alias("total_spend"),
            F.expr("min(CreatedTime) AS first_created"),
            F.expr("max(CreatedTime) AS last_created"),
        )
    )


def start_store_windows(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    length: str = "15 minutes",
) -> StreamingQuery:
    """Maintain invoice counts and revenue per store and tumbling event-time window.

    A late invoice updates its original window. Redeliveries are deduplicated by content:
    ``<table>_booked`` stores every invoice's digest and is read only for a micro-batch's dates.
    """
    spark = messages.sparkSession
    group_keys = ["StoreID", "window_start", "window_end"]
    metric_cols = ["invoices", "revenue"]
    dedup_keys = {"sale_date": sale_date(), "digest": content_digest(*INVOICE_FIELDS)}
    invoices = (
        extract_topic_invoices(messages)
        .filter("StoreID IS NOT NULL")
        .withColumns(dedup_keys)
        .withColumn("span", F.window(event_timestamp(), length))
        .selectExpr(
            *dedup_keys,
            "StoreID",
            "span.start AS window_start",
            "span.end AS window_end",
            "1L AS invoices",
            "nvl(TotalAmount, 0) AS revenue",
        )
    )
    by_window = partition_by_time(
        spark, "unix_micros(window_start)", SUMMARY_PERIODS_PER_PARTITION
    )
    totals_table = KeyedTable(
        spark, table, invoices.drop(*dedup_keys).schema, group_keys, by_window
    )
    by_day = partition_by_time(spark, date_to_micros_sql("sale_date"))
    state_table = PartitionedTable(
        spark, f"{table}_booked", invoices.select(*dedup_keys).schema, by_day
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with measured(batch_df.distinct()) as deduplicated:
            new_invoices = anti_join(
                deduplicated, state_table.lookup(deduplicated.select(*dedup_keys))
            )
            batch_totals = new_invoices.groupBy(group_keys).agg(*_sums(metric_cols))
            totals_table.merge(batch_totals, batch, build_additive_update(*metric_cols))
            state_table.append(new_invoices.select(*dedup_keys), batch)

    return for_each_batch(invoices, process_batch, checkpoint, trigger)


def start_daily_store_taxes(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Maintain revenue and taxes per store and sale date, using each invoice's latest version.

    ``<table>_counted`` tracks each invoice's latest arrival and sale date, and ``<table>_amounts``
    stores its amounts by that date. A micro-batch recomputes the groups that its invoices enter or
    leave, so corrections accumulate no rounding error and empty groups are deleted.
    """
    spark = invoices.sparkSession
    group_keys = ["StoreID", "sale_date"]
    metric_cols = ["invoices", *TAX_TOTALS]
    invoice_amounts = (
        invoices.filter("InvoiceNumber IS NOT NULL")
        .withColumn("sale_date", sale_date())
        .selectExpr(
            *INVOICE_KEY,
            f"struct({', '.join(BRONZE_ARRIVAL_ORDER)}) AS arrival",
            *group_keys,
            "1L AS invoices",
            *(
                f"nvl({source_col}, 0) AS {name}"
                for name, source_col in TAX_TOTALS.items()
            ),
        )
    )

    def open_keyed_table(
        suffix: str, columns: list[str], keys: list[str], partition_spec: PartitionSpec
    ) -> KeyedTable:
        return KeyedTable(
            spark,
            table + suffix,
            invoice_amounts.select(columns).schema,
            keys,
            partition_spec,
        )

    day_sql = date_to_micros_sql("sale_date")
    totals_table = open_keyed_table(
        "",
        [*group_keys, *metric_cols],
        group_keys,
        partition_by_time(spark, day_sql, SUMMARY_PERIODS_PER_PARTITION),
    )
    amounts_table = open_keyed_table(
        "_amounts",
        [*INVOICE_KEY, *group_keys, *metric_cols],
        [*INVOICE_KEY, *group_keys],
        partition_by_time(spark, day_sql),
    )
    state_table = open_keyed_table(
        "_counted",
        [*INVOICE_KEY, "arrival", *group_keys],
        INVOICE_KEY,
        partition_by_key_range(spark, *INVOICE_KEY),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with (
            state_table.beside(
                last_per_key(batch_df, INVOICE_KEY, ["arrival"])
            ) as joined,
            measured(
                joined.filter("is_new OR incoming.arrival > stored.arrival")
            ) as updates,
        ):
            upserts = updates.select("incoming.*")
            retractions = updates.filter("NOT is_new").select("stored.*")
            changes = upserts.unionByName(retractions, allowMissingColumns=True)
            amounts_table.put(changes, batch, delete_if="invoices IS NULL")
            affected_groups = changes.select(group_keys)
            group_rows = amounts_table.lookup(affected_groups).unionByName(
                affected_groups, allowMissingColumns=True
            )
            totals_table.put(
                group_rows.groupBy(group_keys).agg(*_sums(metric_cols)),
                batch,
                "invoices IS NULL",
            )
            state_table.put(upserts, batch)

    return for_each_batch(invoice_amounts, process_batch, checkpoint, trigger)


def start_payment_windows(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain invoice counts per payment method and sliding event-time window."""
    counts = (
        extract_topic_invoices(
            messages, prune_invoice_schema("CreatedTime", "PaymentMethod")
        )
        .groupBy(
            F.window(event_timestamp(), length, slide).alias("span"), "PaymentMethod"
        )
        .count()
        .selectExpr(
            "span.start AS window_start",
            "span.end AS window_end",
            "PaymentMethod",
            "count AS invoices",
        )
    )
    spark = messages.sparkSession
    by_window = partition_by_time(
        spark, "unix_micros(window_start)", SUMMARY_PERIODS_PER_PARTITION
    )
    target = KeyedTable(
        spark, table, counts.schema, ["window_start", "PaymentMethod"], by_window
    )
    return upsert_changed_groups(counts, target, checkpoint, trigger)


def payment_shares(windows: DataFrame) -> DataFrame:
    """Add each method's ``share`` of its window to the output of ``start_payment_windows``."""
    share = F.expr("invoices / sum(invoices) OVER (PARTITION BY window_start)")
    return windows.withColumn("share", share)


def start_closed_hours(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
    grace: str = "10 minutes",
) -> StreamingQuery:
    """Append each store's totals per hour of ``ingested_at``, with a watermark delay of ``grace``.

    Unlike a till's event time, ingestion time is monotonic, so a watermark can safely close a
    window. Written rows are final, and the state holds only the windows that are still open.
    """
    hourly_totals = (
        invoices.withWatermark("ingested_at", grace)
        .groupBy("StoreID", F.window("ingested_at", "1 hour"))
        .agg(F.expr("count(*) AS invoices"), total("TotalAmount").alias("revenue"))
        .selectExpr("StoreID", "window.start AS hour_start", "invoices", "revenue")
    )
    return append_to_table(hourly_totals, table, checkpoint, trigger)


def start_top_items(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
    top: int = 10,
) -> StreamingQuery:
    """Maintain each store's top items by units sold in ``table``.

    Refunds can move any item back into the ranking, so ``<table>_sales`` holds totals for every
    store and item. A micro-batch replaces the rankings only for the stores that it contains.
    """
    spark = invoices.sparkSession
    group_keys = ["StoreID", "ItemCode"]
    metric_cols = ["units", "revenue"]
    item_fields = ("ItemCode", "ItemQty", "TotalValue")
    sales = (
        invoices.select(
            "StoreID", *(f"InvoiceLineItems.{name}" for name in item_fields)
        )
        .select("StoreID", F.inline(F.arrays_zip(*item_fields)))
        .filter("StoreID IS NOT NULL AND ItemCode IS NOT NULL")
        .selectExpr(
            *group_keys, "nvl(ItemQty, 0) AS units", "nvl(TotalValue, 0) AS revenue"
        )
    )
    by_store = PartitionSpec(
        HIDDEN_PARTITION_COLUMN, f"pmod(hash(StoreID), {STORE_PARTITIONS})"
    )
    totals_table = KeyedTable(
        spark, f"{table}_sales", sales.schema, group_keys, by_store
    )
    ranking_schema = sales.selectExpr(
        "StoreID", "0 AS rank", "ItemCode", *metric_cols
    ).schema
    ranking_table = KeyedTable(spark, table, ranking_schema, ["StoreID"], by_store)
    check_restart_safe(spark, checkpoint, table, has_rows=not totals_table.is_new)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_totals = batch_df.groupBy(group_keys).agg(*_sums(metric_cols))
        totals_table.merge(batch_totals, batch, build_additive_update(*metric_cols))
        affected_totals = totals_table.lookup(batch_df.select("StoreID"))
        ranking_table.put(
            top_per_group(
                affected_totals, ["StoreID"], [F.desc("units"), "ItemCode"], top
            ),
            batch,
        )

    return for_each_batch(sales, process_batch, checkpoint, trigger)


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]
