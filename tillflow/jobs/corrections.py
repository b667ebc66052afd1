"""Jobs that handle resends and corrections, which reuse an existing invoice number.

Each job uses the arrival order recorded in the rows rather than processing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import content_digest, line_count
from tillflow.operators.invoices import (
    flatten,
    explode_line_items,
    extract_file_invoices,
)
from tillflow.operators.joins import composite_key, anti_join
from tillflow.operators.messages import numbered_topic_invoices
from tillflow.operators.ranking import last_per_key
from tillflow.operators.sequences import collapse_runs, slice_hot_keys
from tillflow.schemas import FILE_ARRIVAL_ORDER, INVOICE_FIELDS, MESSAGE_ARRIVAL_ORDER
from tillflow.storage.batch import Batch
from tillflow.storage.keyed import KeyedTable, build_additive_update
from tillflow.storage.partitioned import PartitionedTable, partition_by_key_range
from tillflow.storage.scratch import cached, measured
from tillflow.streaming.sinks import for_each_batch, check_restart_safe
from tillflow.streaming.trigger import EVERY_10_SECONDS, EVERY_20_SECONDS, Trigger

INVOICE_KEY = ["InvoiceNumber"]
IS_NEWER = "is_new OR incoming.arrival > stored.arrival"

_HISTORY_SCHEMA = """
    InvoiceNumber string, version_no int, valid_from timestamp, valid_to timestamp,
    deliveries bigint, TotalAmount double, PaymentMethod string, line_count int, _digest binary
"""
_VERSION_CONTENT = ("_digest", "TotalAmount", "PaymentMethod", "line_count")


def start_current_invoices(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Upsert the latest full record per invoice number, with a count of its ``deliveries``."""
    spark = messages.sparkSession
    invoices = numbered_topic_invoices(messages).selectExpr(
        *INVOICE_FIELDS,
        "timestamp AS updated_at",
        "1L AS deliveries",
        f"struct({', '.join(MESSAGE_ARRIVAL_ORDER)}) AS _arrival",
    )
    current_table = KeyedTable(
        spark,
        table,
        invoices.schema,
        INVOICE_KEY,
        partition_by_key_range(spark, *INVOICE_KEY),
    )
    check_restart_safe(spark, checkpoint, table, has_rows=not current_table.is_new)
    update_exprs = {
        name: f"IF(incoming._arrival > stored._arrival, incoming.{name}, stored.{name})"
        for name in invoices.columns
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_invoices = last_per_key(
            batch_df, INVOICE_KEY, ["_arrival"], deliveries=F.sum("deliveries")
        )
        current_table.merge(
            latest_invoices, batch, update_exprs | build_additive_update("deliveries")
        )

    return for_each_batch(invoices, process_batch, checkpoint, trigger)


def start_corrected_silver(
    lines: DataFrame, table: str, checkpoint: str, trigger: Trigger = EVERY_20_SECONDS
) -> StreamingQuery:
    """Maintain the line items of each invoice's latest version, numbered by ``line_pos``.

    A new version replaces all previous line items in one step, or deletes them if it has none.
    ``<table>_arrivals`` tracks the arrival order of each invoice's latest version.
    """
    spark = lines.sparkSession
    by_invoice_number = partition_by_key_range(spark, *INVOICE_KEY)

    def parse_invoices(df: DataFrame) -> DataFrame:
        arrival = composite_key(FILE_ARRIVAL_ORDER).alias("arrival")
        return extract_file_invoices(df).select(*INVOICE_FIELDS, arrival)

    silver_schema = (
        flatten(parse_invoices(lines)).selectExpr("*", "0 AS line_pos").schema
    )
    silver_table = KeyedTable(
        spark, table, silver_schema, INVOICE_KEY, by_invoice_number
    )
    arrivals_schema = parse_invoices(lines).select(*INVOICE_KEY, "arrival").schema
    arrivals_table = KeyedTable(
        spark, f"{table}_arrivals", arrivals_schema, INVOICE_KEY, by_invoice_number
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with (
            arrivals_table.beside(
                last_per_key(parse_invoices(batch_df), INVOICE_KEY, ["arrival"])
            ) as joined,
            cached(joined.filter(IS_NEWER).select("incoming.*")) as updates,
        ):
            silver_table.put(
                explode_line_items(updates, keep_empty=True),
                batch,
                delete_if="line_pos = 0",
            )
            # Write the arrivals last, so a retry treats the same invoices as newer.
            arrivals_table.put(updates, batch)

    return for_each_batch(lines, process_batch, checkpoint, trigger)


def start_version_history(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history with one row per invoice version and its validity period.

    A version is a run of consecutive messages with identical content. A late message can split a
    run, so ``<table>_deliveries`` stores a digest of every message. Regardless of history length, a
    micro-batch recomputes an invoice's versions only from its earliest new message onward, and
    upserts those that changed.
    """
    spark = messages.sparkSession
    deliveries = (
        numbered_topic_invoices(messages)
        .withColumns(
            {"_digest": content_digest(*INVOICE_FIELDS), "line_count": line_count()}
        )
        .select(*INVOICE_KEY, *MESSAGE_ARRIVAL_ORDER, *_VERSION_CONTENT)
    )
    by_invoice_number = partition_by_key_range(spark, *INVOICE_KEY)
    history_table = KeyedTable(
        spark, table, _HISTORY_SCHEMA, [*INVOICE_KEY, "version_no"], by_invoice_number
    )
    deliveries_table = PartitionedTable(
        spark, f"{table}_deliveries", deliveries.schema, by_invoice_number
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        start_times = batch_df.groupBy(INVOICE_KEY).agg(
            F.expr("min(timestamp) AS since")
        )
        with cached(batch_df), cached(start_times):
            affected_partitions = history_table.partitions_of(start_times)
            stored_deliveries = deliveries_table.read_partitions(
                affected_partitions
            ).join(start_times, INVOICE_KEY)
            replayed_deliveries = stored_deliveries.filter("timestamp >= since").drop(
                "since"
            )
            versions = history_table.read_partitions(affected_partitions).join(
                start_times, INVOICE_KEY
            )
            reopened_versions = versions.filter("valid_to IS NULL OR valid_to >= since")
            with measured(replayed_deliveries), measured(reopened_versions):
                new_deliveries = anti_join(
                    batch_df, replayed_deliveries.select("partition", "offset")
                )
                history_table.revise(
                    reopened_versions,
                    _recompute_reopened_versions(
                        reopened_versions, replayed_deliveries, new_deliveries
                    ),
                    batch,
                )
                # Write the deliveries last, so a retry treats the same ones as new.
                deliveries_table.append(new_deliveries, batch)

    return for_each_batch(deliveries, process_batch, checkpoint, trigger)


def _build_versions(deliveries: DataFrame) -> DataFrame:
    sliced = slice_hot_keys(deliveries, INVOICE_KEY, MESSAGE_ARRIVAL_ORDER)
    runs = collapse_runs(sliced, INVOICE_KEY, MESSAGE_ARRIVAL_ORDER, _VERSION_CONTENT)
    return runs.withColumnsRenamed({"run_no": "version_no", "run_rows": "deliveries"})


def _recompute_reopened_versions(
    reopened_versions: DataFrame,
    replayed_deliveries: DataFrame,
    new_deliveries: DataFrame,
) -> DataFrame:
    """Recompute ``reopened_versions`` from ``replayed_deliveries`` and ``new_deliveries``.

    Any of their deliveries that precede the replayed range belong to the first reopened version.
    These are represented by one placeholder row with that version's start time and content.
    """
    first_version_sql = f"min_by(struct(valid_from AS timestamp, {', '.join(_VERSION_CONTENT)}), version_no)"
    count_decrements = replayed_deliveries.selectExpr(*INVOICE_KEY, "-1L AS deliveries")
    first_versions = (
        reopened_versions.unionByName(count_decrements, allowMissingColumns=True)
        .groupBy(INVOICE_KEY)
        .agg(
            F.expr(f"{first_version_sql} AS head"),
            F.expr("min(version_no) - 1 AS versions_before"),
            F.expr("sum(deliveries) - 1 AS left_out"),
        )
        .filter("left_out >= 0")
    )
    placeholders = first_versions.select(*INVOICE_KEY, "head.*")
    deliveries = replayed_deliveries.unionByName(new_deliveries).unionByName(
        placeholders, allowMissingColumns=True
    )
    adjusted_cols = {
        "version_no": F.expr("version_no + nvl(versions_before, 0)"),
        "deliveries": F.expr("deliveries + IF(version_no = 1, nvl(left_out, 0), 0)"),
    }
    return (
        _build_versions(deliveries)
        .join(first_versions, INVOICE_KEY, "left")
        .withColumns(adjusted_cols)
    )
