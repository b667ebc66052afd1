"""Event-time activity tracking for tills, stores and cards, with support for late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import has_card
from tillflow.functions.times import HOUR_MICROS, MINUTE_MS, slot, event_millis
from tillflow.operators.joins import composite_key, semi_join
from tillflow.operators.sequences import slice_hot_keys, with_previous
from tillflow.operators.spells import merge_intervals
from tillflow.storage.batch import Batch
from tillflow.storage.description import PartitionSpec
from tillflow.storage.keyed import KeyedTable, EventHistoryTable
from tillflow.storage.partitioned import (
    HIDDEN_PARTITION_COLUMN,
    SUMMARY_PERIODS_PER_PARTITION,
    partition_by_time,
)
from tillflow.storage.scratch import cached, measured
from tillflow.streaming.sinks import for_each_batch, check_restart_safe
from tillflow.streaming.trigger import EVERY_10_SECONDS, EVERY_20_SECONDS, Trigger

_ALERT_SCHEMA = """
    row_id bigint, CustomerCardNo string, StoreID string, previous_row_id bigint,
    previous_store string, gap_ms bigint, _stretch bigint
"""


def _start_session_upsert(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    unit_micros: int,
    sum_cols: Sequence[str],
    table: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Merge each micro-batch with the stored sessions within ``max_gap`` and upsert the changes.

    A session's partition value encodes its start and end periods. This allows partition pruning
    regardless of how long a session lasts or how late an event arrives.
    """
    spark = events.sparkSession
    bound_cols = ("started", "ended")
    start_sql, end_sql = (
        partition_by_time(
            spark, f"{name} * {unit_micros}", SUMMARY_PERIODS_PER_PARTITION
        ).sql
        for name in bound_cols
    )
    by_span = PartitionSpec(
        HIDDEN_PARTITION_COLUMN, f"concat({start_sql}, '_', {end_sql})"
    )
    sessions_table = KeyedTable(
        spark, table, events.schema, [*keys, *bound_cols], by_span
    )
    check_restart_safe(spark, checkpoint, table, has_rows=not sessions_table.is_new)
    overlap_condition = (composite_key(keys) == F.col("reach_key")) & F.expr(
        "ended >= first AND started <= last"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        time_bounds = batch_df.groupBy(composite_key(keys).alias("reach_key")).agg(
            F.expr(f"min(started) - {max_gap} AS first"),
            F.expr(f"max(ended) + {max_gap} AS last"),
        )
        with cached(batch_df), measured(time_bounds):
            padded_intervals = batch_df.selectExpr(
                f"started - {max_gap} AS started", f"ended + {max_gap} AS ended"
            )
            candidate_partitions = _find_overlapping_spans(
                sessions_table.partitions(),
                sessions_table.partitions_of(padded_intervals),
            )
            stored_sessions = sessions_table.read_partitions(candidate_partitions).join(
                time_bounds, overlap_condition, "semi"
            )
            sessions_table.revise(
                stored_sessions,
                merge_intervals(
                    batch_df.unionByName(stored_sessions), keys, max_gap, sum_cols
                ),
                batch,
            )

    return for_each_batch(events, process_batch, checkpoint, trigger)


def _find_overlapping_spans(spans: list[str], other_spans: list[str]) -> list[str]:
    """Return the ``spans`` that overlap any of ``other_spans``, all formatted as ``first_last``."""

    def overlaps(span: str, other: str) -> bool:
        first, last, other_first, other_last = map(int, f"{span}_{other}".split("_"))
        return first <= other_last and other_first <= last

    return [
        span for span in spans if any(overlaps(span, other) for other in other_spans)
    ]


def start_till_sessions(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
    idle_ms: int = 15 * MINUTE_MS,
) -> StreamingQuery:
    """Sessionize invoices per till, with ``started`` and ``ended`` in event time.

    A gap of more than ``idle_ms`` ends a session, and a late invoice can merge two sessions.
    """
    sales = (
        invoices.withColumn("started", event_millis())
        .dropna(subset=["StoreID", "PosID", "started"])
        .selectExpr(
            "StoreID",
            "PosID",
            "started",
            "started AS ended",
            "1L AS invoices",
            "nvl(TotalAmount, 0) AS revenue",
        )
    )
    till_keys = ["StoreID", "PosID"]
    sum_cols = ["invoices", "revenue"]
    return _start_session_upsert(
        sales, till_keys, idle_ms, 1000, sum_cols, table, checkpoint, trigger
    )


def start_store_activity(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    silence_micros: int = HOUR_MICROS,
) -> StreamingQuery:
    """Sessionize messages per key. ``store_silences`` derives inactivity gaps from the result.

    Messages with a null key form their own group, because they also advance the latest event time.
    """
    events = messages.selectExpr(
        "string(key) AS key",
        "unix_micros(timestamp) AS started",
        "unix_micros(timestamp) AS ended",
    )
    return _start_session_upsert(
        events, ["key"], silence_micros, 1, [], table, checkpoint, trigger
    )


def store_silences(spells: DataFrame, silence_micros: int = HOUR_MICROS) -> DataFrame:
    """Return the gaps between each key's sessions. An ongoing gap has a null ``silent_until``."""
    max_event_time = spells.select(F.max("ended")).scalar()
    return (
        spells.filter("key IS NOT NULL")
        .withColumn(
            "resumed", F.expr("lead(started) OVER (PARTITION BY key ORDER BY started)")
        )
        .filter(F.coalesce("resumed", max_event_time) - F.col("ended") > silence_micros)
        .selectExpr(
            "key",
            "timestamp_micros(ended) AS silent_from",
            "timestamp_micros(resumed) AS silent_until",
        )
    )


def start_card_hop_alerts(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
    within_ms: int = 10 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain alerts for consecutive uses of a card in different stores within ``within_ms``.

    A late event can raise or retract an alert, so all card uses are kept in ``<table>_uses``.
    Events are grouped into time buckets of ``within_ms``. A new event affects only its own bucket
    and the next, so only those are recomputed.
    """
    spark = invoices.sparkSession
    card_key = ["CustomerCardNo"]
    order_cols = ["CreatedTime", "row_id"]
    bucket_keys = ["_stretch", *card_key]
    card_uses = (
        invoices.withColumn("_stretch", slot(event_millis(), within_ms))
        .filter(has_card())
        .dropna(subset=["StoreID", "_stretch"])
        .select(*bucket_keys, *order_cols, "StoreID")
    )
    bucket_start_sql = f"_stretch * {within_ms * 1000}"
    alert_partitioning = partition_by_time(
        spark, bucket_start_sql, SUMMARY_PERIODS_PER_PARTITION
    )
    alerts_table = KeyedTable(
        spark, table, _ALERT_SCHEMA, [*bucket_keys, "row_id"], alert_partitioning
    )
    history_table = EventHistoryTable(
        spark,
        f"{table}_uses",
        card_uses.schema,
        partition_by_time(spark, bucket_start_sql),
    )

    def expand_buckets(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
        buckets_sql = f"explode(sequence(_stretch + {start_offset}, _stretch + {end_offset})) AS _stretch"
        return df.selectExpr(buckets_sql, *card_key)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with history_table.around(
            batch_df, expand_buckets(batch_df, -1, 1), ["row_id"]
        ) as candidates:
            affected_buckets = expand_buckets(batch_df, 0, 1)
            alerts = (
                with_previous(
                    slice_hot_keys(candidates, card_key, order_cols),
                    card_key,
                    order_cols,
                    ["StoreID"],
                )
                .selectExpr(
                    "*",
                    "previous.row_id AS previous_row_id",
                    "previous.StoreID AS previous_store",
                    "CreatedTime - previous.CreatedTime AS gap_ms",
                )
                .filter(f"previous_store != StoreID AND gap_ms <= {within_ms}")
            )
            alerts_table.revise(
                alerts_table.lookup(affected_buckets),
                semi_join(alerts, affected_buckets),
                batch,
            )
            history_table.append_new(candidates, batch)

    return for_each_batch(card_uses, process_batch, checkpoint, trigger)
