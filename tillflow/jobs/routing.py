"""Jobs that route one stream to multiple tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import content_digest
from tillflow.functions.times import (
    HOUR_MICROS,
    MINUTE_MS,
    slot,
    event_millis,
    capped_event_millis,
)
from tillflow.operators.decoding import decode_json
from tillflow.operators.invoices import decode_lines, explode_line_items
from tillflow.operators.lines import with_line_numbers
from tillflow.operators.messages import (
    BRONZE_MESSAGE_COLUMNS,
    decode_messages,
    numbered_topic_invoices,
    extract_topic_invoices,
)
from tillflow.operators.ranking import first_per_key
from tillflow.operators.sequences import slice_by_offset, with_max_before
from tillflow.schemas import (
    INVOICE,
    LINE_ITEM,
    MESSAGE_ARRIVAL_ORDER,
    REQUIRED_FIELDS,
    SCALAR_FIELDS,
)
from tillflow.sources.tables import read_table_stream
from tillflow.storage.batch import Batch
from tillflow.storage.batch_files import BatchFiles
from tillflow.storage.scratch import cached, measured
from tillflow.storage.tables import open_table
from tillflow.streaming.sinks import for_each_batch, route_to_tables
from tillflow.streaming.trigger import EVERY_10_SECONDS, EVERY_20_SECONDS, Trigger

_PROGRESS_SCHEMA = "partition int, reached bigint"


def _with_rejection_reason(
    df: DataFrame, reason_sql: str, raw_column: str
) -> DataFrame:
    """Add a rejection ``reason``, and null ``raw_column`` on valid rows so it is not cached."""
    validated = df.withColumn("reason", F.expr(reason_sql))
    return validated.withColumn(
        raw_column, F.expr(f"IF(reason IS NULL, NULL, {raw_column})")
    )


def start_quarantine(
    lines: DataFrame,
    bronze: str,
    quarantine: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Append valid invoices to ``bronze``, and invalid lines to ``quarantine`` with a reason.

    The reason is ``malformed``, ``mistyped`` or ``no_invoice_number``. Blank lines are dropped.
    """
    reason_sql = (
        "coalesce(fault, IF(invoice.InvoiceNumber IS NULL, 'no_invoice_number', NULL))"
    )

    def validate(df: DataFrame) -> DataFrame:
        decoded = decode_lines(with_line_numbers(df)).filter("invoice IS NOT NULL")
        return _with_rejection_reason(decoded, reason_sql, "line_text")

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NULL").select("invoice.*")

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "reason", "line_text"
        )

    routes = {bronze: select_valid, quarantine: select_invalid}
    return route_to_tables(lines, validate, routes, checkpoint, trigger)


def start_dead_letters(
    messages: DataFrame,
    bronze: str,
    dead_letters: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Append valid messages to ``bronze``, and the raw bytes of invalid ones to ``dead_letters``.

    The reason is ``no_value``, ``malformed``, ``mistyped`` or ``wrong_key`` (the key and StoreID
    are both non-null and differ).
    """
    reason_sql = """
        CASE WHEN invoice IS NULL THEN 'no_value'
             WHEN fault IS NOT NULL THEN fault
             WHEN string(key) != invoice.StoreID THEN 'wrong_key' END
    """

    def validate(df: DataFrame) -> DataFrame:
        decoded = decode_json(df, F.expr("string(value)"), INVOICE, "invoice")
        return _with_rejection_reason(decoded, reason_sql, "value")

    def select_valid(df: DataFrame) -> DataFrame:
        valid = df.filter("reason IS NULL")
        return valid.selectExpr(
            "string(key) AS key", "invoice AS value", "topic", "timestamp"
        )

    def select_invalid(df: DataFrame) -> DataFrame:
        invalid = df.filter("reason IS NOT NULL")
        return invalid.select(
            "partition", "offset", "reason", "key", "value", "topic", "timestamp"
        )

    routes = {bronze: select_valid, dead_letters: select_invalid}
    return route_to_tables(messages, validate, routes, checkpoint, trigger)


def start_dead_letter_retry(
    spark: SparkSession,
    dead_letters: str,
    bronze: str,
    outcomes: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Retry each dead-lettered message once, and record in ``outcomes`` whether it was ``saved``.

    A message is recovered to ``bronze`` if its ``REQUIRED_FIELDS`` can be parsed and its StoreID
    matches the key, if any, ignoring case and surrounding spaces. The StoreID is then normalized
    to the key, and fields with type mismatches are stored as null.
    """
    failed_messages = read_table_stream(spark, dead_letters, checkpoint)
    has_required_fields = " AND ".join(
        f"value.{name} IS NOT NULL" for name in REQUIRED_FIELDS
    )
    key_matches_store = "key IS NULL OR lower(trim(key)) = lower(trim(value.StoreID))"

    def validate(df: DataFrame) -> DataFrame:
        return decode_messages(df).withColumn(
            "saved", F.expr(f"{has_required_fields} AND ({key_matches_store})")
        )

    def select_recovered(df: DataFrame) -> DataFrame:
        normalized_value = F.col("value").withField(
            "StoreID", F.coalesce("key", "value.StoreID")
        )
        return (
            df.filter("saved")
            .withColumn("value", normalized_value)
            .select(*BRONZE_MESSAGE_COLUMNS)
        )

    def select_outcomes(df: DataFrame) -> DataFrame:
        return df.select(
            "partition", "offset", "reason", "saved", "value.InvoiceNumber"
        )

    return route_to_tables(
        failed_messages,
        validate,
        {bronze: select_recovered, outcomes: select_outcomes},
        checkpoint,
        trigger,
    )


def start_fan_out(
    messages: DataFrame,
    headers: str,
    addresses: str,
    lines: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Split numbered invoices into three tables with ``partition`` and ``offset`` as join keys.

    Headers are written first, so no address or line item is ever visible without its header.
    """
    join_keys = ("partition", "offset")

    def select_headers(df: DataFrame) -> DataFrame:
        return df.selectExpr(*join_keys, *SCALAR_FIELDS)

    def select_addresses(df: DataFrame) -> DataFrame:
        return df.filter("DeliveryAddress IS NOT NULL").selectExpr(
            *join_keys, "DeliveryAddress.*"
        )

    def select_line_items(df: DataFrame) -> DataFrame:
        return explode_line_items(df, join_keys).selectExpr(
            *join_keys, "line_pos", *LINE_ITEM.names
        )

    routes = {
        headers: select_headers,
        addresses: select_addresses,
        lines: select_line_items,
    }
    return route_to_tables(
        messages, numbered_topic_invoices, routes, checkpoint, trigger
    )


def start_late_routing(
    messages: DataFrame,
    main: str,
    late: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    allowed_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Append invoices more than ``allowed_ms`` behind their partition's progress to ``late``.

    All other messages go to ``main``. Progress is the maximum event time at lower offsets in the
    partition. Each event time is capped at its message timestamp for this, so a clock running ahead
    cannot mark all subsequent messages as late. ``behind_ms`` is progress minus event time.
    """
    spark = messages.sparkSession
    invoices = extract_topic_invoices(messages)
    late_schema = invoices.selectExpr("*", "0L AS behind_ms").schema
    main_table = open_table(spark, main, invoices.schema)
    late_table = open_table(spark, late, late_schema)
    progress = BatchFiles(spark, f"{checkpoint}/progress", _PROGRESS_SCHEMA)
    event_time = event_millis()
    capped_event_time = capped_event_millis()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_progress = progress.read()
        with cached(batch_df):
            event_times = slice_by_offset(
                batch_df.select(*MESSAGE_ARRIVAL_ORDER, "CreatedTime")
            )
            late_offsets = (
                with_max_before(
                    event_times, ["partition"], ["offset"], capped_event_time, "seen"
                )
                .join(previous_progress, "partition", "left")
                .withColumn("behind_ms", F.greatest("seen", "reached") - event_time)
                .filter(f"behind_ms > {allowed_ms}")
                .select("partition", "offset", "behind_ms")
            )
            with measured(late_offsets):
                late_table.append(
                    batch_df.join(late_offsets, ["partition", "offset"]), batch
                )
                main_table.append(
                    batch_df.join(late_offsets, ["partition", "offset"], "left_anti"),
                    batch,
                )
            # Write progress last so that a retry compares against the same values.
            _update_partition_progress(progress, batch_df, capped_event_time, batch)

    return for_each_batch(invoices, process_batch, checkpoint, trigger)


def _update_partition_progress(
    progress: BatchFiles, df: DataFrame, time_expr: Column, batch: Batch
) -> None:
    """Advance each partition's high-water mark (``reached``) to its maximum ``time_expr``."""
    times = df.select("partition", time_expr.alias("reached")).unionByName(
        progress.read()
    )
    progress.replace(
        times.groupBy("partition").agg(F.expr("max(reached) AS reached")), batch
    )


def start_resend_filter(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    memory_micros: int = HOUR_MICROS,
) -> StreamingQuery:
    """Append messages to ``table``, dropping duplicate content seen within ``memory_micros``.

    Every occurrence, dropped or not, resets that TTL. A digest is evicted from state once every
    partition that has ever sent a message has advanced past its expiry. Partition lag and clock
    skew therefore cannot let a duplicate through, but an idle partition blocks eviction.

    Messages are bucketed into tumbling windows of ``memory_micros``. Only the first message per
    digest and window can be emitted, so a burst of duplicates is reduced to one row per window
    before the shuffle.
    """
    spark = messages.sparkSession
    columns = [*BRONZE_MESSAGE_COLUMNS, "partition", "offset"]
    target = open_table(spark, table, decode_messages(messages).select(columns).schema)
    dedup_state = BatchFiles(
        spark, f"{checkpoint}/recent", "digest binary, seen bigint"
    )
    progress = BatchFiles(spark, f"{checkpoint}/progress", _PROGRESS_SCHEMA)
    timestamp_micros = F.unix_micros("timestamp")
    previous_seen_sql = (
        "greatest(seen, lag(latest) OVER (PARTITION BY digest ORDER BY stretch))"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        bucketed = decode_messages(batch_df).withColumns(
            {
                "digest": content_digest("key", "value"),
                "stretch": slot(timestamp_micros, memory_micros),
            }
        )
        candidates = first_per_key(
            bucketed,
            ["digest", "stretch"],
            MESSAGE_ARRIVAL_ORDER,
            latest=F.max(timestamp_micros),
        )
        _update_partition_progress(progress, batch_df, timestamp_micros, batch)
        min_progress = progress.read().select(F.min("reached")).first()[0]
        if min_progress is None:
            return
        with cached(candidates):
            matched_state = dedup_state.read().join(candidates, "digest", "semi")
            last_seen = matched_state.groupBy("digest").agg(F.expr("max(seen) AS seen"))
            deduplicated = (
                candidates.join(last_seen, "digest", "left")
                .withColumn("silence", timestamp_micros - F.expr(previous_seen_sql))
                .filter(f"silence IS NULL OR silence > {memory_micros}")
            )
            target.append(deduplicated.select(columns), batch)
            # Write the state last so that a retry reads the same state.
            state_updates = candidates.selectExpr("digest", "latest AS seen")
            _update_dedup_state(
                dedup_state,
                state_updates,
                min_progress - memory_micros,
                memory_micros // 4,
                batch,
            )

    return for_each_batch(messages, process_batch, checkpoint, trigger)


def _update_dedup_state(
    state: BatchFiles,
    updates: DataFrame,
    watermark: int,
    grace_micros: int,
    batch: Batch,
) -> None:
    """Add the ``updates`` at or after ``watermark`` to the state, and evict older entries.

    Eviction rewrites the state, so it is deferred until an entry has been expired for
    ``grace_micros``.
    """
    is_unexpired = f"seen >= {watermark}"
    current_state = state.read()
    if current_state.filter(f"seen < {watermark - grace_micros}").isEmpty():
        state.append(updates.filter(is_unexpired), batch)
    else:
        state.replace(
            updates.union(current_state).filter(is_unexpired).hint("rebalance"), batch
        )
