"""DuckDB SQL equivalents of the plans in ``plans.topics``."""

from tillflow.plans.feeds_sql import (
    MESSAGES,
    MESSAGE_OUTPUT_COLUMNS,
    STORED_MESSAGES,
    TILL_MILLIS,
)

_KEY_VALUE_PAIRS = f"""(
    SELECT key, invoice, count(*) AS copies, max("timestamp") AS newest
    FROM {MESSAGES} GROUP BY key, invoice)"""

_PAIR_JOIN_CONDITION = (
    "s.key IS NOT DISTINCT FROM p.key AND s.invoice IS NOT DISTINCT FROM p.invoice"
)

RAW_MESSAGES = """
SELECT msg_key AS key, msg_value AS value, topic, msg_partition AS "partition",
       msg_offset AS "offset", msg_timestamp AS "timestamp", timestamptype AS timestampType
FROM topic_messages WHERE topic = 'invoices'
"""

DECODED_MESSAGES = f"SELECT {MESSAGE_OUTPUT_COLUMNS} FROM {MESSAGES}"

MERGED_MESSAGES = f"""
WITH p AS {_KEY_VALUE_PAIRS}, s AS {STORED_MESSAGES}
SELECT {MESSAGE_OUTPUT_COLUMNS}
FROM (SELECT s.key, s.invoice, if(copies IS NULL, s.topic, 'invoices') AS topic,
             coalesce(newest, s."timestamp") AS "timestamp"
      FROM s LEFT JOIN p ON {_PAIR_JOIN_CONDITION}
      UNION ALL
      SELECT key, invoice, 'invoices', newest FROM p ANTI JOIN s ON {_PAIR_JOIN_CONDITION})
"""

MESSAGES_AFTER_BACKLOG = f"""
SELECT "partition", "offset", key, "timestamp", InvoiceNumber
FROM {MESSAGES}
QUALIFY max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset")
        >= TIMESTAMPTZ '2025-03-08 12:00:00+00'
"""

PENDING_MESSAGES = """
SELECT msg_partition AS "partition", max(msg_offset) FILTER (NOT waits) AS stored_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (waits) AS waiting,
       min(msg_timestamp) FILTER (waits) AS oldest_waiting
FROM (SELECT *, max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                >= TIMESTAMPTZ '2025-03-13 00:00:00+00' AS waits
      FROM topic_messages WHERE topic = 'invoices')
GROUP BY msg_partition
"""

APPEND_REPLAY_COUNTS = f"""
SELECT key, sum(copies)::BIGINT AS rows_before, 2 * sum(copies)::BIGINT AS rows_after,
       count(*) AS distinct_values
FROM {_KEY_VALUE_PAIRS} GROUP BY key
"""

UPSERT_REPLAY_COUNTS = f"""
SELECT key, count(*) AS rows_before, count(*) AS rows_after,
       min(p.newest) AS oldest, max(p.newest) AS newest
FROM {_KEY_VALUE_PAIRS} p GROUP BY key
"""

MESSAGES_NEWEST_FIRST = f"""
SELECT rank() OVER (ORDER BY "timestamp" DESC) AS "position", {MESSAGE_OUTPUT_COLUMNS}
FROM {STORED_MESSAGES} ORDER BY "position"
"""

PARTITION_HEALTH = """
SELECT topic, msg_partition AS "partition", count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       count(*) FILTER (msg_timestamp < time_before) AS out_of_order,
       max(same_key) AS top_key_messages
FROM (SELECT *,
             lag(msg_timestamp) OVER (PARTITION BY topic, msg_partition
                                      ORDER BY msg_offset) AS time_before,
             count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS same_key
      FROM topic_messages)
GROUP BY topic, msg_partition
"""

WATERMARK_LOSSES = f"""
WITH batched AS (
    SELECT TotalAmount, {TILL_MILLIS} AS clock,
           (row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1) // 100 AS batch
    FROM {MESSAGES}),
timed AS (
    SELECT *, max(clock) OVER earlier AS reached FROM batched WHERE clock IS NOT NULL
    WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
judged AS (
    SELECT *, clock <= greatest(reached - delay_minutes * 60000, 0) AS late
    FROM (SELECT *, unnest([1, 5, 30, 60, 360, 1440, 10080]) AS delay_minutes FROM timed))
SELECT delay_minutes, count(*) AS invoices, count(*) FILTER (late) AS late_invoices,
       coalesce(sum(TotalAmount) FILTER (late), 0) AS late_revenue,
       late_invoices / invoices AS late_share
FROM judged GROUP BY delay_minutes
"""

DISTINCT_REFUNDS = f"""
SELECT key, invoice.* FROM (SELECT DISTINCT key, invoice FROM {MESSAGES} WHERE TotalAmount < 0)
"""

MERGE_ACTIONS = f"""
WITH p AS {_KEY_VALUE_PAIRS}, s AS {STORED_MESSAGES},
actions AS (
    SELECT key, 'pair' AS action, copies FROM p
    UNION ALL SELECT key, 'insert', 0 FROM p ANTI JOIN s ON {_PAIR_JOIN_CONDITION}
    UNION ALL SELECT key, 'update', 0 FROM s SEMI JOIN p ON {_PAIR_JOIN_CONDITION}
    UNION ALL SELECT key, 'leave', 0 FROM s ANTI JOIN p ON {_PAIR_JOIN_CONDITION})
SELECT key, sum(copies)::BIGINT AS messages,
       messages - count(*) FILTER (action = 'pair') AS repeated_messages,
       count(*) FILTER (action = 'insert') AS inserted_rows,
       count(*) FILTER (action = 'update') AS updated_rows,
       count(*) FILTER (action = 'leave') AS untouched_rows
FROM actions GROUP BY key
"""
