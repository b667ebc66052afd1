"""DuckDB SQL equivalents of the plans in ``plans.routing``."""

from tillflow.plans.feeds_sql import (
    FILE_LINES,
    INVOICE_COLUMNS,
    LINE_COUNT,
    MESSAGES,
    MISTYPED,
    TILL_MILLIS,
)

QUARANTINED_LINES = f"""
SELECT *
FROM (SELECT file_id, line_no,
             CASE WHEN malformed THEN 'malformed'
                  WHEN {MISTYPED} THEN 'mistyped'
                  WHEN InvoiceNumber IS NULL THEN 'no_invoice_number' END AS reason,
             line_text
      FROM {FILE_LINES} WHERE NOT blank)
WHERE reason IS NOT NULL
"""

DEAD_LETTERS = f"""
SELECT *
FROM (SELECT "partition", "offset",
             CASE WHEN blank THEN 'no_value'
                  WHEN malformed THEN 'malformed'
                  WHEN {MISTYPED} THEN 'mistyped'
                  WHEN m.key != StoreID THEN 'wrong_key' END AS reason,
             msg_key AS key, msg_value AS value
      FROM {MESSAGES} m)
WHERE reason IS NOT NULL
"""

RETRIED_DEAD_LETTERS = f"""
SELECT "partition", "offset", reason,
       InvoiceNumber IS NOT NULL AND CreatedTime IS NOT NULL AND StoreID IS NOT NULL
       AND TotalAmount IS NOT NULL
       AND (m.key IS NULL OR lower(trim(m.key, ' ')) = lower(trim(StoreID, ' '))) AS saved,
       InvoiceNumber
FROM ({DEAD_LETTERS}) JOIN {MESSAGES} m USING ("partition", "offset")
"""

HEADER_SUMMARIES = f"""
SELECT "partition", "offset", InvoiceNumber, StoreID,
       (DeliveryAddress IS NOT NULL)::BIGINT AS address_rows, DeliveryAddress.City AS City,
       {LINE_COUNT}::BIGINT AS line_rows,
       coalesce(list_sum([item.TotalValue FOR item IN InvoiceLineItems]), 0) AS line_value
FROM {MESSAGES} WHERE InvoiceNumber IS NOT NULL
"""

INVOICES_OF_BOTH_ROUTES = f"""
SELECT {INVOICE_COLUMNS}, bool_or(by_file) AS in_files, bool_or(NOT by_file) AS in_topic,
       min(seen) AS first_seen
FROM (SELECT {INVOICE_COLUMNS}, true AS by_file, landed_at AS seen FROM {FILE_LINES}
      UNION ALL
      SELECT {INVOICE_COLUMNS}, false, "timestamp" FROM {MESSAGES})
WHERE InvoiceNumber IS NOT NULL
GROUP BY ALL
"""

LATE_INVOICES = f"""
SELECT "partition", "offset", InvoiceNumber, StoreID, CreatedTime,
       max(least(CreatedTime, epoch_us("timestamp") // 1000)) OVER earlier
       - CreatedTime AS behind_ms
FROM {MESSAGES}
WHERE {TILL_MILLIS} IS NOT NULL
WINDOW earlier AS (PARTITION BY "partition" ORDER BY "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 1800000
"""

UNSUPPRESSED_MESSAGES = f"""
SELECT "partition", "offset", key, "timestamp", InvoiceNumber
FROM {MESSAGES}
WINDOW alike AS (PARTITION BY key, invoice ORDER BY "timestamp", "partition", "offset")
QUALIFY coalesce(epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER alike > 3600000000, true)
"""
