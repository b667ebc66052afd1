"""DuckDB reference queries for ``plans.alerts``."""

from tillflow.plans.feeds_sql import (
    BRONZE,
    FILE_LINES,
    MESSAGES,
    TILL_MILLIS,
    line_items,
)

TILL_SESSIONS = f"""
WITH sales AS (
    SELECT *, coalesce(CreatedTime - lag(CreatedTime) OVER till > 900000, true) AS opens
    FROM {BRONZE}
    WHERE StoreID IS NOT NULL AND PosID IS NOT NULL AND {TILL_MILLIS} IS NOT NULL
    WINDOW till AS (PARTITION BY StoreID, PosID ORDER BY CreatedTime))
SELECT StoreID, PosID, min(CreatedTime) AS first_created, max(CreatedTime) AS last_created,
       count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS revenue
FROM (SELECT *, count_if(opens) OVER (PARTITION BY StoreID, PosID ORDER BY CreatedTime) AS spell
      FROM sales)
GROUP BY StoreID, PosID, spell
"""

STORE_SILENCES = """
WITH signs AS (
    SELECT DISTINCT try(decode(msg_key)) AS key, msg_timestamp AS silent_from
    FROM topic_messages WHERE topic IN ('invoices', 'till_heartbeats'))
SELECT key, silent_from,
       lead(silent_from) OVER (PARTITION BY key ORDER BY silent_from) AS silent_until
FROM signs
WHERE key IS NOT NULL
QUALIFY epoch_us(coalesce(silent_until, (SELECT max(silent_from) FROM signs)))
        - epoch_us(silent_from) > 3600000000
"""

CARD_STORE_HOPS = f"""
SELECT row_id, CustomerCardNo, StoreID, lag(row_id) OVER card AS previous_row_id,
       lag(StoreID) OVER card AS previous_store, CreatedTime - lag(CreatedTime) OVER card AS gap_ms
FROM {BRONZE}
WHERE CustomerCardNo != '' AND StoreID IS NOT NULL AND {TILL_MILLIS} IS NOT NULL
WINDOW card AS (PARTITION BY CustomerCardNo ORDER BY CreatedTime, row_id)
QUALIFY previous_store != StoreID AND gap_ms <= 600000
"""

FILE_CONFIRMATIONS = f"""
SELECT "partition", "offset", m.InvoiceNumber, "timestamp", file_id, line_no, landed_at
FROM {MESSAGES} m
LEFT JOIN {FILE_LINES} f
       ON f.InvoiceNumber = m.InvoiceNumber
      AND epoch_us(landed_at) - epoch_us("timestamp") BETWEEN 0 AND 43200000000
WHERE m.InvoiceNumber IS NOT NULL
"""

ENRICHED_INVOICES = f"""
SELECT "partition", "offset", InvoiceNumber, m.StoreID, TotalAmount,
       s.storeid IS NOT NULL AS known_store, store_city, store_state, store_format
FROM {MESSAGES} m LEFT JOIN stores s ON s.storeid = m.StoreID
"""

PRICE_EXCEPTIONS = f"""
WITH sold AS (
    SELECT *, {TILL_MILLIS} * 1000 AS sold_at
    FROM {line_items(BRONZE)}
    WHERE ItemCode IS NOT NULL AND ItemPrice IS NOT NULL AND sold_at IS NOT NULL)
SELECT row_id, line_pos, s.ItemCode, ItemPrice, list_price,
       CASE WHEN list_price IS NULL THEN 'unlisted'
            WHEN ItemPrice < list_price THEN 'below' ELSE 'above' END AS finding
FROM sold s
ASOF LEFT JOIN item_prices p ON p.itemcode = s.ItemCode AND sold_at >= epoch_us(valid_from)
WHERE list_price IS NULL OR abs(ItemPrice - list_price) > 0.005
"""

UNUSUAL_AMOUNTS = f"""
WITH amounts AS (SELECT StoreID, ln(TotalAmount) AS x FROM {BRONZE} WHERE TotalAmount > 0),
own AS (
    SELECT StoreID, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM amounts GROUP BY StoreID HAVING count(*) >= 30 AND count(DISTINCT x) > 1),
overall AS (
    SELECT avg(x) AS mean, stddev_samp(x) AS deviation FROM amounts HAVING count(DISTINCT x) > 1),
scored AS MATERIALIZED (
    SELECT "partition", "offset", InvoiceNumber, m.StoreID, TotalAmount,
           (ln(TotalAmount) - coalesce(own.mean, (SELECT mean FROM overall)))
           / coalesce(own.deviation, (SELECT deviation FROM overall)) AS z_score
    FROM {MESSAGES} m LEFT JOIN own ON own.StoreID = m.StoreID
    WHERE TotalAmount > 0)
SELECT * FROM scored WHERE abs(z_score) > 3
"""
