"""DuckDB SQL equivalents of the plans in ``plans.gold``."""

from tillflow.plans.feeds_sql import (
    BRONZE,
    FILE_LINES,
    INVOICE_COLUMNS,
    MESSAGES,
    SALE_DATE,
    TILL_MILLIS,
    line_items,
)


def _daily_store_taxes(invoices: str, recency_order: str) -> str:
    return f"""
    SELECT StoreID, {SALE_DATE} AS sale_date, count(*) AS invoices,
           coalesce(sum(i.TaxableAmount), 0) AS taxable_amount, coalesce(sum(i.CGST), 0) AS cgst,
           coalesce(sum(i.SGST), 0) AS sgst, coalesce(sum(i.CESS), 0) AS cess,
           coalesce(sum(i.TotalAmount), 0) AS total_amount
    FROM (SELECT * FROM {invoices}
          WHERE InvoiceNumber IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY {recency_order}) = 1) i
    GROUP BY StoreID, sale_date
    """


DAILY_STORE_TAXES = _daily_store_taxes(BRONZE, "ingested_at DESC, row_id DESC")

DAILY_STORE_TAXES_WITH_FILES = _daily_store_taxes(
    f"(FROM {BRONZE} UNION ALL BY NAME FROM {FILE_LINES})",
    "landed_at DESC NULLS LAST, file_id DESC, line_no DESC, ingested_at DESC, row_id DESC",
)

CUSTOMER_TOTALS = f"""
WITH occurrences AS (
    SELECT InvoiceNumber, CustomerCardNo, TotalAmount, CreatedTime,
           [0, epoch_us(ingested_at), row_id] AS arrival
    FROM {BRONZE}
    UNION ALL
    SELECT InvoiceNumber, CustomerCardNo, TotalAmount, CreatedTime,
           [1, epoch_us("timestamp"), "partition", "offset"]
    FROM {MESSAGES}),
booked AS (
    SELECT * FROM occurrences
    WHERE InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY arrival) = 1)
SELECT CustomerCardNo, count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS total_spend,
       min(CreatedTime) AS first_created, max(CreatedTime) AS last_created
FROM booked WHERE CustomerCardNo != '' GROUP BY CustomerCardNo
"""

STORE_WINDOWS = f"""
SELECT StoreID, to_timestamp(CreatedTime // 900000 * 900) AS window_start,
       to_timestamp(CreatedTime // 900000 * 900 + 900) AS window_end,
       count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS revenue
FROM (SELECT DISTINCT {INVOICE_COLUMNS} FROM {MESSAGES})
WHERE StoreID IS NOT NULL AND {TILL_MILLIS} IS NOT NULL
GROUP BY ALL
"""

PAYMENT_WINDOWS = f"""
SELECT to_timestamp(quarter * 900) AS window_start,
       to_timestamp(quarter * 900 + 3600) AS window_end,
       PaymentMethod, count(*) AS invoices,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter) AS share
FROM (SELECT PaymentMethod, CreatedTime // 900000 - unnest([0, 1, 2, 3]) AS quarter
      FROM {MESSAGES} WHERE {TILL_MILLIS} IS NOT NULL)
GROUP BY quarter, PaymentMethod
"""

CLOSED_HOURS = f"""
SELECT StoreID, date_trunc('hour', ingested_at) AS hour_start, count(*) AS invoices,
       coalesce(sum(TotalAmount), 0) AS revenue
FROM {BRONZE} GROUP BY StoreID, hour_start
HAVING hour_start + INTERVAL 70 MINUTE <= (SELECT max(ingested_at) FROM bronze_invoices)
"""

TOP_ITEMS = f"""
SELECT StoreID,
       (row_number() OVER (PARTITION BY StoreID ORDER BY units DESC, ItemCode))::INTEGER AS rank,
       ItemCode, units, revenue
FROM (SELECT StoreID, ItemCode, coalesce(sum(ItemQty), 0)::BIGINT AS units,
             coalesce(sum(TotalValue), 0) AS revenue
      FROM {line_items(BRONZE)}
      WHERE StoreID IS NOT NULL AND ItemCode IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
"""

DELIVERY_AREAS = f"""
SELECT CASE grouping(State, City, PinCode)
           WHEN 0 THEN 'pin' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       State, City, PinCode, count(*) AS line_rows, count(DISTINCT InvoiceNumber) AS invoices,
       coalesce(sum(ItemQty), 0)::BIGINT AS units, coalesce(sum(TotalValue), 0) AS revenue
FROM {line_items(BRONZE)}
WHERE DeliveryType = 'HOME'
GROUP BY ROLLUP (State, City, PinCode)
HAVING count(*) > 0
"""
