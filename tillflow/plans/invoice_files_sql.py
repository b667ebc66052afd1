"""DuckDB SQL equivalents of the plans in ``plans.invoice_files``."""

from tillflow.plans.feeds_sql import (
    BRONZE,
    FILE_LINES,
    FLAT_COLUMNS,
    INVOICE_COLUMNS,
    LINE_COUNT,
    SALE_DATE,
    line_items,
)

FILE_LINE_ITEMS = f"SELECT {FLAT_COLUMNS} FROM {line_items(FILE_LINES)}"

BRONZE_LINE_ITEMS = f"SELECT {FLAT_COLUMNS} FROM {line_items(BRONZE)}"

ALL_LINE_ITEMS = f"{BRONZE_LINE_ITEMS} UNION ALL {FILE_LINE_ITEMS}"

CONTROL_TOTALS = f"""
SELECT {SALE_DATE} AS sale_date, count(*) AS bronze_lines,
       coalesce(sum(ItemQty), 0)::BIGINT AS bronze_units, count(*) FILTER (old) AS silver_lines,
       coalesce(sum(ItemQty) FILTER (old), 0)::BIGINT AS silver_units, bool_and(old) AS balanced
FROM (SELECT *, true AS old FROM ({BRONZE_LINE_ITEMS})
      UNION ALL SELECT *, false FROM ({FILE_LINE_ITEMS}))
GROUP BY sale_date
"""

FILE_INVOICES = f"SELECT {INVOICE_COLUMNS} FROM {FILE_LINES} WHERE NOT blank"

LINE_COUNT_BY_RUN = f"""
WITH lines AS (
    SELECT CASE WHEN landed_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 1
                WHEN landed_at < TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN 2
                ELSE 3 END AS run_no,
           {LINE_COUNT} AS items
    FROM {FILE_LINES}
    UNION ALL SELECT unnest([1, 2, 3, 4]), 0)
SELECT run_no, (sum(sum(items)) OVER (ORDER BY run_no))::BIGINT AS table_rows,
       sum(items)::BIGINT AS added_rows
FROM lines GROUP BY run_no
"""

INVOICES_WITH_COUPONS = f"""
SELECT InvoiceNumber, CreatedTime, StoreID, TotalAmount,
       CASE WHEN landed_at >= TIMESTAMPTZ '2025-03-13 00:00:00+00'
            THEN json_extract_string(doc, '$.CouponCode') END AS CouponCode
FROM {FILE_LINES} WHERE NOT blank
"""

INVOICES_WITH_ALL_COUPONS = f"""
SELECT InvoiceNumber, CreatedTime, StoreID, TotalAmount,
       json_extract_string(doc, '$.CouponCode') AS CouponCode
FROM {FILE_LINES} WHERE NOT blank
"""

NEW_INVOICES = f"""
SELECT InvoiceNumber, file_id, line_no, CreatedTime, StoreID, TotalAmount,
       {LINE_COUNT} AS line_count
FROM {FILE_LINES} ANTI JOIN bronze_invoices USING (InvoiceNumber)
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY landed_at, file_id, line_no) = 1
"""

NUMBERED_LINE_ITEMS = f"""
SELECT row_id, line_pos, {FLAT_COLUMNS}
FROM (SELECT * FROM {line_items(BRONZE)}
      UNION ALL BY NAME
      SELECT *, DeliveryAddress.*, 0 AS line_pos FROM {BRONZE} WHERE {LINE_COUNT} = 0)
"""
