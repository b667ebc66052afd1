"""DuckDB reference queries for ``plans.corrections``."""

from tillflow.plans.feeds_sql import (
    FILE_LINES,
    FLAT_COLUMNS,
    INVOICE_COLUMNS,
    LINE_COUNT,
    MESSAGES,
    line_items,
)

CURRENT_INVOICES = f"""
SELECT {INVOICE_COLUMNS}, "timestamp" AS updated_at,
       count(*) OVER (PARTITION BY InvoiceNumber) AS deliveries
FROM {MESSAGES}
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY InvoiceNumber
                           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

CURRENT_LINE_ITEMS = f"""
WITH newest AS (
    SELECT {INVOICE_COLUMNS}
    FROM {FILE_LINES}
    WHERE InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY InvoiceNumber
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT {FLAT_COLUMNS}, line_pos FROM {line_items("newest")}
"""

INVOICE_VERSIONS = f"""
WITH starts AS (
    SELECT InvoiceNumber, "timestamp", TotalAmount, PaymentMethod, {LINE_COUNT} AS line_count,
           row_number() OVER arrival AS place, count(*) OVER (PARTITION BY InvoiceNumber) AS total
    FROM {MESSAGES}
    WHERE InvoiceNumber IS NOT NULL
    WINDOW arrival AS (PARTITION BY InvoiceNumber ORDER BY "timestamp", "partition", "offset")
    QUALIFY invoice IS DISTINCT FROM lag(invoice) OVER arrival)
SELECT InvoiceNumber, (row_number() OVER versions)::INTEGER AS version_no,
       "timestamp" AS valid_from, lead("timestamp") OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, total + 1) - place AS deliveries,
       TotalAmount, PaymentMethod, line_count
FROM starts
WINDOW versions AS (PARTITION BY InvoiceNumber ORDER BY place)
"""
