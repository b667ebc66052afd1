"""DuckDB SQL equivalents of the plans in ``plans.publishing`` independent of JSON formatting."""

from tillflow.plans.feeds_sql import (
    FILE_LINES,
    FLAT_COLUMNS,
    INVOICE_COLUMNS,
    line_items,
)

DISTINCT_INVOICE_LINE_ITEMS = f"""
WITH invoices AS (SELECT DISTINCT {INVOICE_COLUMNS} FROM {FILE_LINES})
SELECT {FLAT_COLUMNS} FROM {line_items("invoices")}
"""

EXCHANGED_MESSAGES = f"""
SELECT StoreID AS key, count(*) AS published, count(*) AS consumed, count(*) AS intact
FROM {FILE_LINES} WHERE NOT blank GROUP BY StoreID
"""
