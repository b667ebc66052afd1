"""DuckDB SQL equivalents of the plans in ``plans.maintenance`` independent of file layout."""

from tillflow.plans.feeds_sql import (
    BRONZE,
    FILE_LINES,
    SALE_DATE,
    MESSAGE_OUTPUT_COLUMNS,
    STORED_MESSAGES,
    line_items,
)

DISTINCT_MESSAGES = f"""
SELECT {MESSAGE_OUTPUT_COLUMNS}, count(*) OVER (PARTITION BY key, invoice) AS copies
FROM {STORED_MESSAGES}
QUALIFY row_number() OVER (PARTITION BY key, invoice ORDER BY "timestamp" DESC, topic DESC) = 1
"""

INVOICES_AFTER_ERASURE = f"""
SELECT row_id, InvoiceNumber, TotalAmount, if(asked, NULL, CustomerCardNo) AS CustomerCardNo,
       if(asked, NULL, AddressLine) AS AddressLine, City, State, PinCode,
       if(asked, NULL, ContactNumber) AS ContactNumber
FROM (SELECT *, DeliveryAddress.*,
             CustomerCardNo != ''
             AND CustomerCardNo IN (SELECT r.customercardno FROM erasure_requests r) AS asked
      FROM {BRONZE})
"""

BACKFILLED_DATES = f"""
SELECT {SALE_DATE} AS sale_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       coalesce(sum(TotalValue), 0) AS value_after
FROM (SELECT CreatedTime, TotalValue, false AS added FROM {line_items(BRONZE)}
      UNION ALL
      SELECT CreatedTime, TotalValue, true FROM {line_items(FILE_LINES)})
GROUP BY sale_date
"""
