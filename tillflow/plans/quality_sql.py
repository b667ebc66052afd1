"""DuckDB SQL equivalents of the plans in ``plans.quality``."""

from tillflow.plans.feeds_sql import BRONZE, FILE_LINES, LINE_COUNT, MESSAGES, utc_date
from tillflow.schemas import ADDRESS, INVOICE, LINE_ITEM, SCALAR_FIELDS

RULE_VIOLATIONS = f"""
SELECT *
FROM (
    SELECT row_id,
           unnest([
               CASE WHEN InvoiceNumber IS NULL OR CreatedTime IS NULL OR StoreID IS NULL
                         OR TotalAmount IS NULL THEN 'missing_field' END,
               CASE WHEN {LINE_COUNT} = 0 THEN 'no_lines' END,
               CASE WHEN NumberOfItems != len(InvoiceLineItems) THEN 'item_count' END,
               CASE WHEN list_max([abs(i.TotalValue - i.ItemPrice * i.ItemQty)
                                   FOR i IN InvoiceLineItems]) > 0.015 THEN 'line_value' END,
               CASE WHEN InvoiceLineItems IS NOT NULL AND abs(TaxableAmount - coalesce(
                         list_sum([i.TotalValue FOR i IN InvoiceLineItems]), 0
                    )) > 0.015 THEN 'taxable_amount' END,
               CASE WHEN abs(TotalAmount - (TaxableAmount + CGST + SGST + CESS)) > 0.015
                    THEN 'total_amount' END]) AS rule,
           InvoiceNumber
    FROM {BRONZE})
WHERE rule IS NOT NULL
"""

CLOCK_FAULTS = f"""
SELECT StoreID, PosID, count(*) AS invoices,
       count(*) FILTER (CreatedTime IS NULL OR CreatedTime < 1) AS unset,
       count(*) FILTER (CreatedTime BETWEEN 1 AND 99999999999) AS in_seconds,
       count(*) FILTER (CreatedTime > greatest(latest, 99999999999)) AS ahead,
       count(*) FILTER (CreatedTime BETWEEN 100000000000 AND latest
                        AND CreatedTime % 60000 = 0) AS whole_minutes
FROM (SELECT *, epoch_us(ingested_at) // 1000 + 300000 AS latest FROM {BRONZE})
GROUP BY StoreID, PosID
"""

_CHANGES = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER arrival THEN '{name}' END"
    for name in INVOICE.names
)

CORRECTED_FIELDS = f"""
SELECT * REPLACE (list_filter(changed_fields, lambda name: name IS NOT NULL) AS changed_fields)
FROM (SELECT row_id, lag(row_id) OVER arrival AS previous_row_id, InvoiceNumber,
             [{_CHANGES}] AS changed_fields,
             TotalAmount - lag(TotalAmount) OVER arrival AS amount_change
      FROM {BRONZE} WHERE InvoiceNumber IS NOT NULL
      WINDOW arrival AS (PARTITION BY InvoiceNumber ORDER BY ingested_at, row_id))
WHERE previous_row_id IS NOT NULL AND list_count(changed_fields) > 0
"""

FILE_AUDIT = f"""
SELECT file_id, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (malformed) AS malformed_lines,
       count(*) FILTER (NOT blank AND NOT malformed AND {LINE_COUNT} = 0) AS lineless_invoices,
       count(*) FILTER ({LINE_COUNT} > 0) AS flattened_invoices,
       sum({LINE_COUNT})::BIGINT AS item_rows
FROM {FILE_LINES} GROUP BY file_id
"""

RESENT_FILES = """
SELECT file_id, landed_at, len(content) AS line_count,
       first(file_id) OVER same AS first_file_id, first(landed_at) OVER same AS first_landed_at
FROM (SELECT file_id, min(landed_at) AS landed_at,
             list((line_no, line_text) ORDER BY line_no) AS content
      FROM invoice_file_lines GROUP BY file_id)
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id != first_file_id
"""

UNKNOWN_FIELDS = f"""
WITH lines AS (SELECT file_id, line_no, landed_at, doc FROM {FILE_LINES}),
names AS (
    SELECT *, 'invoice' AS level, {INVOICE.names} AS known, unnest(json_keys(doc)) AS field_name
    FROM lines
    UNION ALL
    SELECT *, 'address', {ADDRESS.names}, unnest(json_keys(doc, '$.DeliveryAddress')) FROM lines
    UNION ALL
    SELECT *, 'line_item', {LINE_ITEM.names},
           unnest(flatten(json_keys(doc, '$.InvoiceLineItems[*]')))
    FROM lines)
SELECT level, field_name, count(DISTINCT (file_id, line_no)) AS line_count,
       count(DISTINCT file_id) AS file_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM names WHERE NOT list_contains(known, field_name) GROUP BY level, field_name
"""

FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT {utc_date("ingested_at")} AS ingest_date, '{name}' AS field_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({name}::TEXT = '') AS empty_count,
           count(DISTINCT {name}) AS distinct_count
    FROM bronze_invoices GROUP BY ingest_date
    """ for name in SCALAR_FIELDS)

ROUTE_RECONCILIATION = f"""
WITH files AS (
    SELECT InvoiceNumber, count(*) AS copies, list_sort(list(DISTINCT invoice)) AS contents
    FROM {FILE_LINES} WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber),
messages AS (
    SELECT InvoiceNumber, count(*) AS copies, list_sort(list(DISTINCT invoice)) AS contents
    FROM {MESSAGES} WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber)
SELECT InvoiceNumber, coalesce(f.copies, 0) AS file_copies, coalesce(m.copies, 0) AS topic_copies,
       CASE WHEN m.copies IS NULL THEN 'files_only'
            WHEN f.copies IS NULL THEN 'topic_only'
            WHEN f.contents IS NOT DISTINCT FROM m.contents THEN 'same'
            ELSE 'different' END AS status
FROM files f FULL JOIN messages m USING (InvoiceNumber)
"""
