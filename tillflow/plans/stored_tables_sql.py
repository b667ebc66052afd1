"""DuckDB SQL equivalent of the plan in ``plans.stored_tables``."""

from tillflow.plans.feeds_sql import FLAT_COLUMNS
from tillflow.plans.invoice_files_sql import FILE_LINE_ITEMS
from tillflow.plans.topics_sql import MERGED_MESSAGES
from tillflow.plans.words_sql import WORD_COUNTS

TABLE_SUMMARIES = f"""
SELECT 'word_count_table' AS table_name, count(*) AS row_count,
       ['words', 'count'] AS column_names, sum(count)::BIGINT AS total
FROM ({WORD_COUNTS})
UNION ALL
SELECT 'invoice_line_items', count(*), string_split('{FLAT_COLUMNS}', ', '), sum(ItemQty)::BIGINT
FROM ({FILE_LINE_ITEMS})
UNION ALL
SELECT 'kafka_invoices_bronze', count(*), ['key', 'value', 'topic', 'timestamp'],
       sum(NumberOfItems)::BIGINT
FROM ({MERGED_MESSAGES})
"""
