"""DuckDB SQL equivalents of the plans in ``plans.words``."""

from tillflow.plans.feeds_sql import WORDS

_DAILY_COUNTS = (
    f"(SELECT landed_date, words, count(*) AS count FROM {WORDS} GROUP BY ALL)"
)

WORD_COUNTS = f"SELECT words, count(*) AS count FROM {WORDS} GROUP BY words"

WORD_TOTALS = f"""
SELECT unnest(['batch', 'stream']) AS run_mode,
       sum(count)::BIGINT AS total_words, count(*) AS distinct_words
FROM ({WORD_COUNTS})
"""

WORD_COUNT_CHANGES = f"""
SELECT landed_date, words, d.count AS added,
       (sum(d.count) OVER (PARTITION BY words ORDER BY landed_date))::BIGINT AS count
FROM {_DAILY_COUNTS} d
"""

TRENDING_WORDS = f"""
WITH daily AS {_DAILY_COUNTS},
compared AS (
    SELECT today.*, coalesce(earlier.count, 0) AS previous_count
    FROM daily today
    LEFT JOIN daily earlier
           ON earlier.words = today.words AND earlier.landed_date = today.landed_date - 1)
SELECT landed_date,
       (row_number() OVER (PARTITION BY landed_date
                           ORDER BY count - previous_count DESC, words))::INTEGER AS rank,
       words, count, previous_count
FROM compared
WHERE count > previous_count
QUALIFY rank <= 20
"""
