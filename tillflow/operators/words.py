"""Tokenization and word counts, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import utc_date
from tillflow.functions.words import extract_words
from tillflow.operators.ranking import top_per_group


def split_words(
    texts: DataFrame,
    text_column: str = "value",
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return one row per word occurrence, with the ``keep`` columns followed by ``words``."""
    return texts.select(
        *keep, F.explode(extract_words(text_column, strict)).alias("words")
    )


def count_words(
    texts: DataFrame,
    text_column: str = "value",
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Count each word per ``group_by`` group, with partial aggregation before the shuffle."""
    return (
        split_words(texts, text_column, group_by, strict)
        .groupBy(*group_by, "words")
        .count()
    )


def with_landed_date(files: DataFrame) -> DataFrame:
    return files.withColumn("landed_date", utc_date("landed_at"))


def count_words_by_date(files: DataFrame) -> DataFrame:
    """Count each word in ``file_text`` per ``landed_date``, derived from ``landed_at``."""
    return count_words(with_landed_date(files), "file_text", ["landed_date"])


def rank_words(counts: DataFrame) -> DataFrame:
    """Sort word counts by descending frequency, breaking ties alphabetically."""
    return counts.orderBy(F.desc("count"), "words")


def word_totals(counts: DataFrame) -> DataFrame:
    """Return a single row with the total and distinct number of words in a word count table."""
    return counts.selectExpr("sum(count) AS total_words", "count(*) AS distinct_words")


def rank_trending_words(daily_counts: DataFrame, top_n: int) -> DataFrame:
    """Return each date's ``top_n`` words by count increase over the previous calendar day."""
    previous_count_sql = """
        CASE WHEN datediff(landed_date, lag(landed_date) OVER {0}) = 1
             THEN lag(count) OVER {0} ELSE 0 END
    """.format("(PARTITION BY words ORDER BY landed_date)")
    lagged = daily_counts.withColumn("previous_count", F.expr(previous_count_sql))
    delta = F.expr("count - previous_count")
    ranked = top_per_group(
        lagged.filter(delta > 0), ["landed_date"], [delta.desc(), "words"], top_n
    )
    return ranked.select("landed_date", "rank", "words", "count", "previous_count")
