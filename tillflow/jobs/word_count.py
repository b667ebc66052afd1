"""Batch, streaming and incremental word count jobs over text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import utc_date
from tillflow.operators.words import (
    count_words,
    count_words_by_date,
    rank_words,
    rank_trending_words,
)
from tillflow.sources.files import Landing
from tillflow.storage.batch import Batch
from tillflow.storage.description import PartitionSpec
from tillflow.storage.keyed import KeyedTable, build_additive_update
from tillflow.storage.partitioned import (
    HIDDEN_PARTITION_COLUMN,
    PartitionedTable,
    partition_by_column,
)
from tillflow.storage.scratch import cached, measured
from tillflow.storage.tables import open_table, replace_table
from tillflow.streaming.sinks import (
    for_each_batch,
    check_restart_safe,
    replace_each_batch,
)
from tillflow.streaming.trigger import AS_SOON_AS_POSSIBLE, Trigger

WORD_COUNT_TABLE = "word_count_table"

_FIRST_LETTER_PARTITIONING = PartitionSpec(HIDDEN_PARTITION_COLUMN, "ascii(words)")

_CHANGE_SCHEMA = "landed_date date, words string, added bigint, count bigint"
_DAILY_SCHEMA = "landed_date date, words string, count bigint"
_RANKING_SCHEMA = (
    "landed_date date, rank int, words string, count bigint, previous_count bigint"
)


def run_word_count(
    spark: SparkSession,
    landing: Landing,
    table: str = WORD_COUNT_TABLE,
    strict: bool = False,
) -> None:
    """Count the words in all landing files and overwrite ``table`` with the ranked counts."""
    replace_table(table, rank_words(count_words(landing.text(spark), strict=strict)))


def start_word_count(
    spark: SparkSession,
    landing: Landing,
    checkpoint: str,
    table: str = WORD_COUNT_TABLE,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
    strict: bool = False,
) -> StreamingQuery:
    """Overwrite ``table`` after each micro-batch with the ranked cumulative word counts."""
    landing.keep_apart(spark, checkpoint)
    counts = count_words(landing.text(spark, streaming=True), strict=strict)
    return replace_each_batch(counts, rank_words, table, checkpoint, trigger)


def start_incremental_word_count(
    files: DataFrame,
    table: str,
    log_table: str,
    checkpoint: str,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
) -> StreamingQuery:
    """Maintain a word count table by upserting only the words in each micro-batch.

    ``files`` must have ``landed_at`` and ``file_text`` columns. ``log_table`` is a change log with
    one row per micro-batch, date and word, holding the delta (``added``) and the running ``count``.
    """
    spark = files.sparkSession
    counts = KeyedTable(
        spark,
        table,
        "words string, count bigint",
        ["words"],
        _FIRST_LETTER_PARTITIONING,
    )
    change_log = open_table(spark, log_table, _CHANGE_SCHEMA)
    check_restart_safe(spark, checkpoint, table, has_rows=not counts.is_new)
    window_sql = "OVER (PARTITION BY incoming.words ORDER BY landed_date)"

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with counts.beside(count_words_by_date(batch_df)) as joined:
            changes = joined.selectExpr(
                "landed_date",
                "incoming.words",
                "incoming.count AS added",
                f"nvl(stored.count, 0) + sum(incoming.count) {window_sql} AS count",
                f"lead(landed_date) {window_sql} IS NULL AS is_last",
            )
            with cached(changes):
                change_log.append(changes.drop("is_last"), batch)
                # Write the counts last so that a retry derives the same changes from them.
                counts.put(changes.filter("is_last"), batch)

    return for_each_batch(
        files.select("landed_at", "file_text"), process_batch, checkpoint, trigger
    )


def start_trending_words(
    files: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
    top: int = 20,
) -> StreamingQuery:
    """Maintain each date's top trending words in ``table``. Late files count toward their own date.

    Counts per date and word are stored in ``<table>_daily``. A micro-batch re-ranks only the dates
    it has words for and the day after each.
    """
    spark = files.sparkSession
    partition_spec = partition_by_column("landed_date")
    daily_counts = KeyedTable(
        spark, f"{table}_daily", _DAILY_SCHEMA, ["landed_date", "words"], partition_spec
    )
    ranking = PartitionedTable(spark, table, _RANKING_SCHEMA, partition_spec)
    check_restart_safe(spark, checkpoint, table, has_rows=not daily_counts.is_new)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        daily_counts.merge(
            count_words_by_date(batch_df), batch, build_additive_update("count")
        )
        with measured(
            batch_df.select(utc_date("landed_at").alias("day")).distinct()
        ) as batch_dates:
            affected_dates, lookup_dates = (
                batch_dates.selectExpr(f"explode(array({dates_sql})) AS landed_date")
                for dates_sql in ("day, day + 1", "day - 1, day, day + 1")
            )
            ranked = rank_trending_words(daily_counts.lookup(lookup_dates), top).join(
                affected_dates, "landed_date", "semi"
            )
            ranking.rewrite(
                ranking.partitions_of(affected_dates), lambda _: ranked, batch
            )

    return for_each_batch(
        files.select("landed_at", "file_text"), process_batch, checkpoint, trigger
    )
