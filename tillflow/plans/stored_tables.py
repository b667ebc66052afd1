"""Plan that queries the output tables of completed jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.invoice_files import LINE_ITEM_TABLE, start_invoice_lines
from tillflow.jobs.message_table import MessageTable
from tillflow.jobs.topic_ingest import MESSAGE_TABLE, start_topic_upsert
from tillflow.jobs.word_count import WORD_COUNT_TABLE, start_word_count
from tillflow.plans.replay import RecordedTopics, Replay, land_lines, land_texts
from tillflow.sources.files import Landing
from tillflow.sources.recording import Recording
from tillflow.storage.reading import query_stored_tables, discover_tables
from tillflow.streaming.trigger import AVAILABLE_NOW

# The column to sum in each table.
TOTAL_COLUMN_BY_TABLE = {
    WORD_COUNT_TABLE: "count",
    LINE_ITEM_TABLE: "ItemQty",
    MESSAGE_TABLE: "value.NumberOfItems",
}


def stored_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover three jobs' tables by path and return each one's row count, columns and total."""
    with Replay(spark) as replay:
        _run_jobs(replay, data_dir)
    tables = discover_tables(spark, replay.location)
    summary_queries = (f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   array({", ".join(map(repr, tables[name].columns))}) AS column_names,
                   sum({total_column}) AS total
            FROM {name}""" for name, total_column in TOTAL_COLUMN_BY_TABLE.items())
    return query_stored_tables(
        spark, replay.location, " UNION ALL ".join(summary_queries)
    )


def _run_jobs(replay: Replay, data_dir: str) -> None:
    """Run an overwrite, an append and an upsert job concurrently, each writing its own table."""
    spark = replay.spark
    recording = Recording(replay.spark, data_dir)
    text_landing, invoice_landing = (
        Landing(replay.feed_folder(name)) for name in ("texts", "invoices")
    )
    words_table = replay.table(WORD_COUNT_TABLE)
    lines_table = replay.table(LINE_ITEM_TABLE)
    bronze_table = MessageTable(spark, replay.table(MESSAGE_TABLE))
    land_texts(recording.text_files(), text_landing)
    land_lines(recording.invoice_file_lines(), invoice_landing)
    bronze_table.load_history(recording.bronze_messages())
    broker = RecordedTopics.whole(spark, data_dir)
    upsert_options = {
        "starting": "earliest",
        "max_messages": replay.full_batch,
        "trigger": AVAILABLE_NOW,
    }
    queries = [
        start_word_count(
            spark, text_landing, replay.checkpoint("words"), words_table, AVAILABLE_NOW
        ),
        start_invoice_lines(
            spark,
            invoice_landing,
            replay.checkpoint("lines"),
            lines_table,
            AVAILABLE_NOW,
        ),
        start_topic_upsert(
            broker, replay.checkpoint("messages"), bronze_table, **upsert_options
        ),
    ]
    replay.watch(*queries)
    for query in queries:
        query.awaitTermination()
