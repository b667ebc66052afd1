"""Word counts over the recorded text files."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import utc_date
from tillflow.jobs.word_count import (
    WORD_COUNT_TABLE,
    run_word_count,
    start_incremental_word_count,
    start_trending_words,
    start_word_count,
)
from tillflow.operators.words import rank_words, word_totals
from tillflow.plans.replay import (
    TEXT_RESTART,
    Replay,
    TwoRuns,
    split_at_timestamp,
    land_texts,
    run_job_to_table,
)
from tillflow.sources.recording import Recording
from tillflow.streaming.trigger import AVAILABLE_NOW


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts from a single batch run over all texts, most frequent first."""
    with Replay(spark) as replay:
        landing = replay.landing()
        land_texts(Recording(spark, data_dir).text_files(), landing)
        run_word_count(spark, landing, replay.table(WORD_COUNT_TABLE))
        return rank_words(replay.read(WORD_COUNT_TABLE))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts from a streaming job that is stopped and restarted as files arrive."""
    with Replay(spark) as replay:
        landing = replay.landing()
        table = replay.table(WORD_COUNT_TABLE)
        for files in split_at_timestamp(
            Recording(spark, data_dir).text_files(), "landed_at", TEXT_RESTART
        ):
            land_texts(files, landing)
            replay.catch_up(
                start_word_count(spark, landing, replay.checkpoint(), table)
            )
        return rank_words(replay.read(WORD_COUNT_TABLE))


def word_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and streaming word count totals, which must match."""
    with Replay(spark) as replay:
        landing = replay.landing()
        land_texts(Recording(spark, data_dir).text_files(), landing)
        run_word_count(spark, landing, replay.table("batch_counts"))
        stream_table = replay.table("stream_counts")
        replay.finish(
            start_word_count(
                spark, landing, replay.checkpoint(), stream_table, AVAILABLE_NOW
            )
        )
        batch_totals, stream_totals = (
            word_totals(replay.read(f"{mode}_counts")).selectExpr(
                f"'{mode}' AS run_mode", "*"
            )
            for mode in ("batch", "stream")
        )
        return batch_totals.unionByName(stream_totals)


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental word count's change log, using one micro-batch per landing date."""
    files = Recording(spark, data_dir).text_files().select("landed_at", "file_text")
    with Replay(spark) as replay:
        job_args = (
            replay.table(WORD_COUNT_TABLE),
            replay.table("word_count_log"),
            replay.checkpoint(),
        )
        replay.play_in_turns(
            files,
            utc_date("landed_at"),
            lambda stream, trigger: start_incremental_word_count(
                stream, *job_args, trigger
            ),
        )
        return replay.read("word_count_log")


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per date by day-over-day increase in count."""
    return run_job_to_table(start_trending_words, TwoRuns(spark, data_dir).text_files())
