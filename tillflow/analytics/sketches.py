"""Bounded-size sketches that approximate exact but unbounded state."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import has_card
from tillflow.functions.times import sale_date, event_millis, week_start
from tillflow.functions.words import extract_words
from tillflow.operators.words import split_words, with_landed_date
from tillflow.storage.batch import Batch
from tillflow.storage.scratch import cached
from tillflow.storage.tables import ParquetTable
from tillflow.streaming.sinks import for_each_batch, check_restart_safe
from tillflow.streaming.trigger import AS_SOON_AS_POSSIBLE, Trigger

# 2 ** 14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

# A split-block Bloom filter: a value sets two bits in each of the four words of one block.
# At 16 values per block, the false positive rate is about 0.13%.
BLOOM_WORDS = ("word_0", "word_1", "word_2", "word_3")
VALUES_PER_BLOCK = 16


def weekly_customer_sketches(invoices: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of loyalty card numbers per store and week."""
    return (
        invoices.filter(has_card())
        .withColumn("week_start", week_start(sale_date()))
        .dropna(subset=["StoreID", "week_start"])
        .groupBy("StoreID", "week_start")
        .agg(F.hll_sketch_agg("CustomerCardNo", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``customers`` per store and week; a null store or week marks a total."""
    estimate = F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers")
    return sketches.cube("StoreID", "week_start").agg(estimate)


def arrival_lag_quantiles(invoices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p95 and p99 lag from event time to bronze ingestion per store."""
    lag = (F.unix_millis("ingested_at") - event_millis()).alias("lag")
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], math.ceil(1 / rank_error))
    return (
        invoices.select("StoreID", lag)
        .filter("lag IS NOT NULL")
        .groupBy("StoreID")
        .agg(F.expr("count(*) AS invoices"), quantiles.alias("q"))
        .selectExpr(
            "StoreID", "invoices", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
        )
    )


def estimate_vocabulary_growth(files: DataFrame) -> DataFrame:
    """Count words exactly and estimate daily and cumulative distinct words per landing date.

    The cumulative union reads one sketch per calendar date, so it stays small at any data volume.
    """
    cumulative_sketch = "hll_union_agg(sketch) OVER (ORDER BY landed_date)"
    return (
        with_landed_date(files)
        .select(
            "landed_date", F.explode_outer(extract_words("file_text")).alias("words")
        )
        .groupBy("landed_date")
        .agg(
            F.expr("count(words) AS total_words"),
            F.hll_sketch_agg("words", SKETCH_BITS).alias("sketch"),
        )
        .selectExpr(
            "landed_date",
            "total_words",
            "hll_sketch_estimate(sketch) AS day_vocabulary",
            f"hll_sketch_estimate({cumulative_sketch}) AS vocabulary_so_far",
        )
    )


def start_frequent_words(
    files: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AS_SOON_AS_POSSIBLE,
    counters: int = 4000,
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of a ``file_text`` stream, with at most ``counters`` words.

    Each micro-batch is merged into the counters, which are then all decremented by the largest
    count outside the top ``counters`` (Agarwal et al., 2012). No word is undercounted by more than
    ``slack``, the sum of those decrements, which stays below ``total_words / counters``. Both
    ``slack`` and ``total_words`` are stored in a metadata row where ``words`` is null.
    """
    spark = files.sparkSession
    schema = "words string, count bigint, slack bigint, total_words bigint"
    summary = ParquetTable(spark, table, schema)
    check_restart_safe(spark, checkpoint, table, has_rows=not summary.is_new)

    def merge_batch(words: DataFrame, batch: Batch) -> None:
        existing = summary.read()
        slack, total = existing.selectExpr(
            "nvl(max(slack), 0)", "nvl(max(total_words), 0)"
        ).first()
        merged = (
            words.selectExpr("words", "1L AS count", "1L AS added")
            .union(
                existing.filter("words IS NOT NULL").selectExpr("words", "count", "0L")
            )
            .groupBy("words")
            .agg(F.expr("sum(count) AS count"), F.expr("sum(added) AS added"))
        )
        with cached(merged):
            total += merged.selectExpr("nvl(sum(added), 0)").first()[0]
            cutoff_row = merged.orderBy(F.desc("count")).offset(counters).first()
            cutoff = cutoff_row["count"] if cutoff_row else 0
            decremented = merged.filter(f"count > {cutoff}").selectExpr(
                "words", f"count - {cutoff} AS count"
            )
            metadata = spark.sql(
                f"SELECT {slack + cutoff}L AS slack, {total}L AS total_words"
            )
            updated = decremented.unionByName(metadata, allowMissingColumns=True)
            summary.replace(updated.hint("rebalance"), batch)

    return for_each_batch(
        split_words(files, "file_text"), merge_batch, checkpoint, trigger
    )


def frequent_words(summary: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return words whose frequency may be at least ``1 / one_in``, with no false negatives."""
    slack, total = (
        summary.select(F.max(name)).scalar() for name in ("slack", "total_words")
    )
    return summary.filter((F.col("count") + slack) * one_in >= total).select(
        "words", F.col("count").alias("estimated_count"), total.alias("total_words")
    )


def _bloom_position_exprs(column: str, num_blocks: int) -> list[str]:
    """Return SQL expressions for a value's block index and its bitmask for each word in it."""

    def bit_sql(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * index}) & 63))"
        )

    masks = (
        f"{bit_sql(2 * i)} | {bit_sql(2 * i + 1)} AS own_{word}"
        for i, word in enumerate(BLOOM_WORDS)
    )
    return [f"pmod(xxhash64({column}), {num_blocks}L) AS block", *masks]


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values, using about 2.5 bytes per row.

    The filter is a table of blocks that is built by aggregation and probed by a join, so it stays
    distributed and does not have to fit on a single machine.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL")
    num_blocks = max(1, math.ceil(df.count() / VALUES_PER_BLOCK))
    return (
        non_null_df.selectExpr(*_bloom_position_exprs(column, num_blocks))
        .groupBy("block")
        .agg(*(F.expr(f"bit_or(own_{word}) AS {word}") for word in BLOOM_WORDS))
        .selectExpr("*", f"{num_blocks}L AS blocks")
    )


def probe_bloom_filter(df: DataFrame, column: str, summary: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is false only if the value is definitely not in the filter."""
    size_row = summary.select("blocks").first()
    all_bits_set = " AND ".join(
        f"({word} & own_{word}) = own_{word}" for word in BLOOM_WORDS
    )
    return (
        df.selectExpr(
            "*", *_bloom_position_exprs(column, size_row[0] if size_row else 1)
        )
        .join(summary, "block", "left")
        .selectExpr(*df.columns, f"nvl({all_bits_set}, false) AS maybe_seen")
    )
