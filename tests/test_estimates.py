"""Test that approximate results stay within their error bounds and that sketches stay small."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb
from tests.making import InputStream
from tillflow.analytics import sketches
from tillflow.plans import estimates
from tillflow.plans.feeds_sql import BRONZE, MESSAGES, SALE_DATE, TILL_MILLIS, WORDS
from tillflow.storage.reading import read_table
from tillflow.streaming.trigger import AVAILABLE_NOW


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, recording, data_root) -> str:
    return recording if request.param == "awkward" else str(data_root / request.param)


def fetch_exact_results(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_store_customers(spark, data_dir):
    distinct_cards_sql = f"""
        SELECT StoreID, date_trunc('week', {SALE_DATE})::DATE AS week,
               count(DISTINCT CustomerCardNo)
        FROM {BRONZE}
        WHERE StoreID IS NOT NULL AND {TILL_MILLIS} IS NOT NULL AND CustomerCardNo != ''
        GROUP BY CUBE (StoreID, week)
    """
    exact = {
        (store, week): count
        for store, week, count in fetch_exact_results(data_dir, distinct_cards_sql)
    }
    approx = {
        row[:2]: row[2]
        for row in estimates.approx_store_customers(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        is_within_tolerance(approx[group], count) for group, count in exact.items()
    )


def test_arrival_lag_quantiles(spark, data_dir):
    sorted_lags_sql = f"""
        SELECT StoreID, list_sort(list(epoch_us(ingested_at) // 1000 - CreatedTime))
        FROM {BRONZE} WHERE {TILL_MILLIS} IS NOT NULL GROUP BY StoreID
    """
    exact = dict(fetch_exact_results(data_dir, sorted_lags_sql))
    approx = estimates.approx_arrival_lag_quantiles(spark, data_dir).collect()
    assert {row.StoreID: row.invoices for row in approx} == {
        s: len(v) for s, v in exact.items()
    }
    for store, count, *quantiles in approx:
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(exact[store], lag) + 1
            max_rank = bisect_right(exact[store], lag)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_frequent_words(spark, data_dir):
    exact = dict(
        fetch_exact_results(
            data_dir, f"SELECT words, count(*) FROM {WORDS} GROUP BY words"
        )
    )
    total = sum(exact.values())
    approx = estimates.approx_frequent_words(spark, data_dir).collect()
    assert {word for word, n in exact.items() if n >= total / 1000} <= {
        row.words for row in approx
    }
    for word, estimate, total_words in approx:
        assert total_words == total
        assert exact[word] >= total / 2000
        assert abs(estimate - exact[word]) <= total / 2000


def test_frequent_word_state_is_bounded(spark, tmp_path, table, checkpoint):
    source = InputStream(spark, tmp_path / "feed", "file_text string")
    for prefix in "abc":
        rare_words = " ".join(
            prefix + a + b for a in "abcdefghij" for b in "abcdefghij"
        )
        source.add((rare_words,), ("till " * 60,))
        query = sketches.start_frequent_words(
            source.stream, table, checkpoint, AVAILABLE_NOW, counters=10
        )
        query.awaitTermination()
        assert read_table(spark, table).count() <= 11
    (word, estimate, total), *other_rows = sketches.frequent_words(
        spark.table(table), 4
    ).collect()
    assert (word, total, other_rows) == ("till", 480, [])
    assert 180 - 480 / 10 <= estimate <= 180


def test_vocabulary_growth(spark, data_dir):
    daily_counts_sql = f"""
        SELECT day, count(*) FILTER (landed_date = day),
               count(DISTINCT words) FILTER (landed_date = day), count(DISTINCT words)
        FROM (SELECT DISTINCT landed_at::DATE AS day FROM text_files)
        LEFT JOIN {WORDS} ON landed_date <= day
        GROUP BY day ORDER BY day
    """
    approx = sorted(estimates.approx_vocabulary_growth(spark, data_dir).collect())
    for row, exact in zip(
        approx, fetch_exact_results(data_dir, daily_counts_sql), strict=True
    ):
        assert row[:2] == exact[:2]
        assert is_within_tolerance(row.day_vocabulary, exact[2])
        assert is_within_tolerance(row.vocabulary_so_far, exact[3])


def test_seen_invoices(spark, data_dir):
    membership_sql = f"""
        SELECT InvoiceNumber, count(*),
               InvoiceNumber IN (SELECT invoicenumber FROM bronze_invoices
                                 WHERE invoicenumber NOTNULL)
        FROM {MESSAGES} WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
    """
    exact = fetch_exact_results(data_dir, membership_sql)
    approx = {
        row[0]: row for row in estimates.approx_seen_invoices(spark, data_dir).collect()
    }
    assert {n: row.deliveries for n, row in approx.items()} == {
        n: count for n, count, _ in exact
    }
    assert all(
        approx[number].maybe_seen is True for number, _, in_bronze in exact if in_bronze
    )
    false_positive_flags = [
        approx[number].maybe_seen for number, _, in_bronze in exact if not in_bronze
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_bloom_filter_uses_at_most_four_bytes_per_row(spark, tmp_path):
    row_count = 400_000
    keys_df = spark.range(row_count).select(F.col("id").cast("string").alias("number"))
    sketches.build_bloom_filter(keys_df, "number").write.parquet(
        str(tmp_path / "summary")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "summary").iterdir())
        <= 4 * row_count
    )
