"""Tests that models beat their baselines on held-out data, with no leakage into training."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, collect_records
from tillflow.analytics import baskets, customers, forecast
from tillflow.functions.times import timestamp_literal, sale_date
from tillflow.plans import customers as plans
from tillflow.plans.customers_sql import BASKET_ITEMS
from tillflow.plans.feeds_sql import BRONZE, SALE_DATE, line_items
from tillflow.sources.recording import Recording


@pytest.fixture(scope="module", params=["awkward", "sf0.01", "sf0.1"])
def data_dir(request, recording, data_root) -> str:
    return recording if request.param == "awkward" else str(data_root / request.param)


def fetch_exact_results(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    per_card_sql = f"""
        SELECT CustomerCardNo, count(*), coalesce(sum(TotalAmount), 0),
               DATE '2025-03-03' - max(ingested_at)::DATE
        FROM {BRONZE} WHERE CustomerCardNo != '' GROUP BY CustomerCardNo
    """
    cards = plans.customer_segments(spark, data_dir).collect()
    assert_same_rows(
        [card[:4] for card in cards], fetch_exact_results(data_dir, per_card_sql)
    )

    features = np.array([(np.log1p(c[1]), np.log1p(max(c[2], 0)), c[3]) for c in cards])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([card.segment for card in cards])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cards)), segments].sum()
        <= (features**2).sum() / 2
    )


def test_return_model_meets_minimum_auc(spark, data_dir):
    per_card_sql = f"""
        SELECT CustomerCardNo, count(*) FILTER (ingested_at < '2025-02-17') AS invoices_before,
               bool_or(ingested_at >= '2025-02-17' AND ingested_at < '2025-03-03')
        FROM {BRONZE} WHERE CustomerCardNo != '' GROUP BY CustomerCardNo HAVING invoices_before > 0
    """
    cards = plans.customer_return_model(spark, data_dir).collect()
    assert_same_rows(
        [card[:3] for card in cards], fetch_exact_results(data_dir, per_card_sql)
    )
    assert all(0 <= card.probability <= 1 for card in cards)

    positive_scores, negative_scores = (
        np.array([card.probability for card in cards if card.returned == returned])
        for returned in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 200:
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.68


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    purchases_sql = f"""
        SELECT DISTINCT ingested_at < '2025-02-24', CustomerCardNo, ItemCode
        FROM {line_items(BRONZE)} WHERE CustomerCardNo != '' AND ItemCode NOTNULL AND ItemQty > 0
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(list)
    for in_training, card, item in fetch_exact_results(data_dir, purchases_sql):
        (train if in_training else holdout)[card].add(item)
    buyer_counts = Counter(item for items in train.values() for item in items)
    for rec in sorted(plans.item_recommendations(spark, data_dir).collect()):
        recs[rec.CustomerCardNo].append(rec)

    assert recs.keys() <= train.keys()
    for card, items in train.items():
        _, ranks, recommended_items, scores = (
            zip(*recs[card], strict=True) if recs[card] else [()] * 4
        )
        assert ranks == tuple(range(1, min(10, len(buyer_counts) - len(items)) + 1))
        assert len(set(recommended_items) & buyer_counts.keys() - items) == len(
            recommended_items
        )
        assert list(scores) == sorted(scores, reverse=True)

    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    eval_cards = train.keys() & holdout.keys()

    def count_hits(recommend) -> int:
        return sum(not holdout[card].isdisjoint(recommend(card)) for card in eval_cards)

    if len(eval_cards) >= 1000:
        baseline = count_hits(
            lambda card: [item for item in popular_items if item not in train[card]][
                :10
            ]
        )
        assert count_hits(lambda card: [rec.ItemCode for rec in recs[card]]) >= baseline


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    per_day_sql = f"""
        SELECT StoreID, {SALE_DATE}, count(DISTINCT InvoiceNumber) FROM {BRONZE} GROUP BY ALL
    """
    demand = Counter(
        {
            (store, day): count
            for store, day, count in fetch_exact_results(data_dir, per_day_sql)
        }
    )
    week = [plans.LAST_WEEK_START + timedelta(days) for days in range(7)]
    stores = fetch_exact_results(data_dir, "SELECT storeid FROM stores")
    expected_keys = [(store, day) for (store,) in stores for day in week]
    rows = plans.store_demand_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, demand[key]) for key in expected_keys
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)

    if sum(row.actual for row in rows) >= 500:
        baseline_sse = sum(
            (demand[s, day] - demand[s, day - timedelta(7)]) ** 2
            for s, day in expected_keys
        )
        assert sum((row.actual - row.forecast) ** 2 for row in rows) <= baseline_sse


def test_copurchase_rank_matches_reference_pagerank(spark, recording):
    basket_items = fetch_exact_results(recording, BASKET_ITEMS)
    item_index = {
        item: n for n, item in enumerate(sorted({item for _, item in basket_items}))
    }
    basket_index = {
        basket: n for n, basket in enumerate({basket for basket, _ in basket_items})
    }
    incidence = np.zeros((len(basket_index), len(item_index)))
    for basket, item in basket_items:
        incidence[basket_index[basket], item_index[item]] = 1
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        degrees > 0, weights / np.maximum(degrees, 1), 1 / len(item_index)
    )
    scores = np.full(len(item_index), 1 / len(item_index))
    for _ in range(300):
        scores = 0.85 * scores @ transitions + 0.15 / len(item_index)

    ranked = sorted(plans.item_copurchase_rank(spark, recording).collect())
    assert [row.ItemCode for row in ranked] == list(item_index)
    assert [row.neighbours for row in ranked] == (weights > 0).sum(axis=1).tolist()
    np.testing.assert_allclose([row.score for row in ranked], scores, rtol=1e-8)


def test_future_data_does_not_leak_into_return_probabilities(spark, recording):
    invoices = Recording(spark, recording).bronze_invoices()
    cutoff = plans.LAST_TWO_WEEKS_START
    train_df = invoices.filter(
        F.col("ingested_at") < timestamp_literal(cutoff.isoformat())
    )
    with_holdout, without_holdout = (
        collect_records(
            customers.predict_return_probabilities(df, cutoff).drop("returned")
        )
        for df in (invoices, train_df)
    )
    assert_same_rows(with_holdout, without_holdout)


def test_future_data_does_not_leak_into_forecast(spark, recording):
    feeds = Recording(spark, recording)
    invoices = feeds.bronze_invoices()
    with_holdout, without_holdout = (
        collect_records(
            forecast.forecast_demand(df, feeds.stores(), plans.LAST_WEEK_START).drop(
                "actual"
            )
        )
        for df in (invoices, invoices.filter(sale_date() < plans.LAST_WEEK_START))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_future_data_does_not_leak_into_recommendations(spark, recording):
    invoices = Recording(spark, recording).bronze_invoices()
    train_df = invoices.filter(
        F.col("ingested_at") < timestamp_literal(plans.LAST_WEEK_START.isoformat())
    )
    recs = collect_records(plans.item_recommendations(spark, recording))
    assert_same_rows(
        recs, collect_records(baskets.recommend_items(train_df.repartition(3)))
    )
