"""Market basket analysis and item recommendations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.invoices import has_card
from tillflow.operators.graphs import build_cooccurrence_edges, weighted_pagerank
from tillflow.operators.item_sets import frequent_item_sets
from tillflow.operators.ranking import top_per_group
from tillflow.operators.sequences import with_row_number
from tillflow.storage.scratch import cached, materialize

CARD = "CustomerCardNo"
NUM_HASH_FEATURES = 1 << 13
PURCHASES_PER_TASK = 100_000
MAX_CLUSTERING_TASKS = 4096

# Weight of the global purchase rate when smoothing per-cluster scores, as a pseudo-count of cards.
PRIOR_CARDS = 10


def get_purchased_items(invoices: DataFrame, key_column: str) -> DataFrame:
    """Return distinct non-null (``key_column``, ``ItemCode``) pairs with a positive quantity."""
    return (
        invoices.filter(f"{key_column} IS NOT NULL")
        .select(key_column, "InvoiceLineItems.ItemCode", "InvoiceLineItems.ItemQty")
        .selectExpr(key_column, "inline(arrays_zip(ItemCode, ItemQty))")
        .filter("ItemCode IS NOT NULL AND ItemQty > 0")
        .select(key_column, "ItemCode")
        .distinct()
    )


def compute_copurchase_pagerank(invoices: DataFrame) -> DataFrame:
    """Return each item's ``neighbours`` and PageRank ``score`` in the co-purchase graph."""
    basket_items = materialize(
        get_purchased_items(invoices, "InvoiceNumber").toDF("grp", "node")
    )
    ranked = weighted_pagerank(
        basket_items.select("node").distinct(), build_cooccurrence_edges(basket_items)
    )
    return ranked.withColumnRenamed("node", "ItemCode")


def find_frequent_itemsets(
    invoices: DataFrame, support_divisor: int = 1000, min_baskets: int = 5
) -> DataFrame:
    """Return frequent itemsets of two or more items.

    An itemset must appear in at least ``1 / support_divisor`` of all baskets and in at least
    ``min_baskets`` baskets. ``lift`` is the ratio of its observed support to the support expected
    if its items were bought independently. Infrequent items are filtered out before aggregating
    baskets, so basket size is bounded by the number of frequent items.
    """
    basket_items = materialize(get_purchased_items(invoices, "InvoiceNumber"))
    num_baskets = basket_items.select("InvoiceNumber").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets / support_divisor))
    frequent_items = materialize(
        basket_items.groupBy("ItemCode").count().filter(f"count >= {min_count}")
    )
    baskets = materialize(
        basket_items.join(frequent_items, "ItemCode", "left_semi")
        .groupBy("InvoiceNumber")
        .agg(F.expr("collect_list(ItemCode) AS items"))
        .filter("size(items) > 1")
        .select("items")
    )
    return (
        frequent_item_sets(baskets, min_count)
        .selectExpr(
            "items AS item_codes", "count AS baskets", "explode(items) AS ItemCode"
        )
        .join(frequent_items, "ItemCode")
        .groupBy("item_codes", "baskets")
        .agg(F.product(F.col("count") / num_baskets).alias("chance"))
        .selectExpr(
            "item_codes",
            "size(item_codes) AS set_size",
            "baskets",
            f"baskets / {num_baskets} / chance AS lift",
        )
    )


def recommend_items(
    invoices: DataFrame, top_k: int = 10, num_clusters: int = 24
) -> DataFrame:
    """Recommend ``top_k`` unpurchased items per loyalty card, based on what similar cards bought.

    Cards are grouped into ``num_clusters`` clusters by purchase history. An item's ``score`` is the
    fraction of the cluster's cards that bought it, smoothed towards its global purchase rate. For a
    card that bought n items, only the first n + ``top_k`` items in its cluster's ranking can be
    recommended. Joining just those candidates avoids a cross join of cards and items.
    """
    purchases = materialize(get_purchased_items(invoices.filter(has_card()), CARD))
    cards = _cluster_cards(purchases, num_clusters)
    candidates = (
        cards.selectExpr(
            CARD, "taste", f"explode(sequence(1, items + {top_k})) AS place"
        )
        .join(
            _rank_items_by_cluster(purchases, cards, num_clusters), ["taste", "place"]
        )
        .join(purchases, [CARD, "ItemCode"], "left_anti")
    )
    recommendations = top_per_group(candidates, [CARD], ["place"], top_k)
    return recommendations.select(CARD, "rank", "ItemCode", "score")


def _cluster_cards(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return each card's cluster (``taste``) and item count. Feature hashing bounds vector size."""
    profiles = purchases.groupBy(CARD).agg(
        F.expr(f"collect_set(pmod(hash(ItemCode), {4 * NUM_HASH_FEATURES})) AS codes"),
        F.expr("count(*) AS items"),
    )
    num_partitions = min(
        MAX_CLUSTERING_TASKS, math.ceil(purchases.count() / PURCHASES_PER_TASK)
    )
    if num_partitions == 0:
        return profiles.selectExpr(CARD, "items", "0 AS taste")
    # K-means samples initial centroids by position, so partitioning and order must be deterministic.
    ordered = profiles.repartition(num_partitions, CARD).sortWithinPartitions(CARD)
    hashing_tf = HashingTF(
        inputCol="codes", outputCol="raw", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="raw", outputCol="features")
    vectors = normalizer.transform(hashing_tf.transform(ordered))
    with cached(vectors.select(CARD, "items", "features")) as features_df:
        model = KMeans(k=num_clusters, seed=1, maxIter=15, predictionCol="taste").fit(
            features_df
        )
        return materialize(model.transform(features_df).drop("features"))


def _rank_items_by_cluster(
    purchases: DataFrame, cards: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each item's ``score`` and rank (``place``) within each cluster (``taste``)."""
    cluster_sizes = cards.groupBy("taste").agg(F.expr("count(*) AS cards"))
    buyer_counts = (
        purchases.join(cards, CARD)
        .groupBy("taste", "ItemCode")
        .agg(F.expr("count(*) AS buyers"))
    )
    global_rate = F.sum("buyers") / cards.count()
    score = f"(nvl(buyers, 0) + {PRIOR_CARDS} * overall) / (cards + {PRIOR_CARDS})"
    scores = materialize(
        buyer_counts.groupBy("ItemCode")
        .agg(global_rate.alias("overall"))
        .selectExpr("*", f"explode(sequence(0, {num_clusters - 1})) AS taste")
        .join(cluster_sizes, "taste")
        .join(buyer_counts, ["taste", "ItemCode"], "left")
        .selectExpr("taste", "ItemCode", f"{score} AS score", f"-{score} AS best_first")
    )
    return with_row_number(scores, ["taste"], ["best_first", "ItemCode"])
