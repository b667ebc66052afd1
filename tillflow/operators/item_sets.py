"""Level-wise frequent itemset mining.

Each intermediate row holds a frequent prefix within one basket and the suffix of items that may
still extend it. Each iteration counts the candidate extensions and joins the frequent ones back.
Items are pruned from a suffix once their extension is infrequent, which avoids enumerating every
subset of a basket.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import skew_lookup_join
from tillflow.storage.scratch import IterationWorkspace, materialize


def frequent_item_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least ``min_count`` baskets.

    Returns each itemset's sorted ``items`` and support ``count``. Each row of ``baskets`` must have
    an array of distinct ``items``. Identical baskets are grouped and processed once.
    """
    prefixes = (
        baskets.groupBy(F.expr("sort_array(items) AS later"))
        .agg(F.expr("count(*) AS weight"))
        .selectExpr(
            "*", "monotonically_increasing_id() AS basket", "slice(later, 1, 0) AS held"
        )
    )
    frequent_by_level = []
    with IterationWorkspace(baskets.sparkSession) as workspace:
        while not frequent_by_level or not frequent_by_level[-1].isEmpty():
            candidates = _extend_item_sets(
                workspace.store(prefixes.filter("size(later) > 1"))
            )
            support_counts = candidates.groupBy("held", "item").agg(
                F.expr("sum(weight) AS count"), F.expr("count(*) AS n_rows")
            )
            frequent_by_level.append(
                materialize(support_counts.filter(f"count >= {min_count}"))
            )
            prefixes = (
                skew_lookup_join(candidates, frequent_by_level[-1], ["held", "item"])
                .groupBy("basket", "weight", "held")
                .agg(F.expr("sort_array(collect_list(item)) AS later"))
            )
    return reduce(DataFrame.union, frequent_by_level).selectExpr(
        "array_append(held, item) AS items", "count"
    )


def _extend_item_sets(prefixes: DataFrame) -> DataFrame:
    """Extend each ``held`` prefix by each suffix item, then pair it with every later ``item``.

    Repartitions between the two explodes to distribute a large basket across many tasks.
    """
    return (
        prefixes.selectExpr(
            "*", "posexplode(slice(later, 1, size(later) - 1)) AS (place, next)"
        )
        .selectExpr(
            "basket",
            "weight",
            "array_append(held, next) AS held",
            "slice(later, place + 2, size(later)) AS later",
        )
        .repartition("basket", "held")
        .selectExpr("basket", "weight", "held", "explode(later) AS item")
    )
