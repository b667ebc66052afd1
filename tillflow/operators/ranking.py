"""Selection of the first, last or top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import composite_key


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, with ``aggregates`` over all of the key's rows.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _select_per_key(rows, keys, order, F.max_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, with ``aggregates`` over all of the key's rows."""
    return _select_per_key(rows, keys, order, F.min_by, aggregates)


def _select_per_key(rows, keys, order, select_fn, aggregates) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected = rows.groupBy(*keys).agg(
        select_fn(composite_key(value_columns), composite_key(order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return selected.selectExpr(*keys, "_row.*", *aggregates)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return each group's first ``top_n`` rows by ``order``, with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so no task sorts an entire group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {top_n}")
