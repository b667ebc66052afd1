"""Sessionization: grouping events into activity intervals separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import slot


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals (``started`` to ``ended``) that are at most ``max_gap`` apart.

    A single event is a zero-length interval, so stored sessions and new events can be merged in
    any order. The ``sum_columns`` are summed per merged interval.

    Intervals that start in the same time bucket of width ``max_gap`` always belong to one session,
    so they are pre-aggregated. The subsequent window processes at most one row per key and bucket,
    regardless of how many events a key has.
    """
    aggregates = [
        F.expr("min(started) AS started"),
        F.expr("max(ended) AS ended"),
        *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
    ]
    window = f"PARTITION BY {', '.join(keys)} ORDER BY started"
    prev_max_end = (
        f"max(ended) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        intervals.groupBy(*keys, slot(F.col("started"), max_gap).alias("_stretch"))
        .agg(*aggregates)
        .selectExpr("*", f"IF(started - {prev_max_end} <= {max_gap}, 0, 1) AS _opens")
        .selectExpr("*", f"sum(_opens) OVER ({window}) AS _spell")
        .groupBy(*keys, "_spell")
        .agg(*aggregates)
        .drop("_spell")
    )
