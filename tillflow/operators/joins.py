"""Null-safe joins, and salted joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 500
MAX_HOT_KEYS = 20_000


def composite_key(columns: Sequence[str]) -> Column:
    """Combine columns into a struct join key. Nulls inside a struct compare equal."""
    return F.expr(f"struct({', '.join(f'`{column}`' for column in columns)})")


def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``left`` rows that have a null-safe match on all columns of ``right``."""
    return _filter_by_keys(left, right, "left_semi")


def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``left`` rows that have no null-safe match on all columns of ``right``."""
    return _filter_by_keys(left, right, "left_anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Spark can only split a hot key on the left side of these joins, so deduplicate the right.
    distinct_keys = keys.select(composite_key(keys.columns).alias("_key")).distinct()
    return rows.join(distinct_keys, composite_key(keys.columns) == F.col("_key"), how)


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = 10_000
) -> DataFrame:
    """Left-join on ``keys``, using salting to handle keys that may be skewed on both sides.

    A key with more than ``rows_per_task`` left rows is split into as many salt buckets as needed,
    and its right rows are replicated to each bucket. Other keys are not replicated.
    """
    is_hot = composite_key(keys) == F.col("_hot_key")
    hot_keys = (
        left.groupBy(composite_key(keys).alias("_hot_key"))
        .agg(F.expr(f"int(ceil(count(*) / {rows_per_task})) AS _shares"))
        .filter("_shares > 1")
    )
    num_buckets = F.expr("coalesce(_shares, 1)")
    salted = left.join(hot_keys, is_hot, "left").select(
        *left.columns, F.pmod(F.hash(*left.columns), num_buckets).alias("_salt")
    )
    replicated = (
        right.join(hot_keys, is_hot, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumn("_key", composite_key([*keys, "_salt"]))
        .drop(*keys, "_salt", "_shares", "_hot_key")
    )
    join_condition = composite_key([*keys, "_salt"]) == F.col("_key")
    return salted.join(replicated, join_condition, "left").drop("_salt", "_key")


def skew_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with unique ``keys``, using null-safe equality.

    The lookup's ``n_rows`` column is the number of ``rows`` per key, which is available whenever
    the lookup was aggregated from them. Rows with a hot key are salted into buckets, and the
    matching lookup row is replicated to each. Only the ``MAX_HOT_KEYS`` most frequent keys are
    broadcast for salting; any other key has too small a share of the rows to need it.

    Finding the hot keys scans the lookup a second time, so it should be materialized or end in an
    aggregation. Otherwise, pass just its keys and ``n_rows`` as ``counts``.
    """
    num_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    num_buckets = F.expr(
        f"int(least(greatest(ceil(n_rows / {ROWS_PER_SALT_BUCKET}), 1), {num_partitions}))"
    )
    hot_keys = (
        (lookup if counts is None else counts)
        .filter(f"n_rows > {ROWS_PER_SALT_BUCKET}")
        .orderBy(F.desc("n_rows"))
        .limit(MAX_HOT_KEYS)
        .select(composite_key(keys).alias("_hot_key"), num_buckets.alias("_lanes"))
    )
    salt = F.coalesce(F.pmod(F.hash(*rows.columns), "_lanes"), F.lit(0))
    salted = rows.join(
        F.broadcast(hot_keys), composite_key(keys) == F.col("_hot_key"), "left"
    )
    value_columns = [name for name in lookup.columns if name not in (*keys, "n_rows")]
    replicated = lookup.select(
        *(F.col(key).alias(f"_key_{key}") for key in keys),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_lane"),
        *value_columns,
    )
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys]
    joined = salted.join(replicated, [*key_conditions, salt == F.col("_lane")], how)
    return joined.select(*rows.columns, *value_columns)
