"""Skew-tolerant window calculations over ordered rows.

A plain window shuffles all rows of a key to one task. That is the cheapest option for non-skewed
keys, so they use it as is. A hot key is split into consecutive slices, numbered in the ``_slice``
column. Each slice is scanned independently and then combined with the state of preceding slices,
taken from a summary of one or two rows per slice. ``_slice`` is null for keys that are not split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NullType

from tillflow.operators.joins import composite_key

OFFSET_SLICE_BITS = 16
LEAST_SLICE_ROWS = 25_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 50

_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``_slice``, splitting each key with over ``1 / slices`` of the rows by ``order``.

    ``rows`` is scanned once for a count and, unless it is small, again for a sample. The sample
    only determines the split points, so it does not affect results.
    """
    spark = rows.sparkSession
    slices = slices or SLICES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = composite_key([*keys, *order])
    sort_keys = rows.select(key_hash.alias("key"), sort_key.alias("place"))
    hot_keys, split_points, num_points = _find_split_points(sort_keys, slices)
    if not hot_keys:
        return rows.selectExpr("*", "NULL AS _slice")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(split_points, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    step_sizes = F.lit([1 << bit for bit in reversed(range(num_points.bit_length()))])
    slice_index = F.aggregate(step_sizes, F.lit(0), binary_search_step)
    return rows.withColumn("_slice", F.when(key_hash.isin(hot_keys), slice_index))


def _find_split_points(
    sort_keys: DataFrame, slices: int
) -> tuple[list[int], Column | None, int]:
    """Return the hot key hashes, their split points as a sorted constant array, and its length.

    There are at most about ``slices`` split points across all keys, regardless of row count.
    """
    total_rows = sort_keys.count()
    rows_per_slice = max(LEAST_SLICE_ROWS, total_rows // slices)
    if total_rows <= rows_per_slice:
        return [], None, 0
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    json_expr = F.to_json(
        F.sort_array(F.collect_list("place")), _PRECISE_TIMESTAMP_OPTIONS
    )
    hot_keys, points_json, num_points = (
        sort_keys.sample(samples_per_slice / rows_per_slice, seed=1)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY key ORDER BY place) AS number"
        )
        .filter(f"pmod(number, {samples_per_slice}) = 0")
        .agg(F.collect_set("key"), json_expr, F.count("*"))
        .first()
    )
    schema = ArrayType(sort_keys.schema["place"].dataType)
    return (
        hot_keys,
        F.from_json(F.lit(points_json), schema, _PRECISE_TIMESTAMP_OPTIONS),
        num_points,
    )


def _has_slices(sliced: DataFrame) -> bool:
    return not isinstance(sliced.schema["_slice"].dataType, NullType)


def slice_by_offset(messages: DataFrame, bits: int = OFFSET_SLICE_BITS) -> DataFrame:
    """Add ``_slice`` without an extra scan: unique offsets cap a slice at ``2 ** bits`` rows."""
    return messages.withColumn("_slice", F.expr(f"shiftright(offset, {bits})"))


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` by range-partitioning all rows. Materialize the result before using it.

    Range boundaries are resampled on every execution, so slices are only stable once materialized.
    """
    return rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def with_max_before(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null if there are none."""
    scanned = _scan(sliced, keys, order, F.max, value)
    combined = scanned.withColumn(name, F.expr("greatest(_in_slice, _before_slice)"))
    return combined.drop("_in_slice", "_before_slice")


def with_sum_before(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows, or 0 if there are none."""
    scanned = _scan(sliced, keys, order, F.sum, value)
    combined = scanned.withColumn(
        name, F.expr("nvl(_in_slice, 0) + nvl(_before_slice, 0)")
    )
    return combined.drop("_in_slice", "_before_slice")


def with_previous(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` and ``columns`` of the key's preceding row.

    ``order`` must be unique within a key.
    """
    return with_max_before(
        sliced, keys, order, composite_key([*order, *columns]), "previous"
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key. Hot keys are sliced as needed."""
    counted = with_sum_before(
        slice_hot_keys(rows, keys, order), keys, order, F.lit(1), "_before"
    )
    return counted.selectExpr(*rows.columns, "_before + 1 AS place")


def _scan(sliced, keys, order, agg_fn, value) -> DataFrame:
    """Compute separate aggregates over preceding rows in the slice and over preceding slices."""
    frame = (Window.unboundedPreceding, -1)
    rows = sliced.withColumn("_piece", composite_key([*keys, "_slice"]))
    row_window = Window.partitionBy("_piece").orderBy(*order).rowsBetween(*frame)
    scanned = rows.withColumn("_in_slice", agg_fn(value).over(row_window))
    if not _has_slices(sliced):
        return scanned.selectExpr("* EXCEPT (_piece)", "NULL AS _before_slice")
    slice_window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    prefix_aggregates = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(agg_fn(value).alias("_total"))
        .select(
            composite_key([*keys, "_slice"]).alias("_piece"),
            agg_fn("_total").over(slice_window).alias("_before_slice"),
        )
        .filter("_before_slice IS NOT NULL")
    )
    return scanned.join(prefix_aggregates, "_piece", "left").drop("_piece")


def collapse_runs(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``content`` (null-safe) into one row per run.

    Besides ``keys`` and ``content``, the result has a 1-based ``run_no``, ``run_rows``,
    ``valid_from`` (the first ``order`` column at the start of the run) and ``valid_to`` (the start
    of the next run). ``order`` must be unique within a key.
    """
    slice_window = (
        f"PARTITION BY {', '.join([*keys, '_slice'])} ORDER BY {', '.join(order)}"
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    runs = (
        sliced.select(*keys, "_slice", *order, composite_key(content).alias("_content"))
        .selectExpr(
            "*",
            f"NOT _content <=> lag(_content) OVER ({slice_window}) AS _starts",
            f"row_number() OVER ({slice_window}) AS _place",
            f"count(*) OVER ({slice_window} {unbounded_frame}) + 1 AS _end",
        )
        .filter("_starts")
        .selectExpr(
            *keys,
            "_slice",
            "_content",
            f"row_number() OVER ({slice_window}) AS _run",
            f"{order[0]} AS _from",
            f"lead({order[0]}) OVER ({slice_window}) AS _to",
            f"nvl(lead(_place) OVER ({slice_window}), _end) - _place AS _rows",
            f"lead(_place) OVER ({slice_window}) IS NULL AS _is_last",
        )
    )
    if _has_slices(sliced):
        merged_runs = _merge_runs_across_slices(runs.filter("_slice IS NOT NULL"), keys)
        runs = (
            runs.filter("_slice IS NULL").select(merged_runs.columns).union(merged_runs)
        )
    return runs.selectExpr(
        *keys,
        "int(_run) AS run_no",
        "_content.*",
        "_from AS valid_from",
        "_to AS valid_to",
        "_rows AS run_rows",
    )


def _merge_runs_across_slices(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-slice runs into per-key runs.

    The first and last run of each slice determine which runs span a slice boundary and how many
    runs precede the slice.
    """
    key_sql = ", ".join(keys)
    slice_key_sql = ", ".join([*keys, "_slice"])
    key_window = f"OVER (PARTITION BY {key_sql} ORDER BY _slice, _run)"
    run_window = f"OVER (PARTITION BY {key_sql}, _number)"
    boundary_runs = (
        runs.filter("_run = 1 OR _is_last")
        .selectExpr(
            "*",
            f"IF(_run = 1, int(NOT _content <=> lag(_content) {key_window}), _run - 1) AS _step",
            f"IF(_is_last, lead(_from) {key_window}, _to) AS _until",
        )
        .selectExpr("*", f"sum(_step) {key_window} AS _number")
    )
    merged_boundary_runs = boundary_runs.selectExpr(
        *keys,
        "_content",
        "_number AS _run",
        "_from",
        f"max_by(_until, _slice) {run_window} AS _to",
        f"sum(_rows) {run_window} AS _rows",
        "_step",
    ).filter("_step > 0")
    run_offsets = boundary_runs.filter("_run > 2").selectExpr(
        f"struct({slice_key_sql}) AS _piece", "_number - _run AS _runs_before"
    )
    interior_runs = (
        runs.filter("_run > 1 AND NOT _is_last")
        .join(run_offsets, F.expr(f"struct({slice_key_sql}) = _piece"))
        .selectExpr(
            *keys, "_content", "_runs_before + _run AS _run", "_from", "_to", "_rows"
        )
    )
    return interior_runs.unionByName(merged_boundary_runs.drop("_step"))
