"""Line numbering for files that are read in parallel as input splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``split_start``, the byte offset of a line's split, with a 1-based ``line_no``.

    The input must be a static DataFrame or micro-batch that is still in its original read order
    and partitioning. A streaming DataFrame cannot be numbered and gets nulls, which is enough to
    derive schemas. Input without ``split_start``, such as a recording, is already numbered.
    """
    if "split_start" not in lines.columns:
        return lines
    output_columns = [name for name in lines.columns if name != "split_start"]
    if lines.isStreaming:
        return lines.selectExpr(*output_columns, "bigint(NULL) AS line_no")
    indexed = lines.withColumn("_place", F.monotonically_increasing_id())
    preceding_lines = (
        "sum(_lines) OVER (PARTITION BY file_id ORDER BY split_start) - _lines"
    )
    line_offsets = (
        indexed.groupBy("file_id", "split_start")
        .agg(F.expr("min(_place) AS _first"), F.expr("count(*) AS _lines"))
        .selectExpr(
            "file_id", "split_start", f"{preceding_lines} - _first + 1 AS _shift"
        )
    )
    joined = indexed.join(line_offsets, ["file_id", "split_start"], "left")
    return joined.selectExpr(*output_columns, "_place + _shift AS line_no")
