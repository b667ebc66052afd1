"""Benchmark contamination detection using exact and approximate passage matching."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillflow.llm.frames import with_struct_fields
from tillflow.llm.qgram_filter import QGramMatchConfig, QGramIndex
from tillflow.llm.ragged import find_run_offsets
from tillflow.llm.words import decode_texts, chunk_texts
from tillflow.shipping import ship_library
from tillflow.storage.scratch import IterationWorkspace

# Limits index memory, which is at most about 110 bytes per character.
BLOCK_CHARS = 1_000_000

LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "item_share": pa.float64(),
            "edits": pa.int32(),
        }
    )
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: QGramMatchConfig = QGramMatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``benchmark`` passages found in each ``text``.

    Each leak has the benchmark ``item_id``, its ``start`` and ``end`` code point offsets in the
    text, the fraction of the item covered (``item_share``), and the edit distance of its best
    window (``edits``). Matching ignores case, punctuation and whitespace; ``config`` sets the
    required match length and similarity.

    The benchmark is indexed and broadcast in blocks of ``block_chars`` characters. Each block takes
    one pass over the documents, which are never shuffled.

    Null and empty texts are never flagged, and null and very short items match nothing. Benchmark
    items are deduplicated; duplicate documents are preserved. Other columns pass through, unless
    an output column of the same name replaces them.
    """
    spark = docs.sparkSession
    ship_library(spark)
    workspace = IterationWorkspace(spark)
    empty_leaks = F.array().cast(from_arrow_type(LEAKS_TYPE))
    flagged = with_struct_fields(docs, F.struct(empty_leaks.alias("leaks")))
    index = None
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        if index:
            flagged = workspace.store(flagged)
            index.destroy()
        item_ids, texts = zip(*items)
        index = spark.sparkContext.broadcast((item_ids, QGramIndex(texts, config)))
        flagged = flagged.withColumn("leaks", F.concat("leaks", _find_leaks(index)))
    result_expr = "struct(size(leaks) > 0 AS contaminated, sort_array(leaks) AS leaks)"
    return with_struct_fields(flagged, F.expr(result_expr))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.selectExpr("bigint(item_id)", "string(text) AS text").where(
        "text != ''"
    )
    block, n_chars = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    if block:
        yield block


def _find_leaks(broadcast_index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(LEAKS_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        item_ids, index = broadcast_index.value
        leaks = [[] for _ in range(len(texts))]
        for chunk in chunk_texts(texts):
            matches = index.search(decode_texts(texts[chunk]))
            for start, end in pairwise(find_run_offsets(matches[:, 0], matches[:, 1])):
                text_idx, item_idx = matches[start, :2]
                for passage in _merge_overlapping_windows(
                    matches[start:end, 2:], index.lengths[item_idx]
                ):
                    leaks[chunk.start + text_idx].append((item_ids[item_idx], *passage))
        return pa.array(leaks, LEAKS_TYPE)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return search.asNondeterministic()(F.col("text").cast("string"))


def _merge_overlapping_windows(
    matches: np.ndarray, item_length: int
) -> Iterator[tuple[int, int, float, int]]:
    """Merge the windows of one item that overlap in the text."""
    starts_new_group = matches[1:, 0] > np.maximum.accumulate(matches[:-1, 1])
    for group in np.split(matches, np.flatnonzero(starts_new_group) + 1):
        starts, ends, item_starts, item_ends, edits = group.T
        gaps = np.diff(np.sort(item_starts), append=item_length)
        covered_chars = np.minimum(gaps, item_ends - item_starts).sum()
        yield starts[0], ends.max(), covered_chars / item_length, edits.min()
