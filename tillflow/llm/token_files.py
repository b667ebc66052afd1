"""Write a corpus as binary shards of frequency-ranked token ids, and read them back."""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.frames import select_id_and_text
from tillflow.llm.ragged import to_binary_array, lengths_to_offsets
from tillflow.llm.token_shards import (
    MANIFEST,
    RANKS,
    TokenBlock,
    read_shard,
    write_shard,
)
from tillflow.llm.tokenizing import shared_encoder
from tillflow.llm.words import chunk_texts
from tillflow.operators.sequences import with_sum_before
from tillflow.shipping import ship_library
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import Workspace, checkpoint_dataframe

BLOCK_TEXT_BYTES = 1 << 20

_BLOCK_SCHEMA = """
    doc_ids array<long>, lengths array<long>, packed binary, id array<long>, uses array<long>
"""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and write shards to the empty folder ``path``.

    Documents are range-partitioned and sorted by ``doc_id``, with one shard per partition. Spark
    chooses the partition count unless ``shards`` is given. Documents are tokenised once, and tokens
    are ranked by corpus-wide frequency. See ``token_shards`` for the format. Returns the manifest.

    Null text is treated as empty and produces only the end id. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if not folder.is_empty():
        raise FileExistsError(f"{folder.path} is not empty")
    ship_library(spark)
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    partitioned = select_id_and_text(docs).repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    blocks = _tokenize(
        partitioned.sortWithinPartitions(*sort_keys), tokenizer_path, end_id
    )
    blocks = checkpoint_dataframe(blocks.withColumn("shard", F.spark_partition_id()))

    ids_by_rank = _ids_by_frequency(blocks)
    folder.write_bytes(RANKS, ids_by_rank.tobytes())
    with Workspace(spark) as workspace:
        shard_stats = workspace.store(_write_shards(blocks, folder.path, ids_by_rank))
        sliced_stats = shard_stats.withColumn("_slice", F.expr("shard div 1024"))
        manifest = with_sum_before(
            sliced_stats, [], ["shard"], F.col("n_tokens"), "start"
        )
        manifest.drop("_slice").write.parquet(folder / MANIFEST)
    return spark.read.parquet(folder / MANIFEST)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each stored document.

    ``start`` is the global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    folder = Folder(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for block in read_shard(folder, entry["shard"]):
                offsets = lengths_to_offsets(block.lengths)
                ids = to_binary_array(block.token_ids, offsets)
                columns = [block.doc_ids, start + offsets[:-1], block.lengths, ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += offsets[-1]
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"shard {entry['shard']} does not have the tokens of the manifest"
                )

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    partitioned_by_shard = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return partitioned_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return one row per block: its documents, compressed ids and count (``uses``) per ``id``."""
    definition = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], BLOCK_TEXT_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], end_id)
                id_counts = np.bincount(ids)
                yield pa.record_batch(
                    {
                        "doc_ids": _to_single_list_array(batch["doc_id"][chunk]),
                        "lengths": _to_single_list_array(np.diff(offsets) + 1),
                        "packed": [_compress_ids(ids)],
                        "id": _to_single_list_array(np.flatnonzero(id_counts)),
                        "uses": _to_single_list_array(id_counts[id_counts > 0]),
                    }
                )

    return texts.mapInArrow(tokenize, _BLOCK_SCHEMA)


def _to_single_list_array(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress ids for storage until ranks are known: an item-size byte, then zstandard data."""
    downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
    return bytes([downcast_ids.itemsize]) + zstandard.compress(
        downcast_ids.tobytes(), 1
    )


def _decompress_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), f"u{packed[0]}")


def _ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Collect observed ids by descending frequency, then id. Vocabulary size bounds the result."""
    block_counts = blocks.selectExpr("inline(arrays_zip(id, uses))")
    totals = block_counts.groupBy("id").agg(F.expr("sum(uses) AS uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _write_shards(blocks: DataFrame, folder: str, ids_by_rank: np.ndarray) -> DataFrame:
    def unpack_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, TokenBlock]]:
        for batch in batches:
            for shard, doc_ids, lengths, packed in zip(*batch.columns):
                block = TokenBlock(
                    doc_ids.values,
                    lengths.values.to_numpy(),
                    _decompress_ids(packed.as_py()),
                )
                yield shard.as_py(), block

    def track_counts(
        group: Iterator[tuple[int, TokenBlock]], entry: dict
    ) -> Iterator[TokenBlock]:
        for _, block in group:
            entry["n_docs"] += len(block.lengths)
            entry["n_tokens"] += len(block.token_ids)
            yield block

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, group in groupby(unpack_blocks(batches), itemgetter(0)):
            entry = {"shard": np.int32(shard), "n_docs": 0, "n_tokens": 0}
            entry["n_bytes"] = write_shard(
                folder, shard, track_counts(group, entry), ids_by_rank
            )
            yield pa.RecordBatch.from_pylist([entry])

    entry_schema = "shard int, n_docs long, n_tokens long, n_bytes long"
    return blocks.select("shard", "doc_ids", "lengths", "packed").mapInArrow(
        write_partition, entry_schema
    )
