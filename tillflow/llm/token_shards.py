"""The token shard file format. A training loop needs only this module, NumPy and PyArrow.

A dataset is a folder with the following entries. All numbers are little-endian.

``ranks.u32``
    Token ids by descending frequency. Shards store a token's index in this list, its *rank*, so the
    256 most frequent tokens take one byte.
``shard-NNNNNN.svb``
    Blocks of documents in ascending id order. Each block starts with a header: the magic bytes
    ``SVB1``, document count (uint32), token count (uint64) and data size in bytes (uint64). Next is
    one record per document: its id (int64), id validity flag (uint8) and token count (uint32).
    The ranks follow, encoded as Stream VByte control bytes and then data bytes.
``manifest``
    A Parquet table with one row per shard. It is written last and marks the dataset as complete.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillflow.llm import stream_vbyte

RANKS, MANIFEST = "ranks.u32", "manifest"

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])


@dataclass(frozen=True)
class TokenBlock:
    """The ids, token counts and concatenated token ids of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    token_ids: np.ndarray


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.svb"


def write_shard(
    folder: str, shard_id: int, blocks: Iterable[TokenBlock], ids_by_rank: np.ndarray
) -> int:
    """Write a shard and return its size in bytes. A retry overwrites it with an identical file."""
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    filesystem, root = _resolve_filesystem(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as out:
        for block in blocks:
            documents = np.zeros(len(block.lengths), _DOCUMENT_DTYPE)
            documents["doc_id"] = block.doc_ids.fill_null(0).to_numpy()
            documents["has_id"] = block.doc_ids.is_valid().to_numpy(
                zero_copy_only=False
            )
            documents["tokens"] = block.lengths
            control, data = stream_vbyte.encode(ranks_by_id.take(block.token_ids))
            header = _HEADER.pack(
                _MAGIC, len(documents), len(block.token_ids), len(data)
            )
            out.writelines([header, documents.tobytes(), control, data])
        size = out.tell()
    filesystem.move(temp_path, f"{root}/{shard_name(shard_id)}")
    return size


def read_shard(folder: str, shard_id: int) -> Iterator[TokenBlock]:
    """Yield a shard's blocks with their original token ids. Raises ValueError if it is corrupt."""
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{root}/{RANKS}") as source:
        ids_by_rank = np.frombuffer(source.read(), "<u4")
    with filesystem.open_input_file(f"{root}/{shard_name(shard_id)}") as source:
        while header := source.read(_HEADER.size):
            if len(header) < _HEADER.size or not header.startswith(_MAGIC):
                raise ValueError(f"{shard_name(shard_id)} has a broken block header")
            _, n_docs, n_tokens, data_size = _HEADER.unpack(header)
            documents = np.frombuffer(
                source.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE, n_docs
            )
            control = source.read(stream_vbyte.control_size(n_tokens))
            ranks = stream_vbyte.decode(control, source.read(data_size), n_tokens)
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            yield TokenBlock(
                doc_ids, documents["tokens"].astype(np.int64), ids_by_rank.take(ranks)
            )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder path, which is not URL-encoded, to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )
