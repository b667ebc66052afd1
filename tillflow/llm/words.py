"""Split text into words, as a column expression or as vectorised hashes over an Arrow batch."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.ragged import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    chunk_by_size,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text per chunk, sized so that intermediate arrays fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 19

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def chunk_texts(
    texts: pa.Array, target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes each. An oversized text gets its own slice."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``target_bytes`` bytes of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], target_bytes)
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    contents = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [content.decode(errors="replace") for content in contents]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes all their bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class HashedWords:
    """Flattened word hashes for a batch of texts, with ASCII letters lower-cased before hashing.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``. ``starts`` and ``ends`` are
    UTF-8 byte offsets relative to the text containing the word.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, text_offsets)
        hashes = _hash_spans(_LOWER_CASE.take(data), starts, ends - starts)
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        return cls(hashes, bounds, starts - text_starts, ends - text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of_text(self, index: int) -> slice:
        return slice(self.bounds[index], self.bounds[index + 1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        combined = self.hashes.copy()
        for shift in range(1, min(n, len(combined))):
            head = combined[:-shift]
            np.copyto(
                head,
                head * _GOLDEN_GAMMA + self.hashes[shift:],
                where=remaining[:-shift] > shift,
            )
        return mix64(combined)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks, salting each block with the number of bytes remaining."""
    windows = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = windows[offsets] & BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_tail_blocks)
    block_offsets = concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks) << 3
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes
