"""Encode Arrow batches of text with the tokenizers library.

Byte-level BPE never merges across pre-token boundaries. Texts are therefore split into segments at
guaranteed boundaries, each distinct segment is encoded once, and NumPy concatenates the ids. The
result matches encoding whole texts, at a fraction of the cost. The library's overhead per text is
about the cost of encoding a word, so uncached segments are joined before encoding, again only at
guaranteed boundaries. Other tokenizer types encode whole texts.
"""

import json
import string
from array import array
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillflow.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
)
from tillflow.llm.words import BYTE_PREFIX_MASKS, decode_texts, mix64

# Each worker caches short segments in a fixed-size hash table: about 50 MB including their ids.
SLOT_BITS = 20
REMEMBERED_IDS = 4_000_000
_KEY_WORDS = 3

# Maximum number of segments joined into one input, as the library is slower on long texts.
JOINED_PIECES = 64

_OTHER, _LETTER, _SIGN, _SPACE, _BREAK, _NO_SPACE = range(6)
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[0x21:0x7F] = _SIGN
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS_TABLE[0x20], _BYTE_CLASS_TABLE[0x09:0x0E] = _SPACE, _BREAK
# These UTF-8 lead bytes never begin a whitespace character.
_BYTE_CLASS_TABLE[0xC3:0xE1] = _BYTE_CLASS_TABLE[0xE4:0xF5] = _NO_SPACE


class TextEncoder:
    """A caching encoder built from a tokenizer's JSON definition.

    Special tokens are never added, and are encoded as ordinary text if they appear in the input.
    Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _is_plain_byte_level(config)
        self._token_bytes = _token_bytes(config["model"]) if self._may_cut else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary = _find_safe_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        packed_spans = self._look_up(data, segment_offsets)
        counts = packed_spans & 0xFFFFFFFF
        ids = self._ids.take(concat_ranges(packed_spans >> 32, counts))
        if self._used > REMEMBERED_IDS:
            self._forget()
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        """Reset the cache. A slot holds a segment's key and its id span, ``start << 32 | count``."""
        self._slots = np.zeros((1 << SLOT_BITS, _KEY_WORDS + 1), np.uint64)
        self._ids, self._used = np.empty(0, np.uint32), 0

    def _look_up(self, data: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
        """Return each segment's packed span in the id buffer, encoding cache misses first."""
        lengths = np.diff(segment_offsets)
        keys = _keys(data, segment_offsets[:-1], lengths)
        slots = (mix64(keys[0] + mix64(keys[1] + 3 * keys[2])) >> 64 - SLOT_BITS).view(
            "i8"
        )
        entries = self._slots.take(slots, axis=0)
        is_cacheable = lengths < 8 * _KEY_WORDS
        misses = np.flatnonzero(~is_cacheable | (entries.T[:-1] != keys).any(axis=0))
        segments = pc.dictionary_encode(
            to_binary_array(data, segment_offsets).take(misses)
        )
        entries[misses, :-1] = keys.T[misses]
        entries[misses, -1] = self._add(segments.dictionary)[
            segments.indices.to_numpy()
        ]
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = entries[cacheable_misses]
        return entries[:, -1].astype(np.int64)

    def _add(self, segments: pa.Array) -> np.ndarray:
        encode = self._encode_each if self._token_bytes is None else self._encode_joined
        ids, offsets = encode(segments)
        offsets += self._used
        self._used = offsets[-1]
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(self._used, np.uint32)])
        self._ids[offsets[0] : offsets[-1]] = ids
        return offsets[:-1] << 32 | np.diff(offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), array("q")
        for batch in batched(decode_texts(texts), 16):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                counts.append(len(encoding))
        return np.asarray(ids), lengths_to_offsets(counts)

    def _encode_joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but join segments and recover offsets from token byte lengths."""
        data, offsets = flatten_bytes(_as_utf8(segments))
        must_split = ~_find_safe_boundaries(data, offsets)[offsets]
        must_split[::JOINED_PIECES] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[must_split]))
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), offsets
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return one encoder per worker, so that its tasks share the segment cache."""
    return TextEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _token_bytes(model: dict) -> np.ndarray | None:
    """Return the byte length of each token in a byte-level model, or None if it is not fixed."""
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        model.get("type") != "BPE"
        or has_affixes
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


def _as_utf8(segments: pa.Array) -> pa.Array:
    """Convert segments to the strings the tokenizer sees, replacing invalid UTF-8 with U+FFFD."""
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(decode_texts(segments))


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each segment's leading bytes into a cache key, one column of uint64 words per segment.

    For short segments, the last word also stores the length.
    """
    windows = sliding_uint64(data)
    keys = np.zeros((_KEY_WORDS, len(starts)), np.uint64)
    for offset, key_word in zip(range(0, 8 * _KEY_WORDS, 8), keys):
        indices = np.flatnonzero(lengths > offset)
        n_bytes = np.minimum(lengths[indices] - offset, 8)
        key_word[indices] = (
            windows[starts[indices] + offset] & BYTE_PREFIX_MASKS[n_bytes]
        )
    keys[-1] |= lengths.astype(np.uint64) << 56
    return keys


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions that are pre-token boundaries regardless of wider context.

    A boundary is guaranteed between an ASCII letter and a following ASCII digit or punctuation
    mark, between any of these and following whitespace, and before a word's leading space. The last
    byte before each of ``offsets`` is never marked, as it cannot be a leading space.
    """
    byte_classes = np.append(_BYTE_CLASS_TABLE.take(data), np.uint8(_OTHER))
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (previous == _LETTER) & (current == _SIGN)
        | ((previous == _LETTER) | (previous == _SIGN))
        & ((current == _SPACE) | (current == _BREAK))
        | (current == _SPACE)
        & ((following == _LETTER) | (following == _SIGN) | (following == _NO_SPACE))
    )
    is_boundary[np.maximum(offsets - 1, 0)] = False
    return is_boundary
