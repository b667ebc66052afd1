"""Approximate matching of reference texts (*items*) using the q-gram lemma.

If a window of n characters matches with at most k edits, n + 1 - q (k + 1) of its q-grams are
preserved, and they lie on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are
therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only bands
that reach this threshold are aligned. The filter has no false negatives.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillflow.llm.ragged import (
    lengths_to_offsets,
    sliding_uint64,
    chunk_by_size,
    concat_ranges,
)

Q = 8

_SPACE, _BORDER = 32, 0
_LOW_32_BITS_MASK = (1 << 32) - 1
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class QGramMatchConfig:
    """Match criteria: ``window`` characters of an item, with an edit rate up to ``error_rate``.

    By default a window starts at every character; a ``stride`` above 1 misses some short excerpts.
    An item shorter than ``window`` forms a single window, and items shorter than ``least_chars``
    are skipped as too generic. All lengths refer to normalised text.
    """

    window: int = 80
    error_rate: float = 0.09
    stride: int = 1
    least_chars: int = 24

    def __post_init__(self):
        if not Q <= self.least_chars <= self.window:
            raise ValueError(f"least_chars must lie between {Q} and the window")

    def edits(self, length):
        """Return the maximum edit distance, capped so that at least one q-gram stays intact."""
        return np.minimum(np.int64(length * self.error_rate), length // Q - 1)

    def shared_grams(self, length):
        return length + 1 - Q * (self.edits(length) + 1)

    @property
    def band_bits(self) -> int:
        """Log2 of the band width in diagonals. Band overlap exceeds the maximum edit distance."""
        return int(self.edits(self.window)).bit_length() + 1


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a code point lookup: letters, marks and digits to lowercase, all else to a space."""
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
            for char in map(chr, range(sys.maxunicode + 1))
        ],
        np.uint32,
    )


class NormalisedTexts:
    """Lowercased texts with each run of whitespace and punctuation collapsed to one space.

    The texts are concatenated in ``codes``, separated by padding too wide for a match to span.
    """

    def __init__(self, texts: Sequence[str], padding: int):
        separator = " " * padding
        raw_codes = np.frombuffer(
            separator.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self._raw_starts = (
            lengths_to_offsets([len(text) + padding for text in texts]) + padding
        )
        normalised = _build_normalisation_table().take(raw_codes)
        normalised[(self._raw_starts[:, None] - np.arange(1, padding + 1)).ravel()] = (
            _BORDER
        )
        keep_mask = normalised != _SPACE
        keep_mask[1:] |= normalised[:-1] > _SPACE
        self._raw_places = np.flatnonzero(keep_mask)
        self.codes = normalised[self._raw_places]
        offsets = np.searchsorted(self._raw_places, self._raw_starts)
        self.starts = offsets[:-1]
        ends = offsets[1:] - padding
        self.lengths = ends - (self.codes[ends - 1] == _SPACE) - self.starts

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def original_offsets(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions to code point offsets in the original texts, clamping if out of range."""
        starts = self.starts[text_indices]
        clamped = np.clip(positions, starts, starts + self.lengths[text_indices] - 1)
        return self._raw_places[clamped] - self._raw_starts[text_indices]

    def gram_buckets(self, bits: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add candidates to verify."""
        qgrams = sliding_uint64((self.codes + 151 * (self.codes >> 8)).astype(np.uint8))
        return (qgrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(
            np.int64
        )


class QGramIndex:
    """Inverted q-gram index over a list of items and their sliding windows."""

    def __init__(
        self, items: Sequence[str], config: QGramMatchConfig = QGramMatchConfig()
    ):
        self.rule = config
        self._border = 1 << config.band_bits
        normalised = NormalisedTexts(items, self._border)
        self._codes = normalised.codes
        self.lengths = normalised.lengths
        eligible_items = np.flatnonzero(normalised.lengths >= config.least_chars)
        starts = normalised.starts[eligible_items]
        lengths = normalised.lengths[eligible_items]
        sizes = np.minimum(lengths, config.window)

        n_windows = -((sizes - lengths) // config.stride) + 1
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * config.stride
        self._window_item = np.int32(np.repeat(eligible_items, n_windows))
        self._window_offset = np.int32(
            np.minimum(offsets, np.repeat(lengths - sizes, n_windows))
        )
        self._window_start = np.int32(
            np.repeat(starts, n_windows) + self._window_offset
        )
        self._window_end = np.int32(self._window_start + np.repeat(sizes, n_windows))

        positions = concat_ranges(starts, lengths - Q + 1)
        self._bits = (8 * len(positions) + 1).bit_length()
        buckets = normalised.gram_buckets(self._bits)[positions]
        counts = np.bincount(buckets, minlength=1 << self._bits)
        self._is_filled = counts > 0
        self._bucket_bounds = lengths_to_offsets(counts).astype(np.int32)
        self._places = positions[np.argsort(buckets, kind="stable")].astype(np.int32)
        self._more_needed = np.zeros(len(self._codes), np.int32)
        self._more_needed[positions] = np.repeat(
            config.shared_grams(sizes) - 1, lengths - Q + 1
        )

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return the matching windows as a sorted array with seven columns.

        The columns are text index, item index, match start and end (code point offsets in the
        text), window start and end (offsets in the normalised item), and edit distance.
        """
        normalised = NormalisedTexts(texts, self._border)
        matches = [np.empty((0, 7), np.int64)]
        for regions in self._dense_regions(normalised):
            for i in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._verify(normalised, regions[i : i + _ALIGNMENT_BATCH_SIZE])
                )
        return np.unique(np.concatenate(matches), axis=0)

    def _dense_regions(self, normalised: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield regions that reach the q-gram threshold, as ``first diagonal << 32 | window``."""
        buckets = normalised.gram_buckets(self._bits)
        text_positions = np.flatnonzero(self._is_filled[buckets])
        buckets = buckets[text_positions]
        bucket_starts = self._bucket_bounds[buckets]
        hit_counts = self._bucket_bounds[buckets + 1] - bucket_starts
        for chunk in chunk_by_size(hit_counts, _HITS_AT_ONCE):
            overlap_end = (
                text_positions[chunk.stop - 1] + self.rule.window + self._border
            )
            chunk = slice(chunk.start, np.searchsorted(text_positions, overlap_end))
            item_positions = self._places[
                concat_ranges(bucket_starts[chunk], hit_counts[chunk])
            ]
            diagonals = (
                np.repeat(text_positions[chunk], hit_counts[chunk]) - item_positions
            )
            for shift in (0, self._border // 2):
                bands = ((diagonals + shift) & -self._border) - shift
                yield self._dense_windows(np.sort(bands << 32 | item_positions))

    def _dense_windows(self, hits: np.ndarray) -> np.ndarray:
        """Find windows with enough hits in a band, given sorted ``band << 32 | position`` hits."""
        last_indices = (
            np.arange(len(hits)) + self._more_needed[hits & _LOW_32_BITS_MASK]
        )
        spans = hits.take(last_indices, mode="clip") - hits
        candidates = np.flatnonzero(spans <= self.rule.window - Q)
        candidates = candidates[last_indices[candidates] < len(hits)]
        positions = hits[candidates] & _LOW_32_BITS_MASK
        bands = hits[candidates] - positions
        starts = bands + np.searchsorted(
            self._window_end, positions + spans[candidates] + Q
        )
        ends = bands + np.searchsorted(self._window_start, positions, "right")
        # Adjacent hits share most of their windows, so trim overlapping ranges to avoid duplicates.
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        return concat_ranges(starts, np.maximum(ends - starts, 0))

    def _verify(self, normalised: NormalisedTexts, regions: np.ndarray) -> np.ndarray:
        diagonals = regions >> 32
        windows = regions & _LOW_32_BITS_MASK
        starts = self._window_start[windows]
        ends = self._window_end[windows]
        sizes = ends - starts
        costs = banded_edit_distances(
            self._codes, starts, sizes, normalised.codes, diagonals, self._border
        )
        edit_distances = costs.min(axis=0)
        match_ends = ends + diagonals + costs.argmin(axis=0)
        is_match = edit_distances <= self.rule.edits(sizes)
        windows = windows[is_match]
        sizes = sizes[is_match]
        match_ends = match_ends[is_match]
        text_indices = normalised.text_at(match_ends - sizes // 2)
        return np.column_stack(
            [
                text_indices,
                self._window_item[windows],
                normalised.original_offsets(text_indices, match_ends - sizes),
                normalised.original_offsets(text_indices, match_ends - 1) + 1,
                self._window_offset[windows],
                self._window_offset[windows] + sizes,
                edit_distances[is_match],
            ]
        )


def banded_edit_distances(
    patterns, starts, sizes, text, diagonals, band_width: int
) -> np.ndarray:
    """Compute edit distances between slices of ``patterns`` and ``text``, one band per slice.

    Entry ``[d, i]`` is the minimum edit distance over alignments of slice ``i`` that start anywhere
    in its band and end on diagonal ``d``. Vectorised across slices, one character per iteration.
    """
    band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
    steps = np.arange(sizes.max() + band_width)[:, None]
    pattern_chars = patterns.take(starts + steps, mode="clip")
    text_chars = text.take(starts + diagonals + steps, mode="clip")
    costs = np.zeros((band_width, len(starts)), np.int32)
    for step in range(sizes.max()):
        next_costs = costs + (
            text_chars[step : step + band_width] != pattern_chars[step]
        )
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
        np.copyto(costs, next_costs, where=step < sizes)
    return costs
