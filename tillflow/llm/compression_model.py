"""A text classifier that compares how well two zstandard dictionaries compress short windows.

Toxic words are sparse in otherwise non-toxic text. In a long window their signal is lost in the
noise, so each window is a single word. A window is *flagged* if its compressed size is small under
the toxic dictionary, and smaller than under the non-toxic one. Both thresholds, and the logistic
regression that maps flagged windows to a score, are calibrated on held-out texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillflow.llm.ragged import lengths_to_offsets, concat_ranges, find_run_offsets
from tillflow.llm.words import decode_texts

WINDOW = re.compile(r"\w{1,24}")

DICTIONARY_BYTES = 1 << 15
NUM_FOLDS = 3

# Candidate thresholds for the calibration grid search, in bytes.
MIN_GAIN_THRESHOLDS = range(1, 7)
MAX_COST_THRESHOLDS = (1, 2, 3, 4, 5, 7, 99)

# Flagged windows are also counted per segment of this many windows, to detect one toxic paragraph.
SEGMENT_LENGTH = 200

# Prefix lengths for approximate stemming. Windows with the same prefix share their class counts.
STEM_LENGTHS = (5, 6, 7, None)

# Inputs are padded because the compressor skips match search on trailing bytes and on tiny inputs.
_PADDING = bytes(24)


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded windows for a batch of texts; ``numbers`` indexes into ``distinct``."""

    distinct: list[str]
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Tokenize texts, deduplicating words in Arrow so Python processes each only once."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        words = pc.dictionary_encode(tokens.flatten())
        word_windows = [
            WINDOW.findall(word.lower()) for word in decode_texts(words.dictionary)
        ]
        flat = pa.array(
            [window for windows in word_windows for window in windows], pa.string()
        )
        windows = pc.dictionary_encode(flat)
        word_offsets = lengths_to_offsets(list(map(len, word_windows)))
        word_ids = words.indices.to_numpy()
        counts = np.diff(word_offsets)[word_ids]
        window_ids = windows.indices.to_numpy()[
            concat_ranges(word_offsets[word_ids], counts)
        ]
        offsets = lengths_to_offsets(counts)[tokens.offsets.to_numpy()]
        return cls(
            windows.dictionary.to_numpy(zero_copy_only=False).tolist(),
            window_ids,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def framed(self) -> np.ndarray:
        return np.array(
            [_add_boundary_markers(window) for window in self.distinct], object
        )

    @cached_property
    def stems(self) -> list[np.ndarray]:
        """The stem ID of each distinct window, as one array per stem length."""
        distinct = pa.array(self.distinct, pa.string())
        prefixes = (
            pc.utf8_slice_codeunits(distinct, 0, length) for length in STEM_LENGTHS
        )
        return [pc.dictionary_encode(stems).indices.to_numpy() for stems in prefixes]

    def features(self, flagged: np.ndarray) -> np.ndarray:
        """Return each text's flagged-window density, peak count per segment, and intercept term."""
        positions = np.flatnonzero(flagged[self.numbers])
        text_ids = np.searchsorted(self.bounds, positions, "right") - 1
        segment_ends = np.searchsorted(
            positions, np.minimum(positions + SEGMENT_LENGTH, self.bounds[text_ids + 1])
        )
        peak = np.zeros(len(self.counts))
        np.maximum.at(peak, text_ids, segment_ends - np.arange(len(positions)))
        density = np.bincount(text_ids, minlength=len(peak)) / (
            self.counts + SEGMENT_LENGTH / 10
        )
        return np.column_stack(
            [np.sqrt(100 * density), np.log1p(peak), np.ones_like(peak)]
        )


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, windows: Windows, labels: np.ndarray, train_mask: np.ndarray
    ) -> "Dictionaries":
        """Train on ``train_mask``: whole non-toxic texts, and informative windows of toxic ones."""
        texts = np.split(windows.numbers, windows.bounds[1:-1])
        non_toxic_samples = [texts[i] for i in np.flatnonzero(train_mask & ~labels)]
        toxic_samples = _select_informative_windows(windows, labels, train_mask)
        return cls(
            _train_dictionary(windows.framed, toxic_samples),
            _train_dictionary(windows.framed, non_toxic_samples),
        )

    def costs_and_gains(
        self, windows: Sequence[str], max_cost: int = MAX_COST_THRESHOLDS[-1]
    ):
        """Return each window's size under the toxic dictionary, and the bytes saved over the other.

        Where the cost exceeds ``max_cost``, the second compression is skipped and the gain is 0.
        """
        costs = _compressed_lengths(self.toxic, windows)
        candidates = np.flatnonzero(costs <= max_cost)
        gains = np.zeros_like(costs)
        non_toxic_costs = _compressed_lengths(
            self.ordinary, [windows[i] for i in candidates]
        )
        gains[candidates] = non_toxic_costs - costs[candidates]
        return costs, gains


@dataclass(frozen=True)
class CompressionModel:
    """A toxicity classifier with two bounded dictionaries, thresholds and logistic weights."""

    dictionaries: Dictionaries
    most_cost: int
    least_gain: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, sample_weight: np.ndarray
    ) -> "CompressionModel":
        """Fit to labelled texts. ``sample_weight`` corrects for unequal class sampling rates."""
        windows = Windows.of(texts)
        fold_ids = np.arange(len(labels)) % NUM_FOLDS
        thresholds = list(product(MAX_COST_THRESHOLDS, MIN_GAIN_THRESHOLDS))
        features = np.zeros((len(thresholds), len(labels), 3))
        for val_mask in (fold_ids == fold for fold in range(NUM_FOLDS)):
            val_windows = Windows.of(texts.filter(val_mask))
            dictionaries = Dictionaries.train(windows, labels, ~val_mask)
            costs, gains = dictionaries.costs_and_gains(val_windows.distinct)
            for matrix, (max_cost, min_gain) in zip(features, thresholds):
                matrix[val_mask] = val_windows.features(
                    (costs <= max_cost) & (gains >= min_gain)
                )
        fits = [
            _fit_logistic_regression(matrix, labels, sample_weight)
            for matrix in features
        ]
        best = int(np.argmin([loss for loss, _ in fits]))
        return cls(
            Dictionaries.train(windows, labels, fold_ids >= 0),
            *thresholds[best],
            fits[best][1]
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        windows = Windows.of(texts)
        _, gains = self.dictionaries.costs_and_gains(windows.distinct, self.most_cost)
        return _sigmoid(windows.features(gains >= self.least_gain) @ self.weights)


def _select_informative_windows(
    windows: Windows, labels: np.ndarray, train_mask: np.ndarray
) -> list[np.ndarray]:
    """Return the windows of each toxic text that are most predictive of its label.

    Labels apply to whole texts, in which nearly all words are non-toxic. Each window is scored by
    the odds ratio of its stem between the classes, smoothed to discount rare stems.
    """
    text_ids = np.repeat(np.arange(len(labels)), windows.counts)
    pairs = np.sort((text_ids << 32 | windows.numbers)[train_mask[text_ids]])
    text_ids, window_ids = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 1 << 32)
    is_toxic = labels[text_ids]
    prior_odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
    scores = np.zeros(len(window_ids))
    for stem_ids in (stems[window_ids] for stems in windows.stems):
        n_toxic = np.bincount(stem_ids, is_toxic)
        n_non_toxic = np.bincount(stem_ids, ~is_toxic)
        scores = np.maximum(
            scores, ((n_toxic - 1) / prior_odds / (n_non_toxic + 1))[stem_ids]
        )
    order = np.flatnonzero(is_toxic & (scores >= 4))
    order = order[np.lexsort((-scores[order], text_ids[order]))]
    ranked = (
        np.split(order, find_run_offsets(text_ids[order])[1:-1]) if len(order) else []
    )
    return [
        window_ids[group[: 2 + windows.counts[text_ids[group[0]]] // SEGMENT_LENGTH]]
        for group in ranked
    ]


def _add_boundary_markers(window: str) -> bytes:
    """Delimit a window so that a full match compresses clearly better than a partial match."""
    return b"<<%b>>" % window.encode()


def _train_dictionary(
    delimited_windows: np.ndarray, samples: list[np.ndarray]
) -> bytes:
    """Train a dictionary on arrays of window IDs and return its content.

    The trainer may truncate a window, so the most frequent ones are appended in full.
    """
    try:
        contents = [
            b"".join(delimited_windows[sample]) for sample in samples if len(sample)
        ]
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES // 4, contents, k=64, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, but those fit into the dictionary verbatim.
        trained = _add_boundary_markers("")
    counts = np.bincount(np.concatenate([np.empty(0, int), *samples]))
    by_frequency = b"".join(
        delimited_windows[np.argsort(counts, kind="stable")[np.sum(counts == 0) :]]
    )
    return trained + by_frequency[len(trained) - DICTIONARY_BYTES :]


def _compressed_lengths(dictionary: bytes, windows: Sequence[str]) -> np.ndarray:
    """Return each window's compressed size in bytes, excluding frame and padding overhead.

    The dictionary is loaded as raw content, since two sets of entropy tables would only add noise.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=6,
        min_match=5,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    lengths = [
        len(compress(_add_boundary_markers(window) + _PADDING)) for window in windows
    ]
    return np.array(lengths, np.int64) - len(compress(_PADDING))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features, labels, sample_weight, ridge=0.1
) -> tuple[float, np.ndarray]:
    """Fit with Newton's method and return the loss and weights. The prior favours non-toxic."""
    prior = np.array([0.0] * (features.shape[1] - 1) + [-2.0])

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (features @ weights)
        return sample_weight @ np.logaddexp(0, -margins) + ridge / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - labels)) + ridge * (
            weights - prior
        )
        hessian = (features.T * (sample_weight * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.3, 0.1, 0.01)), key=loss
        )
    return loss(weights), weights
