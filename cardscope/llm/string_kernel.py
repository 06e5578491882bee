"""A support vector machine over sliding text windows, using a gap-weighted subsequence kernel (Lodhi et al., 2002).

A window is a few consecutive words, including the spaces between and around them. Similarity is based on shared
four-character subsequences, with a decay for each skipped letter. This keeps ``idiiot`` and ``id iot`` close to
``idiot``, while ``go die`` differs from both of its words. The kernel is normalised by the square root of both lengths.

The SVM is trained in the space spanned by a few hundred landmark windows (the Nyström method; Williams and Seeger,
2001). Its decision function is a weighted sum of their kernels, which reduces to one weight per subsequence. Prefix
sums of these weights give the margins of all overlapping windows in time linear in the text length.
"""

import functools
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from cardscope.llm.arrays import lengths_to_offsets, run_indices

# Subsequence length and maximum number of skipped characters. Each skip multiplies the weight by a decay factor.
LENGTH, MAX_SKIPPED = 4, 2
LETTER_DECAY, SPACE_DECAY = 0.4, 1.0
# Maximum number of words per window, and of characters between its boundaries.
MAX_WORDS, MAX_INNER = 4, 24
# Words too long for a window are split into chunks of this many characters, each treated as a word.
PIECE = 8

_SPAN_LENGTHS = range(LENGTH - 1, LENGTH + MAX_SKIPPED)
_SPACE = ord(" ")
_WORDS_AT_ONCE = 4096
_MAX_LOOKUP_TABLE_SIZE = 1 << 22
_MAX_NEWTON_STEPS = 30


@functools.lru_cache(maxsize=1 << 13)
def subsequences(window: str) -> Counter[str]:
    """Return a window's weighted subsequence features. The kernel is the dot product of two windows' features."""
    features = Counter()
    for start in range(len(window)):
        for tail_indices in combinations(
            range(start + 1, min(start + _SPAN_LENGTHS.stop, len(window))), LENGTH - 1
        ):
            skipped = (
                window[i]
                for i in range(start + 1, tail_indices[-1])
                if i not in tail_indices
            )
            decay = math.prod(
                SPACE_DECAY if char == " " else LETTER_DECAY for char in skipped
            )
            features[
                "".join(window[i] for i in (start, *tail_indices))
            ] += decay / math.sqrt(len(window))
    return features


def split_into_windows(phrase: str) -> list[str]:
    """Return the phrase as one window if it fits; otherwise split by word, using overlapping windows for long words."""
    if len(phrase) <= MAX_INNER:
        return [f" {phrase} "]
    if " " in phrase:
        return [
            window for word in phrase.split(" ") for window in split_into_windows(word)
        ]
    return [
        f" {phrase} "[start : start + MAX_INNER + 1]
        for start in range(0, len(phrase) + 1 - MAX_INNER + PIECE, PIECE)
    ]


class SentenceBatch(NamedTuple):
    """Concatenated, space-padded texts. ``cuts`` holds the offsets where windows can start and end (inclusive)."""

    joined: str
    points: np.ndarray
    cuts: np.ndarray
    first_cuts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Build a batch from texts with single spaces between words. ``first_cuts`` ends with ``len(cuts)``."""
        joined = "".join(f" {text} " for text in texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(code_points == _SPACE)
        long_words = np.flatnonzero(np.diff(boundaries) > MAX_INNER + 1)
        split_counts = (np.diff(boundaries)[long_words] - 1) // PIECE
        insert_after = np.repeat(long_words, split_counts)
        boundaries = np.insert(
            boundaries,
            insert_after + 1,
            boundaries[insert_after]
            + PIECE * run_indices(np.ones_like(split_counts), split_counts),
        )
        return cls(
            joined,
            code_points,
            boundaries,
            np.searchsorted(
                boundaries, lengths_to_offsets([len(text) + 2 for text in texts])
            ),
        )


class _KeyIndexer:
    """Map known keys to one-based indices and unknown keys to 0. Uses a dense lookup table unless keys are too large."""

    def __init__(self, keys: Sequence[int]):
        self._index = pd.Index(keys, dtype=np.int64)
        size = max(keys, default=0) + 2
        self._table = (
            self._index.get_indexer(np.arange(size)) + 1
            if size <= _MAX_LOOKUP_TABLE_SIZE
            else None
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return (
            self._index.get_indexer(keys) + 1
            if self._table is None
            else self._table.take(keys, mode="clip")
        )


class _WeightTrie:
    """A trie of subsequence weights, with a unique integer code for each character."""

    def __init__(self, weights: dict[str, float]):
        codes = {
            char: code for code, char in enumerate(sorted(set("".join(weights))), 1)
        }
        self._codes = _KeyIndexer(list(map(ord, codes)))
        self._letters = len(codes) + 1
        self._levels = []
        prefix_ids = codes
        for length in range(2, LENGTH + 1):
            prefixes = sorted({subseq[:length] for subseq in weights})
            self._levels.append(
                _KeyIndexer(
                    [
                        prefix_ids[prefix[:-1]] * self._letters + codes[prefix[-1]]
                        for prefix in prefixes
                    ]
                )
            )
            prefix_ids = {
                prefix: prefix_id for prefix_id, prefix in enumerate(prefixes, 1)
            }
        self._weights = np.array([0, *map(weights.get, prefix_ids)], np.float32)

    def by_span(self, code_points: np.ndarray) -> dict[int, np.ndarray]:
        """Sum the decayed weights of subsequences starting at each position, keyed by the offset of their last character."""
        padded = np.pad(code_points.astype(np.int64), (0, _SPAN_LENGTHS.stop))
        size = len(code_points)
        codes = self._codes(padded)
        decays = np.where(padded == _SPACE, SPACE_DECAY, LETTER_DECAY).astype(
            np.float32
        )
        totals = {span: np.zeros(size, np.float32) for span in _SPAN_LENGTHS}

        def extend_prefixes(
            prefix_ids: np.ndarray,
            length: int,
            last_offset: int,
            decay: np.ndarray | float,
        ) -> None:
            base_keys = prefix_ids * self._letters
            for next_offset in range(last_offset + 1, length + MAX_SKIPPED + 1):
                if next_offset > last_offset + 1:
                    decay = decay * decays[next_offset - 1 :][:size]
                child_ids = self._levels[length - 1](
                    base_keys + codes[next_offset:][:size]
                )
                if length + 1 < LENGTH:
                    extend_prefixes(child_ids, length + 1, next_offset, decay)
                else:
                    totals[next_offset] += self._weights.take(child_ids) * decay

        extend_prefixes(codes[:size], 1, 0, 1.0)
        return totals


class Landmarks:
    """The landmark windows that span the Nyström feature space."""

    def __init__(self, windows: Sequence[str]):
        self.windows = windows
        self._row_of = {
            subseq: row
            for row, subseq in enumerate(
                sorted(set().union(*map(subsequences, windows)))
            )
        }
        self._features = np.zeros((len(self._row_of), len(windows)), np.float32)
        for column, window in enumerate(windows):
            rows, values = self._held(window)
            self._features[rows, column] = values
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(windows))
        above_tolerance = eigenvalues > 1e-4
        self.whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def _held(self, window: str) -> tuple[list[int], np.ndarray]:
        values_by_row = {
            self._row_of[subseq]: value
            for subseq, value in subsequences(window).items()
            if subseq in self._row_of
        }
        return list(values_by_row), np.fromiter(values_by_row.values(), np.float32)

    def kernel(self, windows: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``windows`` and the landmarks."""
        return np.array(
            [
                values @ self._features[rows]
                for rows, values in map(self._held, windows)
            ],
            float,
        )

    def embed(self, windows: Sequence[str]) -> np.ndarray:
        """Return embeddings whose dot products approximate the kernel."""
        return self.kernel(windows) @ self.whitening

    def fold(self, coefficients: np.ndarray) -> dict[str, float]:
        """Convert landmark kernel coefficients to one primal weight per subsequence."""
        return dict(
            zip(
                self._row_of,
                (self._features @ coefficients.astype(np.float32)).tolist(),
            )
        )


@dataclass(frozen=True)
class WindowSvm:
    """A kernel SVM. A window's margin is ``bias`` plus the weighted sum of its kernels with the ``landmarks``."""

    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float
    folded: _WeightTrie

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        windows: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Self:
        """Minimise the weighted squared hinge loss using Newton's method. ``labels`` must be 1 or -1."""
        features = np.column_stack([landmarks.embed(windows), np.ones(len(windows))])
        penalty = np.diag([*np.ones(features.shape[1] - 1), 1e-6])

        def compute_loss(params: np.ndarray) -> float:
            return (
                params @ penalty @ params
                + sample_weights @ np.maximum(0, 1 - labels * (features @ params)) ** 2
            )

        params = np.zeros(features.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            violates_margin = labels * (features @ params) < 1
            weighted_features = (
                features[violates_margin].T * sample_weights[violates_margin]
            )
            step = (
                np.linalg.solve(
                    weighted_features @ features[violates_margin] + penalty,
                    weighted_features @ labels[violates_margin],
                )
                - params
            )
            params = min(
                (params + step / 2**halvings for halvings in range(6)), key=compute_loss
            )
            if np.abs(step).max() < 1e-6:
                break
        coefficients = landmarks.whitening @ params[:-1]
        return cls(
            landmarks.windows,
            coefficients,
            float(params[-1]),
            _WeightTrie(landmarks.fold(coefficients)),
        )

    def _worst_from(
        self, code_points: np.ndarray, boundaries: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = {
            span: np.append(0, weights.cumsum(dtype=float))
            for span, weights in self.folded.by_span(code_points).items()
        }
        start_sums = {span: sums[boundaries] for span, sums in prefix_sums.items()}
        end_sums = {
            span: sums.take(boundaries - span + 1, mode="clip")
            for span, sums in prefix_sums.items()
        }
        margins = np.full((MAX_WORDS, len(boundaries)), -np.inf)
        for num_words in range(1, MAX_WORDS + 1):
            window_spans = boundaries[num_words:] - boundaries[:-num_words]
            total = sum(
                (end_sums[span][num_words:] - start_sums[span][:-num_words])
                * (window_spans >= span)
                for span in _SPAN_LENGTHS
            )
            is_valid_window = (window_spans <= MAX_INNER + 1) & (
                text_indices[num_words:] == text_indices[:-num_words]
            )
            margins[num_words - 1, :-num_words] = np.where(
                is_valid_window, self.bias + total / np.sqrt(window_spans + 1), -np.inf
            )
        # Round off floating-point error, which depends on the preceding texts in the batch.
        margins = margins.round(4)
        return margins.max(axis=0), margins.argmax(axis=0) + 1

    def worst_windows(self, sentences: SentenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin (-inf if none) and end boundary index of the top-scoring window starting at each boundary."""
        _, code_points, boundaries, text_offsets = sentences
        text_indices = np.repeat(
            np.arange(len(text_offsets) - 1), np.diff(text_offsets)
        )
        margins = np.empty(len(boundaries))
        end_indices = np.arange(len(boundaries))
        for offset in range(0, len(boundaries), _WORDS_AT_ONCE):
            chunk = slice(offset, offset + _WORDS_AT_ONCE)
            extended_chunk = slice(offset, offset + _WORDS_AT_ONCE + MAX_WORDS)
            start, last = boundaries[extended_chunk][[0, -1]]
            chunk_margins, word_counts = self._worst_from(
                code_points[start : last + 1],
                boundaries[extended_chunk] - start,
                text_indices[extended_chunk],
            )
            margins[chunk] = chunk_margins[:_WORDS_AT_ONCE]
            end_indices[chunk] += word_counts[:_WORDS_AT_ONCE]
        return margins, end_indices
