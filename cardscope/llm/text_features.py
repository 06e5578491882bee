"""Text features for the quality classifier: summary metrics for labelling and hashed term frequencies for scoring.

Each property is computed once per distinct word in a chunk of texts, then summed over each text's words.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cardscope.llm.arrays import dictionary_encode_words, iter_text_chunks
from cardscope.runtime.workers import apply_arrow_udf

# Common stop words in English, Spanish, German and French.
STOP_WORDS = """
the of and to in a is that it for as with was on by
de la que el en y los del las un por con no se para
der die und den von zu das mit ist des ein im für
le les et une du est pas dans pour au sur
""".split()

TEXT_METRICS = (
    "words",
    "letters",
    "capitals",
    "symbols",
    "plain_words",
    "stutter",
    "distinct_pairs",
    "stop_words",
)

_CHUNK_BYTES = 6 << 20
_PLAIN_WORD_PATTERN = r"^\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*[.,;:!?]?$"


class _TokenizedChunk:
    """A chunk of texts tokenized into words. A text without words is represented by a single empty token."""

    def __init__(self, texts: pa.Array):
        self._words, word_ids, offsets = dictionary_encode_words(
            pc.ascii_trim_whitespace(texts)
        )
        self._word_of = word_ids.astype(np.int64)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._text_of = np.repeat(np.arange(len(texts)), self._sizes)
        self._previous = np.roll(self._word_of, 1)
        self._previous[self._starts] = len(self._words)
        self._repeats = self._word_of == self._previous

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, self._starts, dtype=np.float64)

    def _characters_but(self, exclude_pattern: str) -> np.ndarray:
        remaining_lengths = pc.utf8_length(
            pc.replace_substring_regex(self._words, exclude_pattern, "")
        )
        return self._per_text(remaining_lengths.to_numpy()[self._word_of])

    def _share_of_fresh(self, vocabulary_mask: pa.Array) -> np.ndarray:
        return (
            self._per_text(np.asarray(vocabulary_mask)[self._word_of] & ~self._repeats)
            / self._sizes
        )

    def measures(self) -> pa.Array:
        char_counts = self._per_text(
            pc.utf8_length(self._words).to_numpy()[self._word_of]
        )
        bigrams_by_text = np.split(
            self._previous * len(self._words) + self._word_of, self._starts[1:]
        )
        columns = [
            np.where(char_counts > 0, self._sizes, 0.0),
            self._characters_but(r"\P{L}+") / char_counts.clip(min=1),
            1
            - self._characters_but(r"\p{Lu}+").clip(min=char_counts == 0)
            / char_counts.clip(min=1),
            (char_counts - self._characters_but(r"[#*$%&|<>!^~_=\\]+")) / self._sizes,
            self._share_of_fresh(
                pc.match_substring_regex(self._words, _PLAIN_WORD_PATTERN)
            ),
            self._per_text(self._repeats) / self._sizes,
            np.array(
                [
                    1 + np.count_nonzero(np.diff(np.sort(bigrams)))
                    for bigrams in bigrams_by_text
                ]
            )
            / self._sizes,
            self._share_of_fresh(pc.is_in(self._words, pa.array(STOP_WORDS))),
        ]
        return pa.StructArray.from_arrays(columns, TEXT_METRICS)

    def _buckets(self, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each word and its shape. Consecutive repeats of a word use shape bucket 0."""

        def hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
            encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            return np.array([zlib.crc32(term, seed) for term in encoded]) % num_buckets

        partial_shapes = pc.replace_substring_regex(
            self._words, r"[\p{Ll}\p{Lo}\p{M}]+", "a"
        )
        shapes = pc.dictionary_encode(
            pc.replace_substring_regex(partial_shapes, r"\p{Lu}+", "A")
        )
        shape_buckets = hash_terms(shapes.dictionary, 1)[shapes.indices.to_numpy()]
        return hash_terms(self._words, 0)[self._word_of], np.where(
            self._repeats, 0, shape_buckets[self._word_of]
        )

    def term_shares(self, num_buckets: int) -> pa.Array:
        flat_indices, counts = np.unique(
            self._text_of * num_buckets + np.stack(self._buckets(num_buckets)),
            return_counts=True,
        )
        text_indices, bucket_indices = np.divmod(flat_indices, num_buckets)
        offsets = np.searchsorted(text_indices, np.arange(len(self._sizes) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (bucket_indices, counts / self._sizes[text_indices])
        ]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "shares"])

    def weighted_terms(self, weights: np.ndarray) -> pa.Array:
        word_buckets, shape_buckets = self._buckets(len(weights))
        return pa.array(
            self._per_text(weights[word_buckets] + weights[shape_buckets]) / self._sizes
        )


def _chunked_arrow_column(
    feature_fn: Callable[[_TokenizedChunk], pa.Array], result_type: str, text: Column
) -> Column:
    def text_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                feature_fn(_TokenizedChunk(chunk))
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    return apply_arrow_udf(text_features, result_type, text)


def measures(text: Column) -> Column:
    """Return a struct of ``TEXT_METRICS``: the word count and per-word ratios (per-character for letters and capitals)."""
    return _chunked_arrow_column(
        _TokenizedChunk.measures,
        ", ".join(f"{name} double" for name in TEXT_METRICS),
        text,
    )


def term_shares(text: Column, num_buckets: int) -> Column:
    """Return the sorted hash ``buckets`` of words and word shapes, with their counts divided by word count as ``shares``.

    For example, the shape of ``Hello,`` is ``Aa,``.
    """
    return _chunked_arrow_column(
        lambda chunk: chunk.term_shares(num_buckets),
        "buckets array<bigint>, shares array<double>",
        text,
    )


def weighted_terms(text: Column, weights: np.ndarray) -> Column:
    """Compute the dot product of ``term_shares`` and the per-bucket ``weights``."""
    return _chunked_arrow_column(
        lambda chunk: chunk.weighted_terms(weights), "double", text
    )
