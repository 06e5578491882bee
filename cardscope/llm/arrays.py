"""Helpers for the ragged NumPy and Arrow arrays that tasks work on."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts when runs of these lengths are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the runs ``[start, start + length)``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """One list per run of values."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts, followed by the total. Nothing is copied."""
    wide = texts.cast(pa.large_binary())
    _, offsets, content = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[wide.offset :][: len(wide) + 1]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The texts that lie between consecutive offsets in these UTF-8 bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Consecutive whole texts, about ``chunk_bytes`` at a time, with empty texts for nulls."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for first, end in pairwise([0, *cuts, len(texts)]):
        yield texts.slice(first, end - first)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each word's index among them, and each text's offset.

    White space at either end of a text yields an empty word, and so does an empty text.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(words.flatten())
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
