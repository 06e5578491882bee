"""Tokenize text into token ids within a Spark task."""

import functools
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardscope.llm.arrays import (
    dictionary_encode_words,
    lengths_to_offsets,
    run_indices,
    iter_text_chunks,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 12 << 20
_ENCODE_BYTES = 4 << 10
_CACHED_WORDS = 1 << 20
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_PROBE_TEXT = " It's  two\twords,\n\nCafé 12 -- (done). "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``TOKENIZER_DIR``). Executors must have access to it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flat token ids into one binary value per sequence."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, pa.int32()
    )
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an unsliced ``pack_token_ids`` array into flat ids and offsets. The last offset is the total id count."""
    _, byte_offsets, data = values.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int32, len(values) + 1)
        // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(data, TOKEN_ID_DTYPE, offsets[-1]), offsets


def _encode_texts(
    encode_fn: Callable[[str], list[int]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for chunk in iter_text_chunks(texts, _ENCODE_BYTES):
        encoded = list(map(encode_fn, chunk.to_numpy(zero_copy_only=False)))
        ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE))
        lengths.extend(map(len, encoded))
    return np.concatenate(ids), np.array(lengths, np.int64)


class _FastWordEncoder:
    """Fast path for words made of a Latin-letter stem and optional trailing punctuation.

    Tokenizers spend most of their time on normalization and pre-tokenization. For a stem, these reduce to a character
    mapping, so it can go straight to the tokenizer's model. If a tokenizer breaks this assumption, all stems are empty.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = [self._spelled(chr(code_point)) for code_point in range(256)]
        self._ignores_case = all(
            self._spelled(letter) == self._spelled(letter.lower())
            for letter in _LATIN_LETTERS
        )
        samples = [
            f"{letter}a{letter}{suffix}"
            for letter, suffix in zip(
                _LATIN_LETTERS, cycle(["", ".!", *_TRAILING_PUNCTUATION])
            )
        ]
        split_samples = zip(
            samples,
            *(part.to_pylist() for part in self._stems_and_rests(pa.array(samples))),
        )
        added_token_chars = (
            set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        may_miss_added_tokens = any(
            chars <= set(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
            for chars in added_token_chars
        )
        self._works = not may_miss_added_tokens and all(
            self.stem_ids(stem) + self.the_long_way(suffix) == self.the_long_way(word)
            for word, stem, suffix in split_samples
        )

    def _spelled(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _stems_and_rests(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_eligible = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
        stems = pc.if_else(
            is_eligible, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), ""
        )
        return pc.utf8_lower(stems) if self._ignores_case else stems, pc.if_else(
            is_eligible, suffixes, words
        )

    def split(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each word into a possibly empty stem and a suffix, whose concatenated ids equal the word's ids."""
        return (
            self._stems_and_rests(words)
            if self._works
            else (pa.repeat("", len(words)), words)
        )

    def stem_ids(self, stem: str) -> list[int]:
        return (
            [token.id for token in self._tokenize(stem.translate(self._spelling))]
            if stem
            else []
        )

    def the_long_way(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordCache:
    """Token id cache bounded by word and id count. It never evicts, since frequent words tend to appear early."""

    def __init__(self, encode_fn: Callable[[str], list[int]]):
        self._ids_of = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids in ``pack_token_ids`` format, encoding any cache misses."""
        encoded = pc.dictionary_encode(words)
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = encoded.dictionary.take(misses)
        ids = pa.concat_arrays(
            [self._ids, pack_token_ids(*_encode_texts(self._ids_of, new_words))]
        )
        cache_size = min(
            _CACHED_WORDS,
            np.searchsorted(_unpack_token_ids(ids)[1], 8 * _CACHED_WORDS, "right") - 1,
        )
        if cache_size > len(self._words):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words])[:cache_size],
                ids[:cache_size],
            )
        return ids.take(cache_indices[encoded.indices.to_numpy()])


class TextEncoder:
    """Encode text with a ``tokenizers`` file, without adding special tokens.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each distinct stem and
    suffix is then encoded once and cached, which is many times faster on natural text.
    """

    def __init__(self, path: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._plain = word_encoder = _FastWordEncoder(tokenizer)
        self._stems = _WordCache(word_encoder.stem_ids)
        self._rests = _WordCache(word_encoder.the_long_way)
        per_word_ids = chain.from_iterable(
            map(word_encoder.the_long_way, _PROBE_TEXT.split())
        )
        self._ignores_space = word_encoder.the_long_way(_PROBE_TEXT) == list(
            per_word_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._ignores_space:
            return _encode_texts(self._plain.the_long_way, texts)
        words, word_indices, text_offsets = dictionary_encode_words(texts)
        stems, suffixes = self._plain.split(words.cast(pa.string()))
        packed_ids = pc.binary_join_element_wise(
            self._stems.look_up(stems), self._rests.look_up(suffixes), b""
        )
        ids, word_offsets = _unpack_token_ids(packed_ids.take(word_indices))
        return ids, np.diff(word_offsets[text_offsets]).astype(np.int64)


@functools.lru_cache(maxsize=1)
def _get_worker_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


class TokenBlock(NamedTuple):
    """A block of consecutive whole documents: their ``doc_ids``, ``lengths`` in tokens, and concatenated token ``ids``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _joined(blocks: list[TokenBlock]) -> TokenBlock:
    doc_ids, lengths, ids = zip(*blocks)
    return TokenBlock(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], path: str, eos_id: int
) -> Iterator[TokenBlock]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            ids, lengths = _get_worker_encoder(path).encode(texts)
            yield TokenBlock(
                doc_ids[: len(texts)],
                lengths + 1,
                np.insert(ids, np.cumsum(lengths), eos_id),
            )
            doc_ids = doc_ids[len(texts) :]


def encode_token_blocks(
    batches: Iterable[pa.RecordBatch], path: str, eos_id: int, block_tokens: int
) -> Iterator[TokenBlock]:
    """Encode batches of ``doc_id`` and ``text`` into token blocks, appending ``eos_id`` to each document.

    A block ends with the document that brings it to at least ``block_tokens``, regardless of batch boundaries.
    """
    pending, remaining_tokens = [], block_tokens
    for doc_ids, lengths, ids in _encode_batches(batches, path, eos_id):
        while len(ids) >= remaining_tokens:
            offsets = lengths_to_offsets(lengths)
            num_docs = np.searchsorted(offsets, remaining_tokens)
            yield _joined(
                [
                    *pending,
                    TokenBlock(
                        doc_ids[:num_docs], lengths[:num_docs], ids[: offsets[num_docs]]
                    ),
                ]
            )
            doc_ids = doc_ids[num_docs:]
            lengths = lengths[num_docs:]
            ids = ids[offsets[num_docs] :]
            pending, remaining_tokens = [], block_tokens
        if len(ids):
            pending.append(TokenBlock(doc_ids, lengths, ids))
            remaining_tokens -= len(ids)
    if pending:
        yield _joined(pending)
