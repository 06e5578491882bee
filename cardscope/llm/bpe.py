"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Reads that library's byte-level BPE files, with or without an end-of-word suffix. Each task splits a few megabytes of
text into words, encodes each distinct word once (see ``bpe_model``), and reassembles the ids per text. No shuffle is
needed. The library itself is used only to normalise and pre-tokenize text beyond Latin-1, where Unicode versions differ.

A ``.tiktoken`` rank file is read as a byte-level vocabulary with the default split pattern and no special tokens.
"""

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardscope.llm.arrays import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    strings_from_buffers,
)
from cardscope.llm.bpe_model import BpeModel
from cardscope.llm.columns import with_struct_fields
from cardscope.llm.rank_files import infer_merges, read_ranks
from cardscope.runtime.workers import apply_arrow_udf

_CHUNK_BYTES = 8 << 20
_WORD_BYTES = 512 << 10

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
# Supported split patterns: the byte-level default, which keeps whitespace, and one that drops it.
_KEEP_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_SPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCOMMON_CHAR_PATTERN = r"[^\t\n\r -~\x{A1}-\x{FF}]"
# Non-ASCII whitespace code points, and the last two bytes of each one's UTF-8 encoding.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
]
# Prefix that distinguishes added tokens from ordinary words. This byte never occurs in valid UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _read_tokenizer_spec(path: Path) -> dict:
    """Read a ``tokenizers`` JSON file, or convert a ``.tiktoken`` rank file to the equivalent spec."""
    if path.suffix != ".tiktoken":
        return json.loads(path.read_bytes())
    ranks = read_ranks(path.read_bytes())
    byte_to_unicode = {
        byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()
    }
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_unicode) for token in ranks
    }
    model = {
        "vocab": {token_strings[token]: rank for token, rank in ranks.items()},
        "merges": [
            (token_strings[left], token_strings[right])
            for left, right in infer_merges(ranks)
        ],
    }
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False}
    return {
        "model": model,
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": byte_level,
        "decoder": byte_level,
    }


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    return (
        (component.get("normalizers") or component.get("pretokenizers") or [component])
        if component
        else []
    )


def _get_split_pattern(spec: dict) -> str:
    """Return the regex that splits text into words. Raise ``ValueError`` if the spec uses unsupported features."""
    model = spec["model"]
    pre_tokenizers = _get_pipeline_steps(spec["pre_tokenizer"])
    patterns = [
        step["pattern"].get("Regex")
        for step in pre_tokenizers
        if step["type"] == "Split" and step["invert"]
    ]
    patterns += [
        _KEEP_SPACE_PATTERN
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and step.get("use_regex", True)
    ]
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if patterns == [_DROP_SPACE_PATTERN]:
        supported_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported_model_options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    unsupported_token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    supported = {
        "model": "merges" in model
        and not any(map(model.get, unsupported_model_options)),
        "normalizer": all(
            step in supported_normalizers
            for step in _get_pipeline_steps(spec["normalizer"])
        ),
        "pre_tokenizer": [step["type"] for step in pre_tokenizers]
        in (["ByteLevel"], ["Split", "ByteLevel"])
        and patterns in ([_KEEP_SPACE_PATTERN], [_DROP_SPACE_PATTERN])
        and not pre_tokenizers[-1]["add_prefix_space"],
        "added_tokens": not any(
            any(map(token.get, unsupported_token_options))
            or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        ),
        "decoder": all(
            step["type"] == "ByteLevel" for step in _get_pipeline_steps(spec["decoder"])
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"these parts of the tokenizer are not supported: {', '.join(unsupported)}"
        )
    return patterns[0]


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus the positions where ASCII whitespace is certain to start a whitespace run."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~np.isin(
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _joined(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.to_numpy()[offsets], gathered.values
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays using one tokenizer file."""

    def __init__(self, path: str):
        spec = _read_tokenizer_spec(Path(path))
        self._find_words = regex.compile(_get_split_pattern(spec)).findall
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        byte_ids = [
            vocab[chr(code_point) + suffix]
            for suffix in ("", word_suffix)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        self.model = BpeModel(
            byte_ids,
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )

        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._normal_latin = [
            self._normalize(chr(code_point)) for code_point in range(256)
        ]

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        escaped_tokens = [
            re.escape(content)
            for content in sorted(added_tokens, key=len, reverse=True)
        ]
        self._around_added = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})").split
        self._unusual = "|".join([_UNCOMMON_CHAR_PATTERN, *escaped_tokens])
        self._added_words = pa.array(
            [_ADDED_TOKEN_MARKER + content.encode() for content in added_tokens],
            pa.binary(),
        )
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )

        self._decodes_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: (_token_to_bytes if self._decodes_bytes else str.encode)(text)
            for text, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def _words_of(self, segment: str, needs_slow_path: bool) -> list[str | bytes]:
        if not needs_slow_path:
            return self._find_words(segment.translate(self._normal_latin))
        words = []
        for i, part in enumerate(self._around_added(segment)):
            if i % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._split(self._normalize(part))
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        encoded = self.model.encode(data, np.diff(offsets))
        added_token_ids = self._added_ids.take(pc.index_in(words, self._added_words))
        return pc.coalesce(added_token_ids, to_list_array(encoded.ids, encoded.lengths))

    def _split_stretches(self, segments: pa.Array) -> Iterator[pa.ListArray]:
        for chunk in iter_text_chunks(segments, _WORD_BYTES):
            slow_path_flags = np.asarray(
                pc.match_substring_regex(chunk, self._unusual)
            ).tolist()
            words = list(
                map(
                    self._words_of,
                    chunk.to_numpy(zero_copy_only=False),
                    slow_path_flags,
                )
            )
            yield to_list_array(
                pa.array(list(chain.from_iterable(words)), pa.binary()),
                list(map(len, words)),
            )

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts by first splitting them into segments at the start of whitespace runs, which no word crosses."""
        data, offsets = get_string_buffers(texts)
        boundaries = _find_segment_boundaries(data, offsets)
        segments = pc.dictionary_encode(strings_from_buffers(data, boundaries))
        segment_words = pa.concat_arrays(self._split_stretches(segments.dictionary))
        words = pc.dictionary_encode(segment_words.flatten())
        word_token_ids = pa.concat_arrays(
            map(self._encode_words, iter_text_chunks(words.dictionary, _WORD_BYTES))
        )
        segment_token_ids = _joined(
            word_token_ids, words.indices, segment_words.offsets.to_numpy()
        )
        return _joined(
            segment_token_ids, segments.indices, np.searchsorted(boundaries, offsets)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            map(self._encode_chunk, iter_text_chunks(texts, _CHUNK_BYTES))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        tokens = to_list_array(
            self._spellings.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if tokens.values.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.values.is_valid()))[
                tokens.offsets.to_numpy()
            ]
            tokens = pa.ListArray.from_arrays(offsets, tokens.values.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        encoded = map(self._encode_chunk, iter_text_chunks(texts, _CHUNK_BYTES))
        structs = (
            pa.StructArray.from_arrays(
                [ids, self.decode(ids)], ["token_ids", "decoded"]
            )
            for ids in encoded
        )
        return pa.concat_arrays(structs)


@functools.lru_cache(maxsize=1)
def _load_codec(path: str) -> BpeCodec:
    return BpeCodec(path)


def encode_texts(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. ``tokenizer_path`` must be readable by all executors.

    No special tokens are added, but one that appears literally in a text is mapped to its id. The file's truncation
    and padding settings are ignored: texts and words of any length are encoded in full. A null or empty text yields
    an empty list. Of two equally ranked merges, the leftmost is applied. Duplicate rows get the same ids, an empty
    DataFrame stays empty, and any existing ``token_ids`` column is replaced.
    """
    ids = apply_arrow_udf(
        lambda texts: _load_codec(tokenizer_path).encode(texts),
        "array<int>",
        col("text").cast("string"),
    )
    return docs_df.withColumn("token_ids", ids)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are kept in the output. If the file has no decoder, tokens are joined with spaces. With a byte-level
    decoder, invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    text = apply_arrow_udf(
        lambda ids: _load_codec(tokenizer_path).decode(ids),
        "string",
        col("token_ids").cast("array<int>"),
    )
    return df.withColumn("decoded", text)


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_ids`` in a single pass, to show each text as a model will see it."""
    return_type = "struct<token_ids array<int>, decoded string>"
    struct_col = apply_arrow_udf(
        lambda texts: _load_codec(tokenizer_path).round_trip(texts),
        return_type,
        col("text").cast("string"),
    )
    return with_struct_fields(docs_df, struct_col)
