"""Detection and removal of benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Each task computes a rolling hash over its documents' words
and verifies every hit word by word, so the corpus is not shuffled and hash collisions cannot cause false matches.
Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Sequence
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cardscope.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_indices,
    iter_text_chunks,
)
from cardscope.llm.columns import (
    document_key,
    let,
    unique_column_name,
    with_struct_fields,
)
from cardscope.llm.tables import BROADCASTS_PER_SCAN, MAX_BROADCAST_BYTES, LookupTable
from cardscope.operators.relational import alias_columns, union_all
from cardscope.runtime.scratch import materialize
from cardscope.runtime.workers import apply_arrow_udf

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name} bigint' for name in _SPAN_FIELDS)}>>"
_HITS_SCHEMA = f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"

_CHUNK_BYTES = 2 << 20
_INDEX_BYTES_PER_TEXT_BYTE = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Maps word bytes to their lowercase form and all other bytes to 0.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class _TokenizedTexts(NamedTuple):
    """Normalised ``words`` of a batch of texts, their ``first`` and ``end`` byte offsets, and per-text offsets."""

    words: pa.Array
    first: np.ndarray
    end: np.ndarray
    text_words: np.ndarray
    text_bytes: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_words, word_indices, "right") - 1


def _split(texts: pa.Array) -> _TokenizedTexts:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalised = b" ".join([b"", *encoded, b""]).translate(_NORMALISATION_TABLE)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(normalised, np.uint8) != 0))
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalised.translate(None, b"\0")),
    ]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return _TokenizedTexts(
        words, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


class _NgramIndex:
    """Hash index from the distinct benchmark n-grams of one length to the items that contain them."""

    def __init__(
        self, ids: np.ndarray, starts: np.ndarray, item_indices: np.ndarray, length: int
    ):
        self.length, self._ids = length, ids
        # Retry with another multiplier in the rare case of a hash collision between distinct n-grams.
        for self._multiplier in map(np.uint64, count(_HASH_MULTIPLIER, 2)):
            self._hashes, first_indices, ngram_ids = np.unique(
                self._roll(ids)[starts], return_index=True, return_inverse=True
            )
            self._starts = starts[first_indices]
            if self._verify(ids, starts, ngram_ids).all():
                break
        self._items = item_indices[np.argsort(ngram_ids, kind="stable")].astype(
            np.int32
        )
        self._item_offsets = lengths_to_offsets(np.bincount(ngram_ids))
        bits = len(self._hashes).bit_length() + 4
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def _roll(self, ids: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(ids) - self.length + 1), np.uint64)
        for offset in range(self.length):
            hashes += ids[offset : offset + len(hashes)]
            hashes *= self._multiplier
        return hashes

    def _verify(
        self, ids: np.ndarray, starts: np.ndarray, ngram_ids: np.ndarray
    ) -> np.ndarray:
        indexed_starts = self._starts[ngram_ids]
        return np.logical_and.reduce(
            [
                ids[starts + i] == self._ids[indexed_starts + i]
                for i in range(self.length)
            ]
        )

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and n-gram ids of all matches in a sequence of word ids."""
        hashes = self._roll(ids)
        starts = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        ngram_ids = np.searchsorted(self._hashes, hashes[starts]).clip(
            max=len(self._hashes) - 1
        )
        verified = self._verify(ids, starts, ngram_ids)
        return starts[verified], ngram_ids[verified]

    def items_of(self, text_indices: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Expand (text, n-gram) matches into a two-row array of text indices and item indices."""
        text_indices, ngram_ids = np.divmod(
            np.unique(text_indices * len(self._hashes) + ngram_ids), len(self._hashes)
        )
        starts = self._item_offsets[ngram_ids]
        counts = self._item_offsets[ngram_ids + 1] - starts
        return np.stack(
            [np.repeat(text_indices, counts), self._items[run_indices(starts, counts)]]
        )


class BenchmarkIndex:
    """N-gram index of benchmark items. An item shorter than ``window_words`` is indexed as a single shorter n-gram."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        tokenized = _split(items["text"].combine_chunks())
        self._vocabulary = pc.unique(tokenized.words)
        ids = self._word_ids(tokenized.words)
        word_counts = np.diff(tokenized.text_words)
        lengths = np.minimum(word_counts, window_words)
        self._sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = run_indices(tokenized.text_words[item_indices], ngram_counts)
            self._sets.append(
                _NgramIndex(ids, starts, np.repeat(item_indices, ngram_counts), length)
            )

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        """Map words to 1-based vocabulary ids, using 0 for out-of-vocabulary words."""
        return (
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def find(
        self, tokenized: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a per-word hit mask, plus the text index and item id of each matching (text, item) pair."""
        ids = self._word_ids(tokenized.words)
        hit_mask = np.zeros(len(ids), bool)
        matches = [np.empty((2, 0), np.int64)]
        for ngram_index in self._sets:
            starts, ngram_ids = ngram_index.find(ids)
            same_text = tokenized.text_of(starts) == tokenized.text_of(
                starts + ngram_index.length - 1
            )
            hit_mask[starts[same_text, None] + np.arange(ngram_index.length)] = True
            matches.append(
                ngram_index.items_of(
                    tokenized.text_of(starts[same_text]), ngram_ids[same_text]
                )
            )
        text_indices, item_indices = np.unique(np.hstack(matches), axis=1)
        return hit_mask, text_indices, self._item_ids.take(item_indices)


def scan_texts(indexes: Sequence[BenchmarkIndex], texts: pa.Array) -> pa.Array:
    """Return each text's word count, maximal spans of words matched by any index, and matching item ids."""
    tokenized = _split(texts)
    hit_masks, matched_texts, item_ids = zip(
        *(index.find(tokenized) for index in indexes)
    )

    def group_by_text(text_indices: np.ndarray, values: pa.Array) -> pa.Array:
        return to_list_array(
            values.take(np.argsort(text_indices, kind="stable")),
            np.bincount(text_indices, minlength=len(texts)),
        )

    # Adding the text index leaves a gap between consecutive texts, so spans cannot cross text boundaries.
    hit_words = np.flatnonzero(np.logical_or.reduce(hit_masks))
    shifted = hit_words + tokenized.text_of(hit_words)
    first = hit_words[np.diff(shifted, prepend=-2) != 1]
    last = hit_words[np.diff(shifted, append=-2) != 1]
    span_text_indices = tokenized.text_of(first)
    word_base = tokenized.text_words[span_text_indices]
    byte_base = tokenized.text_bytes[span_text_indices]
    bounds = [
        first - word_base,
        last + 1 - word_base,
        tokenized.first[first] - byte_base,
        tokenized.end[last] - byte_base,
    ]
    columns = [
        pa.array(np.diff(tokenized.text_words)),
        group_by_text(
            span_text_indices, pa.StructArray.from_arrays(bounds, _SPAN_FIELDS)
        ),
        group_by_text(np.concatenate(matched_texts), pa.concat_arrays(item_ids)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _split_into_broadcast_blocks(benchmark_df: DataFrame) -> list[DataFrame]:
    """Hash-partition the items into enough blocks for each block's index to fit in a broadcast."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark_df.select(item_id, "text").dropna().distinct()
    text_bytes = (
        items_df.agg(F.sum(octet_length(concat("item_id", "text")))).first()[0] or 1
    )
    num_blocks = math.ceil(
        text_bytes
        * _INDEX_BYTES_PER_TEXT_BYTE
        / MAX_BROADCAST_BYTES.of(benchmark_df.sparkSession)
    )
    return [
        items_df.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
        for block in range(num_blocks)
    ]


def _build_hits_column(blocks: Sequence[DataFrame], window_words: int) -> Column:
    sc = blocks[0].sparkSession.sparkContext
    broadcasts = [
        sc.broadcast(BenchmarkIndex(items_df.toArrow(), window_words))
        for items_df in blocks
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        indexes = [broadcast.value for broadcast in broadcasts]
        return pa.concat_arrays(
            [
                scan_texts(indexes, chunk)
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    return apply_arrow_udf(scan_batch, _HITS_SCHEMA, col("text"))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        field_reducers = zip(_SPAN_FIELDS, [least, greatest] * 2)
        merged = struct(
            *(
                reducer(last[name], span[name]).alias(name)
                for name, reducer in field_reducers
            )
        )
        extended = array_append(F.slice(acc, 1, array_size(acc) - 1), merged)
        return when(span["first_word"] <= last["end_word"], extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS_SCHEMA), add_span)


def _build_report(n_words: Column, spans: Column, item_ids: Column) -> Column:
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    report = {
        "n_words": n_words,
        "n_hit": n_hit,
        "spans": spans,
        "item_ids": sort_array(array_distinct(item_ids)),
        "contaminated": array_size(spans) > 0,
    }
    return struct(*alias_columns(report))


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark items (``item_id``, ``text``).

    A word is a hit if it is part of a match of ``window_words`` consecutive words of an item, or of an entire shorter
    item. Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (distinct, sorted strings) and ``spans`` (0-based
    word and UTF-8 byte offsets of the hits), replacing existing columns of the same name.

    Null and empty texts have no words, in both inputs. A null item id is reported as an empty string. Duplicate
    documents each get a result, duplicate items count once, and an empty benchmark matches nothing. A benchmark
    that is too large for one broadcast is split into blocks, with ``BROADCASTS_PER_SCAN`` blocks per corpus scan.
    Every n-gram is looked up regardless of text length, and a word in several overlapping matches counts once.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    *earlier_scans, last_scan = batched(
        _split_into_broadcast_blocks(benchmark_df),
        BROADCASTS_PER_SCAN.of(docs_df.sparkSession),
    )
    hits_col = unique_column_name(docs_df, "own_hits")
    scanned_df = docs_df.withColumn(
        hits_col, _build_hits_column(last_scan, window_words)
    )
    n_words, spans, item_ids = (
        col(hits_col)[name] for name in ("n_words", "spans", "item_ids")
    )
    if not earlier_scans:
        return with_struct_fields(
            scanned_df, _build_report(n_words, spans, item_ids)
        ).drop(hits_col)

    earlier_hits_col = unique_column_name(docs_df, "more_hits")
    joined_df = _build_hits_lookup(docs_df, earlier_scans, window_words).attach(
        scanned_df, document_key(), earlier_hits_col, ["doc_id"]
    )
    spans = _merge_spans(
        concat(spans, coalesce(col(earlier_hits_col)["spans"], array()))
    )
    item_ids = concat(item_ids, coalesce(col(earlier_hits_col)["item_ids"], array()))
    return with_struct_fields(
        joined_df, let(spans, lambda merged: _build_report(n_words, merged, item_ids))
    ).drop(hits_col, earlier_hits_col)


def _build_hits_lookup(
    docs_df: DataFrame, scans: Sequence[Sequence[DataFrame]], window_words: int
) -> LookupTable:
    """Build a lookup table of the spans and item ids matched in these scans, for contaminated documents only."""
    keyed_df = docs_df.select(document_key().alias("key"), "text")
    scan_dfs = (
        with_struct_fields(keyed_df, _build_hits_column(blocks, window_words)).where(
            array_size("spans") > 0
        )
        for blocks in scans
    )
    hits_df = union_all(
        [materialize(df.select("key", "spans", "item_ids")) for df in scan_dfs]
    )
    aggregations = [
        flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return LookupTable(hits_df.groupBy("key").agg(*aggregations), "key")


def _find_contamination_with_original_row(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Run ``find_contamination``, keeping the input columns in a ``row`` struct so that none is overwritten."""
    return find_contamination(
        docs_df.select("doc_id", "text", struct("*").alias("row")),
        benchmark_df,
        window_words,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the columns unchanged."""
    return (
        _find_contamination_with_original_row(docs_df, benchmark_df, window_words)
        .where(~col("contaminated"))
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, preserving all rows and other columns."""
    starts = concat(array(lit(0)), col("spans.end_byte")).cast("array<int>")
    ends = concat(col("spans.first_byte"), array(octet_length("text"))).cast(
        "array<int>"
    )

    def concat_clean_parts(encoded: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(encoded, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "")

    text = when(
        col("contaminated"), let(col("text").cast("binary"), concat_clean_parts)
    ).otherwise(col("text"))
    cleaned_df = _find_contamination_with_original_row(
        docs_df, benchmark_df, window_words
    ).select(col("row").withField("text", text).alias("row"))
    return cleaned_df.select("row.*")
