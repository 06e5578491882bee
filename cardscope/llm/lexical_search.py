"""Batch BM25 search over all documents, evaluating subexpressions shared between queries only once.

1. The queries (items) are hash-partitioned into groups, and a task builds each group's DAG (see ``query_sharing``).
2. A single scan of the texts materializes each document's length and its term frequencies for all query terms.
3. Document frequencies and the average document length are aggregated over that whole table.
4. A task fills one accumulator per node and document, sums them along the DAG, and keeps each item's top-k documents.

Texts and postings are never shuffled, so neither frequent terms nor heavily duplicated documents create a hot key. The
DAGs are broadcast. If they exceed the broadcast limit, step 4 runs on one block of DAGs at a time. The texts are
rescanned only if the query vocabulary itself exceeds the limit.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cardscope.llm.arrays import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    run_indices,
    iter_text_chunks,
    strings_from_buffers,
)
from cardscope.llm.columns import text_or_empty
from cardscope.llm.query_sharing import build_sharing_dag
from cardscope.llm.ranking import UNRANKED, TopKAccumulator, merge_top_k
from cardscope.llm.tables import MAX_BROADCAST_BYTES
from cardscope.operators.relational import union_all
from cardscope.runtime.scratch import materialize
from cardscope.runtime.workers import map_batches, map_groups

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_TERM_TRANSLATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)

_ITEMS_PER_GROUP = 256
_TEXT_BYTES_PER_GROUP = 256 << 10
_CHUNK_BYTES = 8 << 20
_MAX_ACCUMULATORS_PER_BATCH = 1 << 21
# Estimated broadcast size of a DAG, in bytes per node, per part and per term (excluding the term's text).
_NODE_BYTES = 32
_PART_BYTES = 4
_TERM_OVERHEAD = 32


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order. The defaults are k1 = 1.2, b = 0.25.

    N is the number of documents with at least one term, and L is their total term count. A term with document
    frequency df has weight ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has length norm
    ``m = 100 - b + b*n*N // L``. Given term frequency tf in that document, each occurrence of the term in an item adds
    ``w * (10^9 tf // (1000 tf + k1*m))`` to the score.
    """

    k1_tenths: int = 12
    b_percent: int = 25


class _Dag(NamedTuple):
    """A group's DAG in array form. ``terms`` is sorted ascending, and ``terms[i]`` contributes to node ``owners[i]``."""

    group: int
    nodes: int
    items: int
    terms: np.ndarray
    owners: np.ndarray
    sums: list[tuple[int, list[int]]]

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        """Build a DAG from one group's ``build_query_plan`` rows, sorted by node and with terms encoded as IDs."""
        terms = pc.list_flatten(rows["terms"]).to_numpy()
        owners = pc.list_parent_indices(rows["terms"]).to_numpy()
        order = np.argsort(terms)
        num_items = pc.sum(rows["is_item"]).as_py()
        sums = [
            (node, parts)
            for node, parts in enumerate(rows["parts"].to_pylist())
            if parts
        ]
        return cls(
            rows["group"][0].as_py(),
            len(rows),
            num_items,
            terms[order],
            owners[order],
            sums,
        )

    def scores(
        self,
        num_docs: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Compute the (items, documents) score matrix from postings sorted by term ID."""
        starts, ends = (
            np.searchsorted(term_ids, self.terms, side) for side in ("left", "right")
        )
        posting_indices = run_indices(starts, ends - starts)
        accumulators = np.zeros((self.nodes, num_docs), np.int64)
        flat_indices = (
            np.repeat(self.owners, ends - starts) * num_docs
            + doc_indices[posting_indices]
        )
        np.add.at(accumulators.ravel(), flat_indices, impacts[posting_indices])
        for node, parts in self.sums:
            accumulators[node] += accumulators[parts].sum(axis=0)
        return accumulators[-self.items :]


def build_query_plan(items: DataFrame) -> DataFrame:
    """Build the query-sharing DAGs for the distinct items, with one row per ``group`` and ``node``.

    A node sums its own ``terms`` and its ``parts``, which reference earlier nodes. The last nodes of a group are
    flagged ``is_item`` and have an ``item_id``.
    """
    distinct_items = materialize(
        items.select("item_id", text_or_empty().alias("text")).distinct()
    )
    num_items, total_bytes = distinct_items.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_groups = math.ceil(
        max(1, num_items / _ITEMS_PER_GROUP, (total_bytes or 0) / _TEXT_BYTES_PER_GROUP)
    )

    def build_group_dag(group_items: pa.Table) -> pa.Table:
        group_items = group_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        normalized = (
            text.encode().translate(_TERM_TRANSLATION_TABLE)
            for text in group_items["text"].to_pylist()
        )
        terms, parts = zip(
            *build_sharing_dag(
                [[term.decode() for term in text.split()] for text in normalized]
            )
        )
        item_indices = np.arange(len(group_items) - len(terms), len(group_items))
        return pa.table(
            {
                "group": pa.repeat(group_items["group"][0], len(terms)),
                "node": np.arange(len(terms)),
                "terms": pa.array(terms, pa.list_(pa.string())),
                "parts": pa.array(parts, pa.list_(pa.int32())),
                "is_item": item_indices >= 0,
                "item_id": group_items["item_id"].take(
                    pa.array(item_indices, mask=item_indices < 0)
                ),
            }
        )

    bucketed_items = distinct_items.withColumn(
        "group", pmod(xxhash64("item_id", "text"), lit(num_groups))
    )
    schema = "group bigint, node bigint, terms array<string>, parts array<int>, is_item boolean"
    return map_groups(
        bucketed_items.groupBy("group"),
        build_group_dag,
        f"{schema}, item_id {dict(distinct_items.dtypes)['item_id']}",
    )


def _split_into_broadcast_blocks(plan: DataFrame) -> list[DataFrame]:
    """Split the plan into blocks of whole groups, each within the broadcast limit unless a single group exceeds it."""
    term_bytes = octet_length(array_join("terms", "")) + _TERM_OVERHEAD * array_size(
        "terms"
    )
    group_sizes = plan.groupBy("group").agg(
        F.sum(term_bytes + _PART_BYTES * array_size("parts") + _NODE_BYTES)
    )
    max_bytes, blocks, block_bytes = MAX_BROADCAST_BYTES.of(plan.sparkSession), [[]], 0
    for group, group_bytes in sorted(group_sizes.collect()):
        if block_bytes and block_bytes + group_bytes > max_bytes:
            blocks, block_bytes = [*blocks, []], 0
        blocks[-1].append(group)
        block_bytes += group_bytes
    return [plan.where(col("group").isin(block)) for block in blocks]


def _iter_scan_batches(plan: DataFrame) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Yield ``(vocabulary, blocks)`` pairs, batching blocks while their combined vocabulary fits the broadcast limit."""
    max_bytes = MAX_BROADCAST_BYTES.of(plan.sparkSession)
    vocabulary = pa.array([], pa.string())
    blocks = []
    for block in _split_into_broadcast_blocks(plan):
        block_terms = pc.unique(
            block.select("terms").toArrow()["terms"].combine_chunks().flatten()
        )
        merged = pc.unique(
            pa.concat_arrays([vocabulary.cast(block_terms.type), block_terms])
        )
        if blocks and merged.nbytes + _TERM_OVERHEAD * len(merged) > max_bytes:
            yield vocabulary, blocks
            merged, blocks = block_terms, []
        vocabulary, blocks = merged, [*blocks, block]
    yield vocabulary, blocks


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> list:
    """Return each text's total term count, the IDs of its in-vocabulary terms, and their frequencies."""
    content, offsets = get_string_buffers(texts)
    tokenized = pc.ascii_split_whitespace(
        strings_from_buffers(
            content.tobytes().translate(_TERM_TRANSLATION_TABLE), offsets
        )
    )
    words = tokenized.flatten()
    word_offsets = tokenized.offsets.to_numpy()
    lengths = np.diff(
        lengths_to_offsets(pc.binary_length(words).to_numpy() > 0)[word_offsets]
    )
    term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    stride = len(vocabulary) + 1
    in_vocabulary = term_ids >= 0
    keys = (
        np.repeat(np.arange(len(texts)), np.diff(word_offsets))[in_vocabulary] * stride
        + term_ids[in_vocabulary]
    )
    keys, counts = np.unique(keys, return_counts=True)
    num_distinct = np.bincount(keys // stride, minlength=len(texts))
    return [
        lengths,
        to_list_array((keys % stride).astype(np.int32), num_distinct),
        to_list_array(counts.astype(np.int32), num_distinct),
    ]


def _count_document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                columns = [
                    doc_ids[: len(texts)],
                    *_count_terms(texts, broadcast_vocabulary.value),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "length", "terms", "counts"]
                )
                doc_ids = doc_ids[len(texts) :]

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        count_partition_terms,
        "doc_id bigint, length bigint, terms array<int>, counts array<int>",
    )


def _compute_idf_weights(
    term_counts: DataFrame, num_docs: int, vocabulary_size: int
) -> np.ndarray:
    doc_counts = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(vocabulary_size)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return np.floor(
        1000 * np.log((2 * num_docs + 2) / (2 * doc_frequencies + 1))
    ).astype(np.int64)


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch],
    dags: Sequence[_Dag],
    weights: np.ndarray,
    top_k: int,
) -> Iterator[pa.RecordBatch]:
    accumulators = [TopKAccumulator(dag.items, top_k) for dag in dags]
    chunk_size = 1 + _MAX_ACCUMULATORS_PER_BATCH // max(
        (dag.nodes for dag in dags), default=1
    )
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        term_ids, counts = (
            chunk[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["terms"].value_lengths().to_numpy()
        )
        impacts = weights[term_ids] * (
            10**9 * counts // (1000 * counts + chunk["damping"].to_numpy()[doc_indices])
        )
        order = np.argsort(term_ids)
        postings = doc_indices[order], term_ids[order], impacts[order]
        for dag, accumulator in zip(dags, accumulators):
            scores = dag.scores(len(chunk), *postings)
            accumulator.offer(
                np.arange(dag.items),
                np.where(scores > 0, scores, UNRANKED),
                chunk["doc_id"].to_numpy(),
            )
    for dag, accumulator in zip(dags, accumulators):
        item_index, doc_id, score = accumulator.entries()
        key_columns = {
            "group": np.full(len(item_index), dag.group),
            "node": dag.nodes - dag.items + item_index,
        }
        yield pa.record_batch({**key_columns, "doc_id": doc_id, "score": score})


@dataclass(frozen=True)
class _CorpusStatistics:
    """BM25 statistics for a ``vocabulary``: IDF ``weights`` and materialized per-document term counts in ``rows``."""

    vocabulary: pa.Array
    weights: np.ndarray
    rows: DataFrame

    @classmethod
    def scan(cls, docs: DataFrame, vocabulary: pa.Array, bm25: Bm25) -> Self:
        term_counts = materialize(
            _count_document_terms(docs, vocabulary).where(col("length") > 0)
        )
        num_docs, total_terms = term_counts.agg(count("*"), F.sum("length")).first()
        relative_length = expr(
            f"CAST(length AS decimal(18)) * {bm25.b_percent * num_docs}L DIV {total_terms or 1}L"
        )
        damping = bm25.k1_tenths * (100 - bm25.b_percent + relative_length)
        searchable_docs = term_counts.where(col("doc_id").isNotNull()).withColumn(
            "damping", damping
        )
        return cls(
            vocabulary,
            _compute_idf_weights(term_counts, num_docs, len(vocabulary)),
            searchable_docs,
        )

    def _dags(self, block: DataFrame) -> list[_Dag]:
        rows = block.toArrow().sort_by([("group", "ascending"), ("node", "ascending")])
        terms = rows["terms"].combine_chunks()
        term_ids = to_list_array(
            pc.index_in(terms.flatten(), self.vocabulary),
            terms.value_lengths().to_numpy(),
        )
        rows = rows.drop_columns("terms").append_column("terms", term_ids)
        _, starts, sizes = np.unique(
            rows["group"].to_numpy(), return_index=True, return_counts=True
        )
        return [_Dag.of(rows.slice(start, size)) for start, size in zip(starts, sizes)]

    def search(self, block: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` ranked documents for each item in a plan block, keyed by ``group`` and ``node``."""
        broadcast_args = block.sparkSession.sparkContext.broadcast(
            (self._dags(block), self.weights)
        )
        schema = "group bigint, node bigint, doc_id bigint, score bigint"
        candidates = map_batches(
            self.rows,
            lambda batches: _top_k_per_partition(batches, *broadcast_args.value, top_k),
            schema,
        )
        return merge_top_k(candidates, ["group", "node"], "doc_id", top_k)


def search_documents(
    docs: DataFrame, items: DataFrame, top_k: int = 20, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's ``top_k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` requires an integer ``doc_id`` and ``text``; ``items`` requires ``item_id`` and ``text``. Other columns are
    ignored, regardless of name. Ranks start at 1, and ties are broken by ascending ``doc_id``.

    Texts are never truncated. A null or empty text has no terms and never matches, and empty input returns no rows.
    ``docs`` is not deduplicated: every row is a separate document. Documents with a null ID count toward the corpus
    statistics but are excluded from the results. ``items`` is deduplicated on ``item_id`` (which may be null) and text.
    """
    plan = materialize(build_query_plan(items))
    block_results = []
    for vocabulary, blocks in _iter_scan_batches(plan):
        corpus = _CorpusStatistics.scan(docs, vocabulary, bm25)
        block_results += [materialize(corpus.search(block, top_k)) for block in blocks]
    item_ids = plan.where("is_item").select("group", "node", "item_id")
    return (
        union_all(block_results)
        .join(item_ids, ["group", "node"])
        .select("item_id", "rank", "doc_id", "score")
    )
