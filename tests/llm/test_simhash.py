import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from cardscope.llm.components import connected_components
from cardscope.llm.queries import near_duplicates
from cardscope.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_near_duplicates,
)
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_prose,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    doc_words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [
            " ".join(doc_words[pos : pos + 3])
            for pos in range(max(1, len(doc_words) - 2))
        ]
        if doc_words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - bit_index
        for bit_index, column in enumerate(zip(*bits))
        if 2 * column.count("1") > len(bits)
    )


def groups_of(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(
                left, frozenset([left])
            ) | component_by_node.get(right, frozenset([right]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def expected_clusters(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = groups_of(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return sorted(
        (doc_id, fingerprint, component_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    )


def collect_edges(spark, fingerprints, max_distance=3):
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    edges_df = find_fingerprint_edges(
        create_local_table(spark, signed_rows, "fingerprint bigint"), max_distance
    )
    return [
        (left & UINT64_MASK, right & UINT64_MASK) for left, right in edges_df.collect()
    ]


@pytest.mark.parametrize("max_distance", range(6))
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, 7, UINT64_MASK, UINT64_MASK >> 3}
    for i in range(100):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 1 + i % 6)),
        }
    fingerprints |= {fingerprint ^ rng.getrandbits(12) << 52 for _ in range(60)}
    edges = collect_edges(spark, fingerprints, max_distance)
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert groups_of(edges) == groups_of(
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )


def test_dense_cluster_has_far_fewer_edges_than_matching_pairs(spark):
    edges = collect_edges(spark, range(1 << 11))
    assert groups_of(edges) == {frozenset(range(1 << 11))}
    assert len(edges) < 0.25 * (1 << 11) * (11 + 55 + 165) / 2


def test_connected_components_handles_chain_and_star_without_broadcast(
    spark, nothing_broadcast
):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((100, n) for n in range(101, 400)),
        (500, 501),
        (501, 500),
    ]
    results = connected_components(
        create_local_table(spark, [*edges, (600, 600)], "left bigint, right bigint")
    ).collect()
    assert groups_of(results) == groups_of(edges)
    assert len(results) == 343 and len({row.leader for row in results}) == 3


def test_clusters_of_edge_case_texts_and_near_duplicates_match_brute_force(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    edited_words = words("chain", 1500)
    for step in range(25):
        edited_words[50 * step] = "changed"
        texts[100 - step] = " ".join(edited_words)
    results = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts.items()))
    ).collect()
    assert sorted(
        (doc_id, fingerprint & UINT64_MASK, component_id)
        for doc_id, fingerprint, component_id in results
    ) == expected_clusters(texts)
    assert len({row.component_id for row in results}) < len(
        {row.fingerprint for row in results}
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, make_prose(1)),
        (2, make_prose(1).upper()),
        (None, make_prose(1)),
        (4, make_prose(2), "b"),
        (4, make_prose(2), "a"),
    ]
    rows += [
        (3, make_prose(3)),
        (None, make_prose(4)),
        (7, None),
        (8, ""),
        (9, make_prose(5)),
        (9, make_prose(5)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    input_rows = docs_df.collect()
    assert sorted(deduplicated_df.collect(), key=input_rows.index) == [
        input_rows[i] for i in (1, 4, 5, 6, 7, 9)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_dataset_clusters_match_brute_force(spark, tiny_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_clusters(texts)
    ]
    assert sorted(map(tuple, near_duplicates(spark, tiny_dir).collect())) == expected
