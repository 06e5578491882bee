"""Test hard negative mining against a brute-force reference on synthetic embeddings."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cardscope.llm import hard_negatives, vector_blocks
from cardscope.llm.hard_negatives import (
    MiningConfig,
    index_embeddings,
    mine_hard_negatives,
    mine_index,
)
from cardscope.llm.hilbert import hilbert_keys
from cardscope.llm.tables import MAX_BROADCAST_BYTES
from cardscope.llm.vector_blocks import VectorBlocks, RangeQueries, inner_products
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import with_conflicting_columns

RNG = np.random.default_rng(5)
CLEAN_ROWS = [
    (vec_id, RNG.normal(size=3).round(1).tolist(), vec_id % 7 % 3)
    for vec_id in range(1, 400)
]
EDGE_CASE_ROWS = [
    *((500 + i, [0.5, 0.5, 0.5], i % 2) for i in range(200)),
    *[(800, [1.5, 0.25, 1.0], 1)] * 2,
    (None, [9.0, 9.0, 9.0], 1),
    (820, None, 1),
    (840, [9.0, 9.0, 9.0], None),
    (860, [9.0, None, 9.0], 1),
    (880, [9.0, math.inf, 9.0], 1),
    (900, [math.nan, 9.0, 9.0], 1),
    (920, [], 1),
    (940, [2.0], 2),
    (960, [1.0, 1.0, 1.0], 77),
    (980, [1.0, 1.0, 1.0], -5),
    (981, [-1.0, -1.0, -1.0], -5),
]


def reference_hard_negatives(rows, config):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = Counter()
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 20 == 0
    ):
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: config.positives]:
            in_range = [
                pair
                for pair in negatives
                if config.least_percent * positive_score
                <= 100 * pair[1]
                <= 100 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                in_range[: config.negatives], 1
            ):
                triples[
                    anchor_id, positive_id, rank, negative_id, positive_score, score
                ] += 1
    return triples


def run_mining(spark, rows, config):
    embeddings_df = create_local_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(2)
    conflicting_df = with_conflicting_columns(embeddings_df).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS rank"
    )
    return Counter(
        map(
            tuple,
            mine_hard_negatives(
                conflicting_df, col("vec_id") % 20 == 0, config
            ).collect(),
        )
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_inner_products_are_exact_beyond_double_precision():
    vector = np.array([[2**30 + 1, 1]])
    assert inner_products(vector, vector).item() == (2**30 + 1) ** 2 + 1


def test_narrow_range_query_prunes_blocks_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    points = RNG.integers(-1000, 1000, (4000, 2))
    query = np.array([[3, -2]])
    rows = [(vec_id, 1, point, False) for vec_id, point in enumerate(points.tolist())]
    vectors_df = create_local_table(
        spark, rows, "id bigint, label bigint, vector array<bigint>, marked boolean"
    )
    index = VectorBlocks.write(vectors_df, str(tmp_path / "blocks"), block_rows=25)
    zero = np.zeros(1, int)
    range_queries = RangeQueries(
        zero, zero, query, zero, np.array([2900]), np.array([3000]), same_label=False
    )
    num_blocks = index.blocks.count()
    assert (
        sum(
            pq.read_metadata(file).num_row_groups
            for file in tmp_path.glob("blocks/*.parquet")
        )
        == num_blocks
    )
    assert index.blocks_to_read(range_queries).count() < num_blocks / 4

    expected = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate(points @ query[0])
        if 2900 <= score <= 3000
    )
    for max_listed_blocks in 10_000, 1:
        monkeypatch.setattr(vector_blocks, "_MOST_LISTED_BLOCKS", max_listed_blocks)
        assert (
            [
                (-row.score, row.id)
                for row in index.search(range_queries, 1000).orderBy("rank").collect()
            ]
            == expected
            != []
        )


def test_same_label_search_prunes_other_labels_in_high_dimensions(spark, tmp_path):
    points = np.random.default_rng(1).integers(-100, 100, (2000, 48))
    labels = np.where(
        np.arange(len(points)) < 1950,
        np.arange(len(points)) % 10,
        100 + np.arange(len(points)) % 25,
    )
    rows = [
        (vec_id, int(label), point.tolist(), False)
        for vec_id, (label, point) in enumerate(zip(labels, points))
    ]
    vectors_df = create_local_table(
        spark, rows, "id bigint, label bigint, vector array<bigint>, marked boolean"
    )
    index = VectorBlocks.write(vectors_df, str(tmp_path / "blocks"), block_rows=25)
    for query_ids in np.array([[3], [1999]]):
        full_range = np.zeros(1, int), np.array([-(10**9)]), np.array([10**9])
        range_queries = RangeQueries(
            query_ids,
            labels[query_ids],
            points[query_ids],
            *full_range,
            same_label=True,
        )
        assert index.blocks_to_read(range_queries).count() < index.blocks.count() / 6
        same_label_ids = [
            vec_id
            for vec_id in np.flatnonzero(labels == labels[query_ids])
            if vec_id != query_ids
        ]
        expected = sorted(
            (-points[vec_id] @ points[query_ids[0]], vec_id)
            for vec_id in same_label_ids
        )[:5]
        assert [
            (-row.score, row.id)
            for row in index.search(range_queries, 5).orderBy("rank").collect()
        ] == expected


def test_triples_match_brute_force_with_edge_cases_ties_and_skew(spark):
    config = MiningConfig(block_rows=16)
    assert (
        run_mining(spark, CLEAN_ROWS + EDGE_CASE_ROWS, config)
        == reference_hard_negatives(CLEAN_ROWS + EDGE_CASE_ROWS, config)
        != Counter()
    )


def test_custom_config_matches_brute_force_across_anchor_batches(spark, setting):
    setting(MAX_BROADCAST_BYTES.name, "1100")
    config = MiningConfig(
        positives=2, negatives=9, least_percent=93, scale=10, block_rows=150
    )
    assert (
        run_mining(spark, CLEAN_ROWS, config)
        == reference_hard_negatives(CLEAN_ROWS, config)
        != Counter()
    )


def test_interrupted_run_resumes_and_index_is_reusable_across_configs(
    spark, setting, monkeypatch, tmp_path, new_scratch_tables
):
    embeddings_df = create_local_table(
        spark, CLEAN_ROWS, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(1)
    config = MiningConfig(positives=2, block_rows=400)
    index_dir = tmp_path / "index"
    output_dir = tmp_path / "triples"
    index_embeddings(embeddings_df, col("vec_id") % 20 == 0, index_dir, config)
    original_mine_batch = hard_negatives._mine_batch
    started_batches = []

    def fail_on_second_batch(index, anchors, mining_config):
        started_batches.append(anchors["id"].to_pylist())
        if len(started_batches) == 2:
            raise InterruptedError
        return original_mine_batch(index, anchors, mining_config)

    def mine_triples(mining_config):
        return Counter(
            map(
                tuple, mine_index(spark, index_dir, mining_config, output_dir).collect()
            )
        )

    monkeypatch.setattr(hard_negatives, "_mine_batch", fail_on_second_batch)
    setting(MAX_BROADCAST_BYTES.name, "1400")
    with pytest.raises(InterruptedError):
        mine_triples(config)
    assert mine_triples(config) == reference_hard_negatives(CLEAN_ROWS, config)
    completed_batch, interrupted_batch, resumed_batch = started_batches
    assert completed_batch != interrupted_batch == resumed_batch

    stricter_config = MiningConfig(positives=1, least_percent=95)
    assert (
        mine_triples(stricter_config)
        == reference_hard_negatives(CLEAN_ROWS, stricter_config)
        != Counter()
    )
    assert not new_scratch_tables()


@pytest.mark.parametrize("rows", [[], [(20, [1.0], 1), (21, [1.0], 2)]])
def test_returns_no_triples_without_anchors_or_positives(spark, rows):
    assert not run_mining(spark, rows, MiningConfig())


def test_rejects_embeddings_that_overflow_inner_products(spark):
    with pytest.raises(ValueError, match="too large"):
        run_mining(spark, [(20, [1e9], 1)], MiningConfig())
