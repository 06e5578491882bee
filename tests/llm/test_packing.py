import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardscope.llm.packing import (
    PackingConfig,
    Piece,
    balance_steps,
    pack_documents,
    plan_windows,
    explode_sequence_pieces,
)
from cardscope.llm.queries import END_OF_DOCUMENT_ID, packed_pieces
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    unpack_token_ids,
    with_conflicting_columns,
)

LAYOUT = PackingConfig(tiers=(64, 256, 512), step_tokens=2048, pool_tokens=20_000)


@given(st.lists(st.integers(1, 100), min_size=1, max_size=80))
def test_packs_each_token_once_and_fills_all_but_last_window_and_step(lengths):
    windows = plan_windows(lengths, (4, 16, 32))
    packed_tokens = [
        (doc, start + pos)
        for window in windows
        for length, doc, start in window.pieces
        for pos in range(length)
    ]
    assert sorted(packed_tokens) == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(
        sum(piece.length for piece in window.pieces) == window.size
        for window in windows[:-1]
    )
    steps = balance_steps(windows, 64)
    assert sorted(window for step in steps for window in step) == sorted(windows)
    assert all(sum(window.size for window in step) == 64 for step in steps[:-1])


def reference_packing(lengths, tiers):
    max_size = tiers[-1]
    pieces = [
        (min(max_size, size - pos), doc, pos)
        for doc, size in enumerate(lengths)
        for pos in range(0, size, max_size)
    ]
    windows = [(max_size, [piece]) for piece in pieces if piece[0] == max_size]
    pending = [piece for piece in pieces if piece[0] < max_size]
    while pending:
        capacity = min(size for size in tiers if size >= max(pending)[0])
        windows.append((capacity, []))
        while capacity and pending:
            length, doc, start = best_fit = max(
                (piece for piece in pending if piece[0] <= capacity),
                default=min(pending),
            )
            pending.remove(best_fit)
            pending += (
                [(length - capacity, doc, start + capacity)]
                if length > capacity
                else []
            )
            windows[-1][1].append((min(length, capacity), doc, start))
            capacity -= min(length, capacity)
    return windows


@given(st.lists(st.integers(1, 70), max_size=60))
def test_windows_and_tie_breaking_match_reference(lengths):
    assert plan_windows(lengths, (4, 16, 32)) == reference_packing(lengths, (4, 16, 32))


def test_packs_each_token_once_with_multiple_pools_per_task(spark, vocabulary, ids_of):
    config = PackingConfig(
        tiers=(64, 256),
        step_tokens=512,
        pool_tokens=1500,
        ample_tasks=2,
        pools_per_task=100,
    )
    texts = {doc_id: make_prose(doc_id, 20 + doc_id) for doc_id in range(150)}
    pieces = explode_sequence_pieces(
        pack_documents(documents(spark, texts.items()), vocabulary, 2, config)
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert sum(map(len, reconstructed.values())) > 10 * config.pool_tokens
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert {piece.sequence_id >> 32 for piece in pieces} == {0, 1}
    assert [
        PackingConfig().tasks_for(num_pools) for num_pools in (100, 100_000, 12_800_000)
    ] == [100, 4096, 100_000]


def test_fills_long_windows_from_shorter_tiers_before_splitting_documents():
    assert plan_windows([12, 4, 8, 5, 3], (4, 8, 16)) == [
        (16, [Piece(12, 0, 0), Piece(4, 1, 0)]),
        (8, [Piece(8, 2, 0)]),
        (8, [Piece(5, 3, 0), Piece(3, 4, 0)]),
    ]


def test_full_steps_have_balanced_costs():
    rng = random.Random(0)
    windows = plan_windows(
        [1 + int(rng.lognormvariate(6.5, 1)) for _ in range(2000)],
        (512, 1024, 2048, 4096),
    )
    costs = [
        sum(window.cost for window in step)
        for step in balance_steps(windows, 1 << 16)[:-1]
    ]
    assert max(costs) < 1.05 * min(costs)


def test_rejects_tiers_that_do_not_divide_evenly():
    with pytest.raises(ValueError, match="divide"):
        PackingConfig(tiers=(300, 512))


def test_edge_case_documents_can_be_reconstructed_from_pieces(
    spark, vocabulary, ids_of
):
    texts = {
        None: "no id",
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{100 + n: make_prose(n, 5 + 3 * n) for n in range(90)},
    }
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, texts.items())), vocabulary, 2, LAYOUT
    )
    reconstructed = defaultdict(list)
    for piece in explode_sequence_pieces(sequences_df).orderBy("start").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in texts.items()}

    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert {row.context_size for row in rows} == set(LAYOUT.tiers)
    assert sum(row.n_tokens for row in rows) > 0.98 * sum(
        row.context_size for row in rows
    )


def test_packing_keeps_duplicates_and_is_independent_of_input_order_and_partitioning(
    spark, vocabulary
):
    rows = [
        (1, None),
        (1, None),
        *((doc_id, make_prose(doc_id % 3)) for doc_id in range(2, 30)),
    ]
    original_pieces, repartitioned_pieces = (
        explode_sequence_pieces(
            pack_documents(docs_df, vocabulary, 2, LAYOUT)
        ).collect()
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(5),
        )
    )
    assert sorted(original_pieces) == sorted(repartitioned_pieces)
    assert Counter(piece.doc_id for piece in original_pieces)[1] == 2


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


def test_sample_dataset_pieces_have_valid_checksums_and_contiguous_offsets(
    spark, tiny_dir, ids_of
):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    token_ids = {doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in docs}
    sequence_lengths = Counter()
    for piece in packed_pieces(spark, tiny_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(size not in (512, 1024, 2048, 4096) for size in sequence_lengths.values())
        <= 1
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_duplicates_are_all_packed_and_spread_across_tasks(
    spark, vocabulary, ids_of, split_hot_keys, hot_id
):
    rows = [(hot_id, make_prose(0))] * 601 + [(i, make_prose(i)) for i in range(1, 40)]
    config = PackingConfig(pool_tokens=8 * len(make_prose(0)))
    sequences = pack_documents(
        documents(spark, rows), vocabulary, END_OF_DOCUMENT_ID, config
    ).collect()
    actual_counts = Counter()
    expected_counts = Counter()
    tokens_per_task = Counter()
    for doc_id, text in rows:
        expected_counts[doc_id] += len(ids_of(text))
    for sequence in sequences:
        tokens_per_task[sequence.sequence_id >> 32] += sequence.n_tokens
        for piece in sequence.pieces:
            actual_counts[piece.doc_id] += piece.length
    assert actual_counts == expected_counts
    assert max(tokens_per_task.values()) < expected_counts.total() / 8
