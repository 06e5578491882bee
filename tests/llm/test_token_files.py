import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cardscope.llm import tokens
from cardscope.llm.queries import token_stream
from cardscope.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from cardscope.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    unpack_token_ids,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_when_word_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    path = tokens.tokenizer_path(name)
    encoder = tokens.TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [make_prose(1), "", make_prose(2)],
        EDGE_CASE_TEXTS[1:6],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.TextEncoder(vocabulary)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x320) | st.sampled_from("aeSé.,!' ")))
def test_encoding_matches_tokenizer_on_arbitrary_latin_text(encoder, ids_of, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_encoding_matches_tokenizer_on_case_and_punctuation_variants_of_cached_stem(
    encoder, ids_of
):
    text = """été Été ÉTÉ, été... été?!?!?!) (été) été's été2. é.té "Été" ...  µ ªº ÿß. <|endoftext|>, été"""
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, MAX_VOCABULARY - 1), max_size=40),
    st.integers(1, 30),
)
def test_block_encoding_round_trips(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_large_block_compresses_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.5, 500_000) % 30_000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    assert 8 * len(block) / len(ids) < -(probabilities @ np.log2(probabilities)) + 0.6


@pytest.mark.parametrize("order", [1, 2])
def test_ids_predictable_from_context_compress_below_one_bit_each(order):
    ids = [1, 2]
    for _ in range(200_000):
        ids.append((3 * ids[-1] + (order - 1) * 7 * ids[-2] + 1) % 61)
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1


def test_detects_corruption_and_truncation_at_every_offset():
    # The corruption is synthetic.
    block = encode_block(np.arange(20))
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_rejects_ids_beyond_vocabulary_limit():
    with pytest.raises(ValueError, match="must be below"):
        encode_block(np.array([MAX_VOCABULARY]))


def test_edge_case_documents_round_trip_in_order_across_shards_and_blocks(
    spark, setting, tmp_path, vocabulary, ids_of
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-5, "same id a"),
        (-5, "same id b"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(10 * i, make_prose(i)) for i in range(1, 40)]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(tmp_path), vocabulary, 2, block_tokens=500)

    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.token_ids)) for row in stored] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    shards = pq.read_table(tmp_path / "blocks")["shard"].to_pylist()
    assert 1 < len(set(shards)) < len(shards)


def test_skewed_doc_id_is_written_by_multiple_tasks(
    spark, setting, tmp_path, vocabulary, ids_of
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [make_prose(seed, 20) for seed in range(80)]
    write_token_files(
        documents(spark, [(None, text) for text in texts]), str(tmp_path), vocabulary, 2
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [unpack_token_ids(row.token_ids) for row in stored] == [
        ids_of(text) for text in sorted(texts)
    ]
    assert (
        max(map(len, pq.read_table(tmp_path / "blocks")["doc_ids"].to_pylist()))
        <= len(texts) / 4
    )


def test_empty_input_produces_empty_stream(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path, vocabulary):
    write_token_files(
        documents(spark, [(1, make_prose(1))]), str(tmp_path / "good"), vocabulary, 2
    )
    # The corruption is synthetic.
    blocks_df, shards_df = (
        spark.read.parquet(str(tmp_path / "good" / name))
        for name in ("blocks", "shards")
    )
    blocks_df.withColumn("block", blocks_df.block.substr(1, 100)).write.parquet(
        str(tmp_path / "bad" / "blocks")
    )
    shards_df.write.parquet(str(tmp_path / "bad" / "shards"))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_token_stream_has_expected_offsets_and_checksums_on_sample_data(
    spark, tiny_dir, ids_of
):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ids_per_doc = [np.array(ids_of(doc["text"]), "<u4") for doc in docs]
    offsets = [0, *accumulate(map(len, ids_per_doc))]
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, ids_per_doc)
    ]
    assert sorted(map(tuple, token_stream(spark, tiny_dir).collect())) == expected
