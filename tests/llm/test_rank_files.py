"""Test BPE rank files against ``tiktoken``. The texts and the small vocabularies are synthetic."""

import random
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from cardscope.llm.bpe import BpeCodec, round_trip
from cardscope.llm.rank_files import infer_merges, read_ranks
from cardscope.llm.tokens import tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_infer_merges_selects_pair_produced_by_earlier_merges():
    merges = infer_merges(BYTE_RANKS | {b"abc": 258, b"bc": 256, b"ab": 257})
    assert merges == [(b"b", b"c"), (b"a", b"b"), (b"a", b"bc")]


def test_rejects_vocabularies_not_representable_as_merges():
    with pytest.raises(ValueError, match="rank 256"):
        infer_merges(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="256 bytes"):
        read_ranks(b"YQ== 0\n\n")


def test_codec_matches_tiktoken_on_all_tokens_and_random_concatenations(path, library):
    token_texts = [library.decode([token]) for token in range(library.n_vocab)]
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(token_texts, k=8)) for _ in range(3000)]
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 2000),
        *token_texts,
        *random_texts,
        *(text.replace(" ", "") for text in random_texts),
    ]
    codec = BpeCodec(path)
    expected = [library.encode_ordinary(text or "") for text in texts]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == [text or "" for text in texts]


def test_dataframe_round_trip_preserves_text(spark, path, library):
    results = round_trip(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))).coalesce(1), path
    ).collect()
    expected = [
        (library.encode_ordinary(text or ""), text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [(row.token_ids, row.decoded) for row in results] == expected
