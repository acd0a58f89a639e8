"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    clashing_columns_are_intact,
    documents,
    sort_rows,
    random_text,
    read_stored_documents,
    collect_sorted_tuples,
    with_clashing_columns,
)
from vanecast.llm import plans
from vanecast.llm.bpe import (
    MAX_QUERY_WORD_BYTES,
    BytePairCodec,
    decode_tokens,
    encode_texts,
    round_trip,
)
from vanecast.llm.chunks import SPLIT_PATTERN, ChunkCache, vocabulary_path

RANKS_PATH = vocabulary_path(plans.RANKS_FILE)

# Edge cases for the split pattern: whitespace variants, contractions, combining marks and symbols.
FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x00", "\x85", "\xa0"),
    *(
        "\u1680",
        "\u2003",
        "\u2028",
        "\u3000",
        "'s",
        "'ll",
        "'T",
        "'",
        "the",
        "aa",
        "a",
        "é",
        "ß",
        "e\u0301",
    ),
    *("©", "12", "½", "中文", "あ", "😀", "...", ",", "<|endoftext|>"),
]


def make_edge_case_texts(count: int = 400) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def make_tiktoken_encoder(path: str):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encode():
    return make_tiktoken_encoder(RANKS_PATH)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(Path(RANKS_PATH).read_bytes())


@pytest.mark.parametrize("name", [plans.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(name):
    codec = BytePairCodec(Path(vocabulary_path(name)).read_bytes())
    texts = make_edge_case_texts()
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary_path(name)), texts)
    )
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_tied_pairs_merge_left_to_right_for_any_word_length(codec, encode):
    lengths = [3, 7, MAX_QUERY_WORD_BYTES, MAX_QUERY_WORD_BYTES + 1, 20_001]
    patterns = ["a", "ab", "0", random_text(1, 5000).replace(" ", "")]
    texts = [
        (pattern * (length // len(pattern) + 1))[:length]
        for pattern in patterns
        for length in lengths
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_handles_batch_of_only_null_and_empty_texts(codec):
    token_ids = codec.encode(pa.array([None, ""]))
    assert (token_ids.to_pylist(), codec.decode(token_ids).to_pylist()) == (
        [[], []],
        [b"", b""],
    )


def test_cache_eviction_does_not_change_token_ids(codec, encode):
    cache = ChunkCache(codec.encode, max_bytes=1000)
    texts = [random_text(seed % 3, 50) for seed in range(6)]
    assert [cache.encode(pa.array([text]))[0].as_py() for text in texts] == list(
        map(encode, texts)
    )


def test_encodes_and_decodes_edge_case_rows(spark, encode):
    rows = [
        (1, None),
        (None, ""),
        (2, "twice"),
        (2, "twice"),
        (3, random_text(1, 300) * 700),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, partitions=1)
    ).withColumnRenamed("source", "token_ids")
    expected = sort_rows(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    for result_df in (
        round_trip(docs, RANKS_PATH),
        decode_tokens(encode_texts(docs, RANKS_PATH), RANKS_PATH),
    ):
        assert (
            collect_sorted_tuples(result_df, "doc_id", "token_ids", "decoded")
            == expected
        )
        assert clashing_columns_are_intact(result_df)
    assert round_trip(documents(spark, []), RANKS_PATH).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, [64, 10**6]), (2, [64, None]), (3, None), (4, [64])]
    tokens_df = spark.createDataFrame(rows, "id int, token_ids array<int>")
    assert collect_sorted_tuples(
        decode_tokens(tokens_df.coalesce(1), RANKS_PATH), "id", "decoded"
    ) == [(1, None), (2, None), (3, b""), (4, b"a")]


def test_plan_digests_match_tiktoken(spark, small_tables, encode):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = encode(text)
        hash_inputs = " ".join(map(str, token_ids)), text
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        make_expected_row(*row) for row in read_stored_documents(small_tables).items()
    ]
    assert collect_sorted_tuples(plans.bpe_round_trip(spark, small_tables)) == expected
