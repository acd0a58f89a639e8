"""Tests for wavelet matrices against plain arrays, and for token shards against the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    random_text,
    read_stored_documents,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.llm.test_bpe import make_edge_case_texts
from vanecast.llm import plans
from vanecast.llm.chunks import vocabulary_path
from vanecast.llm.token_shards import LibraryEncoder, write_token_shards
from vanecast.llm.wavelet import WaveletMatrix

TOKENIZER_PATH = vocabulary_path(plans.TOKENIZER_FILE)


def expected_token_layout(rows: list[tuple], end_id: int = 0) -> list[tuple]:
    """Return `(doc_id, start, ids)` for each document. `rows` must already be sorted."""
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize(
    ("length", "greatest"),
    [(0, 1), (1, 0), (512, 3), (1500, 255), (3000, 50_256), (700, 2**20)],
)
def test_access_rank_and_select_match_plain_array(length, greatest):
    ids = np.random.default_rng(length).choice(
        [0, greatest // 3, greatest // 2, greatest], length
    )
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_buffers(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (0, 1, greatest // 3, greatest, greatest + 1, 2**30, -1):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(name):
    path = vocabulary_path(name)
    texts = [*make_edge_case_texts(), random_text(1, 2000)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        LibraryEncoder(Path(path).read_text()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_shards_with_edge_case_rows_support_read_count_and_search(
    spark, tmp_path, unmerged_partitions
):
    edge_case_rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(0, 100) * 300),
    ]
    rows = edge_case_rows + [
        (doc_id, random_text(doc_id, 40)) for doc_id in range(3, 60)
    ]
    docs = with_clashing_columns(documents(spark, reversed(rows)))
    shards = write_token_shards(
        docs, str(tmp_path / "ids"), TOKENIZER_PATH, end_id=50_256, shard_tokens=700
    )
    assert len(list((tmp_path / "ids").glob("*.parquet"))) > 6

    expected = expected_token_layout(rows, end_id=50_256)
    expected_docs = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in expected
    ]
    assert collect_sorted_tuples(shards.documents()) == sort_rows(expected_docs)

    sequence = [token for _, _, ids in expected for token in ids]
    target_token = sequence[-2]
    n_tokens = len(sequence)
    assert (
        collect_sorted_tuples(shards.tokens_between(n_tokens - 1500, n_tokens + 9))
        == list(enumerate(sequence))[-1500:]
    )
    assert collect_sorted_tuples(shards.counts([target_token, 50_256])) == [
        (target_token, sequence.count(target_token)),
        (50_256, len(rows)),
    ]
    assert collect_sorted_tuples(shards.occurrences(target_token)) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == target_token
    ]


def test_empty_input_returns_no_documents(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path / "ids"), TOKENIZER_PATH)
        .documents()
        .isEmpty()
    )


def test_plan_round_trip_matches_tokenizers_library(spark, small_tables):
    rows = expected_token_layout(list(read_stored_documents(small_tables).items()))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in rows
    ]
    assert collect_sorted_tuples(plans.token_files(spark, small_tables)) == expected
