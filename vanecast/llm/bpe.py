"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

A word starts as one row per byte. A recursive query joins the rows with the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins token ids with the
vocabulary and concatenates their bytes in order. No shuffle is required.
"""

import base64
import heapq
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from vanecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    get_text_buffers,
)
from vanecast.llm.chunks import SPLIT_PATTERN, ChunkCache
from vanecast.llm.execution import pack_row, prepare_workers, make_text_udf, unpack_row

# The query runs one iteration per merge of its longest word, and each iteration scans the whole word.
# Longer words use an equivalent heap-based merge; otherwise a megabyte without spaces would take hours.
MAX_QUERY_WORD_BYTES = 256
# Row budget per query: a word of n bytes produces up to n * (n + 1) / 2 rows across all iterations.
MERGE_ROWS = 1 << 19
DECODE_ROWS = 1 << 15
# A third of the usual cache size, because the worker also holds the database in memory.
CACHE_BYTES = 32 << 20

# `merge` orders a word's pairs by rank, then by position. The left row of the chosen pair is dropped, the
# right row becomes the merged token, and the preceding row's `next_token` is updated.
MERGE_WORDS_SQL = """
WITH RECURSIVE steps(word, position, token, next_token, finished) AS (
    SELECT word, position, token, next_token, false FROM letters
    UNION ALL (
        WITH chosen AS (
            SELECT word, merge >> 16 AS merged, (merge & 65535)::INTEGER AS place
            FROM (
                SELECT word, min(rank * 65536 + position) AS merge
                FROM steps JOIN merges ON pair = token * 4294967296 + next_token
                WHERE NOT finished
                GROUP BY word
            )
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE next_token END,
               place IS NULL
        FROM steps LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, token::INTEGER AS token FROM steps WHERE finished ORDER BY word, position
"""

JOIN_TOKENS_SQL = """
SELECT document,
       CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END AS decoded
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY document
"""


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `token_ids`, the BPE encoding of `text` using a file of base64 tokens and their ranks.

    Each match of `SPLIT_PATTERN` is encoded separately, and rank ties are merged leftmost first.
    There are no special tokens. Null or empty text yields no ids, and long texts are never truncated.
    All rows, including duplicates, and all other columns are preserved; an existing `token_ids` is replaced.
    """
    ranks = _broadcast_ranks(docs, ranks_path)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_codec(ranks.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the bytes represented by `token_ids`; an existing `decoded` is replaced.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    ranks = _broadcast_ranks(docs, ranks_path)
    prepare_workers(docs.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(ranks.value).decode(ids)

    return docs.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply the equivalent of `encode_texts` followed by `decode_tokens`, in the same Python worker."""
    ranks = _broadcast_ranks(docs, ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    packed = pack_row(docs, round_trip_udf("text").alias("coded"))
    return unpack_row(
        packed, token_ids=col("coded.token_ids"), decoded=col("coded.decoded")
    )


class BytePairCodec:
    """A BPE codec that holds its vocabulary and merge table in a single-threaded, in-memory DuckDB database."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_ranks = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = ChunkCache(self._encode_chunks, CACHE_BYTES)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})

        # Two tokens can merge if their concatenation is also a token; the pair takes that token's rank.
        merges = [
            (self._ranks[token[:split_at]] << 32 | self._ranks[token[split_at:]], rank)
            for token, rank in self._ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in self._ranks and token[split_at:] in self._ranks
        ]
        self._load(
            "merges",
            pa.table(
                list(np.array(merges, np.int64).reshape(-1, 2).T), ["pair", "rank"]
            ),
        )
        token_ids = pa.array(self._ranks.values(), pa.int32())
        self._load(
            "vocabulary",
            pa.table(
                {"token": token_ids, "digits": [token.hex() for token in self._ranks]}
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls are treated as empty."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = np.full(len(ids), b"", object)
        for row_slice in iter_row_slices(lengths_to_offsets(lengths), DECODE_ROWS):
            doc_indices = np.repeat(
                np.arange(row_slice.start, row_slice.stop, dtype=np.int32),
                lengths[row_slice],
            )
            positions = np.arange(len(doc_indices), dtype=np.int32)
            tokens = pa.table(
                {
                    "document": doc_indices,
                    "position": positions,
                    "token": ids[row_slice].flatten(),
                }
            )
            result = self._query(JOIN_TOKENS_SQL, "tokens", tokens)
            decoded[result["document"].to_numpy()] = result["decoded"].to_numpy()
        return pa.array(decoded, pa.binary())

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        matches = list(map(self._split, chunks.to_numpy(zero_copy_only=False)))
        words = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, matches)))],
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False)
        lengths = np.diff(get_text_buffers(words)[1])
        is_token = np.fromiter(
            map(self._ranks.__contains__, strings), np.bool_, len(strings)
        )
        is_long = lengths > MAX_QUERY_WORD_BYTES
        vocab_idx, heap_idx, query_idx = map(
            np.flatnonzero, (is_token, ~is_token & is_long, ~is_token & ~is_long)
        )

        direct_ids = [[self._ranks[word]] for word in strings[vocab_idx]] + list(
            map(self._merge_by_heap, strings[heap_idx])
        )
        parts = [pa.array(direct_ids, pa.list_(pa.int32()))]
        if len(query_idx):
            cost_offsets = lengths_to_offsets(
                lengths[query_idx] * (lengths[query_idx] + 1) // 2
            )
            parts += [
                self._merge_by_query(words.take(query_idx[row_slice]))
                for row_slice in iter_row_slices(cost_offsets, MERGE_ROWS)
            ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([vocab_idx, heap_idx, query_idx]))
        )

    def _merge_by_query(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        word_indices = offsets_to_row_indices(offsets)
        tokens = self._byte_ranks[data]
        byte_columns = {
            "word": word_indices.astype(np.int32),
            "position": (np.arange(len(data)) - offsets[word_indices]).astype(np.int32),
            "token": tokens,
            "next_token": pa.array(
                np.roll(tokens, -1), mask=np.diff(word_indices, append=-1) != 0
            ),
        }
        merged = self._query(MERGE_WORDS_SQL, "letters", pa.table(byte_columns))
        id_offsets = np.searchsorted(
            merged["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return to_list_array(merged["token"].to_numpy(), id_offsets)

    def _merge_by_heap(self, word: bytes) -> list[int]:
        size = len(word)
        # Tokens are indexed by start offset. A token merged into its left neighbour has its end set to None.
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(left: int) -> None:
            if left >= 0 and (middle := token_ends[left]) < size:
                if (
                    rank := self._ranks.get(word[left : token_ends[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, left, middle, token_ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, left, middle, end = heapq.heappop(heap)
            if token_ends[left] == middle and token_ends[middle] == end:
                token_ends[left], token_ends[middle], prev_starts[end] = end, None, left
                push_pair(prev_starts[left])
                push_pair(left)
        return [
            self._ranks[word[start:end]]
            for start, end in enumerate(token_ends)
            if end is not None
        ]

    def _load(self, table_name: str, table: pa.Table) -> None:
        self._database.register("loaded", table)
        self._database.execute(f"CREATE TABLE {table_name} AS SELECT * FROM loaded")

    def _query(self, statement: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return self._database.sql(statement).to_arrow_table()


def _broadcast_ranks(docs: DataFrame, ranks_path: str) -> Broadcast:
    """Broadcast the rank file's contents, so the file only needs to exist on the driver."""
    return docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> BytePairCodec:
    """Return the cached codec. Spark reuses Python workers, so the codec and its chunk cache persist across tasks."""
    return BytePairCodec(rank_file)
