"""Sharded storage for a tokenized corpus that can be read, counted and searched without a separate index.

The token ids of all documents form one sequence, ordered by `doc_id` and split into shards at document
boundaries. Each shard is one compressed file containing a wavelet matrix of its token ids, the matrix's
rank directory, and its document ids and end offsets. The file holds a single self-contained Parquet row,
so Spark commits it safely on any file system and a reader needs only that row.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from vanecast.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_text_buffers,
    iter_text_slices,
)
from vanecast.llm.chunks import ID_BYTES, ChunkCache, chunk_offsets
from vanecast.llm.execution import Batches, constant, map_batches
from vanecast.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21
CHUNKS_PER_CALL = 64

# `part` is the partition that wrote the shard, and `start_in_part` is the shard's token offset within it.
SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "planes binary, ranks binary"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize `docs` (`doc_id, text`) with a `tokenizers` file and write shards to the new directory `path`.

    The tokenizer adds no special tokens; `end_id` is appended to each document. A shard is closed after
    the first document that brings it to `shard_tokens` tokens, so a document never spans shards.

    A null or empty text is encoded as just `end_id`. Null document ids sort first, ties are broken by a
    hash of the text, and duplicate rows are all written. Other columns are ignored. Empty input produces
    no shards.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    rows = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_docs = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    build_shards = partial(
        _build_shards, definition=definition, end_id=end_id, shard_tokens=shard_tokens
    )
    writer = map_batches(sorted_docs, build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="zstd")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of `write_token_shards`. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids`, with token ids as little-endian unsigned 32-bit integers."""
        return _map_shards(
            self._placed(),
            _read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position, token` for positions in [`start`, `end`), decoding only that range."""
        overlapping_shards = self._placed().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return _map_shards(
            overlapping_shards,
            partial(_read_token_range, start=start, end=end),
            "position long, token long",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `token, count` for each of `tokens`, using two rank queries per bit plane."""
        count_tokens = partial(_count_tokens, tokens=sorted(set(tokens)))
        shard_counts = _map_shards(
            self._files().withColumn("start", lit(0)),
            count_tokens,
            "token long, count long",
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return `position, doc_id, offset` (within the document) for every occurrence of `token`."""
        find_occurrences = partial(_find_occurrences, token=token)
        return _map_shards(
            self._placed(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)

    def _placed(self) -> DataFrame:
        return self._files().withColumn(
            "start", self._part_starts()[col("part")] + col("start_in_part")
        )

    def _part_starts(self) -> Column:
        """Return a constant array of each partition's starting token offset in the corpus."""
        sizes = dict(self._files().groupBy("part").agg(F.sum("n_tokens")).collect())
        starts = accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
        return constant(list(starts), "array<long>")


class LibraryEncoder:
    """Encodes texts with the `tokenizers` library, caching by chunk when that yields the same token ids."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode: Callable[[pa.Array], pa.ListArray] = self._encode_each
        if _supports_chunked_encoding(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            # A byte-level vocabulary represents each byte as one character.
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self.encode = ChunkCache(self._encode_chunks).encode

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode chunks, concatenating those that tokenize independently to amortize per-call overhead."""
        data, offsets = get_text_buffers(chunks)
        is_split_point = ~np.isin(offsets, chunk_offsets(data, offsets[:1]))
        is_split_point[::CHUNKS_PER_CALL] = is_split_point[-1] = True
        ids = self._encode_each(
            to_binary_array(data, offsets[is_split_point]).cast(pa.string())
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        if token_offsets[-1] != len(data):
            # A byte is missing from the vocabulary, so token lengths cannot map ids back to their chunks.
            return self._encode_each(chunks)
        return to_list_array(ids, np.searchsorted(token_offsets, offsets))


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with no added token that could span two chunks."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            all(
                "!" <= character <= "~" and character not in ",."
                for character in token["content"]
            )
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> LibraryEncoder:
    """Return this worker's encoder. Spark reuses Python workers, so its chunk cache persists across tasks."""
    return LibraryEncoder(definition)


def _encode_documents(
    batches: Batches, encoder: LibraryEncoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice])
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), ends, end_id)
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(ids, ends + np.arange(1, len(ends) + 1)),
            )


def _group_into_shards(
    documents: Iterator[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[list]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _build_shards(
    batches: Batches, definition: Broadcast, end_id: int, shard_tokens: int
) -> Batches:
    tokens_written = 0
    for shard in _group_into_shards(
        _encode_documents(batches, _get_cached_encoder(definition.value), end_id),
        shard_tokens,
    ):
        doc_ids, ids = zip(*shard)
        matrix = WaveletMatrix.of(np.concatenate(ids))
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start_in_part": [tokens_written],
                "n_tokens": [matrix.length],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_ends": [lengths_to_offsets(list(map(len, ids)))[1:]],
                "planes": [matrix.planes.tobytes()],
                "ranks": [matrix.ranks.tobytes()],
            }
        )
        tokens_written += matrix.length


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, n_tokens, doc_ids, doc_ends, planes, ranks in zip(
                *batch.columns
            ):
                matrix = WaveletMatrix.from_buffers(
                    n_tokens.as_py(), planes.as_buffer(), ranks.as_buffer()
                )
                doc_offsets = np.append(0, doc_ends.values.to_numpy())
                yield pa.record_batch(
                    func(_Shard(start.as_py(), doc_ids.values, doc_offsets, matrix))
                )

    return map_batches(
        shards.select("start", "n_tokens", "doc_ids", "doc_ends", "planes", "ranks"),
        process_batches,
        schema,
    )


def _read_documents(shard: _Shard) -> dict:
    offsets = shard.doc_offsets
    ids = to_binary_array(shard.matrix.decode().astype("<u4"), ID_BYTES * offsets)
    return {
        "doc_id": shard.doc_ids,
        "start": shard.start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": ids,
    }


def _read_token_range(shard: _Shard, start: int, end: int) -> dict:
    positions = np.arange(
        max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
    )
    return {
        "position": shard.start + positions,
        "token": shard.matrix.access(positions),
    }


def _count_tokens(shard: _Shard, tokens: list[int]) -> dict:
    return {
        "token": pa.array(tokens, pa.int64()),
        "count": pa.array(map(shard.matrix.count, tokens), pa.int64()),
    }


def _find_occurrences(shard: _Shard, token: int) -> dict:
    positions = shard.matrix.occurrences(token)
    doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
    offsets = positions - shard.doc_offsets[doc_indices]
    return {
        "position": shard.start + positions,
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": offsets,
    }
