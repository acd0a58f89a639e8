"""Chunk-level cache shared by both byte-level tokenizers, so that each distinct word is encoded once."""

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vanecast.llm.arrays import to_binary_array, to_list_array, get_text_buffers

# Pre-tokenization pattern that byte-level BPE uses to split a text into separately encoded words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 96 << 20
CACHE_RETAIN_FRACTION = 0.75
# Memory overhead per cache entry: one dict slot and two bytes objects, excluding their content.
ENTRY_BYTES = 120
ID_BYTES = 4


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Texts are split before a space or line feed that does not follow whitespace, and before a comma or
    period that follows an ASCII letter. No match of `SPLIT_PATTERN` spans or looks ahead across such a
    boundary, so chunks can be encoded independently.
    """
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lowered = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        & (lowered >= ord("a"))
        & (lowered <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Encodes texts chunk by chunk, calling `encode_chunks` only for cache misses."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each text. Null texts are treated as empty."""
        data, text_offsets = get_text_buffers(texts)
        offsets = chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, offsets).dictionary_encode()
        ids, id_offsets = get_text_buffers(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(offsets, text_offsets)] // ID_BYTES,
        )

    def _packed_ids(self, distinct_chunks: pa.BinaryArray) -> pa.LargeBinaryArray:
        if self._bytes > self._max_bytes:
            self._forget()
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        miss_indices = np.flatnonzero(~packed_ids.astype(np.bool_))
        if len(miss_indices):
            uncached_chunks = distinct_chunks.take(miss_indices).cast(pa.string())
            encoded = self._encode_chunks(uncached_chunks)
            ids = encoded.values.to_numpy().astype(np.int32).tobytes()
            spans = pairwise(
                (encoded.offsets.to_numpy().astype(np.int64) * ID_BYTES).tolist()
            )
            packed_ids[miss_indices] = np.fromiter(
                (ids[start:end] for start, end in spans), object, len(miss_indices)
            )
            self._known.update(zip(chunks[miss_indices], packed_ids[miss_indices]))
            self._bytes += (
                len(get_text_buffers(uncached_chunks)[0])
                + len(ids)
                + ENTRY_BYTES * len(miss_indices)
            )
        return pa.array(packed_ids, pa.large_binary())

    def _forget(self) -> None:
        """Evict the most recently added entries (LIFO). Frequent chunks tend to appear early, so they stay cached."""
        while self._bytes > CACHE_RETAIN_FRACTION * self._max_bytes:
            chunk, ids = self._known.popitem()
            self._bytes -= len(chunk) + len(ids) + ENTRY_BYTES
