"""NumPy views of Arrow string and list arrays, for vectorized batch processing inside tasks.

Variable-length rows are stored contiguously in one flat array. Their `offsets` have one more entry than
there are rows: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
BLOCK_POSITIONS = 1 << 14

NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Every byte of a non-ASCII character is treated as part of a letter.
LETTER_MASK = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` plus one text, to bound working memory."""
    return iter_row_slices(get_text_buffers(texts)[1], max_bytes)


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most `max_values` values plus one row."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // max_values)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(offsets) - 1])
    )


def reduce_rows(
    combine: np.ufunc,
    result: np.ndarray,
    offsets: np.ndarray,
    compute_values: Callable[[int, int], np.ndarray],
) -> np.ndarray:
    """Reduce each row's values into the corresponding row of `result`, in place. Rows must be non-empty.

    `compute_values(start, end)` returns one column per position in that range. It is called one block at a
    time, so memory use is independent of row length.
    """
    for start in range(0, offsets[-1], BLOCK_POSITIONS):
        end = min(start + BLOCK_POSITIONS, offsets[-1])
        row_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        block = compute_values(start, end)
        partial = combine.reduceat(
            block, np.maximum(offsets[row_slice] - start, 0), axis=1, dtype=block.dtype
        )
        combine(result[row_slice], partial.T, out=result[row_slice])
    return result


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit hashes."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes, combining sub-windows that may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` hashes."""
    return sliding_reduce(hashes, width, lambda left, right: mix_hashes(left) + right)


@dataclass(frozen=True)
class Words:
    """Texts split into words: each word's byte span in `data`, and the word offsets of each text."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray) -> "Words":
        """Split texts into maximal runs of the bytes set in `word_byte_mask`, lowercasing ASCII letters."""
        data, byte_offsets = get_text_buffers(texts)
        lowercased = data.tobytes().lower()
        in_word = np.frombuffer(
            lowercased.translate(word_byte_mask.tobytes()), np.bool_
        )
        continues_word = np.zeros(len(data) + 1, np.bool_)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(lowercased, np.uint8),
            byte_offsets,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings().dictionary_encode()
        return hash_strings(encoded.dictionary).take(encoded.indices.to_numpy())
