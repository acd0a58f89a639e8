"""Wavelet matrix used to store a shard of token ids.

See Claude et al., "The wavelet matrix" (2015). Bit plane 0 holds the most significant bit of every id.
Each subsequent plane holds the next bit, with the ids stably partitioned so that those with a 0 in the
previous plane come first. A rank query maps a position in one plane to the same id's position in the next.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit planes with a block-level rank directory.

    `planes[level, block]` holds a block's 64-bit words, and `ranks[level, block]` counts the set bits before it.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        n_levels = max_id.bit_length()
        planes = np.zeros((n_levels, _num_blocks(len(ids)), BLOCK_WORDS), "<u8")
        for level in range(n_levels):
            bits = ids & (1 << n_levels - 1 - level) != 0
            packed_bits = np.packbits(bits, bitorder="little")
            planes[level].reshape(-1).view(np.uint8)[: len(packed_bits)] = packed_bits
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_buffers(cls, length: int, planes, ranks) -> "WaveletMatrix":
        """Create a zero-copy view over the serialized `planes` and `ranks` buffers."""
        n_blocks = _num_blocks(length)
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, BLOCK_WORDS)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, positions)
            bits = self._rank(level, positions + 1) - ones
            ids = 2 * ids + bits
            positions = np.where(bits, self._zeros(level) + ones, positions - ones)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in [`start`, `end`)."""
        return len(self._run(token, start, self.length if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        token_range = self._run(token, 0, self.length)
        positions = np.arange(token_range.start, token_range.stop)
        for level in reversed(range(len(self.planes))):
            bit = self._bit(token, level)
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each plane's permutation."""
        n_levels = len(self.planes)
        ids = np.zeros(self.length, np.min_scalar_type((1 << n_levels) - 1))
        for level in reversed(range(n_levels)):
            packed_bits = self.planes[level].view(np.uint8)
            bits = np.unpackbits(
                packed_bits, count=self.length, bitorder="little"
            ).view(np.bool_)
            zeros = self._zeros(level)
            reordered = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = reordered[:zeros]
            ids[np.flatnonzero(bits)] = reordered[zeros:] | 1 << n_levels - 1 - level
        return ids

    def _bit(self, token: int, level: int) -> int:
        return token >> len(self.planes) - 1 - level & 1

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _run(self, token: int, start: int, end: int) -> range:
        """Return the range of the token's occurrences after the last permutation, where equal ids are contiguous."""
        if not 0 <= token < 1 << len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for level in range(len(self.planes)):
            ones = self._rank(level, bounds)
            bounds = (
                self._zeros(level) + ones if self._bit(token, level) else bounds - ones
            )
        return range(*bounds.tolist())

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.planes[level, blocks] & ~(~np.uint64(0) << prefix_lengths)
        return self.ranks[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ordinals`.

        The rank directory locates the block, and a binary search finds the position within it.
        """
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        positions = BLOCK_BITS * (np.searchsorted(block_ranks, ordinals, "right") - 1)
        step = BLOCK_BITS
        while step := step // 2:
            ones = self._rank(level, positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ordinals)
        return positions


def _num_blocks(length: int) -> int:
    """Return the number of blocks needed to cover `length` ids plus the one-past-the-end position."""
    return length // BLOCK_BITS + 1
