"""Wavelet matrix (Claude and Navarro, 2012): a succinct, self-indexed integer sequence.

There is one bit plane per bit of the values, most significant first. After each plane the values
are stably partitioned by that bit, so equal values end up adjacent. Rank maps a position down
through the planes and select maps it back up. Access, counting and lookup therefore take one step
per plane, in little more space than the bit-packed values themselves.
"""

from dataclasses import dataclass

import numpy as np

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks. `ones` holds the number of set bits before each block."""

    blocks: np.ndarray
    ones: np.ndarray

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_len = np.clip(
            bit_offset[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        )
        prefix = np.where(
            prefix_len > 0,
            self.blocks[block] << (-prefix_len & 63).astype(np.uint64),
            0,
        )
        return self.ones[block] + np.bitwise_count(prefix).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self.ones if bit else BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block])[:, None] - (
            np.cumsum(counts, axis=1) - counts
        )
        word = (remaining >= 0).sum(axis=1) - 1
        rows = np.arange(len(ranks))
        words = words[rows, word]
        remaining = remaining[rows, word]
        bit_offset = np.zeros(len(ranks), np.uint64)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(words >> bit_offset & (2**half_width - 1))
            in_upper_half = remaining >= lower_count
            remaining -= lower_count * in_upper_half
            bit_offset += np.uint64(half_width) * in_upper_half
        return block * BLOCK_BITS + word * 64 + bit_offset.astype(np.int64)


class WaveletMatrix:
    """A sequence of `length` integers, backed by serialised bit planes and their rank directories."""

    def __init__(self, length: int, planes: bytes, ranks: bytes):
        self.length = length
        self.planes = planes
        self.ranks = ranks
        n_blocks = length // BLOCK_BITS + 1
        blocks = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, WORDS_PER_BLOCK)
        ones = np.frombuffer(ranks, "<u4").reshape(-1, n_blocks).astype(np.int64)
        self._planes = list(map(BitPlane, blocks, ones))
        self._zeros = [
            length - plane.rank(np.array([length]))[0] for plane in self._planes
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from fewer than 2 ** 32 unsigned integers."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        n_blocks = len(values) // BLOCK_BITS + 1
        planes = np.zeros(
            (max_value.bit_length(), n_blocks * BLOCK_BITS // 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = values & (1 << shift) != 0
            plane[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        ones = (
            np.bitwise_count(planes.view("<u8"))
            .reshape(len(planes), n_blocks, -1)
            .sum(axis=2)
        )
        ranks = (np.cumsum(ones, axis=1) - ones).astype("<u4")
        return cls(len(values), planes.tobytes(), ranks.tobytes())

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"positions must be from 0 to {self.length - 1}")
        values = np.zeros(len(positions), np.int64)
        for plane, zeros in zip(self._planes, self._zeros):
            bits = plane.bits(positions)
            ones = plane.rank(positions)
            values = values << 1 | bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `value` in the range [start, stop)."""
        lower, upper = self._descend(
            value, *slice(start, stop).indices(self.length)[:2]
        )
        return max(int(upper - lower), 0)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        positions = np.arange(*self._descend(value, 0, self.length))
        for shift, (plane, zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all values. Undoing the partitions is much faster than accessing each position."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for shift, (plane, zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            packed = plane.blocks.view(np.uint8)
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(
                bool
            )
            merged = np.empty_like(values)
            merged[np.flatnonzero(~bits)] = values[:zeros]
            merged[np.flatnonzero(bits)] = values[zeros:] | 1 << shift
            values = merged
        return values

    def _descend(self, value: int, start: int, stop: int) -> np.ndarray:
        """Map the occurrences of `value` in [start, stop) to their range after the last partition."""
        bounds = np.array([start, stop] if value >> len(self._planes) == 0 else [0, 0])
        shifts = reversed(range(len(self._planes)))
        for shift, plane, zeros in zip(shifts, self._planes, self._zeros):
            ones = plane.rank(bounds)
            bounds = zeros + ones if value >> shift & 1 else bounds - ones
        return bounds
