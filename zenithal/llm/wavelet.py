"""A wavelet matrix whose bit-planes are stored as compressed blocks with rank samples.

Plane 0 holds the top bit of every value. Each subsequent plane holds the next bit, after a stable
partition by the previous bit (Claude, Navarro & Ordóñez 2015, "The wavelet matrix"). This groups
similar values, so the compressed size approaches the entropy of the sequence. A query for one
position or one value decompresses one or two blocks per plane.

Layout (little-endian): a header, a directory of each block's byte size and popcount, the blocks.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard

from zenithal.llm.tasks import offsets_of

MAGIC = b"ZWM1"
BLOCK_BITS = 2**16

# Magic number, number of values, number of planes, bits per block.
_HEADER = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER)


def encode_matrix(values: np.ndarray, block_bits: int = BLOCK_BITS) -> bytes:
    """Serialize a sequence of unsigned integers as a wavelet matrix."""
    n_planes = int(values.max(initial=0)).bit_length()
    header = struct.pack(_HEADER, MAGIC, len(values), n_planes, block_bits)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks, directory = [], []
    for shift in reversed(range(n_planes)):
        zeros, ones = [], []
        for start in range(0, len(values), block_bits):
            chunk = values[start : start + block_bits]
            bits = (chunk & (1 << shift)) != 0
            zeros.append(chunk.take(np.flatnonzero(~bits), mode="wrap"))
            ones.append(chunk.take(np.flatnonzero(bits), mode="wrap"))
            blocks.append(compressor.compress(np.packbits(bits).tobytes()))
            directory.append((len(blocks[-1]), len(ones[-1])))
        values = np.concatenate(zeros + ones)
    return b"".join([header, np.array(directory, "<u4").tobytes(), *blocks])


class BitPlane:
    """A bit vector with rank and select support that reads only the blocks a query needs."""

    def __init__(
        self,
        read_block: Callable[[int], bytes],
        n_ones: np.ndarray,
        size: int,
        block_bits: int,
    ):
        self._read_block = read_block
        self._block_bits = block_bits
        self.starts = np.minimum(np.arange(len(n_ones) + 1) * block_bits, size)
        self.ones_before = offsets_of(n_ones)
        self.zeros_before = self.starts - self.ones_before
        self.n_zeros = int(self.zeros_before[-1])

    def block(self, block_idx: int) -> np.ndarray:
        """Read one block as a boolean array."""
        size = int(self.starts[block_idx + 1] - self.starts[block_idx])
        packed = np.frombuffer(self._read_block(block_idx), np.uint8)
        return np.unpackbits(packed, count=size).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. The end of the plane is a valid position."""
        blocks = np.minimum(positions // self._block_bits, len(self.starts) - 2)
        ranks = self.ones_before[blocks]
        for block_idx in np.unique(blocks):
            ones = np.flatnonzero(self.block(block_idx)) + self.starts[block_idx]
            ranks[blocks == block_idx] += np.searchsorted(
                ones, positions[blocks == block_idx]
            )
        return ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of `bit` at the given zero-based `ranks`, which must be ascending."""
        rank_samples = self.ones_before if bit else self.zeros_before
        bounds = np.searchsorted(ranks, rank_samples)
        positions = np.empty_like(ranks)
        for block_idx in np.flatnonzero(np.diff(bounds)):
            block_slice = slice(bounds[block_idx], bounds[block_idx + 1])
            matching = np.flatnonzero(self.block(block_idx) == bool(bit))
            positions[block_slice] = (
                matching[ranks[block_slice] - rank_samples[block_idx]]
                + self.starts[block_idx]
            )
        return positions


class WaveletMatrix:
    """Reader for a wavelet matrix stored in the first `n_bytes` of an open file."""

    def __init__(self, file: pa.NativeFile):
        magic, self.size, n_planes, block_bits = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != MAGIC:
            raise ValueError("The file is not a wavelet matrix.")
        n_blocks = -(-self.size // block_bits)
        directory = np.frombuffer(
            file.read_at(8 * n_planes * n_blocks, _HEADER_BYTES), "<u4"
        )
        offsets = (
            _HEADER_BYTES + directory.nbytes + offsets_of(directory[::2])
        ).tolist()
        n_ones = directory[1::2].reshape(n_planes, n_blocks)
        decompressor = zstandard.ZstdDecompressor()

        def build_plane(level: int) -> BitPlane:
            def read_block(block_idx: int) -> bytes:
                index = level * n_blocks + block_idx
                start, end = offsets[index : index + 2]
                return decompressor.decompress(file.read_at(end - start, start))

            return BitPlane(read_block, n_ones[level], self.size, block_bits)

        self.n_bytes = offsets[-1]
        self._planes = [build_plane(level) for level in range(n_planes)]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = np.split(
                plane.rank(np.append(positions, positions + 1)), 2
            )
            values = 2 * values + (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, plane.n_zeros + ranks, positions - ranks
            )
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `value` in the range [start, stop)."""
        first, end = self._descend(value, start, self.size if stop is None else stop)
        return int(end - first)

    def occurrences(self, value: int) -> np.ndarray:
        """Return all positions of `value` in ascending order."""
        positions = np.arange(*self._descend(value, 0, self.size))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition, from last to first."""
        values = np.zeros(self.size, np.min_scalar_type(2 ** len(self._planes) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self._planes)):
            values[plane.n_zeros :] |= 1 << shift
            zeros = np.split(values[: plane.n_zeros], plane.zeros_before[1:-1])
            ones = np.split(values[plane.n_zeros :], plane.ones_before[1:-1])
            for block_idx, chunk in enumerate(np.split(buffer, plane.starts[1:-1])):
                bits = plane.block(block_idx)
                chunk[np.flatnonzero(~bits)] = zeros[block_idx]
                chunk[np.flatnonzero(bits)] = ones[block_idx]
            values, buffer = buffer, values
        return values

    def _descend(self, value: int, start: int, stop: int) -> np.ndarray:
        """Map occurrences of `value` in [start, stop) to a contiguous range after the last plane."""
        if value >> len(self._planes):
            return np.array([0, 0])
        bounds = np.array([start, stop])
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            ones = plane.rank(bounds)
            bounds = plane.n_zeros + ones if value >> shift & 1 else bounds - ones
        return bounds
