"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Each id is encoded as its frequency rank, and that code is split into chunks, low bits first.
Level `k` stores the `k`-th chunk of every code that has one, plus a continuation bitmap. The number
of set bits before a code is its position in the next level. A rank directory stores that count for
every 512th bit, so looking up an id takes at most three small reads per level.

File layout (little-endian, no padding between sections):

    header     "DAC1", the number of distinct ids, the number of chunks in each level (uint32)
    symbols    the distinct ids, most frequent first (uint32)
    per level  chunks, packed starting from the low bits of each byte
               continuation bitmap, padded to whole blocks of 512 bits
               rank directory: the number of set bits before each block (uint32)
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from apptally.llm.arrays import counts_to_offsets

# Chunk width in bits for each level. Each width divides 8, and the widths sum to 32.
CHUNK_BITS = (8, 2, 2, 4, 8, 8)

_MAGIC = b"DAC1"
_HEADER_FORMAT = f"<4sI{len(CHUNK_BITS)}I"
_BLOCK_BITS = 512


def _pack_bits(chunks: np.ndarray, bits: int) -> bytes:
    per_byte = 8 // bits
    padded = np.pad(chunks, (0, -len(chunks) % per_byte))
    return sum(
        padded[slot::per_byte] << slot * bits for slot in range(per_byte)
    ).tobytes()


def _unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8)
    slots = [packed >> shift & (1 << bits) - 1 for shift in range(0, 8, bits)]
    return np.stack(slots, axis=1).ravel()[:count]


def encode(ids: np.ndarray) -> bytes:
    """Encode a sequence of unsigned 32-bit `ids` in the DAC file format."""
    dict_array = pa.array(ids, pa.uint32()).dictionary_encode()
    by_frequency = np.argsort(
        -np.bincount(dict_array.indices.to_numpy()), kind="stable"
    )
    codes = np.argsort(by_frequency).astype(np.uint32)[dict_array.indices.to_numpy()]
    counts = []
    sections = [dict_array.dictionary.to_numpy()[by_frequency].astype("<u4").tobytes()]
    for bits in CHUNK_BITS:
        high_bits = codes >> bits
        has_next = np.pad(high_bits > 0, (0, -len(codes) % _BLOCK_BITS))
        ranks = counts_to_offsets(has_next.reshape(-1, _BLOCK_BITS).sum(axis=1))[:-1]
        counts.append(len(codes))
        sections += [
            _pack_bits(codes.astype(np.uint8) & (1 << bits) - 1, bits),
            np.packbits(has_next, bitorder="little").tobytes(),
            ranks.astype("<u4").tobytes(),
        ]
        codes = high_bits[np.flatnonzero(has_next)]
    return b"".join(
        [struct.pack(_HEADER_FORMAT, _MAGIC, len(by_frequency), *counts), *sections]
    )


class _LevelLayout(NamedTuple):
    """A level's chunk width, its chunk count and the byte offsets of its three sections."""

    bits: int
    size: int
    chunks: int
    bitmap: int
    ranks: int


class CodeReader:
    """Reads a DAC file through a `read(size, offset)` callback that returns that byte range."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read_range = read
        self._symbols = struct.calcsize(_HEADER_FORMAT)
        magic, self._symbol_count, *sizes = struct.unpack(
            _HEADER_FORMAT, self._read(self._symbols, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self._levels = []
        chunks_offset = self._symbols + 4 * self._symbol_count
        for bits, size in zip(CHUNK_BITS, sizes):
            num_blocks = -(-size // _BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-size * bits // 8)
            ranks_offset = bitmap_offset + num_blocks * _BLOCK_BITS // 8
            self._levels.append(
                _LevelLayout(bits, size, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + 4 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, place: int) -> int:
        """Return the id at index `place` without decoding any others."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        code = shift = 0
        for level in self._levels:
            byte, bit = divmod(place * level.bits, 8)
            code |= (
                self._number(1, level.chunks + byte) >> bit & (1 << level.bits) - 1
            ) << shift
            shift += level.bits
            block, bit = divmod(place, _BLOCK_BITS)
            bitmap = self._number(bit // 8 + 1, level.bitmap + block * _BLOCK_BITS // 8)
            if not bitmap >> bit & 1:
                break
            place = (
                self._number(4, level.ranks + 4 * block)
                + (bitmap % (1 << bit)).bit_count()
            )
        return self._number(4, self._symbols + 4 * code)

    def read_all(self) -> np.ndarray:
        """Decode all ids, processing the levels from last to first."""
        codes = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            chunks = self._read(level.bitmap - level.chunks, level.chunks)
            bitmap = np.frombuffer(
                self._read(level.ranks - level.bitmap, level.bitmap), np.uint8
            )
            continued_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)
            )
            high_bits = codes
            codes = _unpack_bits(chunks, level.bits, level.size).astype(np.uint32)
            codes[continued_indices] |= high_bits << level.bits
        return np.frombuffer(self._read(4 * self._symbol_count, self._symbols), "<u4")[
            codes
        ]

    def _read(self, size: int, offset: int) -> bytes:
        data = self._read_range(size, offset) if size else b""
        if len(data) != size:
            raise ValueError("the file of codes is cut short")
        return data

    def _number(self, size: int, offset: int) -> int:
        return int.from_bytes(self._read(size, offset), "little")
