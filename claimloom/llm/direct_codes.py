"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of the values that need one, and so on. A level's continuation bitmap marks the values that have
another chunk. A value's rank, the number of set bits before it, is its index in the next level. A rank directory makes
rank queries constant time.

All fields are little-endian. The header holds the number of levels (1 byte), followed by each level's chunk width
(1 byte) and chunk count (4 bytes). The body then stores, for each level:

- the chunks in groups of 64, as one 64-bit word per bit plane, least significant plane first;
- except for the last level, one record per 512 chunks with the cumulative rank (4 bytes) and the bitmap (64 bytes).
"""

import math
import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEVEL_HEADER = struct.Struct("<BI")
_WORD_BITS = 64
_RECORD_BITS = 512
_RECORD_DTYPE = np.dtype([("rank", "<u4"), ("bitmap", "u1", _RECORD_BITS // 8)])

ReadFn = Callable[[int, int], bytes]


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of the unsigned 32-bit ``values``."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    flag_bits = 8 * _RECORD_DTYPE.itemsize / _RECORD_BITS
    best_by_start_bit = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        best_by_start_bit[low] = min(
            (
                counts_by_bit[low] * (high - low + flag_bits * (high < n_bits)) + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers."""
    widths = optimal_chunk_widths(values)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, start=1):
        header.append(_LEVEL_HEADER.pack(width, len(values)))
        planes = [
            _pack_bits(values & (1 << bit) != 0, _WORD_BITS).view("<u8")
            for bit in range(width)
        ]
        body.append(np.hstack(planes).tobytes())
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmaps = _pack_bits(has_next_chunk, _RECORD_BITS)
            popcounts = np.bitwise_count(bitmaps).sum(axis=1)
            body.append(
                np.rec.fromarrays(
                    [popcounts.cumsum() - popcounts, bitmaps], dtype=_RECORD_DTYPE
                ).tobytes()
            )
            values = values.compress(has_next_chunk) >> width
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    records_at: int


class DirectCodes:
    """Random-access reader for an encoded array that starts at ``offset``. ``read(offset, size)`` fetches its bytes."""

    def __init__(self, read: ReadFn, offset: int = 0) -> None:
        self._read, self._levels = read, []
        header = read(offset + 1, read(offset, 1)[0] * _LEVEL_HEADER.size)
        position = offset + 1 + len(header)
        for width, count in _LEVEL_HEADER.iter_unpack(header):
            records_offset = position + 8 * width * math.ceil(count / _WORD_BITS)
            self._levels.append(_Level(width, count, position, records_offset))
            position = records_offset + _RECORD_DTYPE.itemsize * math.ceil(
                count / _RECORD_BITS
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode only the value at ``index``, using up to two small reads for each level it spans."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            group, bit_pos = divmod(index, _WORD_BITS)
            words = struct.iter_unpack(
                "<Q",
                self._read(level.chunks_at + 8 * level.width * group, 8 * level.width),
            )
            value |= sum(
                (word >> bit_pos & 1) << bit
                for bit, (word,) in enumerate(words, start=shift)
            )
            if level is self._levels[-1]:
                break
            record_idx, bit_pos = divmod(index, _RECORD_BITS)
            record = self._read(
                level.records_at + _RECORD_DTYPE.itemsize * record_idx,
                _RECORD_DTYPE.itemsize,
            )
            bitmap, rank = divmod(int.from_bytes(record, "little"), 2**32)
            if not bitmap >> bit_pos & 1:
                break
            index, shift = rank + (bitmap % 2**bit_pos).bit_count(), shift + level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode the entire array."""
        values = self._chunks(self._levels[-1])
        for level in reversed(self._levels[:-1]):
            size = _RECORD_DTYPE.itemsize * math.ceil(level.count / _RECORD_BITS)
            bitmaps = np.frombuffer(self._read(level.records_at, size), _RECORD_DTYPE)[
                "bitmap"
            ]
            high_bits, values = values, self._chunks(level)
            values[
                np.flatnonzero(np.unpackbits(bitmaps, bitorder="little").view(bool))
            ] |= (high_bits << level.width)
        return values

    def _chunks(self, level: _Level) -> np.ndarray:
        words = np.frombuffer(
            self._read(level.chunks_at, level.records_at - level.chunks_at), "<u8"
        )
        chunks = np.zeros(level.count, np.uint32)
        for plane in words.reshape(-1, level.width).T[::-1]:
            chunks <<= 1
            chunks |= np.unpackbits(
                plane.copy().view(np.uint8), count=level.count, bitorder="little"
            )
        return chunks


def _pack_bits(bits: np.ndarray, row_bits: int) -> np.ndarray:
    """Pack booleans into byte rows of ``row_bits`` bits each, zero-padding the last row."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % (row_bits // 8))).reshape(
        -1, row_bits // 8
    )
