"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

The first level stores the low bits of every value, and each later level stores the next bits of
the values that need them. A continuation bitmap flags those values, so the rank of a set bit is
the value's index in the next level. A rank directory stores the rank at every 512th bit, so random
access takes only a few small reads.

All fields are little-endian. The header holds the number of levels and each level's width and count
as 64-bit integers. Each level follows: packed chunks and, except in the last, bitmap and directory.
"""

from functools import cache
from typing import BinaryIO, NamedTuple

import numpy as np

from tillflow.llm.files import read_at

_RANK_BLOCK_SIZE = 512
_WORD_DTYPE = np.dtype("<u8")


class _Level(NamedTuple):
    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


def encode(values: np.ndarray) -> bytes:
    """Encode the values using the level widths that minimize the output size."""
    widths = find_optimal_widths(values)
    header = []
    sections = []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            bitmap = np.packbits(
                _pad_to_matrix(has_more_bits, _RANK_BLOCK_SIZE),
                axis=1,
                bitorder="little",
            )
            popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=_WORD_DTYPE)
            sections += [bitmap.tobytes(), (np.cumsum(popcounts) - popcounts).tobytes()]
            values = values[has_more_bits] >> width
    return b"".join(
        [np.array([len(widths), *header], _WORD_DTYPE).tobytes(), *sections]
    )


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the per-level bit widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(start_bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (counts_by_bit[start_bit] * (max_bits - start_bit), (max_bits - start_bit,))
        ]
        for end_bit in range(start_bit + 1, max_bits):
            cost, widths = find_best_split(end_bit)
            level_cost = counts_by_bit[start_bit] * (
                end_bit - start_bit + 1 + 64 / _RANK_BLOCK_SIZE
            )
            candidates.append((level_cost + cost, (end_bit - start_bit, *widths)))
        return min(candidates)

    return find_best_split(0)[1]


class AddressableCodes:
    """Random-access reader for encoded values starting at an offset in an open file."""

    def __init__(self, file: BinaryIO, offset: int = 0):
        self._file = file
        num_levels = self._integer(offset, 8)
        level_headers = np.frombuffer(
            read_at(file, offset + 8, 16 * num_levels), _WORD_DTYPE
        ).reshape(num_levels, 2)
        offset += 8 + 16 * num_levels
        self._levels = []
        for width, count in level_headers.tolist():
            bitmap_offset = offset + -(-count // 64) * width * 8
            num_blocks = -(-count // _RANK_BLOCK_SIZE)
            directory_offset = bitmap_offset + num_blocks * _RANK_BLOCK_SIZE // 8
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + num_blocks * 8

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, reading at most 77 bytes per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = self._integer(level.chunks + byte, 5) >> bit & (
                (1 << level.width) - 1
            )
            value = value | chunk << shift
            shift = shift + level.width
            if level is self._levels[-1]:
                break
            block, bit_in_block = divmod(index, _RANK_BLOCK_SIZE)
            continuation_bits = self._integer(
                level.bitmap + block * _RANK_BLOCK_SIZE // 8, bit_in_block // 8 + 1
            )
            if not continuation_bits >> bit_in_block & 1:
                break
            rank_in_block = (continuation_bits & ((1 << bit_in_block) - 1)).bit_count()
            index = self._integer(level.directory + block * 8, 8) + rank_in_block
        return value

    def decode(self) -> np.ndarray:
        """Decode all values."""
        values = None
        for level in reversed(self._levels):
            packed = read_at(self._file, level.chunks, level.bitmap - level.chunks)
            chunks = _unpack(packed, level.width)[: level.count]
            if values is not None:
                bitmap = read_at(
                    self._file, level.bitmap, level.directory - level.bitmap
                )
                continuation_bits = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), bitorder="little"
                )
                chunks[np.flatnonzero(continuation_bits.view(bool))] |= (
                    values << level.width
                )
            values = chunks
        return values

    def _integer(self, offset: int, size: int) -> int:
        return int.from_bytes(read_at(self._file, offset, size), "little")


def _pad_to_matrix(values: np.ndarray, num_columns: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % num_columns)).reshape(-1, num_columns)


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack every 64 chunks into ``width`` words, so each of the 64 lanes has a fixed shift."""
    lanes = np.ascontiguousarray(_pad_to_matrix(chunks, 64).T, _WORD_DTYPE)
    words = np.zeros((width, lanes.shape[1]), _WORD_DTYPE)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        np.frombuffer(packed, _WORD_DTYPE).reshape(-1, width).T
    )
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << width) - 1)
    return lanes.T.ravel()
