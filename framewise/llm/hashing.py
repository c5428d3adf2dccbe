"""Vectorised hashing of words, shingles and byte windows over Arrow text columns.

Texts are hashed as UTF-8 bytes without building a Python object per word:
a prefix polynomial hash modulo 2**64 gives the hash of any byte range by
one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# White space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


# A random 64-bit value for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * U64(BASE))


# A power is the product of one entry of each table: BASE**i for i < STEP, and BASE**(i * STEP).
STEP = 1 << 16


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    rows = [np.full(STEP, pow(base, by, 1 << 64), U64) for by in (1, STEP)]
    for row in rows:
        row[0] = 1
    return np.cumprod(rows[0]), np.cumprod(rows[1])


POWERS, INVERSE_POWERS = _power_tables(BASE), _power_tables(BASE_INVERSE)


def inverse_powers(at: np.ndarray) -> np.ndarray:
    """BASE**-i modulo 2**64 for each i of `at`."""
    low, high = INVERSE_POWERS
    return low[at & (STEP - 1)] * high[at >> 16]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of `data`; one entry more than bytes."""
    out = np.zeros(len(data) + 1, U64)
    low, high = POWERS
    for i in range(0, len(data), STEP):
        part = data[i:i + STEP]
        out[i + 1:i + 1 + len(part)] = BYTE_VALUES[part] * (low[:len(part)] * high[i >> 16])
    return np.cumsum(out, out=out)


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal for equal bytes at any place."""
    return mix((prefix[end] - prefix[start]) * inverse_powers(start) + (end - start).astype(U64))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offsets at which each text starts and ends."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(data: np.ndarray, offsets: np.ndarray,
           size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes: first row, end row, bytes, offsets.

    A text longer than `size` makes a piece of its own, never cut.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word and, per text, the index of its first word.

    `space` tells which bytes separate words. The third array has one entry
    more than texts; words never cross texts.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased) and, per text, the index of its first word."""
    starts, stops, first = word_ranges(data, offsets)
    return range_hashes(prefix_hashes(LOWER[data]), starts, stops), first


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words, and the index of the text it lies in.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), U64)
    place = np.arange(len(words))
    end = first[text + 1] if len(words) else place
    for k in range(size):
        there = place + k < end
        part = np.zeros(len(words), U64)
        part[there] = words[place[there] + k]
        total = total * U64(0xD6E8FEB86659FD93) + part
    keep = (place + size <= end) | ((place == first[text]) & (counts[text] < size)
                                    if len(words) else np.zeros(0, bool))
    return mix(total[keep] + np.minimum(counts[text[keep]], size).astype(U64)), text[keep]
