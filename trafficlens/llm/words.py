"""Hashing the words and shingles of UTF-8 text with array operations.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Each word's bytes are hashed as a
polynomial in a fixed odd base modulo 2^64, so a whole text takes a handful of
array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    lowered = np.arange(256)
    lowered[65:91] += 32
    values = mix((lowered + 1).astype(np.uint64) * np.uint64(BASE))
    values[SPACES] = 0
    return values


LETTERS = _letter_values()
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the tables grow with the longest text."""
    if len(_POWERS["up"]) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        for name, factor in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def utf8_values(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The bytes of each string of an Arrow column, without copying; None for null."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    for i, present in enumerate(known):
        yield data[ends[i]:ends[i + 1]] if present else None


def word_starts(text: np.ndarray) -> np.ndarray:
    """Positions at which words begin."""
    inside = ~SPACES[text]
    inside[1:] &= SPACES[text[:-1]]
    return np.flatnonzero(inside)


def word_hashes(text: np.ndarray, starts: np.ndarray | None = None, values: np.ndarray = LETTERS) -> np.ndarray:
    """One 64-bit hash per word of a text given as bytes; ``values`` has a
    number for each byte, and bytes with 0 at a word's end don't count."""
    starts = word_starts(text) if starts is None else starts
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(text))
    return mix(np.add.reduceat(values[text] * up[:len(text)], starts) * down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes (63 bits, as int64) of all runs of ``size``
    words; a shorter text counts as one run, a text without words as none."""
    if not len(words):
        return np.zeros(0, np.int64)
    span = min(size, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total = total * np.uint64(BASE) + words[i:len(words) - span + 1 + i]
    return np.unique((mix(total) >> np.uint64(1)).astype(np.int64))
