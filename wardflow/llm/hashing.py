"""Vectorised 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POWER = 0x5851F42D4C957F2D
_TABLES: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = values + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_TABLES.get("power", ())) < size:
        room = max(size, 1 << 20)
        for name, base in (("power", _POWER), ("inverse", pow(_POWER, -1, 1 << 64))):
            table = np.full(room, base, np.uint64)
            table[0] = 1
            _TABLES[name] = np.cumprod(table)
    return _TABLES["power"][:size], _TABLES["inverse"][:size]


def byte_class(members: bytes | range) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: The bytes that end a word: blank, and tab to carriage return.
SPACES = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(
    data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACES, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, with A-Z lower-cased, and each text's first word (one more at the end).

    ``data`` holds the texts' bytes back to back and ``starts`` their offsets; ``between`` marks
    the bytes that separate words. Each length in ``prefixes`` adds, after every word's own hash, one of its
    first so many bytes, or 0 for a word that is not longer.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    lower = _LOWER[data]
    inside = ~between[lower]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    power, inverse = _powers(len(data))
    letters = mix(np.arange(256, dtype=np.uint64))
    letters[between] = 0
    parts = letters[lower] * power
    words = mix(np.add.reduceat(parts, at) * inverse[at])
    first = np.searchsorted(at, starts)
    if not prefixes:
        return words, first
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts)])
    columns = [words]
    for size in prefixes:
        end = np.minimum(at + size, len(data) - 1)
        longer = np.add.reduceat(inside, at, dtype=np.int64) > size
        columns.append(np.where(longer, mix((total[end] - total[at]) * inverse[at] + np.uint64(size)), np.uint64(0)))
    return np.column_stack(columns).ravel(), first * len(columns)


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's range; an empty range gives 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` takes the hash of any run of bytes."""
    letters = mix(np.arange(256, dtype=np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * _powers(len(data))[0])])


def run_hashes(sums: np.ndarray, begin: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the runs of ``size`` bytes that start at ``begin``; equal bytes give equal hashes anywhere."""
    return mix((sums[begin + size] - sums[begin]) * _powers(len(sums))[1][begin])
