"""Polynomial prefix hashes of bytes, worked out with whole-array arithmetic modulo 2^64."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20  # bytes hashed at a time, which bounds memory for very long texts
_FACTOR = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


#: A random-looking value for each byte.
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Each byte, with a-z for A-Z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_tables: dict[str, np.ndarray] = {}


class PrefixHash:
    """Hashes of the byte strings within ``data``, each from two prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = VALUES):
        n = len(data) + 1
        if len(_tables.get("up", ())) < n:
            size = max(n, CHUNK + 4096)
            _tables["up"] = _powers(_FACTOR, size)
            _tables["down"] = _powers(pow(_FACTOR, -1, 1 << 64), size)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values[data] * _tables["up"][: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``starts`` to ``ends`` (exclusive)."""
        return mix((self.sums[ends] - self.sums[starts]) * _tables["down"][starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _tables["down"][:n]) if n > 0 else np.empty(0, np.uint64)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run without ASCII white space) of ``text`` and its last two bytes as a number; A-Z count as a-z."""
    data, hashes, endings, at = np.frombuffer(text, np.uint8), [], [], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:  # a word stays in one chunk
            end += 1
        chunk = LOWER[data[at:end]]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[chunk], [True]))))
        starts, stops = edges[::2], edges[1::2]
        hashes.append(PrefixHash(chunk).of(starts, stops))
        endings.append(chunk[stops - 1].astype(np.int32) + np.where(stops - starts > 1, chunk[stops - 2].astype(np.int32) << 8, 0))
        at = end
    return (np.concatenate(hashes), np.concatenate(endings)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int32))


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of :func:`hashed_words`."""
    return hashed_words(text)[0]
