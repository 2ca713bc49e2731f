"""Vectorised hashing of the words and word n-grams of whole batches of texts.

A word is a longest run of bytes other than space and U+0009 to U+000D, with A-Z lower-cased. Hashes have
64 bits, are the same in every process, and are computed for a whole Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CHUNK = 1 << 19
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept per process and grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _CHUNK), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as lower-cased UTF-8 (A-Z only); null counts as empty."""
    return [b"" if t is None else t.lower() for t in texts.cast(pa.binary()).to_pylist()]


class Runs:
    """The words of several texts, as hashes of any of their leading parts."""

    def __init__(self, texts: list[bytes], apart: np.ndarray = _SPACE):
        """``apart`` marks the byte values that separate words."""
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        out = apart[self.data]
        edge = np.flatnonzero(out[1:] != out[:-1]) + 1
        self.start, self.end = edge[0::2], edge[1::2]
        self.text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.counts = np.diff(np.searchsorted(self.start, self.text_start))
        # A word's polynomial hash is a difference of prefix sums, shifted back to its first byte.
        self._sums = np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(self.data)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each ``start`` to before ``end``."""
        return mix((self._sums[end - 1] - self._sums[start - 1]) * _powers_of(_INVERSE, len(self.data))[start])


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Successive texts in lists of a few hundred kilobytes, which stay in the processor's cache."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text) + 1
        if held >= _CHUNK:
            yield part
            part, held = [], 0
    if part:
        yield part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its words."""
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in chunks(texts):
        runs = Runs(part)
        hashes.append(runs.hashes(runs.start, runs.end)), counts.append(runs.counts)
    return np.concatenate(hashes), np.concatenate(counts)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text as sorted hashes, and how many each text has.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    words, counts = word_hashes(texts)
    sets = []
    end = 0
    for n in counts.tolist():
        own, end = words[end : end + n], end + n
        k = min(width, n)
        if not k:
            sets.append(own)
            continue
        h = own[: n - k + 1].copy()
        for i in range(1, k):
            h *= np.uint64(_BASE)
            h += own[i : n - k + 1 + i]
        h = np.sort(mix(h + np.uint64(k)))
        sets.append(h[np.concatenate(([True], h[1:] != h[:-1]))])
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.array([len(s) for s in sets], dtype=np.int64)
