"""Vectorised hashing of words and of runs of words.

Words are runs of bytes other than space and the control characters 9-13.
A batch of texts is laid out as one byte buffer; every word and every run of
``k`` consecutive words of one text gets a 64-bit hash from prefix sums, so the
cost is a few array passes whatever ``k`` is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash modulo 2**64 of values[start:end] for every pair."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch of texts: hash of each, and the first word of each text
    (``first`` has one entry more than there are texts)."""

    hashes: np.ndarray
    first: np.ndarray

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (word index) and hash of every run of k words inside one text."""
        counts = np.maximum(np.diff(self.first) - (k - 1), 0)
        starts = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])),
                           counts) + np.arange(counts.sum())
        return starts, _run_hashes(self.hashes, starts, starts + k)

    def whole(self) -> np.ndarray:
        """Hash of the whole word sequence of each text."""
        return _run_hashes(self.hashes, self.first[:-1], self.first[1:])


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    buffer = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    blank = _SPACE[buffer]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    return _run_hashes(_BYTE_VALUES[buffer], starts, ends), np.searchsorted(starts, limits)


def hash_words(texts: list[bytes]) -> Words:
    """Hash the words of UTF-8 texts, about a megabyte at a time."""
    hashes, first = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for a, b in slices([len(t) for t in texts], 1_000_000):
        found, ends = _hash_words(texts[a:b])
        hashes.append(found)
        first.append(ends + first[-1][-1])
    return Words(np.concatenate(hashes), np.concatenate(first))


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``words`` words per text, with A-Z as a-z, as sorted hashes
    one text after the other, and where each text's start.  A text with fewer words
    has its whole sequence as its only run; one without words has none."""
    found = hash_words([(t or "").encode().lower() for t in texts])
    at, hashes = found.runs(words)
    text = np.searchsorted(found.first, at, side="right") - 1
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        text, hashes = np.concatenate((text, short)), np.concatenate((hashes, found.whole()[short]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(texts) + 1))


def slices(sizes: list[int], most: int) -> list[tuple[int, int]]:
    """Cut consecutive items into ranges of about ``most`` in total; a larger
    item is a range of its own."""
    out, start, total = [], 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            out.append((start, i))
            start, total = i, 0
        total += n
    if len(sizes) > start:
        out.append((start, len(sizes)))
    return out
