"""Hashes of words and word windows, computed for a whole Arrow batch at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Prefix sums of a polynomial over the bytes give every word's hash without a
Python loop; the same trick over the word hashes gives the hash of every window of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 21

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[list(SEPARATORS)] = True
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# odd 64-bit multipliers, one polynomial per lane
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """Words of consecutive texts: byte spans in ``data``, and per text the first word's
    index (``first`` has one entry more than there are texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=4)
def _powers(bits: int, lane: int) -> tuple[np.ndarray, np.ndarray]:
    base = _BASES[lane]
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << bits, b, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Prefixes:
    """Prefix sums of a polynomial over ``values``, from which the hash of any span follows."""

    def __init__(self, values: np.ndarray, lane: int = 0):
        power, self.inverse = _powers(max(12, int(len(values)).bit_length()), lane)
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[:len(values)], dtype=np.uint64, out=self.total[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.total[end] - self.total[start]) * self.inverse[start]
        return mix(h + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair of bounds."""
    return Prefixes(values, lane).hashes(start, end)


def word_hashes(words: Words, lane: int = 0) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end, lane)


def window_hashes(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive entries; windows may cross texts (see
    :func:`inside`)."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, start, start + size, lane)


def inside(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, and the number of that text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.arange(len(text))
    keep = at + size <= words.first[1:][text]
    return at[keep], text[keep]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``limit`` bytes each; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    begin, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > limit:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(sizes):
        yield begin, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return raw, at - at[0] if len(at) else np.zeros(1, np.int64)


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """Words of each text of a string array; a null text has none. ``lower`` folds A-Z, and
    ``separator`` tells for each byte whether it parts words."""
    raw, at = text_bytes(texts)
    word = ~separator[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    before = np.concatenate(([False], word[:-1])) if len(raw) else word
    after = np.concatenate((word[1:], [False])) if len(raw) else word
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    return Words(_LOWER[raw] if lower else raw, start, end, np.searchsorted(start, at))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every ``size``-word shingle, in text order; a text with fewer
    words has one shingle, its whole sequence."""
    hashes = word_hashes(words)
    at, text = inside(words, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    start = np.concatenate((at, words.first[short]))
    end = np.concatenate((at + size, words.first[short + 1]))
    text = np.concatenate((text, short))
    order = np.argsort(text, kind="stable")
    return span_hashes(hashes, start[order], end[order], 0), text[order]
