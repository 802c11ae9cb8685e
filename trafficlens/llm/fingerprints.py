"""Document fingerprints from closed syncmers.

A stretch of ``K`` bytes is chosen when the smallest hash among its inner stretches of ``S`` bytes
lies at either edge. The choice depends on these bytes alone, so text that moves or is surrounded by
other text keeps its anchors. A fingerprint holds the anchors whose hash is below a fixed bound, and
their places, so it grows with the text; two fingerprints are alike as far as they share anchors in
the same order.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.llm import wordhash as W

K = 24
S = 8
#: Anchors with a smaller hash are kept, a quarter of all.
BOUND = 1 << 30
#: A text with fewer such anchors keeps so many of the smallest.
LEAST_ANCHORS = 32

_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u2")])
#: Text worked on at once; each of its bytes takes about a hundred in between.
CHUNK_BYTES = 1 << 19


def syncmers(data: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the closed syncmers of a run of bytes."""
    if len(data) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prefixes = W.Prefixes(data)
    start = np.arange(len(data) - s + 1)
    inner = prefixes.hashes(start, start + s)
    width, least, span = k - s + 1, inner, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[width - 1:] == least))
    return at, prefixes.hashes(at, at + k)


def encode(texts: pa.Array) -> list[bytes]:
    """The anchors of each text, as packed ``(hash, place)`` in order of both."""
    out = []
    for begin, end in W.chunks(texts, CHUNK_BYTES):
        data, first = W.text_bytes(texts.slice(begin, end - begin))
        at, h = syncmers(data)
        text = np.searchsorted(first, at, side="right") - 1
        inside = at + K <= first[text + 1]
        at, text, h = at[inside], text[inside], h[inside] >> np.uint64(32)
        order = np.lexsort((at, h, text))
        at, text, h = at[order], text[order], h[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
        at, text, h = at[new], text[new], h[new]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        kept = (h < BOUND) | (rank < LEAST_ANCHORS)
        at, text, h = at[kept], text[kept], h[kept]
        cut = np.searchsorted(text, np.arange(end - begin + 1))
        length = np.diff(first)
        whole = W.span_hashes(data, first[:-1], first[1:]) >> np.uint64(32)
        anchors = np.zeros(len(h), dtype=_ANCHOR)
        anchors["hash"], anchors["place"] = h, (at - first[text]) * 65535 // length[text]
        for i, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
            found = anchors[a:b]
            if a == b and length[i]:
                found = np.array([(whole[i], 0)], dtype=_ANCHOR)
            out.append(found.tobytes())
    return out


def _longest_rise(places: list[int]) -> int:
    tails: list[int] = []
    for p in places:
        i = bisect_left(tails, p)
        tails[i:i + 1] = [p]
    return len(tails)


def _reach(hashes: np.ndarray) -> int:
    """All anchors of a text up to this hash are in its fingerprint."""
    return 1 << 32 if len(hashes) < LEAST_ANCHORS else max(BOUND - 1, int(hashes[-1]))


def alike(a: bytes, b: bytes) -> float:
    """Share of anchors that two fingerprints have in common and in the same order, 0 to 1.

    Equal fingerprints give 1, and an empty one is like no other.
    """
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, dtype=_ANCHOR), np.frombuffer(b, dtype=_ANCHOR)
    if not len(x) or not len(y):
        return 0.0
    reach = min(_reach(x["hash"]), _reach(y["hash"]))
    x, y = x[x["hash"] <= reach], y[y["hash"] <= reach]
    both, i, j = np.intersect1d(x["hash"], y["hash"], assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    order = np.lexsort((y["place"][j], x["place"][i]))
    return _longest_rise(y["place"][j][order].tolist()) / (len(x) + len(y) - len(both))


_COMPARED = pa.struct([("fingerprints", pa.list_(pa.string())), ("likeness", pa.list_(pa.float64()))])


def compare(text: Column, *others: Column) -> Column:
    """Fingerprints of texts that stand in one row, and how like the first the others are.

    Returns a struct of ``fingerprints``, in base64, and ``likeness`` (0 to 1), one for each of
    ``others``. A null text counts as empty and has an empty fingerprint; a text too short for an
    anchor, or without any, has its own hash as the only one. Equal texts near each other are worked
    out once.
    """
    def work(*columns: pa.Array) -> pa.Array:
        if not len(columns[0]):
            return pa.array([], _COMPARED)
        every = pa.chunked_array(columns).dictionary_encode(null_encoding="encode").chunks  # one dictionary for all
        found = encode(every[-1].dictionary)
        at = np.stack([e.indices.to_numpy() for e in every], axis=1)
        del every
        pa.default_memory_pool().release_unused()  # a worker that waits would keep it
        near = pa.array([alike(found[i], found[j]) for i, *rest in at.tolist() for j in rest], pa.float64())
        listed = pa.array([base64.b64encode(f).decode() for f in found], pa.string()).take(pa.array(at.ravel()))
        rows = lambda values, n: pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * n), values)
        return pa.StructArray.from_arrays([rows(listed, len(columns)), rows(near, len(columns) - 1)], fields=list(_COMPARED))

    return F.arrow_udf(work, "fingerprints array<string>, likeness array<double>")(text, *others)
