"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words. Hashing every window of the corpus is avoided with
a difference cover: a set of residues modulo a period such that any two positions, shifted by
the same amount below the period, both fall on it. Only short anchors at cover positions are
hashed and compared over the corpus. Any repeated window holds an anchor that is aligned in
both places, so only the windows around anchors found in several documents are extended to
their full length and compared themselves.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm import exchange as X
from trafficlens.llm import wordhash as W

#: Difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
WINDOW_WORDS = 13
NO_ID = np.iinfo(np.int64).max


def cover_period(window: int) -> int:
    """The largest period whose anchors still have half the window's words."""
    return max(p for p in COVERS if p <= max(1, (window + 1) // 2))


def _hashes(texts: pa.Array):
    """Words and word hashes of each chunk of texts, with the number of its first text."""
    for begin, end in W.chunks(texts):
        words = W.split_words(texts.slice(begin, end - begin))
        yield begin, words, W.word_hashes(words)


def _anchors(words: W.Words, hashes: np.ndarray, window: int):
    """Positions, texts and hashes of the anchors at cover positions."""
    period = cover_period(window)
    size = window - period + 1
    at, text = W.inside(words, size)
    on = np.isin((at - words.first[text]) % period, COVERS[period])
    at, text = at[on], text[on]
    return at, text, W.window_hashes(hashes, size)[at]


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table.schema.field(name).type)


def _ids(table: pa.Table) -> np.ndarray:
    return pc.fill_null(_column(table, "id"), NO_ID).to_numpy()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id",
                             text_column: str = "text", shard_bytes: int = X.SHARD_BYTES) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts in a document
    with a smaller id.

    Windows are judged on the input, not on what is left. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space. A null or blank text has no words. Rows that share an id never remove each other's
    words; rows with a null id come after all others. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n = X.shard_count(texts, "text", shard_bytes)
    sharded = texts.select("id", "text", X.shard_of(n, "id", "text"))

    def send_anchors(key, table):
        found = [(h, text + begin) for begin, words, hashes in _hashes(_column(table, "text"))
                 for _, text, h in [_anchors(words, hashes, window)]]
        keys = X.short_keys(np.concatenate([h for h, _ in found]), n)
        return X.pack_short(key[0].as_py(), *X.document_counts(keys, np.concatenate([t for _, t in found])))

    def send_windows(key, table, shared):
        keys, counts = X.unpack_short(shared)
        if not len(keys) or not len(table):
            return X.no_packs()
        ids, period = _ids(table), cover_period(window)
        found = []
        for begin, words, hashes in _hashes(_column(table, "text")):
            at, _, h = _anchors(words, hashes, window)
            near = np.zeros(len(hashes) + period + 1, dtype=np.int64)
            near[at[X.look_up(X.short_keys(h, n), keys, counts, 0) > 1] + 1] = 1
            near = np.cumsum(near)
            at, text = W.inside(words, window)
            some = near[at + period] > near[at]
            at, text = at[some], text[some]
            found.append((W.window_hashes(hashes, window)[at], W.window_hashes(hashes, window, lane=1)[at],
                          ids[text + begin]))
        h, other, owner = (np.concatenate(x) for x in zip(*found))
        bucket = (other % np.uint64(n)).astype(np.int64)
        order = np.lexsort((owner, h, bucket))
        h, bucket, owner = h[order], bucket[order], owner[order]
        first = X.runs(h)
        return X.pack(key[0].as_py(), bucket[first], h[first], owner[first])

    def remove(key, table, earlier):
        _, keys, smallest = X.unpack(earlier, np.uint64)
        order = np.argsort(keys)
        keys, smallest = keys[order], smallest[order]
        texts, ids, found = _column(table, "text"), _ids(table), []
        for begin, words, hashes in _hashes(texts):
            at, text = W.inside(words, window)
            found.append((begin, words.first, at, W.window_hashes(hashes, window)[at], ids[text + begin]))
        h, owner = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (3, 4))
        # the smallest id within this shard, and below it what other shards reported
        order = np.argsort(h, kind="stable")
        start = X.runs(h[order])
        here = np.minimum.reduceat(owner[order], start) if len(h) else owner
        least = np.empty_like(owner)
        least[order] = np.repeat(here, np.diff(np.concatenate((start, [len(h)]))))
        repeated = np.minimum(least, X.look_up(h, keys, smallest, NO_ID)) < owner
        n_words, n_removed, kept, done = [], [], [], 0
        for begin, first, at, _, _ in found:
            hit = at[repeated[done:done + len(at)]]
            done += len(at)
            covered = np.zeros(first[-1] + 1, dtype=np.int64)
            np.add.at(covered, hit, 1)
            np.add.at(covered, np.minimum(hit + window, first[-1]), -1)
            keep = np.cumsum(covered)[:-1] == 0
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                words = (texts[begin + i].as_py() or "").encode().split()
                left = int(np.count_nonzero(keep[a:b]))
                n_words.append(b - a)
                n_removed.append(b - a - left)
                kept.append(b" ".join(words if left == b - a else compress(words, keep[a:b].tolist())).decode())
        return pa.table({"doc_id": _column(table, "id"), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    by_shard = sharded.groupBy("shard")
    shared = X.settle(by_shard.applyInArrow(send_anchors, X.PACKS), "sum")
    earlier = X.settle(by_shard.cogroup(shared.groupBy("shard")).applyInArrow(send_windows, X.PACKS), "min")
    return by_shard.cogroup(earlier.groupBy("shard")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark, root: str) -> DataFrame:
    """What passage removal leaves of each document: word counts and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
