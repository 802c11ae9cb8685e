"""Exchange of hashed keys between shards of a corpus.

Texts stay in shards of a few megabytes. A shard sends the keys it holds, packed into one row
per bucket of keys; each bucket combines the values of a key over all shards and answers only
the shards that must know. A key that occurs everywhere costs one entry per shard, never one
per occurrence, so no bucket grows with a popular passage. Shards and buckets are equally many
and grow with the corpus, so both stay bounded in memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6 << 20
PACKS = "bucket int, shard int, keys binary, totals binary"


def shard_count(texts: DataFrame, text: str, shard_bytes: int = SHARD_BYTES) -> int:
    """Shards of about ``shard_bytes`` of text each."""
    total = texts.agg(F.sum(F.octet_length(text))).first()[0]
    return max(1, math.ceil((total or 0) / shard_bytes))


def shard_of(n: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int").alias("shard")


def meet_all(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every shard with every block of the same ``n``; both must be read from files.

    Tasks read the two sides where they lie. A block copied once per shard would grow with the square
    of the table, and Spark, which judges it by its size before copying, would send the copies through
    the driver.
    """
    return shards.join(blocks.hint("shuffle_replicate_nl"), "n")


def no_packs() -> pa.Table:
    return pa.table({"bucket": pa.array([], pa.int32()), "shard": pa.array([], pa.int32()),
                     "keys": pa.array([], pa.binary()), "totals": pa.array([], pa.binary())})


def pack(shard: int, bucket: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> pa.Table:
    """One row per bucket; ``bucket`` must be in ascending order."""
    cut = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else [0]
    spans = list(zip(cut[:-1], cut[1:]))
    return pa.table({
        "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
        "shard": pa.array([shard] * len(spans), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "totals": pa.array([totals[a:b].astype(np.int64).tobytes() for a, b in spans], pa.binary())})


def unpack(packs: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, keys and totals of all entries."""
    keys = [np.frombuffer(k, dtype=dtype) for k in packs["keys"].to_pylist()]
    totals = [np.frombuffer(t, dtype=np.int64) for t in packs["totals"].to_pylist()]
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.concatenate(keys), np.concatenate(totals)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, int)


def document_counts(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the number of documents that hold each;
    ``document`` must be in ascending order."""
    order = np.argsort(keys, kind="stable")
    k, d = keys[order], document[order]
    new = np.concatenate(([True], (k[1:] != k[:-1]) | (d[1:] != d[:-1]))) if len(k) else np.zeros(0, bool)
    k = k[new]
    at = runs(k)
    return k[at], np.diff(np.concatenate((at, [len(k)])))


def short_keys(hashes: np.ndarray, n: int) -> np.ndarray:
    """Bucket in the high and a 32-bit key in the low half. A bucket holds a bounded number of
    keys, so two of them rarely share a short key, at any size of the corpus."""
    return ((hashes >> np.uint64(32)) % np.uint64(n)) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF))


def pack_short(shard: int, keys: np.ndarray, totals: np.ndarray) -> pa.Table:
    return pack(shard, (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), totals)


def unpack_short(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Short keys in ascending order with their totals."""
    row, keys, totals = unpack(packs, np.uint32)
    bucket = packs["bucket"].to_numpy().astype(np.uint64)
    keys = bucket[row] << np.uint64(32) | keys.astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], totals[order]


def look_up(wanted: np.ndarray, keys: np.ndarray, totals: np.ndarray, default) -> np.ndarray:
    """Totals of the wanted keys; ``keys`` must be in ascending order."""
    if not len(keys):
        return np.full(len(wanted), default, dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, totals[at], default)


def settle(sent: DataFrame, how: str) -> DataFrame:
    """Combine the totals of equal keys over all shards.

    ``sum`` adds 32-bit keys' totals and answers every shard whose key has a sum above one.
    ``min`` takes the smallest total of 64-bit keys and answers the shards that sent a larger one.
    """
    def combine(packs):
        row, keys, totals = unpack(packs, np.uint32 if how == "sum" else np.uint64)
        if not len(keys):
            return no_packs()
        order = np.argsort(keys, kind="stable")
        at = runs(keys[order])
        merged = (np.add if how == "sum" else np.minimum).reduceat(totals[order], at)
        result = np.empty_like(totals)
        result[order] = np.repeat(merged, np.diff(np.concatenate((at, [len(keys)]))))
        keep = result > 1 if how == "sum" else result < totals
        row, keys, result = row[keep], keys[keep], result[keep]
        cut = np.searchsorted(row, np.arange(len(packs) + 1))
        some = [i for i in range(len(packs)) if cut[i] < cut[i + 1]]
        return pa.table({
            "bucket": packs["bucket"].take(pa.array(some, pa.int64())),
            "shard": packs["shard"].take(pa.array(some, pa.int64())),
            "keys": pa.array([keys[cut[i]:cut[i + 1]].tobytes() for i in some], pa.binary()),
            "totals": pa.array([result[cut[i]:cut[i + 1]].tobytes() for i in some], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(combine, PACKS)
