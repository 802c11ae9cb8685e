"""Nearest neighbours by cosine, with a vantage-point tree per shard of vectors.

Unit vectors lie closer the larger their cosine, so the triangle inequality holds. A tree splits
its vectors by their distance from a vantage point; a search skips the far half when the query is
farther from the border than its worst neighbour so far, times a factor. Factor one is exact; a
smaller one skips more. Every shard answers every block of queries, and the answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.exchange import meet_all
from trafficlens.session import materialize


SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF_VECTORS = 64
FACTOR = 0.9


class Tree:
    """Vectors with ``order``, in which every node is a range, vantage point first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1)))
        once = new | np.concatenate(([True], ids[1:] != ids[:-1]))
        ids, vectors, new = ids[once], vectors[once], new[once]
        # equal vectors are one; only their smallest ids can be among the nearest
        self.ids, self.first = ids, np.flatnonzero(new)
        self.copies = np.minimum(np.diff(self.first, append=len(ids)), copies)
        self.least, self.vectors = ids[self.first], vectors[self.first].astype(np.float64)
        self.vectors /= np.abs(self.vectors).max(axis=1, keepdims=True)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.unit = self.vectors / self.norms[:, None]
        self.order, self.border = np.arange(len(self.first)), {}
        self._split(0, len(self.first))

    def _split(self, begin: int, end: int) -> None:
        if end - begin <= LEAF_VECTORS:
            return
        middle = (begin + end) // 2
        self.order[[begin, middle]] = self.order[[middle, begin]]
        inner = self.order[begin + 1:end]
        far = np.linalg.norm(self.unit[inner] - self.unit[self.order[begin]], axis=1)
        by = np.argsort(far, kind="stable")
        self.order[begin + 1:end] = inner[by]
        half = (begin + 1 + end) // 2
        self.border[begin, end] = half, far[by[half - begin - 1]]
        self._split(begin + 1, half)
        self._split(half, end)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """The ``k`` nearest vectors of each query that have another id than its own (-1: none)."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        best = np.full((len(queries), k), np.inf)
        which = np.full((len(queries), k), -1)

        def offer(q, members):
            far = np.maximum(0.0, 2.0 - 2.0 * unit[q] @ self.unit[members].T)
            far[(own[q][:, None] == self.least[members]) & (self.copies[members] == 1)] = np.inf
            square = np.concatenate((best[q], far), axis=1)
            names = np.concatenate((which[q], np.broadcast_to(members, far.shape)), axis=1)
            # squares that differ by rounding alone are equal; a root would enlarge small differences
            top = np.lexsort((np.where(names < 0, np.iinfo(np.int64).max, self.least[names]), np.round(square, 12)), axis=1)[:, :k]
            best[q], which[q] = np.take_along_axis(square, top, 1), np.take_along_axis(names, top, 1)
            which[q] = np.where(np.isinf(best[q]), -1, which[q])

        def visit(begin, end, q):
            if not len(q) or begin == end:
                return
            if (begin, end) not in self.border:
                offer(q, self.order[begin:end])
                return
            offer(q, self.order[begin:begin + 1])
            half, border = self.border[begin, end]
            gap = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * unit[q] @ self.unit[self.order[begin]])) - border
            inside = gap < 0
            visit(begin + 1, half, q[inside])
            visit(half, end, q[~inside])
            reach = np.abs(gap) <= factor * np.sqrt(best[q, -1]) + 1e-7
            visit(half, end, q[inside & reach])
            visit(begin + 1, half, q[~inside & reach])

        visit(0, len(self.first), np.arange(len(queries)))
        return which

    def named(self, own: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and id of every id that the found vectors have, but the query's own."""
        q, found = np.nonzero(which >= 0)[0], which[which >= 0]
        n = self.copies[found]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q, found = np.repeat(q, n), np.repeat(found, n)
        ids = self.ids[self.first[found] + place]
        other = ids != own[q]
        return q[other], found[other], ids[other]


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors with an id that have a direction: ``id``, ``vector`` and its length ``n``."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .withColumn("n", F.size("vector")))


def _pack(table: pa.Table) -> tuple[bytes, bytes]:
    flat = table["vector"].combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return table["id"].to_numpy().tobytes(), flat.flatten().to_numpy().tobytes()


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, factor: float = FACTOR, id_column: str = "vec_id",
                       vector_column: str = "embedding", shard_vectors: int = SHARD_VECTORS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query, among all rows but the query's own.

    ``is_query`` maps the id column to a condition. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, nearest first and ties to the smaller id. Vectors that are null or zero, or hold
    null or non-finite components, take no part; nor do rows without an id. Vectors of different
    length are never compared. Rows that repeat an id with the same vector count once per shard.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    shards = max(1, math.ceil(rows.count() / shard_vectors))
    packed = "ids binary, vectors binary"

    def pack(key, table):
        ids, flat = _pack(table)
        return pa.table({"n": [key[0].as_py()], "part": [key[1].as_py()], "ids": [ids], "vectors": [flat]},
                        schema=pa.schema([("n", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    def parts(some: DataFrame, count: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return some.withColumn("part", part).groupBy("n", "part").applyInArrow(pack, f"n int, part int, {packed}")

    asked = rows.where(is_query(F.col("id")))
    blocks = materialize(parts(asked, max(1, math.ceil(asked.count() / block_queries))), "query-blocks").select(
        "n", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = meet_all(materialize(parts(rows, shards), "vector-shards"), blocks)

    def search(batches):
        last, tree = None, None
        for batch in batches:
            for row in range(len(batch)):
                n, part, ids, flat, query_ids, queries = (batch[c][row].as_py() for c in (
                    "n", "part", "ids", "vectors", "query_ids", "queries"))
                if last != (n, part):
                    last, tree = (n, part), Tree(np.frombuffer(ids, np.int64), np.frombuffer(flat).reshape(-1, n), k + 1)
                own, asked = np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, n)
                asked = asked / np.abs(asked).max(axis=1, keepdims=True)
                q, found, ids = tree.named(own, tree.search(own, asked, k, factor))
                dot = (asked[q] * tree.vectors[found]).sum(axis=1)
                score = dot / (np.linalg.norm(asked, axis=1)[q] * tree.norms[found])
                yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), lambda i: i % 50 == 0)
