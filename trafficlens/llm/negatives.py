"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers, worked out for tiles of anchors against tiles of
candidates by Strassen's recursion. The best few of each tile are merged, once for the positives
and once for the window of scores below each positive. Each anchor meets every row in exactly one
of the two passes, since the first takes its own label and the second all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.exchange import meet_all
from trafficlens.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of the positive, as two whole numbers.
FLOOR = (4, 5)
TILE_ROWS = 4096
TILE_ANCHORS = 512
LEAF = 32
#: Longest vector after scaling: no inner product of two such vectors leaves 60 bits.
LONGEST = float(1 << 30)
_NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers by Strassen's seven products of quarters.

    Odd sides are padded with zeros. Sums may wrap around, which leaves the result exact as long as
    it fits 64 bits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        x, y = a.astype(np.float64), b.astype(np.float64)
        if a.size and b.size and np.abs(x).max() * np.abs(y).max() * k < 1 << 53:
            return (x @ y).astype(np.int64)  # every partial sum is a whole number that a double holds
        return a @ b
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.empty((2 * i, 2 * l), dtype=np.int64)
    both = product(a11 + a22, b11 + b22)
    left, right = product(a21 + a22, b11), product(a22, b21 - b11)
    top, low = product(a11, b12 - b22), product(a11 + a12, b22)
    out[:i, :l] = both + right - low + product(a12 - a22, b21 + b22)
    out[:i, l:] = top + low
    out[i:, :l] = left + right
    out[i:, l:] = both - left + top + product(a21 - a11, b11 + b12)
    return out[:m, :n]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest allowed scores of each row; ties go to the first column."""
    left = np.where(allowed, scores, _NONE)
    rows, found = np.arange(len(left)), []
    for _ in range(min(k, left.shape[1])):
        at = left.argmax(axis=1)
        real = left[rows, at] != _NONE
        if not real.any():
            break
        found.append((rows[real], at[real]))
        left[rows, at] = _NONE
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """One row per id: ``id, label, n`` and the vector as whole numbers."""
    x = F.col("vector")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v))
    size = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.pow(v * scale, F.lit(2.0)))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & usable).where(size < LONGEST ** 2)
    rows = rows.select("id", F.struct("label", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("n"))


def _tiles(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Rows packed by vector length and a hash of the id, in order of the id."""
    kinds = {"ids": np.int64, "labels": np.int64, "vectors": np.int64, "bars": np.int64}

    def pack(key, table):
        table = table.sort_by("id")
        flat = lambda c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values = {"ids": table["id"].to_numpy(), "labels": table["code"].to_numpy(), "vectors": flat("vector"), "bars": flat("bars")}
        return pa.table({"n": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
                         **{c: pa.array([v.astype(kinds[c]).tobytes()], pa.binary()) for c, v in values.items()}})

    part = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(total / size)))).cast("int")
    return (rows.select("n", part.alias("part"), "id", F.xxhash64("label").alias("code"), "vector", "bars")
            .groupBy("n", "part").applyInArrow(pack, "n int, part int, ids binary, labels binary, vectors binary, bars binary"))


def _meet(members: DataFrame, anchors: DataFrame, k: int, bars: int, floor: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of each tile for each anchor and each of its ``bars`` scores.

    Without bars the rows share the anchor's label; with them they have another one and score no
    more than the bar and no less than ``floor`` of it.
    """
    asked = materialize(anchors, "negatives-anchors").select("n", *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors", "bars")])
    few, many = floor

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                number = lambda c: np.frombuffer(row[c], np.int64)
                ids, labels, own, own_labels = (number(c) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
                vectors, own_vectors = number("vectors").reshape(len(ids), row["n"]), number("anchor_vectors").reshape(len(own), row["n"])
                own_bars = number("anchor_bars").reshape(len(own), -1)
                for label in np.unique(own_labels):
                    mine = np.flatnonzero(own_labels == label)
                    theirs = np.flatnonzero((labels != label) if bars else (labels == label))
                    scores = product(own_vectors[mine], np.ascontiguousarray(vectors[theirs].T))
                    for bar in range(max(bars, 1)):
                        if bars:
                            top = own_bars[mine, bar][:, None]
                            allowed = (top != _NONE) & (scores <= top) & (many * scores >= few * np.maximum(top, 0))
                        else:
                            allowed = own[mine][:, None] != ids[theirs]
                        a, c = best(scores, allowed, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[mine[a]]), pa.array(np.full(len(a), bar + 1, np.int32)), pa.array(ids[theirs[c]]), pa.array(scores[a, c])],
                            names=["anchor_id", "bar", "id", "score"])

    found = meet_all(members.drop("bars"), asked).mapInArrow(search, "anchor_id long, bar int, id long, score long")
    order = Window.partitionBy("anchor_id", "bar").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = POSITIVES, negatives: int = NEGATIVES, floor: tuple[int, int] = FLOOR,
                   scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   tile_rows: int = TILE_ROWS, tile_anchors: int = TILE_ANCHORS) -> DataFrame:
    """The best-scoring negatives within a window below each positive of each anchor.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner product with the
    anchor; higher ones come first, ties by smaller id. An anchor's positives are the first rows of
    its label but itself. Its negatives for one of them are the first rows of other labels that score
    at most as high as it and at least ``floor`` of that. ``is_anchor`` maps the id column to a
    condition. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take no part, nor do
    vectors longer than ``LONGEST``, whose scores may not fit 64 bits. Vectors of different length
    never meet. Of rows that share an id, the one with the smallest label and vector counts.
    """
    rows = materialize(whole_vectors(vectors, scale, id_column, vector_column, label_column), "negatives-vectors")
    total, anchors = rows.count(), rows.where(is_anchor(F.col("id")))
    asked = anchors.count()
    empty = F.array().cast("array<long>")
    members = materialize(_tiles(rows.withColumn("bars", empty), tile_rows, total), "negatives-tiles")
    near = materialize(_meet(members, _tiles(anchors.withColumn("bars", empty), tile_anchors, asked), positives, 0, floor).select(
        "anchor_id", F.col("rank").alias("bar"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    bars = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("bar", "positive_score"))).alias("by"))
    fenced = anchors.join(bars, anchors.id == bars.anchor_id).withColumn("bars", F.array(*[
        F.coalesce(F.try_element_at("by", F.lit(b + 1)), F.lit(_NONE)) for b in range(positives)]))
    found = _meet(members, _tiles(fenced, tile_anchors, asked), negatives, positives, floor)
    return found.join(near, ["anchor_id", "bar"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                         "positive_score", F.col("score").alias("negative_score"))
