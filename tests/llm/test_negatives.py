import math

import numpy as np
import pytest

from trafficlens.llm import negatives as N


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 34, 35), (70, 64, 131), (200, 65, 40), (0, 3, 5)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    for high in (300, 1 << 28):
        a, b = rng.integers(-high, high, shape[:2]), rng.integers(-high, high, shape[1:])
        assert (N.product(a, b) == a @ b).all()


def brute_force(rows, every, k=5, scale=256):
    """``rows`` of id, label and vector, one per id and all of them usable."""
    whole = {i: (label, [math.floor(scale * x) for x in v]) for i, label, v in rows}
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label and s[1] != a][:k]:
            window = [(-s, j) for s, j, other in scores if other != label and -80 * p <= -100 * s <= -100 * p][:k]
            out |= {(a, i, r + 1, j, -p, s) for r, (s, j) in enumerate(window)}
    return out


def test_equals_brute_force_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(600, 9)) / 3
    v[50:120] = v[50]
    v[300:340] = -v[300]
    usable = [(i, int(rng.integers(0, 4)), row.tolist()) for i, row in enumerate(v)]
    usable += [(700, 1, [0.0] * 9), (710, 1, [1.0, 2.0]), (711, 1, [1.0, 1.0]), (712, 2, [1.0, 0.9]), (720, 9, [0.5] * 9), (730, 1, [])]
    odd = [(740, None, [1.0] * 9), (750, 1, None), (760, 1, [None] * 9), (770, 1, [math.nan] * 9), (780, 1, [math.inf] * 9), (790, 1, [1e300] * 9),
           (None, 1, [1.0] * 9)]
    table = spark.createDataFrame(usable + odd + usable[:40], "vec_id long, label int, embedding array<double>").selectExpr("*", "'clash' as id", "7 as bars")
    got = N.hard_negatives(table.repartition(3), lambda i: i % 10 == 0, tile_rows=150, tile_anchors=30).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(usable, 10)


def test_whole_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").where("label is not null and embedding is not null")
    got = N.hard_negatives(table, lambda i: i % 20 == 0).collect()
    assert set(map(tuple, got)) == brute_force([(r.vec_id, r.label, r.embedding) for r in table.collect()], 20)


def test_empty_table(spark):
    assert N.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), lambda i: i % 2 == 0).count() == 0


def test_anchors_are_not_copied_for_every_tile(spark):
    table = spark.createDataFrame([(i, i % 3, [float(i), 1.0]) for i in range(50)], "vec_id long, label int, embedding array<double>")
    plan = N.hard_negatives(table, lambda i: i % 5 == 0, tile_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "explode" not in plan
