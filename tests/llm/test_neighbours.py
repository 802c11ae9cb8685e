import numpy as np
import pytest

from trafficlens.llm import neighbours


def brute_force(rows, k, every):
    rows = {i: np.array(v, float) / max(np.abs(np.array(v, float)).max(), 1e-300) for i, v in rows if i is not None and v is not None and None not in v
            and np.isfinite(np.array(v, float)).all() and np.any(v)}
    out = {}
    for q, a in rows.items():
        if q % every == 0:
            near = [(-round(float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), 12), i) for i, b in rows.items() if i != q and len(a) == len(b)]
            out[q] = [(i, -s) for s, i in sorted(near)[:k]]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    v = centres[rng.integers(0, 30, 900)] + 0.4 * rng.normal(size=(900, 16))
    v[300:500] = v[7]
    out = [(i, [float(np.float32(x)) for x in row]) for i, row in enumerate(v)]
    return out + [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] * 16), (1040, [float("inf")] * 16),
                  (None, [1.0] * 16), (1050, [1.0, 2.0]), (1060, [2.0, 1.0]), (1070, []), (1080, [1e300] * 16)]


def answers(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'clash' as n").repartition(3)
    out = {}
    for r in sorted(neighbours.nearest_neighbours(table, lambda i: i % 10 == 0, **options).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_factor_one_is_exact(spark, rows):
    got, expected = answers(spark, rows, factor=1.0, shard_vectors=300, block_queries=40), brute_force(rows, 5, 10)
    assert got.keys() == {q for q in expected if expected[q]}
    for q in got:
        assert [i for i, _ in got[q]] == [i for i, _ in expected[q]]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in expected[q]], abs=1e-12)


def test_equal_vectors_come_by_smallest_id():
    rng = np.random.default_rng(5)
    for _ in range(60):
        vectors = rng.normal(size=(200, 64))
        same = np.sort(rng.choice(200, 8, replace=False))
        vectors[same] = vectors[same[0]]
        ids = np.append(np.arange(200), [same[0]] * 9)  # the first row stands ten times
        tree = neighbours.Tree(ids, np.concatenate((vectors, vectors[[same[0]] * 9])), 6)
        for own in same[[0, 3, 7]]:
            q, found, near = tree.named(np.array([own]), tree.search(np.array([own]), vectors[[own]], 5, 1.0))
            score = (vectors[own] * tree.vectors[found]).sum(axis=1) / tree.norms[found]
            assert near[np.lexsort((near, -score))][:5].tolist() == same[same != own][:5].tolist()


def test_recall_of_the_default_factor(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    expected = brute_force([(r.vec_id, r.embedding) for r in table.collect()], 5, 50)
    got = {}
    for r in neighbours.neighbour_report(spark, f"{data_dir}/sf0.1").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(got[q] & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected]) >= 0.95


def test_empty_table(spark):
    assert answers(spark, []) == {}


def test_queries_are_not_copied_for_every_shard(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = neighbours.nearest_neighbours(table, lambda i: i % 10 == 0, shard_vectors=50)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan and "explode" not in plan
