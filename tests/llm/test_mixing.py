import math
import random

import pytest

from pyspark.sql import functions as F

from trafficlens.llm import mixing


def wanted(sizes):
    """Targets by sharing again and again, as one would by hand."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] >= 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 20)), rng.choice(["a", "a", "a", "b", "é", "Z", None])) for i in range(3000)]
    rows += [(1, None, "a"), (1, "", "empty"), (None, "x y", "a"), (None, "x y", "a"), (2, " x", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mixing.mix_sources(docs.repartition(5), group_documents=200).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(2), group_documents=200).collect()))
    sizes, source = {}, {}
    for i, text, s in rows:
        sizes[s] = sizes.get(s, 0) + len([w for w in (text or "").split(" ") if w])
    target = wanted(sizes)
    assert {r.source_size for r in got} == set(sizes.values())
    for s, size in sizes.items():
        mine = [r for r in got if r.source_size == size]
        assert all(r.target == pytest.approx(target[s]) and 0 <= r.copies <= 2 for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - target[s]) <= max(20, 0.005 * target[s])


def test_rates_tilt_by_size_and_meet_the_targets(spark):
    sizes = {"less": [3, 3, 40, 900, 20000], "more": [1, 8, 70, 500], "whole": [5, 6], "none": [0, 0], None: [10, 20, 4000]}
    target = {"less": 6000.0, "more": 1100.0, "whole": 22.0, "none": 0.0, None: 12.0}
    rows = [(s, n, sizes[s].count(n)) for s in sizes for n in set(sizes[s])]
    targets = [(s, sum(sizes[s]), target[s]) for s in sizes]
    got = {r.source: r.multiplier for r in mixing.source_multipliers(
        spark.createDataFrame(rows, "source string, size long, n long"),
        spark.createDataFrame(targets, "source string, source_size long, target double")).collect()}
    assert got["none"] is None and got["whole"] == math.inf and got["less"] < 0 < got["more"]
    for s in ("less", "more", None):
        taken = sum(n * min(2, math.exp(got[s] * math.log2(n + 1))) for n in sizes[s])
        assert taken == pytest.approx(target[s], rel=1e-5)


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = spark.createDataFrame([(i, f"t{i} " * (i % 7 + 1), "ab"[i % 2]) for i in range(60)] + [(None, "n", "a")],
                                 "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    again = mixing.repeat_documents(docs)
    assert again.columns == docs.columns
    count = {r.doc_id: r["count"] for r in again.groupBy("doc_id").count().collect()}
    assert count == {i: c for i, c in copies.items() if c}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
