import random

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from trafficlens.llm import fingerprints as P
from trafficlens.llm import wordhash as W


def test_syncmers_equal_their_definition():
    data = np.random.default_rng(1).integers(97, 101, 400).astype(np.uint8)
    at, _ = P.syncmers(data)
    inner = lambda i: W.span_hashes(data, np.array([i]), np.array([i + P.S]))[0]
    width = P.K - P.S + 1
    expected = [i for i in range(len(data) - P.K + 1)
                for h in [[inner(i + j) for j in range(width)]] if min(h) in (h[0], h[-1])]
    assert at.tolist() == expected
    # the same bytes are chosen wherever they stand
    moved, _ = P.syncmers(np.concatenate((data[200:], data[:200])))
    assert {i - 200 for i in expected if i >= 200} <= set(moved.tolist())


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(2)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghé", k=6)) for _ in range(n))
    texts = [fresh(rng.randint(50, 900)) for _ in range(200)] + ["a b"] * 3 + ["", None, "short", "x" * 20000]
    # share of equal text by construction: a half kept of each gives a third of all anchors
    rows = [(i, t, t and t[:len(t) // 2] + fresh(len(t) // 14), fresh(100)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string").repartition(3)
    found = docs.select("doc_id", "text", "edited", P.compare(F.col("text"), F.col("text"), F.col("edited"), F.col("other")).alias("all"))
    got = sorted(found.select("doc_id", "text", "edited", "all.*").collect())
    near = np.array([r.likeness for r in got])
    assert (near[:, 0] == 1).all() and (near >= 0).all() and (near <= 1).all()
    assert near[:200, 1].mean() == pytest.approx(1 / 3, abs=0.03)
    assert near[:, 2].max() < 0.1
    prints = [r.fingerprints[0] for r in got]
    assert prints[200] == prints[201] != prints[203] == prints[204] == ""
    # with all anchors, kept or not, the likeness is about the same
    every = [all_anchors_likeness(r.text, r.edited) for r in got[:200]]
    assert np.abs(near[:200, 1] - every).mean() < 0.05
    assert found.limit(0).count() == 0


def all_anchors_likeness(a, b):
    sides = []
    for text in (a, b):
        at, h = P.syncmers(np.frombuffer(text.encode(), dtype=np.uint8))
        sides.append({x: i for i, x in reversed(list(zip(at.tolist(), h.tolist())))})
    both = sides[0].keys() & sides[1].keys()
    return P._longest_rise([sides[1][x] for x in sorted(both, key=sides[0].get)]) / len(sides[0].keys() | sides[1].keys())


def test_a_passage_shared_by_long_texts_leaves_common_anchors():
    rng = random.Random(5)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage = fresh(150)
    a, b = P.encode(pa.array([fresh(9000) + " " + passage + " " + fresh(5000), fresh(400) + " " + passage + " " + fresh(12000)]))
    assert P.alike(a, b) > 0
