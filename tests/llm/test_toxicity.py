# Insults and labels in this file are made up for the tests.
import random

import numpy as np
import pyarrow as pa
import pytest

from trafficlens.llm import toxicity as T


def all_maximal(scores):
    """Maximal segments by their recursive definition: the best segment, then left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return all_maximal(scores[:a]) + [(a, b, total)] + [(b + x, b + y, s) for x, y, s in all_maximal(scores[b:])]


def test_segments_equal_their_recursive_definition():
    rng = random.Random(10)
    for _ in range(500):
        scores = [rng.choice([-3.17, -1.03, -0.51, 0.77, 2.29, 1.13]) * rng.uniform(0.9, 1.1) for _ in range(rng.randint(0, 14))]
        got = T.segments(np.array(scores))
        expected = all_maximal(scores)
        assert [g[:2] for g in got] == [e[:2] for e in expected]
        assert [g[2] for g in got] == pytest.approx([e[2] for e in expected])


def test_long_texts_take_linear_time():
    # each of a million words begins lower than all before it
    assert len(T.segments(np.tile([1.0, -1.5], 500_000))) == 500_000


def corpus(rng, n):
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 200))
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(2, 4)):
            text.insert(rng.randint(0, len(text)), rng.choice(["Blockhead", "nitwit,", "dunderxyz" + rng.choice(words)]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(random.Random(3), 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    extra = spark.createDataFrame([(None, None, 0), (None, "", 0), (5000, " \n", 0), (5001, "ae " * 50000, 0)], docs.schema)
    model = T.fit(docs.union(extra), docs.where("doc_id % 3 > 0"))
    got = T.score(docs.union(extra), model).collect()
    assert len(got) == len(rows) + 4
    label = {i: t for i, _, t in rows}
    assert all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.5) == bool(label.get(r.doc_id, 0)) for r in got if r.doc_id is None or r.doc_id % 3 == 0]
    assert np.mean(right) > 0.97


def test_passages_of_repeated_words_are_all_found(spark):
    docs = spark.createDataFrame(corpus(random.Random(4), 1000), "doc_id long, text string, toxic int")
    model = T.fit(docs, docs)
    insult, clean = "blockhead nitwit blockhead nitwit", " zu" * 100 + " "
    passages, evidence, _ = T.judge_texts(pa.array([insult + clean * 3, clean.join([insult] * 3) + clean]), model)
    assert [[(b, e) for b, e, _ in p] for p in passages] == [[(0, 4)], [(0, 4), (104, 108), (208, 212)]]
    assert 0 < evidence[1] <= evidence[0] * 1.01


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.5 for r in T.score(docs, T.fit(docs, none)).collect()] == [True, True]
    assert T.score(docs.limit(0), T.fit(docs.limit(0), none)).count() == 0


def test_held_out_labels_of_the_shipped_tables(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic", "quality")
    judged = T.toxicity_report(spark, root).where("held_out").join(labels, "doc_id").select("toxic", "predicted", "quality").toPandas()
    # documents of low quality kept their label when their words were garbled, so some hold no toxic word
    for some, least in ((judged, 0.9), (judged[judged.quality == 1], 0.95)):
        assert len(some) > 500 and (some.toxic == some.predicted).mean() > 0.98
        assert some.predicted[some.toxic == 1].mean() > least
