import random

import numpy as np
import pytest

from trafficlens.llm import similar

SCHEMA = "doc_id long, text string, node string"


def brute_force(rows, words, percent):
    """Components by comparing every two documents."""
    sets = []
    for _, t in rows:
        t = "".join(c.lower() if c < "\x7f" else c for c in (t or ""))
        w = [x for x in t.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if x]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), h in zip(rows, group) if h == g and i is not None] for g in set(group)}
    return sorted((i, len(s), min(ids[g], default=None)) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("words,percent,shard_bytes,block_texts", [(3, 90, 4000, 256), (5, 80, 1 << 20, 7), (2, 50, 900, 3)])
def test_equals_comparing_all_pairs(spark, words, percent, shard_bytes, block_texts):
    rng = random.Random(words)
    fresh = lambda n: [rng.choice("abcdeé") + str(rng.randint(0, 400)) for _ in range(n)]
    common, rows = fresh(12), []
    for size, copies, edits in ((100, 60, 3), (40, 10, 1), (200, 5, 8), (8, 6, 1)):
        base = fresh(size)
        for _ in range(copies):
            words_now = list(base)
            for _ in range(rng.randint(0, edits)):
                words_now[rng.randrange(size)] = "new" + str(rng.randint(0, 10**6))
            rows.append(" ".join(words_now))
    rows += [" ".join(fresh(30) + common) for _ in range(30)]
    rows += ["one two", "One  TWO", "two one", "", " \n", "x", "x", "É x y z", "é x y z", rows[0], rows[0].upper(), rows[1]]
    rng.shuffle(rows)
    rows = [(i * 3, t) for i, t in enumerate(rows)] + [(900, None), (901, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    got = similar.similar_groups(docs, words, percent, shard_bytes=shard_bytes, block_texts=block_texts).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, words, percent)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "e f g h"), (7, "e f g")],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in similar.similar_groups(docs, 3, 90).collect()), key=str)
    assert got == sorted([(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 2, None), (7, 1, 7)], key=str)
    kept = similar.drop_near_copies(spark.createDataFrame([(1, "a b", "s"), (2, "a b", "s"), (None, "a b", None)],
                                                          "doc_id long, text string, source string"))
    assert [tuple(r) for r in kept.collect()] == [(1, "a b", "s")]


def test_one_document_of_each_group_is_kept(spark):
    rows = [(5, "a b c"), (5, "a b c"), (5, "A b c"), (8, "a b c"), (None, "a b c"), (None, "e f g"), (None, "e f g"), (None, "E f g"),
            (9, "h i"), (9, "j k"), (1, ""), (1, ""), (None, None), (None, None)]
    kept = similar.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r.doc_id, r.text and r.text.lower()) for r in kept), key=str) == sorted(
        [(5, "a b c"), (None, "e f g"), (9, "h i"), (9, "j k"), (1, ""), (1, ""), (None, None), (None, None)], key=str)


def test_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overlaps_derived_from_the_set_before_equal_direct_ones():
    rng = np.random.default_rng(1)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.sort(rng.choice(base, 80 + i % 20, replace=False)) for i in range(40)] + [base + np.uint64(500)]
    group = similar.spanning_links(np.array([len(s) for s in sets]), sets, 80)
    label = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                label[label == max(label[a], label[b])] = min(label[a], label[b])
    assert [set(np.flatnonzero(group == g)) for g in np.unique(group)] == [set(np.flatnonzero(label == g)) for g in np.unique(label)]
