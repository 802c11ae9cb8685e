import hashlib
import random

import pytest

from trafficlens.llm import passages

SCHEMA = "doc_id long, text string, shard string"


def brute_force(rows, window):
    """Removed words by comparing every window with those of all smaller ids."""
    split = [(i, (t or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")) for i, t in rows]
    split = [(passages.NO_ID if i is None else int(i), [w for w in ws if w]) for i, ws in split]
    least = {}
    for i, ws in split:
        for a in range(len(ws) - window + 1):
            key = tuple(ws[a:a + window])
            least[key] = min(least.get(key, i), i)
    out = []
    for i, ws in split:
        gone = set()
        for a in range(len(ws) - window + 1):
            if least[tuple(ws[a:a + window])] < i:
                gone |= set(range(a, a + window))
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window,shard_bytes", [(13, 2000), (5, 500), (2, 1 << 20)])
def test_equals_comparing_all_windows(spark, window, shard_bytes):
    rng = random.Random(window)
    passage = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)]
    rows = []
    for i in range(60):
        words = [rng.choice(["x", "y", "zé", "w"]) + str(rng.randint(0, 30)) for _ in range(rng.randint(0, 80))]
        a = rng.randint(0, 40)
        words[len(words) // 2:len(words) // 2] = passage[a:a + rng.randint(0, 20)]
        rows.append((i, rng.choice([" ", "\n", " \t", "  "]).join(words)))
    rows += [(7, rows[3][1]), (None, rows[5][1]), (None, None), (100, ""), (101, " \n "), (102, rows[0][1] * 30), (7, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    got = passages.remove_repeated_passages(docs, window, shard_bytes=shard_bytes).collect()
    assert sorted((passages.NO_ID if r[0] is None else r[0], *r[1:]) for r in got) == brute_force(rows, window)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("period,cover", passages.COVERS.items())
def test_any_two_positions_share_an_aligned_anchor(period, cover):
    assert all(any((d + s) % period in cover and s % period in cover for s in range(period)) for d in range(period))


def test_report_digests_the_kept_words(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in brute_force(rows, 13)]
    assert sorted(tuple(r) for r in passages.passage_report(spark, root).collect()) == expected
