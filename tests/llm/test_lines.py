import random

from trafficlens.llm import lines

SCHEMA = "doc_id long, text string, n_removed string, source string"


def brute_force(rows, window):
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    seen, out = set(), {}
    for i, text in rows:
        if text is None:
            out[i, text] = (None, None, None)
            continue
        split = text.split("\n")
        solid = [k for k, x in enumerate(split) if x.strip(" \t\r\v\f")]
        gone = set()
        for a in range(len(solid) - window + 1):
            key = tuple(split[k].strip(" \t\r\v\f") for k in solid[a:a + window])
            if key in seen:
                gone |= set(range(solid[a], solid[a + window - 1] + 1))
            seen.add(key)
        out[i, text] = ("\n".join(x for k, x in enumerate(split) if k not in gone), len(split), len(gone))
    return out


def test_equals_a_scan_in_document_order(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["a", "b", " b", "c", "", "d\r", "line é"]) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    rows += [(None, "a\nb\nc\nd"), (90, None), (91, "same\n" * 50), (92, rows[0][1]), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(4)
    for window in (3, 2):
        got = lines.remove_repeated_lines(docs, window)
        assert got.columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
        expected = brute_force(rows, window)
        assert sorted((str((r.doc_id, r.text, r.n_lines, r.n_removed)) for r in got.collect())) == sorted(
            str((i, *expected[i, t])) for i, t in rows)


def test_a_repeated_passage_goes_and_its_first_copy_stays(spark):
    docs = spark.createDataFrame([(1, "x\nfoo\nbar\nbaz\nqux"), (2, "foo\nbar\nbaz\nqux\ny"), (3, "foo\nbar")], "doc_id long, text string")
    assert sorted(tuple(r)[:2] for r in lines.remove_repeated_lines(docs).collect()) == [
        (1, "x\nfoo\nbar\nbaz\nqux"), (2, "y"), (3, "foo\nbar")]


def test_empty_table(spark):
    assert lines.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
