# All credentials in this file are made up for the tests.
import random
import re

from trafficlens.llm import secrets as S

PATTERNS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
            ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def expected(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, group, least) in enumerate(PATTERNS)
             for m in p.finditer(text or "") if len(m.group(group)) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def listed(row):
    return ",".join(f"{f.rule.split('@')[0]}:{f.begin}:{f.end}" for f in row.findings)


def test_equals_python_matching(spark, tmp_path):
    rng = random.Random(7)
    bits = ["password", "TOKEN", "api_key", "ApiKey", '"', "'", " = ", ":", "=", " ", "é", "😀", "\n", "abcdef0123456789", "0f" * 5,
            "AKIA", "ABCDEFGHIJ0123", "AKIAABCDEFGH", "x-y_z/+", "Zz9." * 4, "word"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "secret: token: abcdefghijklmn", "password=" + "a" * 12, "a" * 50000, "token=abcdefabcdefabcdef" * 20, "0123456789abcdef " * 100_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], None), (0, texts[0], "")],
                                 "doc_id long, text string, blob string").repartition(4)
    got = S.scan_secrets(docs, str(tmp_path / "ledger")).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        assert listed(row) == expected(texts[row.path or 0])


def test_only_unseen_pairs_of_blob_and_rule_version_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    one = spark.createDataFrame([("a.txt", "token=abcdefghijkl"), ("b.txt", "plain")], "path string, text string")
    S.scan_secrets(one, ledger, path_column="path")
    assert S.read_ledger(spark, ledger).count() == 2
    # a copy under a new path is not read again, but gets the findings
    two = spark.createDataFrame([("c.txt", "token=abcdefghijkl"), ("b.txt", "AKIA" + "Z" * 16)], "path string, text string")
    assert {r.path: listed(r) for r in S.scan_secrets(two, ledger, path_column="path").collect()} == {
        "c.txt": "assign:0:18", "b.txt": "access:0:20"}
    assert S.read_ledger(spark, ledger).count() == 3
    # a new version of one rule scans the known blobs for that rule alone
    newer = tuple(r._replace(version=2, least=4) if r.kind == "assign" else r for r in S.RULES)
    third = S.scan_secrets(two, ledger, newer, path_column="path").collect()
    assert {r.path: [f.rule for f in r.findings] for r in third} == {"c.txt": ["assign@2"], "b.txt": ["access@1"]}
    added = [r.rules for r in S.read_ledger(spark, ledger).collect() if "assign@2" in r.rules]
    assert added == [["assign@2"]] * 2
    S.scan_secrets(two, ledger, newer, path_column="path")
    assert S.read_ledger(spark, ledger).count() == 5


def test_empty_table(spark, tmp_path):
    assert S.scan_secrets(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ledger")).count() == 0
