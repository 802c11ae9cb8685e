import random
import re

import pytest

from trafficlens.llm import licenses as L

TEMPLATES = (L.Template("plain", "p", "a b"), L.Template("optional", "o", "a [[b c]] d"), L.Template("nested", "n", "[[a [[b]]]] c [[d]] e"),
             L.Template("gap", "g", "a {{1,3}} b [[c]] d"), L.Template("wide", "w", "b {{0,2}} b"))


def pattern(wording):
    """The template as a regular expression over words that each end in a space."""
    out, gap = "", ""
    for mark in L._MARK.finditer(wording):
        if mark[0] == "[[":
            out += "(?:"
        elif mark[0] == "]]":
            out += ")?"
        elif mark[1]:
            gap = rf"(?:\S+ ){{{mark[1]},{mark[2]}}}"
        else:
            out, gap = out + gap + mark[0] + " ", ""
    return re.compile(out)


def brute_force(words, wording):
    """Shortest accepted stretch for each end."""
    p, out = pattern(wording), {}
    for end in range(len(words), 0, -1):
        for begin in range(end - 1, -1, -1):
            if p.fullmatch("".join(w + " " for w in words[begin:end])):
                out[end] = begin
                break
    return out


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_every_accepted_end_is_found(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(["a", "b", "c", "d", "e", "B", "é", "x1"], k=rng.randint(0, 25))) for _ in range(300)]
    texts += [None, "", "...", "a", "É b", "a b " * 20000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b", "")], "doc_id long, text string, found string")
    got = L.scan_licenses(docs.repartition(3), TEMPLATES).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = split("a b" if row.doc_id is None else texts[row.doc_id])
        assert row.n_words == len(words)
        assert [(f.begin, f.end) for f in row.found] == sorted((f.begin, f.end) for f in row.found)
        for t in TEMPLATES:
            found = {f.end: f.begin for f in row.found if f.template == t.name}
            if len(words) > 1000:
                assert len(found) == {"plain": 20000, "wide": 19999}.get(t.name, 0)
                continue
            expected = brute_force(words, t.wording)
            assert found.keys() == expected.keys()
            for end, begin in found.items():
                assert pattern(t.wording).fullmatch("".join(w + " " for w in words[begin:end]))


@pytest.mark.parametrize("wording", ["", "[[a]]", "{{1,2}} a", "a {{1,2}}", "a [[b", "a ]] b", "a {{1,2}} [[b]] c"])
def test_markup_that_cannot_be_matched_is_refused(wording):
    with pytest.raises(ValueError):
        L.compile_template(wording)


def test_notices_in_their_usual_form(spark, tmp_path):
    rows = {1: ("This work is licensed under the GNU General Public License, version 3.", "gpl", "gpl,gpl-3.0"),
            2: ("Released under the MIT license.", "mit", "mit,mit-notice"),
            3: ("Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", "apache,cc-by", "apache,apache-2.0,cc-by,cc-by-nc-4.0"),
            4: ("the gnu public license", "", ""), 5: (None, "", ""),
            # the optional third condition, and holders of any name
            6: (L.NOTICES[-1].wording.replace("[[", "").replace("]]", "").replace("{{1,20}}", "Jane Doe").replace("{{1,8}}", "its contributors"), "", "bsd"),
            7: (re.sub(r"\[\[\[\[3.*?permission\]\]|\[\[.\]\]", "", L.NOTICES[-1].wording).replace("{{1,20}}", "THE AUTHORS"), "", "bsd"),
            8: (re.sub(r"\[\[\[\[3.*?permission\]\]|\[\[.\]\]", "", L.NOTICES[-1].wording).replace("retain", "keep"), "", "")}
    spark.createDataFrame([(i, t) for i, (t, _, _) in rows.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in L.license_report(spark, str(tmp_path)).collect():
        assert (r.base_labels, r.labels) == rows[r.doc_id][1:], r
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_report_equals_a_search_for_phrases(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in L.license_report(spark, f"{data_dir}/sf0.01").collect():
        words = split(texts[r.doc_id])
        at = [(i, t.label) for t in L.PHRASES for i in range(len(words)) if words[i:i + len(t.wording.split())] == t.wording.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({label for _, label in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))


def test_empty_table(spark):
    assert L.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
