import random
from collections import Counter

import pytest

from trafficlens.llm import spellings as S


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, least_letters=7):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if c >= 2 and len(w) >= least_letters}
    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(around[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= 10 * n[w] else None for w, v in best.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(around[w]), n.get(form[w])))
    return out


def made_up_words(rng):
    out = []
    for _ in range(60):
        base = "".join(rng.choices("abcdeéàÿ×", k=rng.randint(6, 12)))
        words = [base] * rng.choice([2, 30, 400])
        for _ in range(8):
            i, bit = rng.randrange(len(base) + 1), rng.choice(["", "a", "z", "ÿ"])
            words += [base[:i] + bit + base[i + rng.randint(0, 1):]] * rng.choice([1, 2, 3, 30])
        out += words
    # a chain of forms, ties, and words of one letter
    out += ["chainedword"] * 2000 + ["chainedwor"] * 200 + ["chainedwo"] * 20 + ["chainedw"] * 2
    return out + ["a" * k for k in range(5, 30) for _ in range(2)] + ["ab" * 30000] * 2 + ["ab" * 30000 + "c"] * 2 + [None, ""]


@pytest.mark.parametrize("size", [S.TRIE_WORDS, 5])
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(S, "TRIE_WORDS", size)
    words = made_up_words(random.Random(4))
    table = spark.createDataFrame([(w, 0) for w in words], "word string, n int").repartition(5)
    got = S.group_spellings(table).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(words)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ABCÀdefg, short xÉabcdefg9abcdefgh_"), (2, None), (3, ""), (None, "abcdefg")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.word) for r in S.words_of(docs).collect()) == [
        ("1", "abcdefgh"), ("1", "abcÀdefg"), ("1", "xÉabcdefg"), ("None", "abcdefg")]


def test_real_texts(spark, data_dir):
    words = S.words_of(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    assert set(map(tuple, S.group_spellings(words).collect())) == brute_force([r.word for r in words.collect()])


def test_empty_table(spark):
    assert S.group_spellings(spark.createDataFrame([], "word string")).count() == 0
