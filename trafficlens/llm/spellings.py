"""Spelling variants: words that differ from a far more frequent word by one letter.

Letters fall into groups, and a word's counts per group lead down a trie. One edit changes at most
one count up and one down, so a search that may spend one surplus and one deficit reaches every
word within one edit; what it finds is then compared letter by letter. Words are dealt to tasks by
their length and first counts, the top of the trie, and each word is sent to all the tasks that
its search can reach.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm import wordhash as W
from trafficlens.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near word that is so many times as frequent.
TIMES = 10
GROUPS = 12
#: So many groups, after the length, make the part of the trie that is spread over tasks.
TOP = 3
#: A task's trie holds at most about so many words; larger ones are split.
TRIE_WORDS = 8192
_SLICE = 1 << 21


def words_of(docs: DataFrame, least: int = LEAST_LETTERS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of at least ``least`` letters, with A-Z in lower case, as ``doc_id, word``; a null
    text has none."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


class Letters:
    """Code points of several words side by side."""

    def __init__(self, words: pa.Array):
        self.words = words
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.cumsum(self.length) - self.length

    def counts(self) -> np.ndarray:
        """How many letters of each group every word has."""
        word = np.repeat(np.arange(len(self.length)), self.length)
        return np.bincount(word * GROUPS + self.codes % GROUPS, minlength=len(self.length) * GROUPS).reshape(-1, GROUPS)


def one_edit(a: Letters, i: np.ndarray, b: Letters, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` and ``j`` of ``b`` differ by one letter added, removed or replaced."""
    out = np.zeros(len(i), dtype=bool)
    la, lb = a.length[i], b.length[j]
    # one edit leaves the first or the last letter, unless it is the only one
    alike = a.codes[a.first[i]] == b.codes[b.first[j]]
    alike |= a.codes[a.first[i] + la - 1] == b.codes[b.first[j] + lb - 1]
    alike = np.flatnonzero(alike | (np.minimum(la, lb) < 2))
    i, j, la, lb = i[alike], j[alike], la[alike], lb[alike]
    kind = la * 3 + lb - la + 1
    order = np.argsort(kind, kind="stable")
    begin = 0
    while begin < len(order):
        n, m = la[order[begin]], lb[order[begin]]
        end = min(np.searchsorted(kind[order], kind[order[begin]], side="right"), begin + max(1, _SLICE // max(n, m, 1)))
        at = order[begin:end]
        begin = end
        x = a.codes[a.first[i[at]][:, None] + np.arange(n)]
        y = b.codes[b.first[j[at]][:, None] + np.arange(m)]
        if n == m:
            out[alike[at]] = (x != y).sum(axis=1) == 1
        else:
            short = min(n, m)
            head = np.logical_and.accumulate(x[:, :short] == y[:, :short], axis=1).sum(axis=1)
            tail = np.logical_and.accumulate((x[:, n - short:] == y[:, m - short:])[:, ::-1], axis=1).sum(axis=1)
            out[alike[at]] = head + tail >= short
    return out


class Trie:
    """Words arranged by successive counts. A node is a number; its children have sorted keys."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.base = int(counts.max(initial=0)) + 2
        node, self.keys = np.zeros(len(counts), np.int64), []
        for level in counts[self.order].T:
            keys, node = np.unique(node * self.base + level + 1, return_inverse=True)
            self.keys.append(keys)
        self.first = np.searchsorted(node, np.arange(len(self.keys[-1]) + 1))

    def search(self, counts: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        """Pairs of a searched and a held word whose counts differ by no more than the budgets."""
        def visit(level, word, node, surplus, deficit):
            if not len(word):
                return
            if len(word) > _SLICE:  # go down with one half before the other
                half = len(word) // 2
                yield from visit(level, word[:half], node[:half], surplus[:half], deficit[:half])
                yield from visit(level, word[half:], node[half:], surplus[half:], deficit[half:])
                return
            if level == len(self.keys):
                yield from self._leaves(word, node)
                return
            count, keys = counts[word, level] + 1, self.keys[level]
            more, less = np.flatnonzero(surplus), np.flatnonzero(deficit)
            way = np.concatenate((np.arange(len(word)), more, less))
            change = np.repeat((0, 1, -1), (len(word), len(more), len(less)))
            count = count[way] + change
            key = node[way] * self.base + count
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = (keys[at] == key) & (count < self.base) & (count > 0)
            way, change = way[hit], change[hit]
            yield from visit(level + 1, word[way], at[hit], surplus[way] - (change > 0), deficit[way] - (change < 0))

        yield from visit(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), surplus, deficit)

    def _leaves(self, word, node):
        size = self.first[node + 1] - self.first[node]
        total = np.cumsum(size)
        cuts = np.searchsorted(total, np.arange(_SLICE, total[-1], _SLICE))
        for begin, end in zip([0, *cuts], [*cuts, len(word)]):
            n = size[begin:end]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[node[begin:end]], n)
            yield np.repeat(word[begin:end], n), self.order[place]


def _moves() -> np.ndarray:
    """Changes of length and top counts that one edit can make, with the budgets left for the rest.

    Of two opposite changes only one is listed, since near words need to meet once; no change comes first.
    """
    found = []
    for change in product((0, 1, -1), repeat=TOP + 1):
        length, top = change[0], change[1:]
        surplus, deficit = int(length >= 0) - top.count(1), int(length <= 0) - top.count(-1)
        if surplus >= 0 and deficit >= 0 and change >= (0,) * len(change):
            found.append((*change, surplus, deficit))
    return np.array(sorted(found), dtype=np.int64)


def _place(batches):
    """Each word once where it is held, and once for each node where a search for it goes on."""
    moves = _moves()
    for batch in batches:
        for begin in range(0, len(batch), 10_000):
            part = batch.slice(begin, 10_000)
            letters = Letters(part["word"])
            top = np.concatenate((letters.length[:, None], letters.counts()[:, :TOP]), axis=1)
            every = np.concatenate((top[:, None], top[:, None] + moves[:, :TOP + 1]), axis=1)
            real = (every >= 0).all(axis=2)
            word, move = np.nonzero(real)
            node = np.zeros(len(word), dtype=np.uint64)
            for level in every[real].T:
                node = W.mix(node * np.uint64(31) + level.astype(np.uint64) + np.uint64(1))
            rest = np.concatenate((np.zeros((1, 2), np.int64), moves[:, TOP + 1:]))[move].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), pa.array(np.minimum(move, 2).astype(np.int32)), pa.array(rest[:, 0]), pa.array(rest[:, 1]),
                 part["word"].take(pa.array(word)), part["n"].take(pa.array(word))],
                names=["node", "kind", "surplus", "deficit", "word", "n"])


def _search(batches):
    """Near words within each node. Its own words come first (kind 0), then as searched for (kind 1),
    then words of other nodes (kind 2), whose finds count both ways round."""
    at, held, trie, own = None, [], None, None
    for batch in batches:
        node, part, kind = (batch[c].to_numpy() for c in ("node", "part", "kind"))
        new = np.flatnonzero((node[1:] != node[:-1]) | (part[1:] != part[:-1]) | (kind[1:] != kind[:-1])) + 1
        for begin, end in zip([0, *new], [*new, len(batch)]):
            if begin == end:
                continue
            if at != (node[begin], part[begin]):
                at, held, trie = (node[begin], part[begin]), [], None
            rows = batch.slice(begin, end - begin)
            if not kind[begin]:
                held.append(rows)
                continue
            if not held:
                continue
            if trie is None:
                table = pa.Table.from_batches(held).combine_chunks()
                own, counts = Letters(table["word"].chunk(0)), table["n"].chunk(0)
                trie = Trie(own.counts()[:, TOP:])
            asked = Letters(rows["word"])
            for i, j in trie.search(asked.counts()[:, TOP:], rows["surplus"].to_numpy(), rows["deficit"].to_numpy()):
                near = one_edit(asked, i, own, j)
                i, j = pa.array(i[near]), pa.array(j[near])
                word, other = rows["word"].take(i), own.words.take(j)
                yield pa.RecordBatch.from_arrays([word, other, counts.take(j)], names=["word", "near", "near_n"])
                if kind[begin] == 2:
                    yield pa.RecordBatch.from_arrays([other, word, rows["n"].take(i)], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different ``words`` (``word, n``) within one edit, both ways round, as ``word, near, near_n``."""
    placed = words.select("word", "n").mapInArrow(_place, "node long, kind int, surplus int, deficit int, word string, n long")
    large = (placed.where("kind = 0").groupBy("node").count().where(F.col("count") > TRIE_WORDS)
             .select("node", F.ceil(F.col("count") / TRIE_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(large, "node", "left").withColumn("part", F.explode(F.when(
        F.col("kind") > 0, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), parts).cast("int")))))
    return (dealt.drop("parts").repartition("node", "part").sortWithinPartitions("node", "part", "kind")
            .mapInArrow(_search, "word string, near string, near_n long"))


def follow(links: DataFrame) -> DataFrame:
    """The end of each chain of ``word, to`` links, which must not run in circles, as ``word, root``.

    Each round doubles how far a link reaches.
    """
    links = materialize(links, "spelling-links")
    while True:
        after = links.select(F.col("word").alias("to"), F.col("to").alias("further"))
        longer = materialize(links.join(after, "to", "left"), "spelling-links")
        links = longer.select("word", F.coalesce("further", "to").alias("to"))
        if longer.where(F.col("further").isNotNull()).isEmpty():
            return links.withColumnRenamed("to", "root")


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Group the spellings among ``words``, one row per occurrence in a column ``word``.

    Words of at least ``least_letters`` letters that occur ``least_count`` times take part. Returns one
    row for each: ``word``; ``form``, its most frequent near word (ties: the first in code-point order),
    if that is ``times`` as frequent, else null; ``root``, where the forms lead, or the word itself;
    ``n``, its count; ``n_near``, how many words are near; ``form_n``, the form's count. Near words
    differ by one letter added, removed or replaced. Null words don't count; other columns are ignored.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    joined = materialize(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = follow(joined.where(F.col("form").isNotNull()).select("word", F.col("form").alias("to")))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
