"""Groups of documents whose word shingles nearly agree: an exact Jaccard self-join.

Exact copies collapse to one text first. Shingles are ordered from rare to frequent, by document
counts that shards exchange, so each text enters the index lists of only its few rarest shared
shingles, and two similar texts always meet in the list of their first common one. Set relations
then save most of the work:

* lists with the same members are one list, and lists are cut into blocks by set size; a pair of
  blocks is skipped when sizes or list positions rule out every pair of its texts;
* inside a pair of blocks a text's overlaps with all others are derived from those of the text
  before it, by the few shingles in which the two differ.

Each pair of blocks reports only links that span its groups, so a large group of near copies
costs rows in proportion to its texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm import exchange as X
from trafficlens.llm import wordhash as W
from trafficlens.operators.dbscan import connected_components
from trafficlens.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_TEXTS = 256
MAX_ROUNDS = 100

_SETS = "node long, n_shingles long, shared binary, listed array<long>, rest array<int>"


def _shingles(table: pa.Table, chosen: pa.Table, size: int):
    """Distinct shingles of the shard's chosen texts: nodes, then text numbers and hashes in
    order of both."""
    wanted = chosen["node"].drop_null().unique()
    table = table.filter(pc.is_in(table["node"], wanted))
    nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
    texts = table["text"].take(pa.array(first, pa.int64()))
    texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    numbers, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin, end in W.chunks(texts):
        h, text = W.shingle_hashes(W.split_words(texts.slice(begin, end - begin), lower=True), size)
        order = np.lexsort((h, text))
        h, text = h[order], text[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
        numbers.append(text[new] + begin)
        hashes.append(h[new])
    return nodes, np.concatenate(numbers), np.concatenate(hashes)


def _shared_shingles(sharded: DataFrame, chosen: DataFrame, n: int, size: int, percent: int) -> DataFrame:
    """Per distinct text its number of shingles, those that other texts share, and the index
    lists it enters with the number of its shingles from there on."""
    def send(key, table, chosen):
        _, text, h = _shingles(table, chosen, size)
        return X.pack_short(key[0].as_py(), *X.document_counts(X.short_keys(h, n), text))

    def index(key, table, answers):
        nodes, text, h = _shingles(table, answers, size)
        keys, totals = X.unpack_short(answers.filter(pc.is_valid(answers["keys"])))
        count = np.bincount(text, minlength=len(nodes))
        total = X.look_up(X.short_keys(h, n), keys, totals, 1)
        some = total > 1
        text, h, total = text[some], h[some], total[some]
        order = np.lexsort((h, total, text))
        text, h = text[order], h[order]
        cut = np.searchsorted(text, np.arange(len(nodes) + 1))
        own = count - np.diff(cut)
        position = np.arange(len(text)) - cut[text] + own[text]
        prefix = count - -(-count * percent // 100) + 1
        enters = position < prefix[text]
        rest = (count[text] - position).astype(np.int32)
        signed = h.view(np.int64)
        shared, listed, left = [], [], []
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            e = a + int(np.count_nonzero(enters[a:b]))
            shared.append(np.sort(h[a:b]).tobytes() if e > a else None)
            listed.append(signed[a:e])
            left.append(rest[a:e])
        return pa.table({"node": pa.array(nodes, pa.int64()), "n_shingles": pa.array(count, pa.int64()),
                         "shared": pa.array(shared, pa.binary()), "listed": pa.array(listed, pa.list_(pa.int64())),
                         "rest": pa.array(left, pa.list_(pa.int32()))})

    by_shard = sharded.groupBy("shard")
    totals = X.settle(by_shard.cogroup(chosen.groupBy("shard")).applyInArrow(send, X.PACKS), "sum")
    answers = totals.unionByName(chosen, allowMissingColumns=True)
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(index, _SETS)


def _block_pairs(sets: DataFrame, percent: int, block_texts: int) -> DataFrame:
    """``(task, node)``: the texts of every pair of blocks that may hold a link."""
    entries = sets.select("node", "n_shingles", F.explode(F.arrays_zip("listed", "rest")).alias("e")).select(
        "node", "n_shingles", F.col("e.listed").alias("shingle"), F.col("e.rest").alias("rest"))
    lists = (entries.groupBy("shingle")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                  F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .where("n > 1").select("shingle", F.xxhash64("n", "x", "y").alias("list")))
    # equal lists count once; a text keeps its best position, so no bound gets too tight
    members = (entries.join(lists, "shingle").groupBy("list", "node")
               .agg(F.max("rest").alias("rest"), F.max("n_shingles").alias("n")))
    band = F.floor(F.log("n") / -math.log(percent / 100)) if percent < 100 else F.col("n")
    members = materialize(members.withColumn("band", band.cast("long")), "shingle-lists")
    parts = members.groupBy("list", "band").agg(F.ceil(F.count(F.lit(1)) / block_texts).alias("parts"))
    members = members.join(parts, ["list", "band"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    blocks = members.groupBy("list", "band", "part").agg(
        F.count(F.lit(1)).alias("texts"), F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"))
    a, b = blocks.alias("a"), blocks.alias("b")
    same = (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part"))
    reachable = (F.least("a.rest", "b.rest") * (100 + percent) >= percent * (F.col("a.least") + F.col("b.least")))
    pairs = (a.join(b, F.col("a.list") == F.col("b.list"))
             .where((F.struct("a.band", "a.part") <= F.struct("b.band", "b.part"))
                    & (F.col("b.band") - F.col("a.band") <= 1) & (F.col("a.most") * 100 >= F.col("b.least") * percent)
                    & reachable & (~same | (F.col("a.texts") > 1)))
             .select(F.xxhash64("a.list", "a.band", "a.part", "b.band", "b.part").alias("task"),
                     F.explode(F.array_distinct(F.array(*[
                         F.struct(F.col(f"{s}.list").alias("list"), F.col(f"{s}.band").alias("band"),
                                  F.col(f"{s}.part").alias("part")) for s in "ab"]))).alias("block"))
             .select("task", "block.*"))
    return pairs.join(members.select("list", "band", "part", "node"), ["list", "band", "part"]).select("task", "node")


def spanning_links(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group, groups being joined by similar pairs.

    ``sizes`` counts all elements of a set; ``sets`` may leave out those that no other set has.
    """
    n = len(sets)
    of = np.repeat(np.arange(n), [len(s) for s in sets])
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders = of[order]
    start = np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))
    terms = np.split(term, np.cumsum([len(s) for s in sets])[:-1])

    def overlaps(some: np.ndarray) -> np.ndarray:
        length = start[some + 1] - start[some]
        skip = np.repeat(start[some] - np.concatenate(([0], np.cumsum(length)[:-1])), length) if len(some) else some
        return np.bincount(holders[skip + np.arange(len(skip))], minlength=n)

    group = np.arange(n)
    before, shared = np.zeros(0, dtype=term.dtype), np.zeros(n, dtype=np.int64)
    for i in np.argsort(sizes, kind="stable"):
        new = np.setdiff1d(terms[i], before, assume_unique=True)
        gone = np.setdiff1d(before, terms[i], assume_unique=True)
        if len(new) + len(gone) < len(terms[i]):
            shared = shared + overlaps(new) - overlaps(gone)
        else:
            shared = overlaps(terms[i])
        before = terms[i]
        linked = np.unique(group[shared * (100 + percent) >= percent * (sizes[i] + sizes)])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
    return group


def _links(sets: DataFrame, percent: int, block_texts: int) -> DataFrame:
    def compare(table):
        nodes = table["node"].to_numpy()
        group = spanning_links(table["n_shingles"].to_numpy(),
                               [np.frombuffer(s, dtype=np.uint64) for s in table["shared"].to_pylist()], percent)
        far = np.flatnonzero(group != np.arange(len(nodes)))
        return pa.table({"src": pa.array(nodes[far], pa.int64()), "dst": pa.array(nodes[group[far]], pa.int64())})

    tasks = _block_pairs(sets.where("shared is not null"), percent, block_texts)
    return (tasks.join(sets.select("node", "n_shingles", "shared"), "node")
            .groupBy("task").applyInArrow(compare, "src long, dst long"))


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                   id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = X.SHARD_BYTES,
                   block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Group documents by links between similar sets of ``words``-word shingles.

    Texts are compared with A-Z in lower case. A text with fewer words has one shingle, its whole
    sequence. Two documents link when their common shingles are at least ``percent`` hundredths of
    the shingles of both. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A document without words, or with a null
    text, links with nothing and keeps its own id. A group in which no row has an id has a null
    ``component_id``. Other columns are ignored.
    """
    own = F.col("n_shingles") == 0
    return _grouped(docs, words, percent, id_column, text_column, shard_bytes, block_texts).select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(own, F.col("id")).otherwise(F.col("first.id")).alias("component_id"))


def _grouped(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str, shard_bytes: int,
             block_texts: int) -> DataFrame:
    """Per input row ``id``, ``node`` (its text), ``n_shingles`` and the ``first`` id and node of its group."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n = X.shard_count(texts, "text", shard_bytes)
    texts = texts.withColumn("node", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    sharded = texts.where("text is not null").select("text", "node", X.shard_of(n, "id", "node"))
    firsts = texts.where("text is not null").groupBy("node").agg(F.min("id").alias("id"))
    chosen = firsts.select(F.col("node").alias("node"), X.shard_of(n, "id", "node"))
    sets = materialize(_shared_shingles(sharded, chosen, n, words, percent), "shingle-sets")
    roots = connected_components(_links(sets, percent, block_texts), MAX_ROUNDS)
    groups = (firsts.join(sets.select("node", "n_shingles"), "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")).alias("first")
    groups = groups.join(groups.groupBy("root").agg(first), "root")
    return (texts.select("id", "node").join(groups.select("node", "n_shingles", "first"), "node", "left")
            .select("id", "node", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), "first"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                     id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = X.SHARD_BYTES,
                     block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, or any if none has an id.

    Rows that repeat its id and text go too. Documents without words all stay.
    """
    rows = _grouped(docs, words, percent, id_column, text_column, shard_bytes, block_texts).where("n_shingles > 0")
    first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node"))
    copies = materialize(rows.groupBy("id", "node").agg(F.min(first).alias("stays"), F.count(F.lit(1)).alias("n"))
                         .where("not stays or n > 1")
                         .select(F.col("id").alias("_of"), F.col("node").alias("_text"), "stays"), "near-copies")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*docs.columns).alias("_hash"), F.col(id_column).cast("long").alias("_id"),
                        F.when(F.col(text_column).isNotNull(), F.xxhash64(text_column)).alias("_node"))
    same = F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_node") == F.col("_text"))
    single = keyed.join(copies, same, "left_anti").select("row.*")
    repeated = copies.where("stays")
    if repeated.isEmpty():
        return single
    one = keyed.join(repeated, same, "left_semi").groupBy("_id", "_node").agg(F.min_by("row", "_hash").alias("row"))
    return single.unionByName(one.select("row.*"))


def near_copy_report(spark, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
