"""Toxic passages by maximum-scoring segments.

Words are weighed by how much more often they stand in toxic than in clean documents: a log-odds
ratio with Dirichlet priors, which come from the word's beginnings and grow with its share of the
whole corpus. A document is then a sequence of
scores, negative except at toxic words, and one linear scan finds all its maximal segments.
Extreme-value theory says how high chance lets a segment of clean text score in a document of that
length; what exceeds it, with each toxic word counted once, adds up to the document's evidence, which
a logistic curve turns into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm import wordhash as W
from trafficlens.llm.exchange import document_counts
from trafficlens.session import materialize

#: Labelled documents that the fit reads at most, taken in order of a hash of their id.
FIT_DOCUMENTS = 20_000
BEGINNINGS = (4, 5, 6, 7)
LEAST_DOCUMENTS = 5
PRIOR_DOCUMENTS = 8.0
COMMON_SHARE = 1e-3
DRIFT = 0.5
CLEAN_K = 0.1
THRESHOLD = 0.5


class Model(NamedTuple):
    """Feature hashes in ascending order with their toxic documents, all their documents and the
    strength of their prior; the share of toxic documents; the decay of clean segment scores; slope
    and offset of the logistic curve. Its size is bounded by the documents of the fit."""

    features: np.ndarray
    toxic: np.ndarray
    documents: np.ndarray
    prior: np.ndarray
    share: float
    decay: float
    slope: float
    offset: float


def _each_chunk(texts: pa.Array):
    """Words of each chunk, the number of its first text, the features of its distinct words (one
    row per kind; a short word repeats itself) and the distinct word at every place."""
    for begin, end in W.chunks(texts):
        words = W.split_words(texts.slice(begin, end - begin), lower=True)
        prefixes = W.Prefixes(words.data)
        whole, first, which = np.unique(prefixes.hashes(words.start, words.end), return_index=True, return_inverse=True)
        start, stop = words.start[first], words.end[first]
        found = np.stack([*(prefixes.hashes(start, np.minimum(start + k, stop)) for k in BEGINNINGS), whole])
        yield begin, words, found, which


def _find(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions in ``known`` (ascending), or its length for what is not there."""
    at = np.searchsorted(known, wanted)
    return np.where(known[np.minimum(at, len(known) - 1)] == wanted, at, len(known)) if len(known) else at


def word_scores(found: np.ndarray, model: Model) -> np.ndarray:
    """Log-odds ratio of a toxic document given each word, less the drift.

    The prior of a word is what its longest beginning says, and so on down to the share of toxic
    documents, so a new ending of a known insult is an insult and a rare word says little.
    """
    toxic, documents, prior = (np.append(x, [y]) for x, y in ((model.toxic, 0.0), (model.documents, 0.0), (model.prior, 1.0)))
    belief = np.full(found.shape[1], model.share)
    for kind, shorter in zip(found, [None, *found[:-1]]):
        at = _find(kind, model.features)
        if shorter is not None:
            at[kind == shorter] = len(model.features)
        belief = (toxic[at] + prior[at] * belief) / (documents[at] + prior[at])
    return np.log(belief / (1 - belief)) - np.log(model.share / (1 - model.share)) - DRIFT


def repeated_scores(words: W.Words, which: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """What toxic words add to ``scores`` at all but their first place in a text."""
    high = np.flatnonzero(scores > 0)
    text = np.searchsorted(words.first, high, side="right")
    order = np.lexsort((high, which[high], text))
    again = (np.diff(text[order]) == 0) & (np.diff(which[high][order]) == 0)
    extra = np.zeros_like(scores)
    later = high[order][1:][again]
    extra[later] = scores[later] + DRIFT
    return extra


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(begin, end, score)``, in linear time.

    Candidates are kept with the running total before and after them, and with the latest earlier one
    that began lower. A new one joins those back to the latest that began lower, if its end is higher
    than that one's. Links skip what a search has passed before, so no candidate is passed twice.
    """
    total = np.concatenate(([0.0], np.cumsum(scores))).tolist()
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        begin, left, right = i, total[i], total[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            begin, _, left, _, below = found[j]
            del found[j:]
            j = below
        found.append((begin, i + 1, left, right, j))
    return [(b, e, r - l) for b, e, l, r, _ in found]


def significant(scores: np.ndarray, decay: float) -> list[tuple[int, int, float]]:
    """Segments that clean text of this length would hardly hold, with their excess evidence."""
    chance = np.log(CLEAN_K * max(len(scores), 1))
    return [(b, e, decay * s - chance) for b, e, s in segments(scores) if decay * s > max(chance, 0.0)]


def clean_decay(values: np.ndarray, counts: np.ndarray) -> float:
    """The positive solution of ``mean(exp(decay * score)) = 1`` over clean words."""
    share = counts / max(counts.sum(), 1)
    if not (values[counts > 0] > 0).any() or (share * values).sum() >= 0:
        return 1.0
    low, high = 0.0, 1.0
    excess = lambda x: np.log((share * np.exp(np.minimum(x * values, 700))).sum())
    while excess(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def logistic(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a toxic label, with a slight pull to zero."""
    x = np.stack([np.log1p(evidence), np.ones_like(evidence)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(w @ x)))
        gradient = x @ (p - label) + 1e-2 * w
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-2 * np.eye(2), gradient)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Model:
    """Fit on ``docs`` of ``(doc_id, text)`` and ``labels`` of ``(doc_id, toxic)``.

    At most ``most`` labelled documents are read; corpus frequencies come from all documents.
    Without both kinds of labels every document scores below one half.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                        .groupBy(F.xxhash64("text").alias("copy")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")),
                        "toxicity-fit")

    def count_labelled(batches):
        for batch in batches:
            toxic = batch["toxic"].to_numpy() == 1
            for begin, words, found, which in _each_chunk(batch["text"]):
                mine = np.repeat(toxic[begin:begin + len(words.first) - 1], np.diff(words.first))
                text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                for label in (True, False):
                    keys, n = document_counts(found[:, which[mine == label]].T.ravel(), np.repeat(text[mine == label], len(found)))
                    yield _batch(feature=keys.view(np.int64), toxic=n * label, clean=n * (not label))

    counts = (texts.mapInArrow(count_labelled, "feature long, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS).toPandas())
    known = np.sort(counts["feature"].to_numpy(np.int64).view(np.uint64))
    counts = counts.set_index(counts["feature"].to_numpy(np.int64).view(np.uint64)).loc[known]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count_corpus(batches):
        total = np.zeros(len(shared.value) + 1, dtype=np.int64)
        for batch in batches:
            for _, _, found, which in _each_chunk(batch["text"]):
                # a word shorter than its beginnings counts once
                times = np.broadcast_to(np.bincount(which, minlength=found.shape[1]), found.shape).copy()
                times[1:][found[1:] == found[:-1]] = 0
                total += np.bincount(_find(found, shared.value).ravel(), times.ravel(), len(total)).astype(np.int64)
        at = np.flatnonzero(total)
        yield _batch(at=at, n=total[at])

    corpus = docs.select("text").mapInArrow(count_corpus, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    share = np.zeros(len(known) + 1)
    share[corpus["at"].to_numpy(np.int64)] = corpus["n"] / max(corpus["n"].sum(), 1)
    kinds = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    # words that are common in the corpus need more documents to change the prior
    model = Model(known, toxic, toxic + clean, PRIOR_DOCUMENTS * (1 + share[:-1] / COMMON_SHARE),
                  (kinds.get(1, 0) + 1) / (sum(kinds.values()) + 2), 1.0, 0.0, -1.0)

    def clean_scores(batches):
        for batch in batches:
            clean = batch["toxic"].to_numpy() == 0
            for begin, words, found, which in _each_chunk(batch["text"]):
                mine = np.repeat(clean[begin:begin + len(words.first) - 1], np.diff(words.first))
                values, n = np.unique(np.round(word_scores(found, model)[which][mine], 2), return_counts=True)
                yield _batch(score=values, n=n)

    clean = texts.mapInArrow(clean_scores, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    model = model._replace(decay=clean_decay(clean["score"].to_numpy(float), clean["n"].to_numpy(float)))
    judged = score(texts.select(F.col("toxic").alias("doc_id"), "text"), model).select("doc_id", "evidence").toPandas()
    label = judged["doc_id"].to_numpy(float)
    if 0 < label.sum() < len(label):
        slope, offset = logistic(judged["evidence"].to_numpy(float), label)
        model = model._replace(slope=slope, offset=offset)
    return model


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def judge_texts(texts: pa.Array, model: Model) -> tuple[list, np.ndarray, np.ndarray]:
    """Toxic passages, evidence and score of each text.

    Every passage is found, also one of words that stand earlier. To the evidence of the text a
    toxic word adds once, so mere repetition is none.
    """
    passages, evidence = [], []
    for _, words, found, which in _each_chunk(texts):
        scores = word_scores(found, model)[which]
        toxic = np.concatenate(([0], np.cumsum(scores > 0)))[words.first]
        extra = model.decay * np.concatenate(([0.0], np.cumsum(repeated_scores(words, which, scores))))
        for a, b, x, y in zip(words.first[:-1], words.first[1:], toxic[:-1], toxic[1:]):
            passages.append(significant(scores[a:b], model.decay) if y > x else [])
            evidence.append(sum(max(0.0, s - (extra[a + end] - extra[a + begin])) for begin, end, s in passages[-1]))
    evidence = np.array(evidence, dtype=float)
    return passages, evidence, 1 / (1 + np.exp(-(model.slope * np.log1p(evidence) + model.offset)))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(judge_texts(batch["text"], shared.value)[2] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Judge every document.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1), ``evidence`` and the toxic
    ``passages`` with begin and end in words. A null text counts as empty; a text without words has
    no evidence. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def judge(batches):
        for batch in batches:
            passages, evidence, chance = judge_texts(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chance), pa.array(evidence),
                 pa.array([[dict(begin=b, end=e, evidence=s) for b, e, s in p] for p in passages], kind)],
                names=["doc_id", "score", "evidence", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, score double, evidence double, passages array<struct<begin:long,end:long,evidence:double>>")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels no fit may use."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark, root: str) -> Model:
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(spark.read.parquet(f"{root}/documents.parquet"), labels)


def toxicity_report(spark, root: str) -> DataFrame:
    """A toxicity score for every document, fitted without the held-out labels."""
    judged = score(spark.read.parquet(f"{root}/documents.parquet"), toxicity_model(spark, root))
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
