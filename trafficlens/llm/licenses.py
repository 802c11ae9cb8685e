"""Licence notices in texts, found by templates with markup.

A template is the wording of a notice. ``[[ ... ]]`` holds wording that may be left out, and
``{{a,b}}`` stands for a to b words of any kind, such as a name. All other words must stand in the
text exactly and in order; case, punctuation and line breaks don't matter. Each template becomes
an automaton over words. Its states are visited in order, each with all places that reach it, so a
batch of texts is read once however many notices begin in it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm import wordhash as W


class Template(NamedTuple):
    """``label`` is given to texts in which ``wording`` stands; ``name`` tells templates apart."""

    name: str
    label: str
    wording: str


#: Mentions of a licence by name.
PHRASES = (
    Template("gpl-name", "gpl", "gnu general public license"),
    Template("apache-name", "apache", "apache license"),
    Template("cc-by-name", "cc-by", "cc by"),
    Template("mit-name", "mit", "mit license"),
)

_WARRANTY = "the software is provided as is"
#: Notices that put a text under a licence, and the wording of short licences.
NOTICES = (
    Template("gpl-3-notice", "gpl-3.0", "licensed under the [[terms of the]] gnu general public license [[as published by the "
             "free software foundation]] [[either]] version 3 [[0]] [[of the license]]"),
    Template("gpl-notice", "gpl-notice", "this {{1,6}} is free software you can redistribute it and or modify it under the terms of the gnu "
             "[[lesser]] [[affero]] general public license as published by the free software foundation"),
    Template("apache-2-notice", "apache-2.0", "licensed under the apache license version 2 0"),
    Template("cc-by-notice", "cc-by-4.0", "licensed under [[the]] cc by 4 0"),
    Template("cc-by-long-notice", "cc-by-4.0", "licensed under [[a]] [[the]] creative commons attribution 4 0 [[international]]"),
    Template("cc-by-nc-notice", "cc-by-nc-4.0", "licensed under [[the]] cc by nc 4 0"),
    Template("cc-by-sa-notice", "cc-by-sa-4.0", "licensed under [[the]] cc by sa 4 0"),
    Template("mit-notice", "mit-notice", "[[licensed]] [[released]] [[distributed]] under the [[terms of the]] mit license"),
    Template("mit-text", "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction including without limitation the rights to use "
             "copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
             "is furnished to do so subject to the following conditions the above copyright notice and this permission notice [[including "
             "the next paragraph]] shall be included in all copies or substantial portions of the software " + _WARRANTY),
    Template("isc-text", "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies " + _WARRANTY),
    Template("bsd-text", "bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
             "following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of "
             "conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this "
             "list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
             "[[[[3]] neither the name of {{1,20}} nor the names of {{1,8}} may be used to endorse or promote products derived from this "
             "software without specific prior written permission]] this software is provided by {{1,20}} as is"),
)

_MARK = re.compile(r"\[\[|\]\]|\{\{(\d+),(\d+)\}\}|[^\s\[\]{}]+")


class Automaton(NamedTuple):
    """States are numbered so that every step leads to a higher one; the last accepts.

    ``steps[i]`` holds ``(word, fewest, most, next)`` from state ``i``: up to so many words of any
    kind, then ``word``. ``skips[i]`` are the states that ``i`` stands for as well.
    """

    steps: list[list[tuple[str, int, int, int]]]
    skips: list[list[int]]


def compile_template(wording: str) -> Automaton:
    """The automaton of a template; raises ValueError for markup that can't be matched."""
    steps, skips, open_, gap = [[]], [[]], [], (0, 0)

    def state():
        steps.append([])
        skips.append([])
        return len(steps) - 1

    for mark in _MARK.finditer(wording.lower()):
        if mark[1]:
            gap = (gap[0] + int(mark[1]), gap[1] + int(mark[2]))
            continue
        if mark[0] in ("[[", "]]") and gap != (0, 0):
            raise ValueError(f"replaceable words must be followed by a fixed word: {wording!r}")
        if mark[0] == "[[":
            open_.append(len(steps) - 1)
        elif mark[0] == "]]":
            if not open_:
                raise ValueError(f"optional part without a beginning: {wording!r}")
            skips[open_.pop()].append(len(steps) - 1)
        else:
            last = len(steps) - 1
            steps[last].append((mark[0], *gap, state()))
            gap = (0, 0)
    if open_ or gap != (0, 0):
        raise ValueError(f"template ends within markup: {wording!r}")
    made = Automaton(steps, skips)
    start = _also(made, 0)
    if len(steps) - 1 in start or any(most for i in start for _, _, most, _ in steps[i]):
        raise ValueError(f"a template begins with a fixed word and needs one: {wording!r}")
    return made


def _also(automaton: Automaton, state: int) -> set[int]:
    """The state and all that it can skip to."""
    found = {state}
    for i in range(state, len(automaton.steps)):
        if i in found:
            found.update(automaton.skips[i])
    return found


def run(automaton: Automaton, places: dict[str, np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end (exclusive) of every stretch of words that the automaton accepts.

    ``places`` holds the places of each word, ``text`` the text number of every word. Of stretches
    that end at the same word, the shortest is given.
    """
    reached: list[list] = [[] for _ in automaton.steps]
    first, none = _also(automaton, 0), np.zeros(0, np.int64)
    for i, steps in enumerate(automaton.steps):
        end, begin = (np.concatenate(x) for x in zip(*reached[i])) if reached[i] else (none, none)
        if len(reached[i]) > 1:
            order = np.lexsort((begin, end))
            order = order[np.append(end[order][1:] != end[order][:-1], True)] if len(order) else order
            end, begin = end[order], begin[order]
        for j in automaton.skips[i]:
            reached[j].append((end, begin))
        for word, fewest, most, after in steps:
            at = places.get(word, none)
            if i in first:
                reached[after].append((at + 1, at))
            if len(end) and len(at):
                # the latest place from which the word is near enough
                k = np.searchsorted(end, at - fewest, side="right") - 1
                near = (k >= 0) & (end[k] >= at - most)
                at, k = at[near], k[near]
                same = text[at] == text[begin[k]]
                reached[after].append((at[same] + 1, begin[k[same]]))
    return begin, end


def scan_licenses(docs: DataFrame, templates=PHRASES + NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every place where a template's wording stands.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``found``, an array of template name,
    begin and end in words, in order of begin, end and template. Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII; A-Z count as lower case. A null or empty text
    has no words. Repeated rows are scanned as often as they occur. Other columns are ignored.
    """
    automata = [compile_template(t.wording) for t in templates]
    words = sorted({word for a in automata for steps in a.steps for word, *_ in steps})
    names = pa.array([t.name for t in templates])
    kind = pa.list_(pa.struct([("template", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        known = W.word_hashes(W.split_words(pa.array(words), separator=W.PUNCTUATION))
        order = np.argsort(known)
        for batch in batches:
            for first, last in W.chunks(batch["text"]):
                found = W.split_words(batch["text"].slice(first, last - first), lower=True, separator=W.PUNCTUATION)
                hashes = W.word_hashes(found)
                which = np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)
                at = np.flatnonzero(known[order[which]] == hashes)
                which = order[which[at]]
                by_word = np.argsort(which, kind="stable")
                bounds = np.searchsorted(which[by_word], np.arange(len(words) + 1))
                places = {w: at[by_word[bounds[i]:bounds[i + 1]]] for i, w in enumerate(words)}
                text = np.repeat(np.arange(last - first), np.diff(found.first))
                spans = [run(a, places, text) for a in automata]
                begin, end = (np.concatenate(x) for x in zip(*spans))
                rule = np.repeat(np.arange(len(spans)), [len(b) for b, _ in spans])
                in_text = np.lexsort((rule, end, begin))
                begin, end, rule = begin[in_text], end[in_text], rule[in_text]
                base = found.first[text[begin]]
                rows = pa.StructArray.from_arrays([names.take(pa.array(rule)), pa.array(begin - base), pa.array(end - base)], fields=list(kind.value_type))
                offsets = pa.array(np.searchsorted(begin, found.first), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, last - first), pa.array(np.diff(found.first)), pa.ListArray.from_arrays(offsets, rows)],
                    names=["doc_id", "n_words", "found"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, n_words long, found array<struct<template:string,begin:long,end:long>>")


def covered_words(found):
    """Number of words that lie in at least one found stretch, which come in order of begin."""
    def add(state, f):
        return F.struct(F.greatest(state["end"], f["end"]).alias("end"),
                        (state["n"] + F.greatest(f["end"] - F.greatest(f["begin"], state["end"]), F.lit(0))).alias("n"))

    return F.aggregate(found, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), add)["n"]


def license_report(spark, root: str) -> DataFrame:
    """Licences that each document names or is under; the score is the share of its words that say so."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    label = F.create_map(*[F.lit(x) for t in PHRASES + NOTICES for x in (t.name, t.label)])
    named = F.filter("found", lambda f: f["template"].isin([t.name for t in PHRASES]))
    listed = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda f: label[f["template"]]))), ",")
    found = found.withColumn("named", named)
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.begin").alias("first_word"),
        F.array_max("named.begin").alias("last_word"), listed("named").alias("base_labels"), listed("found").alias("labels"),
        F.when(F.col("n_words") > 0, covered_words("found") / F.col("n_words")).otherwise(0.0).alias("score"))
