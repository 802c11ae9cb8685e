"""Quickest ways through a street network, from many places at once.

Nodes are dealt to parts of bounded size along a space-filling curve, so a part is a neighbourhood.
A round searches each part that something new has reached, as far as its own streets go, and hands
what leaves it to the next part. So the number of rounds follows the parts that a way crosses, not
its junctions. Several searches run side by side; within one, each node belongs to the origin that
reaches it first.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.geo import z_order
from trafficlens.operators.dbscan import RoundLimitError
from trafficlens.operators.indexing import with_global_index
from trafficlens.session import materialize

PART_NODES = 20_000
MAX_ROUNDS = 500

_LABELS = "search long, node long, seconds long, origin long, via long, part long, leaves boolean"
_STEPS = "search long, begin long, at long, stretch int, nodes array<long>, part long"


def street_parts(nodes: DataFrame, links: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """``node, part`` for every node that has a position or a link (``a, b``)."""
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    placed = ends.join(nodes.select(F.col("node_id").alias("node"), "lat", "lon"), "node", "full")
    ordered = with_global_index(placed.select("node", z_order("lat", "lon").alias("place")), ["place", "node"], "index")
    return materialize(ordered.select("node", F.floor(F.col("index") / part_nodes).alias("part")), "street-parts")


def open_links(links: DataFrame, backwards: bool = False) -> DataFrame:
    """Links that may be driven, as ``a, b, seconds``: the quickest from one node to another.

    Null or negative seconds mean that a link is closed. ``backwards`` swaps both ends, to search from
    where ways end.
    """
    a, b = ("to_node", "from_node") if backwards else ("from_node", "to_node")
    return (links.where("seconds >= 0 and from_node <> to_node")
            .groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.min("seconds").cast("long").alias("seconds")))


def _search_part(streets: pa.Table, labels: pa.Table) -> pa.Table:
    """Follow new labels through one part; returns those that improved and those that leave it."""
    ways: dict[int, list] = {}
    for a, b, seconds, part in zip(*(streets[c].to_pylist() for c in ("a", "b", "seconds", "part_b"))):
        ways.setdefault(a, []).append((b, seconds, part))
    here, best, todo = labels["part"][0].as_py() if len(labels) else None, {}, []
    for search, node, seconds, origin, via, new in zip(*(labels[c].to_pylist() for c in ("search", "node", "seconds", "origin", "via", "leaves"))):
        if new:
            todo.append((seconds, origin, search, node, via))
        elif (search, node) not in best or (seconds, origin) < best[search, node]:
            best[search, node] = (seconds, origin)
    heapq.heapify(todo)
    found, left = {}, {}
    while todo:
        seconds, origin, search, node, via = heapq.heappop(todo)
        if (search, node) in best and best[search, node] <= (seconds, origin):
            continue
        best[search, node] = (seconds, origin)
        found[search, node] = (seconds, origin, via, here, False)
        for after, more, part in ways.get(node, ()):
            if part == here:
                heapq.heappush(todo, (seconds + more, origin, search, after, node))
            elif (search, after) not in left or (seconds + more, origin) < left[search, after][:2]:
                left[search, after] = (seconds + more, origin, node, part, True)
    rows = [(*key, *value) for some in (found, left) for key, value in some.items()]
    kinds = [pa.int64()] * 6 + [pa.bool_()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)],
                    names=["search", "node", "seconds", "origin", "via", "part", "leaves"])


def quickest(links: DataFrame, parts: DataFrame, starts: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The least driving time to each node in each search, with the origin and the node before.

    ``links`` holds ``a, b, seconds``, ``parts`` the part of each node, ``starts`` rows of ``search, node,
    origin``. Ties go to the smaller origin. Returns ``search, node, seconds, origin, via, part``; nodes out
    of reach have no row, and ``via`` is null at a start. Fails when ``max_rounds`` don't suffice.
    """
    part_of = lambda name: parts.select(F.col("node").alias(name), F.col("part").alias("part_" + name))
    streets = materialize(links.join(part_of("a"), "a").join(part_of("b"), "b").withColumnRenamed("part_a", "part"), "streets")
    arriving = materialize(starts.join(parts, "node").select(
        "search", "node", F.lit(0).cast("long").alias("seconds"), "origin", F.lit(None).cast("long").alias("via"), "part",
        F.lit(True).alias("leaves")), "street-labels")
    settled = arriving.limit(0)
    for _ in range(max_rounds):
        active = arriving.select("part").distinct()
        known = settled.join(active, "part", "left_semi").unionByName(arriving)
        reached = materialize(streets.join(active, "part", "left_semi").groupBy("part").cogroup(known.groupBy("part"))
                              .applyInArrow(_search_part, _LABELS), "street-labels")
        settled, arriving = settled.unionByName(reached.where(~F.col("leaves"))), reached.where("leaves")
        if arriving.isEmpty():
            last = settled.groupBy("search", "node").agg(F.min_by(F.struct("seconds", "origin", "via", "part"), F.struct("seconds", "origin")).alias("x"))
            return materialize(last.select("search", "node", "x.*"), "quickest")
    raise RoundLimitError(f"driving times were not settled in {max_rounds} rounds")


def _follow_part(labels: pa.Table, asked: pa.Table) -> pa.Table:
    """Walk each way through one part, node by node."""
    via = dict(zip(zip(labels["search"].to_pylist(), labels["node"].to_pylist()), labels["via"].to_pylist()))
    rows = []
    for search, begin, at, stretch in zip(*(asked[c].to_pylist() for c in ("search", "begin", "at", "stretch"))):
        nodes = []
        while (search, at) in via:
            nodes.append(at)
            at = via[search, at]
        rows.append((search, begin, at, stretch, nodes))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
    table = pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=["search", "begin", "at", "stretch", "nodes"])
    return table.append_column("part", pa.nulls(len(table), pa.int64()))


def ways_to_start(found: DataFrame, asked: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The nodes from each asked ``begin`` back to the start of its ``search``, as ``search, begin, path``."""
    where = found.select("search", F.col("node").alias("at"), F.col("part").alias("in"))
    todo = asked.select("search", "begin", F.col("begin").alias("at"), F.lit(0).alias("stretch"))
    done = None
    for k in range(max_rounds):
        placed = todo.join(where, ["search", "at"]).withColumnRenamed("in", "part")
        steps = materialize(found.join(placed.select("part").distinct(), "part", "left_semi").groupBy("part")
                            .cogroup(placed.groupBy("part")).applyInArrow(_follow_part, _STEPS), "street-ways")
        done = steps if done is None else done.unionByName(steps)
        todo = steps.where("at is not null").select("search", "begin", "at", F.lit(k + 1).alias("stretch"))
        if todo.isEmpty():
            pieces = F.array_sort(F.collect_list(F.struct("stretch", "nodes")))
            return done.groupBy("search", "begin").agg(F.flatten(F.transform(pieces, lambda p: p["nodes"])).alias("path"))
    raise RoundLimitError(f"ways were not complete after {max_rounds} rounds")
