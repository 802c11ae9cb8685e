"""Driving times and paths against Dijkstra's search on built networks."""

import heapq
import math
import random

import pytest

from trafficlens.operators import driving
from trafficlens.operators.dbscan import RoundLimitError
from trafficlens.plans import streets


def dijkstra(links, starts):
    """Least ``(seconds, origin)`` of each node."""
    ways, best, todo = {}, {}, [(0, origin, node) for node, origin in starts]
    for a, b, s in links:
        if s is not None and s >= 0:
            ways.setdefault(a, []).append((b, s))
    heapq.heapify(todo)
    while todo:
        seconds, origin, node = heapq.heappop(todo)
        if node not in best:
            best[node] = (seconds, origin)
            for b, s in ways.get(node, ()):
                heapq.heappush(todo, (seconds + s, origin, b))
    return best


@pytest.fixture(scope="module")
def town():
    """A made-up grid with one-way streets, closed and repeated links, loops and lone nodes."""
    rng, side = random.Random(6), 14
    nodes = [(i, 12.9 + i // side * 0.003, 77.5 + i % side * 0.003) for i in range(side * side)] + [(900, float("nan"), 77.5), (901, 12.95, 77.8)]
    links = [(i, i, 5) for i in range(0, 100, 9)] + [(0, 950, 3), (950, 1, 1)]
    for i in range(side * side):
        for j in ([i + 1] if (i + 1) % side else []) + ([i + side] if i + side < side * side else []):
            for a, b in ((i, j), (j, i)):
                links += [(a, b, rng.choice([0, 0, 7, 20, 33, None, -4]))] * (rng.random() < 0.85) + [(a, b, 90)] * (rng.random() < 0.2)
    return nodes, links


def tables(spark, nodes, links):
    return (spark.createDataFrame(nodes, "node_id long, lat double, lon double"),
            spark.createDataFrame([(k, *link) for k, link in enumerate(links)], "link_id long, from_node long, to_node long, seconds int"))


@pytest.mark.parametrize("part_nodes", [25, 10_000])
def test_legs_follow_a_quickest_way(spark, town, part_nodes):
    nodes, links = town
    place = {i: (lat, lon) for i, lat, lon in nodes}
    rng = random.Random(1)
    asked = [(rng.choice(range(196)), rng.choice([3, 77, 190])) for _ in range(40)] + [(5, 5), (901, 3), (3, 901)]
    legs = spark.createDataFrame([(k, *place[a], *place[b]) for k, (a, b) in enumerate(asked)],
                                 "leg int, start_lat double, start_lon double, end_lat double, end_lon double")
    cheapest = {}
    for a, b, s in links:
        if s is not None and s >= 0:
            cheapest[a, b] = min(s, cheapest.get((a, b), s))
    got = streets.drive_legs(legs, *tables(spark, nodes, links), part_nodes).collect()
    assert len(got) == len(asked)
    for r in got:
        a, b = asked[r.leg]
        assert (r.start_node, r.end_node) == (a, b)
        expected = dijkstra(links, [(a, a)]).get(b)
        assert r.drive_s == (expected and expected[0])
        if expected:
            assert (r.path[0], r.path[-1], len(set(r.path))) == (a, b, len(r.path))
            assert sum(cheapest[x, y] for x, y in zip(r.path, r.path[1:])) == r.drive_s
        else:
            assert r.path is None


@pytest.mark.parametrize("part_nodes", [30, 10_000])
def test_each_ticket_belongs_to_the_first_station(spark, town, part_nodes):
    nodes, links = town
    place = {i: (lat, lon) for i, lat, lon in nodes}
    at = {7: 20, 3: 100, 9: 100, 4: 180}
    depots = spark.createDataFrame([(d, f"station {d}", *place[i]) for d, i in at.items()], "depot_id long, depot string, lat double, lon double")
    tickets = [i for i in range(196) for _ in range(i % 4)] + [901] * 3
    best = dijkstra(links, [(i, d) for d, i in at.items()])
    expected = {d: [] for d in at}
    for i in tickets:
        seconds, station = best.get(i, (None, None))
        expected.setdefault(station, []).append(seconds)
    got = streets.response_areas(spark.createDataFrame([place[i] for i in tickets], "lat double, lon double"), depots, *tables(spark, nodes, links), part_nodes)
    got = {r.depot_id: r for r in got.collect()}
    assert got.keys() == expected.keys()
    for d, times in expected.items():
        assert got[d].tickets == len(times)
        if d is None or not times:
            assert got[d].mean_drive_s is None and got[d].max_drive_s is None
        else:
            assert math.isclose(got[d].mean_drive_s, sum(times) / len(times)) and got[d].max_drive_s == max(times)


def test_a_round_limit_is_an_error(spark):
    nodes = [(i, 12.9, 77.5 + i / 100) for i in range(10)]
    n, links = tables(spark, nodes, [(i, i + 1, 1) for i in range(9)])
    open_ = driving.open_links(links)
    start = spark.createDataFrame([(0, 0, 0)], "search long, node long, origin long")
    with pytest.raises(RoundLimitError):
        driving.quickest(open_, driving.street_parts(n, open_, 2), start, max_rounds=2)


def test_tiles_shrink_where_junctions_lie_dense(spark):
    nodes = spark.range(3200).selectExpr("id as node_id", "12.9001 + id div 80 * 0.0001 as lat", "77.5001 + id % 80 * 0.0001 as lon")
    assert streets.node_tile(nodes) < 0.3 * streets.NODE_TILE_DEG
    assert streets.node_tile(nodes.limit(1)) == streets.node_tile(nodes.limit(0)) == streets.NODE_TILE_DEG
