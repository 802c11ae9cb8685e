"""Request checks and greedy routes on built rows."""

import math
import random

from trafficlens.plans import dispatch as D

# Five hotspots with published centres and TDI values, in TDI order.
HOTSPOTS = [(480, 12.972094, 77.577440, 73851.6), (736, 13.001431, 77.551969, 31497.6),
            (719, 12.981967, 77.608002, 30570.0), (285, 12.935183, 77.690799, 27408.15),
            (780, 13.000119, 77.571176, 24062.4)]


def scored(spark, rows=HOTSPOTS):
    return spark.createDataFrame([(c, la, lo, t, f"H{c}") for c, la, lo, t in rows],
                                 "cluster_id long, center_lat double, center_lon double, tdi double, display_name string")


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, depot_id long, requested_at timestamp, month int, "
                                       "day_of_week int, hour int, stops int, clearance_pct int")


def test_golden_routes(spark):
    depots = spark.createDataFrame([(1, "A", 12.9738, 77.5960), (2, "B", 12.9756, 77.5689)],
                                   "depot_id long, depot string, lat double, lon double")
    req = requests(spark, [(10, 1, None, 1, 0, 17, 3, 40), (11, 1, None, 1, 0, 17, 5, 40),
                           (20, 2, None, 1, 0, 17, 3, 40), (21, 2, None, 1, 0, 17, 5, 40)])
    legs = D.route_legs(D.valid_requests(req, depots), depots, scored(spark)).collect()
    route = {}
    for r in sorted(legs, key=lambda r: (r.request_id, r.stop_no)):
        route.setdefault(r.request_id, []).append(r.cluster_id)
    assert route == {10: [719, 480, 736], 11: [719, 480, 780, 736, 285],
                     20: [480, 719, 736], 21: [480, 780, 736, 719, 285]}


def test_routes_match_brute_force_and_chain(spark):
    rnd = random.Random(1)
    hs = [(i, 12.9 + rnd.random() * 0.2, 77.4 + rnd.random() * 0.3, 1000.0 - i) for i in range(8)]
    deps = [(d, f"D{d}", 12.9 + rnd.random() * 0.2, 77.4 + rnd.random() * 0.3) for d in range(6)]
    depots = spark.createDataFrame(deps, "depot_id long, depot string, lat double, lon double")
    reqs = [(r, r % 6, None, 1, 0, 0, 2 + r % 4, 0) for r in range(40)]
    legs = D.route_legs(D.valid_requests(requests(spark, reqs), depots), depots, scored(spark, hs)).collect()
    by_req = {}
    for r in sorted(legs, key=lambda r: (r.request_id, r.stop_no)):
        by_req.setdefault(r.request_id, []).append(r)
    for rid, _, _, _, _, _, stops, _ in reqs:
        targets = [h for h in hs[:stops]]
        cur = (deps[rid % 6][2], deps[rid % 6][3])
        order = []
        left = list(enumerate(targets, 1))
        while left:
            best = min(left, key=lambda t: (math.dist(cur, (t[1][1], t[1][2])) ** 2, t[0]))
            order.append(best[1][0])
            cur = (best[1][1], best[1][2])
            left.remove(best)
        got = by_req[rid]
        assert [g.cluster_id for g in got] == order
        assert (got[0].start_lat, got[0].start_lon) == (deps[rid % 6][2], deps[rid % 6][3])
        for a, b in zip(got, got[1:]):
            assert (b.start_lat, b.start_lon) == (a.end_lat, a.end_lon)


def test_more_stops_than_hotspots_visits_each_once(spark):
    depots = spark.createDataFrame([(1, "A", 12.9738, 77.5960)], "depot_id long, depot string, lat double, lon double")
    legs = D.route_legs(D.valid_requests(requests(spark, [(1, 1, None, 1, 0, 0, 5, 0)]), depots), depots,
                        scored(spark, HOTSPOTS[:2])).collect()
    assert sorted(r.cluster_id for r in legs) == [480, 736]
    itin = D.route_itinerary(D.route_legs(D.valid_requests(requests(spark, [(1, 1, None, 1, 0, 0, 5, 0)]), depots),
                                          depots, scored(spark, HOTSPOTS[:2]))).orderBy("waypoint").collect()
    assert [r.label for r in itin][0] == "A" and len(itin) == 3
    assert itin[1].label.startswith("Stop 1: H")


def test_request_checks(spark):
    depots = spark.createDataFrame([(1, "A", 12.9, 77.5)], "depot_id long, depot string, lat double, lon double")
    rows = [(1, 1, None, 1, 0, 0, 3, 40), (2, 9, None, 13, 7, 24, 1, 37), (3, 1, None, None, 0, 0, 6, 150),
            (3, 1, None, None, 0, 0, 6, 150), (4, 1, None, 6, 6, 23, 5, 100), (5, 1, None, 1, 0, 0, 2, -5)]
    got = {r.request_id: (r.valid, list(r.reasons)) for r in D.validate_requests(requests(spark, rows), depots).collect()}
    assert got == {1: (True, []), 2: (False, ["depot", "month", "day_of_week", "hour", "stops", "clearance_pct"]),
                   3: (False, ["month", "stops", "clearance_pct"]), 4: (True, []), 5: (False, ["clearance_pct"])}
