"""Tile-keyed distance joins against filtered all-pairs references on built rows."""

import math
import random

from trafficlens.operators import spatial

M = 111195.08


def flat_segment_distance(clat, clon, a, b):
    k = M * math.cos(math.radians(clat))
    ay, ax = (a[0] - clat) * M, (a[1] - clon) * k
    by, bx = (b[0] - clat) * M, (b[1] - clon) * k
    dy, dx = by - ay, bx - ax
    l2 = dy * dy + dx * dx
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, -(ay * dy + ax * dx) / l2))
    return math.hypot(ay + t * dy, ax + t * dx)


def haversine(la1, lo1, la2, lo2, r=6371008.8):
    p1, p2 = math.radians(la1), math.radians(la2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


def test_roads_within_matches_all_pairs(spark):
    rnd = random.Random(5)
    centres = [(i, 12.9 + rnd.random() * 0.1, 77.5 + rnd.random() * 0.1) for i in range(25)]
    segs = []
    for w in range(300):
        la, lo = 12.89 + rnd.random() * 0.12, 77.49 + rnd.random() * 0.12
        n = rnd.randint(1, 3)
        for s in range(n):
            la2, lo2 = la + (rnd.random() - 0.5) * 0.02, lo + (rnd.random() - 0.5) * 0.02
            hw = None if w % 17 == 0 else ("primary" if w % 3 else "residential")
            segs.append((w, s, la, lo, la2, lo2, hw, f"way {w}" if w % 4 else None, None, None))
            la, lo = la2, lo2
    cdf = spark.createDataFrame(centres, "cluster_id long, center_lat double, center_lon double")
    sdf = spark.createDataFrame(segs, "way_id long, seq int, lat1 double, lon1 double, lat2 double, lon2 double, "
                                      "highway string, name string, lanes string, maxspeed string")
    got = {(r.cluster_id, r.way_id): r.distance_m for r in spatial.roads_within(cdf, sdf).collect()}
    exp = {}
    for cid, la, lo in centres:
        for w, s, a1, o1, a2, o2, hw, *_ in segs:
            if hw is None:
                continue
            d = flat_segment_distance(la, lo, (a1, o1), (a2, o2))
            if d <= 150:
                exp[(cid, w)] = min(d, exp.get((cid, w), d))
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-6 for k in exp)


def test_long_segment_far_ends_matches(spark):
    cdf = spark.createDataFrame([(1, 12.97, 77.59)], "cluster_id long, center_lat double, center_lon double")
    off = 100 / M
    sdf = spark.createDataFrame([(9, 0, 12.97 + off, 77.55, 12.97 + off, 77.63, "trunk", "X", None, None)],
                                "way_id long, seq int, lat1 double, lon1 double, lat2 double, lon2 double, "
                                "highway string, name string, lanes string, maxspeed string")
    rows = spatial.roads_within(cdf, sdf).collect()
    assert [(r.way_id, round(r.distance_m, 3)) for r in rows] == [(9, 100.0)]


def test_pick_road_prefers_named_major(spark):
    rows = [(1, 10, 5.0, "primary", None, None, None), (1, 11, 5.0, "tertiary", "B", None, None),
            (1, 12, 5.0, "trunk", "C", None, None), (2, 20, 1.0, "Primary", "D", None, None),
            (2, 21, 1.0, "primary;secondary", "E", None, None)]
    df = spark.createDataFrame(rows, "cluster_id long, way_id long, distance_m double, highway string, "
                                     "name string, lanes string, maxspeed string")
    got = {r.cluster_id: r.way_id for r in spatial.pick_road(df).collect()}
    assert got == {1: 11, 2: 20}


def test_pois_within_matches_all_pairs(spark):
    rnd = random.Random(9)
    centres = [(i, 12.9 + rnd.random() * 0.05, 77.5 + rnd.random() * 0.05) for i in range(20)]
    kinds = ["hospital", "school", "driving_school", "Hospital", None, "cafe", "bus_station;cafe"]
    pois = [(p, "node" if p % 3 else "way", 12.9 + rnd.random() * 0.05, 77.5 + rnd.random() * 0.05,
             kinds[p % len(kinds)], None if p % 5 == 0 else f"P{p}") for p in range(600)]
    cdf = spark.createDataFrame(centres, "cluster_id long, center_lat double, center_lon double")
    pdf = spark.createDataFrame(pois, "poi_id long, kind string, lat double, lon double, amenity string, name string")
    got = {(r.cluster_id, r.kind, r.poi_id): (r.name, r.poi_rank) for r in spatial.pois_within(cdf, pdf).collect()}
    keep = ("hospital", "school", "university", "college", "bus_station", "subway_station", "mall")
    exp = {}
    for cid, la, lo in centres:
        hits = sorted((k, p, n) for p, k, a, b, am, n in pois
                      if am is not None and any(w in am for w in keep) and haversine(la, lo, a, b) <= 250)
        for rank, (k, p, n) in enumerate(hits, 1):
            exp[(cid, k, p)] = (n or "Unnamed POI", rank)
    assert got == exp


def test_nearest_point_ties_to_smaller_id(spark):
    cdf = spark.createDataFrame([(1, 12.9, 77.5)], "cluster_id long, center_lat double, center_lon double")
    pts = spark.createDataFrame([(5, 12.91, 77.5), (3, 12.89, 77.5), (9, 13.0, 77.5)], "depot_id long, lat double, lon double")
    assert spatial.nearest(cdf, pts, "depot_id").first().depot_id == 3


def test_nearest_matches_all_pairs_including_far_points(spark):
    rnd = random.Random(13)
    centres = [(i, 12.8 + rnd.random() * 0.3, 77.4 + rnd.random() * 0.4) for i in range(30)]
    # a few depots far outside the city as well, so some centres need wide rings
    depots = [(d, 12.8 + rnd.random() * 0.3, 77.4 + rnd.random() * 0.4) for d in range(5)] + \
             [(100 + d, 10.0 + d, 75.0 + d) for d in range(3)]
    cdf = spark.createDataFrame(centres, "cluster_id long, center_lat double, center_lon double")
    pdf = spark.createDataFrame(depots, "depot_id long, lat double, lon double")
    got = {r.cluster_id: (r.depot_id, r.distance_m) for r in spatial.nearest(cdf, pdf, "depot_id").collect()}
    for cid, la, lo in centres:
        d, k = min((haversine(la, lo, a, b), k) for k, a, b in depots)
        assert got[cid][0] == k and abs(got[cid][1] - d) < 1e-6
    far = spark.createDataFrame([(101, 10.0, 75.0)], "depot_id long, lat double, lon double")
    assert {r.depot_id for r in spatial.nearest(cdf, far, "depot_id").collect()} == {101}


def test_pieces_with_wrong_ends_and_mixed_tags(spark):
    """A piece that runs round the globe makes few rows; a way's tags come from pieces with a class."""
    cdf = spark.createDataFrame([(1, 12.97, 77.59)], "cluster_id long, center_lat double, center_lon double")
    sdf = spark.createDataFrame(
        [(1, 0, 12.97, 77.59, 1e7, -1e7, "primary", "wrong end", None, None),
         (2, 0, 12.97, 77.58, 12.97, 77.59, None, "no class", None, None),
         (2, 1, 12.97, 77.59, 12.97, 77.60, "trunk", "road", "2", None)],
        "way_id long, seq int, lat1 double, lon1 double, lat2 double, lon2 double, "
        "highway string, name string, lanes string, maxspeed string")
    got = {r.way_id: (r.highway, r.name, r.lanes) for r in spatial.roads_within(cdf, sdf).collect()}
    assert got == {1: ("primary", "wrong end", None), 2: ("trunk", "road", "2")}
    assert spatial.roads_within(cdf.limit(0), sdf).count() == 0


def test_nearest_by_tile_names_only_points_that_are_surely_nearest(spark):
    rnd = random.Random(5)
    places = [(k, 12.9 + rnd.random() * 0.05, 77.5 + rnd.random() * 0.05) for k in range(200)] + [(200, 13.5, 77.5), (201, None, 77.5)]
    points = [(k, 12.9 + rnd.random() * 0.05, 77.5 + rnd.random() * 0.05) for k in range(100)]
    points += [(k + 100, la, lo) for k, la, lo in points[:50]] + [(900, float("nan"), 77.5)]
    pdf = spark.createDataFrame(points, "node_id long, lat double, lon double")
    got = spatial.nearest_by_tile(spark.createDataFrame(places, "place long, lat double, lon double"), pdf, "node_id", 0.007).collect()
    assert len(got) == len(places)
    settled = [r for r in got if r.node_id is not None]
    assert 150 < len(settled) <= 200
    for r in settled:
        assert r.node_id == min((haversine(r.lat, r.lon, la, lo), k) for k, la, lo in points[:-1])[1]
