"""Cache log parsing, current entries and upsert on built rows."""

import datetime

from trafficlens.plans import context as X
from trafficlens.sources.cache import load_context_cache, skipped_rows

T0 = datetime.datetime(2024, 6, 1, 10, 0, 0)
T1 = datetime.datetime(2024, 6, 2, 10, 0, 0)


def rows(spark):
    # cache writes made up for the test; some payloads are deliberately broken
    data = [
        ("road_12.9000_77.5000", '{"highway": "primary", "name": null, "lanes": "2"}', T0),
        ("road_12.9000_77.5000", '{"highway": "tertiary", "name": "B", "lanes": 3, "maxspeed": "40"}', T1),
        ("road_12.9100_77.5000", '{"highway": "trunk", "na', T1),          # truncated, skipped
        ("poi_12.9000_77.5000", '[{"type": "school", "name": "S1"}, {"type": "hospital"}]', T0),
        ("poi_12.9100_77.5000", "[]", T0),
        ("poi_12.9200_77.5000", '{"type": "school"}', T0),                 # object for a poi key, skipped
        ("poi_12.9300_77.5000", '["x"]', T0),                              # not objects, skipped
        ("other_1", "{}", T0),                                              # unknown prefix, skipped
        ("road_12.9400_77.5000", '{"highway": "b"}', T0),
        ("road_12.9400_77.5000", '{"highway": "a"}', T0),                  # tie: smaller payload wins
        ("poi_12.9500_77.5000", '[{"type": "mall", "name": "\\u0c95 Mall"}]', T0),
    ]
    return spark.createDataFrame(data, "key string, payload string, cached_at timestamp")


def test_current_entries(spark):
    got = {r.key: r for r in load_context_cache(rows(spark)).collect()}
    assert set(got) == {"road_12.9000_77.5000", "poi_12.9000_77.5000", "poi_12.9100_77.5000",
                        "road_12.9400_77.5000", "poi_12.9500_77.5000"}
    r = got["road_12.9000_77.5000"]
    assert (r.kind, r.highway, r.name, r.lanes, r.maxspeed, r.pois) == ("road", "tertiary", "B", "3", "40", None)
    p = got["poi_12.9000_77.5000"]
    assert [(x.type, x.name) for x in p.pois] == [("school", "S1"), ("hospital", None)] and p.highway is None
    assert list(got["poi_12.9100_77.5000"].pois) == []
    assert got["road_12.9400_77.5000"].highway == "a"
    assert got["poi_12.9500_77.5000"].pois[0].name == "ಕ Mall"
    assert skipped_rows(rows(spark)).first().skipped_rows == 4


def test_lookup_and_attach_defaults(spark):
    entries = load_context_cache(rows(spark))
    hot = spark.createDataFrame([(1, 12.90004, 77.49996), (2, 12.91, 77.5), (3, 12.99, 77.5)],
                                "cluster_id long, center_lat double, center_lon double")
    look = {r.cluster_id: (r.road_key, r.road_hit, r.poi_hit) for r in X.lookup_context(hot, entries).collect()}
    assert look[1] == ("road_12.9000_77.5000", True, True)
    assert look[2][1:] == (False, True) and look[3][1:] == (False, False)
    picked = spark.createDataFrame([(3, 7, "Primary", None, None, None)],
                                   "cluster_id long, way_id long, highway string, name string, lanes string, maxspeed string")
    nearby = spark.createDataFrame([(3, "node", 5, "school", "A", 1.0, 1), (3, "node", 6, "school", "B", 1.0, 2),
                                    (3, "way", 1, "school", "C", 1.0, 3), (3, "way", 2, "hospital", "D", 1.0, 4),
                                    (2, "node", 9, "mall", "M", 1.0, 1)],
                                   "cluster_id long, kind string, poi_id long, type string, name string, "
                                   "distance_m double, poi_rank int")
    ctx = {r.cluster_id: r for r in X.attach_context(hot, entries, picked, nearby).collect()}
    assert (ctx[1].highway, ctx[1].name, ctx[1].lanes, ctx[1].maxspeed) == ("tertiary", "B", "3", "40")
    assert (ctx[1].poi_count, ctx[1].poi_details) == (2, "S1 (school), None (hospital)")
    assert (ctx[2].highway, ctx[2].name, ctx[2].poi_count, ctx[2].poi_details) == ("residential", "Unnamed Road", 0, "None")
    assert (ctx[3].highway, ctx[3].name, ctx[3].lanes, ctx[3].maxspeed) == ("Primary", "Unnamed Road", "2", "40")
    assert (ctx[3].poi_count, ctx[3].poi_details) == (4, "A (school), B (school), C (school)")
    mult = {r.cluster_id: r.multiplier for r in X.poi_multiplier(X.attach_context(hot, entries, picked, nearby)).collect()}
    assert mult[3] == 1.1

    fresh = X.fresh_cache_entries(hot, entries, picked, nearby)
    up = {r.key: r for r in X.upsert_context_cache(entries, fresh).collect()}
    assert up["road_12.9900_77.5000"].source == "fresh" and up["road_12.9900_77.5000"].highway == "Primary"
    assert [p.name for p in up["poi_12.9900_77.5000"].pois] == ["A", "B", "C", "D"]
    assert "road_12.9100_77.5000" not in up
    assert up["poi_12.9100_77.5000"].source == "cache"


def test_only_strict_json_of_the_right_shape_is_valid(spark):
    from trafficlens.sources.cache import skipped_rows
    good = [("road_1_1", '{"highway":"a"}'), ("road_1_2", " {} "), ("poi_1_1", "[]"), ("poi_1_2", '[{"type":"x"}]')]
    bad = [("road_1_1", '{"highway":"a"} trailing'), ("road_1_2", "{'highway':'a'}"), ("road_1_3", None),
           ("road_1_4", "[]"), ("poi_1_1", '["{\\"type\\":\\"x\\"}"]'), ("poi_1_2", "[1]"), ("poi_1_3", "{}")]
    assert skipped_rows(spark.createDataFrame(good, "key string, payload string")).first()[0] == 0
    assert skipped_rows(spark.createDataFrame(bad, "key string, payload string")).first()[0] == len(bad)
