"""Clearance, towing and curve laws on built hotspot rows."""

import math

from trafficlens.plans import impact as I


def scored(spark):
    rows = [(1, 900, 2.0, 1200.0, 40.0, 100.0, 10.0), (2, 150, 1.0, 500.0, 40.0, 80.0, 60.0),
            (3, 60, 3.0, 800.0, 60.0, 70.0, None), (4, 0, 2.0, 200.0, 40.0, 0.0, 0.0)]
    return spark.createDataFrame(rows, "cluster_id long, violation_count long, lanes_num double, vehicles_per_lane double, "
                                       "speed_kmh double, tdi double, two_wheeler_pct double")


def test_clearance_savings_laws(spark):
    s = scored(spark)
    rows = I.clearance_savings(s, I.fallback_forecast(s, periods=15)).orderBy("clearance_pct").collect()
    assert [r.clearance_pct for r in rows] == list(range(0, 101, 5))
    assert rows[0].saved_delay_vh == 0
    saved = [r.saved_delay_vh for r in rows]
    assert all(b >= a - 1e-12 for a, b in zip(saved, saved[1:])) and min(saved) >= 0
    assert len({round(r.base_delay_vh, 9) for r in rows}) == 1
    r = rows[8]
    assert math.isclose(r.saved_inr, r.saved_delay_vh * 250) and math.isclose(r.saved_minutes, r.saved_delay_vh * 60)


def test_towing_example(spark):
    df = spark.createDataFrame([(1, 237186)], "cluster_id long, violation_count long")
    r = {x.clearance_pct: x for x in I.towing_workload(df).collect()}[40]
    assert (r.cars_cleared, r.lane_metres) == (94874, 426933.0)


def test_clearance_curve_rows_and_default(spark):
    df = spark.createDataFrame([(1, 2.0, 1200.0, 40.0, 0.4), (2, 2.0, 1200.0, 40.0, 7.5)],
                               "cluster_id long, lanes_num double, vehicles_per_lane double, speed_kmh double, "
                               "predicted_count double")
    rows = I.clearance_curve(df.drop("predicted_count"), df.select("cluster_id", "predicted_count")).collect()
    a = sorted((r.cleared, r.is_default) for r in rows if r.cluster_id == 1)
    assert a == [(0, False), (1, True)]
    b = sorted((r.cleared, r.saved_delay_vh, r.is_default) for r in rows if r.cluster_id == 2)
    assert [x[0] for x in b] == list(range(9)) and [x[0] for x in b if x[2]] == [4]
    assert b[0][1] == 0 and all(y[1] >= x[1] for x, y in zip(b, b[1:]))


def test_network_kpis_empty(spark):
    empty = spark.createDataFrame([], "cluster_id long, violation_count long, tdi double")
    f = spark.createDataFrame([], "cluster_id long, predicted_count double")
    r = I.network_kpis(empty, f).first()
    assert (r.hotspots, r.total_violations, r.peak_tdi, r.total_forecast) == (0, 0, None, 0.0)


def test_map_layer_bands(spark):
    s = spark.createDataFrame([(1, 100, 8000.0, 55.0), (2, 25, 15000.0, 10.0), (3, 1, 15000.5, None)],
                              "cluster_id long, violation_count long, tdi double, two_wheeler_pct double")
    d = spark.createDataFrame([(1, 1.25, 2.0, 1234567.4), (2, 2.0, 3.0, 10.0), (3, 0.0, 0.0, 0.0)],
                              "cluster_id long, predicted_count double, delay_vh double, cost_inr double")
    rows = {r.cluster_id: r for r in I.map_layer(s, d).collect()}
    assert list(rows[1].color) == [250, 204, 21, 220] and list(rows[2].color) == [255, 159, 10, 220]
    assert list(rows[3].color) == [240, 82, 82, 220]
    assert rows[1].radius == 300.0 and math.isclose(rows[2].radius, 60 + 5 / 10 * 240)
    assert rows[1].unit == "1 Wheel-Locking Patrol Unit" and rows[3].unit == "2 Tow-Trucks"
    assert rows[1].tdi_str == "8,000.0" and rows[1].loss_str == "1,234,567"


def test_validate_index_on_published_pairs(spark):
    from trafficlens.plans.reports import validate_index
    pairs = [(19450, 24.5), (16200, 18.2), (15800, 19.5), (12400, 15.0), (10800, 11.2), (9400, 10.8),
             (8500, 9.5), (7600, 8.0), (6200, 7.2), (5400, 5.5)]
    odd = [(None, 3.0), (100.0, float("nan")), (float("nan"), 1.0)]
    rows = [(i, "x", 12.9, 77.5, None, float(t) if t is not None else None, d)
            for i, (t, d) in enumerate(pairs + odd)]
    df = spark.createDataFrame(rows, "survey_id long, location string, lat double, lon double, surveyed_at timestamp, "
                                     "tdi double, speed_drop double")
    r = validate_index(df).first()
    assert r.n == 10
    assert math.isclose(r.slope, 0.00130232323, rel_tol=1e-8)
    assert math.isclose(r.intercept, -1.61346211, rel_tol=1e-7)
    assert math.isclose(r.r2, 0.98533096, rel_tol=1e-7)
    assert math.isclose(r.pearson_r, 0.99263838, rel_tol=1e-7)
    assert math.isclose(r.p_value, 1.27e-8, rel_tol=0.02)


def test_validate_index_too_few_pairs(spark):
    from trafficlens.plans.reports import validate_index
    df = spark.createDataFrame([(1, "x", 12.9, 77.5, None, 1.0, 2.0), (2, "x", 12.9, 77.5, None, 2.0, 3.0)],
                               "survey_id long, location string, lat double, lon double, surveyed_at timestamp, "
                               "tdi double, speed_drop double")
    r = validate_index(df).first()
    assert r.n == 2 and r.slope is None and r.p_value is None


def test_hotspot_junctions_top_k_and_share(spark):
    from trafficlens.plans.trends import hotspot_junctions
    tickets = ([(10, 10, "A ")] * 5 + [(10, 10, "B")] * 3 + [(10, 11, "B")] * 3 + [(10, 11, None)] * 2
               + [(10, 11, "C")] + [(10, 11, "D")] + [(50, 50, "Z")] * 4)
    parking = spark.createDataFrame(tickets, "lat_cell long, lon_cell long, junction_name string")
    labels = spark.createDataFrame([(10, 10, 0), (10, 11, 0), (50, 50, 1)], "lat_cell long, lon_cell long, cluster_id long")
    top = spark.createDataFrame([(0, 1.0, 2.0)], "cluster_id long, center_lat double, center_lon double")
    got = [(r.cluster_id, r.rank, r.junction, r.tickets, round(r.share_pct, 4))
           for r in hotspot_junctions(parking, labels, top).orderBy("rank").collect()]
    assert got == [(0, 1, "B", 6, 40.0), (0, 2, "A", 5, round(500 / 15, 4)), (0, 3, "C", 1, round(100 / 15, 4))]


def test_clearance_curve_chunks_join_up(spark):
    df = spark.createDataFrame([(1, 2.0, 1200.0, 40.0, 23.2)], "cluster_id long, lanes_num double, "
                               "vehicles_per_lane double, speed_kmh double, predicted_count double")
    whole = sorted((r.cleared, r.saved_delay_vh) for r in I.clearance_curve(df, df.select("cluster_id", "predicted_count")).collect())
    parts = sorted((r.cleared, r.saved_delay_vh) for r in
                   I.clearance_curve(df, df.select("cluster_id", "predicted_count"), chunk=5).collect())
    assert [c for c, _ in parts] == list(range(25)) and parts == whole


def test_network_kpis_by_group(spark):
    h = spark.createDataFrame([(1, "primary", 10, 5.0), (2, "primary", 20, 9.0), (3, "service", 5, 1.0)],
                              "cluster_id long, road_class string, violation_count long, tdi double")
    f = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 0.5)], "cluster_id long, predicted_count double")
    got = {r.road_class: (r.hotspots, r.total_violations, r.peak_tdi, r.total_forecast)
           for r in I.network_kpis(h, f, by=("road_class",)).collect()}
    assert got == {"primary": (2, 30, 9.0, 3.0), "service": (1, 5, 1.0, 0.5)}


def test_hourly_trends_by_hand(spark):
    from trafficlens.plans.trends import hourly_trends
    rows = [(10, 10, "2024-01-01T08:10:00"), (10, 10, "2024-01-01 08:50:00.5+05:30"), (10, 11, "2024-01-01T09:00:00"),
            (10, 11, "bad"), (50, 50, "2024-01-02T00:00:00"), (10, 10, "2024-02-30 08:00:00")]
    parking = spark.createDataFrame(rows, "lat_cell long, lon_cell long, created_datetime string")
    labels = spark.createDataFrame([(10, 10, 0), (10, 11, 0), (50, 50, 1)], "lat_cell long, lon_cell long, cluster_id long")
    top = spark.createDataFrame([(0, 1.0, 2.0), (1, 3.0, 4.0)], "cluster_id long, center_lat double, center_lon double")
    a = sorted(tuple(r) for r in hourly_trends(parking, labels, top).collect())
    assert [(r[0], r[4], r[5]) for r in a] == [(0, 8, 2), (0, 9, 1), (1, 0, 1)]
