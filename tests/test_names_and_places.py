"""Hotspot aliases, surveys by position, cells missed by clustering, and tickets per street."""

import math

import numpy as np
from pyspark.sql import functions as F

from trafficlens.plans import cards, jobs, reports, streets, trends
from trafficlens.plans import forecast as M

CELLS = "lat_cell long, lon_cell long, cluster_id long, id_count long"


def test_aliases_show_in_routes_schedules_and_cards(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    top = reports.top_by_tdi(jobs.scored_hotspots(spark, root), 1).first()["cluster_id"]
    aliases = spark.createDataFrame([(top, "Old Market")], "cluster_id long, alias string")
    for rows in (jobs.plan_routes(spark, root, aliases), jobs.patrol_schedule(spark, root, aliases=aliases),
                 cards.dispatch_cards(spark, root, aliases).select(F.explode("route").alias("r")).select("r.*")):
        assert {r[0] for r in rows.where(F.col("cluster_id") == top).select("display_name").distinct().collect()} == {"Old Market"}
        assert rows.where((F.col("cluster_id") != top) & (F.col("display_name") == "Old Market")).count() == 0
    named = jobs.named_hotspot_forecast(spark, root, aliases)
    assert named.where("name = 'Old Market'").select("cluster_id").distinct().collect()[0][0] == top
    assert {r["count"] for r in named.groupBy("name").count().collect()} == {5 * 7 * 24}


def test_the_most_disruptive_hotspot_answers_for_a_shared_name(spark):
    named = spark.createDataFrame([(4, "A", 1.0), (3, "A", 9.0), (2, "A", 9.0), (1, "B", 0.0)], "cluster_id long, display_name string, tdi double")
    slots = spark.createDataFrame([(c, 1, 0, 0, float(c)) for c in range(1, 5)], "cluster_id long, month int, day_of_week int, hour int, predicted_count double")
    assert {(r.name, r.cluster_id, r.predicted_count) for r in reports.forecasts_by_name(slots, named).collect()} == {("A", 2, 2.0), ("B", 1, 1.0)}


def test_alias_is_the_junction_named_most(spark):
    labels = spark.createDataFrame([(1, 1, 7, 0), (1, 2, 7, 0), (5, 5, 8, 0), (9, 9, -1, 0)], CELLS)
    top = spark.createDataFrame([(7, 0.0, 0.0), (8, 0.0, 0.0)], "cluster_id long, center_lat double, center_lon double")
    names = [(1, 1, "b")] * 2 + [(1, 2, "a")] * 2 + [(1, 1, "c")] + [(1, 1, None)] * 5 + [(1, 1, " ")] * 5 + [(5, 5, "")] + [(9, 9, "z")] * 9
    parking = spark.createDataFrame(names, "lat_cell long, lon_cell long, junction_name string")
    assert [tuple(r) for r in trends.junction_aliases(parking, labels, top).collect()] == [(7, "a")]


def test_busy_cells_that_clustering_leaves_out(spark):
    labels = spark.createDataFrame([(1, 1, -1, 5), (2, 2, -1, 4), (3, 3, -1, 1), (4, 4, 0, 9)], CELLS)
    top = spark.createDataFrame([(0, 9), (1, 4), (2, 2)], "cluster_id long, violation_count long")
    rows = [(1, 1, 12.9, 77.5, f"door {i}", "J" if i % 2 else "K") for i in range(4)] + [(1, 1, 12.9, 77.50001, None, None)] * 2
    rows += [(2, 2, 12.9, 77.6, "x", None)] * 4 + [(3, 3, 12.9, 77.7, "x", "L"), (4, 4, 12.9, 77.8, "x", "L")]
    parking = spark.createDataFrame(rows, "lat_cell long, lon_cell long, latitude double, longitude double, location string, junction_name string")
    got = sorted(tuple(r) for r in trends.missed_hotspots(parking, labels, top, 3).collect())
    assert got == [(1, 1, 5, 2, 2, 4, "J"), (2, 2, 4, 2, 1, 1, None)]
    assert trends.missed_hotspots(parking, labels, top.limit(0), 3).count() == 3


def test_surveys_take_the_index_of_the_nearest_hotspot(spark):
    hotspots = spark.createDataFrame([(1, 12.9, 77.5, 100.0), (2, 12.9, 77.5, 200.0), (3, 12.901, 77.5, 300.0)],
                                     "cluster_id long, center_lat double, center_lon double, tdi double")
    nan = float("nan")
    rows = [(1, "a", 12.9, 77.5, 5.0, 10.0), (1, "a", 12.9, 77.5, 5.0, 10.0), (2, "b", 12.9011, 77.5, None, 30.0), (3, "c", 12.91, 77.5, 1.0, 99.0),
            (4, "d", nan, 77.5, 1.0, 99.0), (5, "e", 12.9, 77.5, nan, nan), (6, "f", 12.9, 77.5, 1.0, None)]
    surveys = spark.createDataFrame(rows, "survey_id long, location string, lat double, lon double, tdi double, speed_drop double")
    fitted, line = reports.fit_surveys(reports.match_surveys(surveys, hotspots))
    got = {r.survey_id: (r.cluster_id, r.hotspot_tdi, r.fitted_drop and round(r.fitted_drop, 9)) for r in fitted.collect()}
    assert got == {1: (1, 100.0, 10.0), 2: (3, 300.0, 30.0), 3: (None,) * 3, 4: (None,) * 3, 5: (1, 100.0, 10.0), 6: (1, 100.0, 10.0)}
    assert line["n"] == 2 and math.isclose(line["r2"], 1) and math.isclose(line["pearson_r"], 1)
    fitted, line = reports.fit_surveys(reports.match_surveys(surveys.where("survey_id <> 2"), hotspots))
    assert fitted.where("fitted_drop is not null").count() == 0 and line == {"n": 1, "r2": None, "pearson_r": None}


def test_tickets_belong_to_the_nearest_street(spark, data_dir):
    parking = jobs.P.parking(spark, f"{data_dir}/sf0.001")
    roads = spark.read.parquet(f"{data_dir}/sf0.01/road_segments.parquet")
    # a way along the same line with a smaller id, one of no length, and one without a position
    extra = [(1, 0, r.lat1, r.lon1, r.lat2, r.lon2, "service", "Twin", None, None) for r in roads.where("highway is not null").limit(1).collect()]
    extra += [(2, 0, 12.95, 77.55, 12.95, 77.55, "service", "Point", None, None), (3, 0, float("nan"), 77.5, 12.9, 77.5, "service", "Lost", None, None)]
    roads = roads.unionByName(spark.createDataFrame(extra, roads.schema))
    got = {r.way_id: r.tickets for r in streets.parking_load(parking, roads).collect()}
    r = roads.where("highway is not null and not isnan(lat1)").toPandas()
    expected = {}
    for lat, lon in parking.select("latitude", "longitude").collect():
        north, east = 111195.08, 111195.08 * math.cos(math.radians(lat))
        ax, ay, bx, by = (r.lon1 - lon) * east, (r.lat1 - lat) * north, (r.lon2 - lon) * east, (r.lat2 - lat) * north
        dx, dy = bx - ax, by - ay
        along = np.clip(np.nan_to_num(-(ax * dx + ay * dy) / (dx * dx + dy * dy)), 0, 1)
        away = np.hypot(ax + along * dx, ay + along * dy)
        way = None if away.min() > 150 else int(r.way_id[away < away.min() + 0.01].min())
        expected[way] = expected.get(way, 0) + 1
    assert got == expected and len(got) > 3


def test_backtest_knows_only_earlier_months(spark):
    rows = [(c, f"2024-{m:02d}-{d:02d}", m, 0, 9, n, 12.9, 77.5) for m, n in ((2, 4), (3, 6)) for d in range(1, 11) for c in (1, 2)]
    hourly = spark.createDataFrame(rows, "cluster_id long, date string, month int, day_of_week int, hour int, violation_count long, center_lat double, "
                                         "center_lon double").withColumn("date", F.to_date("date"))
    got = {r.test_month: tuple(r)[1:] for r in M.backtest(hourly, trees=3).collect()}
    assert got == {2: (0, 20, *[None] * 4), 3: (20, 20, 2.0, 2.0, -2.0, 2.0), 4: (40, 0, *[None] * 4), 5: (40, 0, *[None] * 4)}
