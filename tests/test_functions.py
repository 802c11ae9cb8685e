"""Column expressions on small rows built by the tests, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import geo, impact, roads, text, tickets


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("text_in,expected", [
    ("no parking, no entry", (True, False, True, False)),
    (None, (False, False, False, False)),
    ("Defective Number Plate; HELMET", (False, True, False, True)),
])
def test_offence_flags(spark, text_in, expected):
    df = spark.createDataFrame([(text_in,)], "violation_type string")
    flags = tickets.offence_flags("violation_type")
    row = df.select(*[flags[k].alias(k) for k in ("is_parking", "is_helmet", "is_one_way", "is_plate")]).first()
    assert tuple(row) == expected


@pytest.mark.parametrize("vehicle,expected", [("Motor Cycle", True), ("MOTORCYCLE", False), (None, False),
                                              ("scooter ", True), ("Moped", True), ("CAR", False)])
def test_two_wheeler(spark, vehicle, expected):
    assert one(spark, tickets.is_two_wheeler("v"), vehicle, "v string") is expected


@pytest.mark.parametrize("lat,kept", [(12.8, True), (13.1, True), (13.10001, False), (None, False)])
def test_box_edges(spark, lat, kept):
    df = spark.createDataFrame([(lat, 77.5)], "latitude double, longitude double")
    assert df.select(tickets.in_box().alias("b")).first()["b"] is kept


@pytest.mark.parametrize("coord,cell", [(12.80145, 128015), (12.80215, 128021), (77.40005, 774000)])
def test_grid_cell_half_even_on_double_product(spark, coord, cell):
    assert one(spark, tickets.grid_cell("c"), coord, "c double") == round(coord * 10000)
    assert one(spark, tickets.grid_cell("c"), coord, "c double") == cell


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-01T23:30:00+05:30", "2024-01-01 23:30:00"),
    ("2024-03-05 10:11:12.345", "2024-03-05 10:11:12"),
    ("2024-02-30 10:00:00", None),
    ("01-02-2024 10:00", None),
    ("NA", None), ("", None), (None, None),
])
def test_written_time(spark, raw, expected):
    v = one(spark, tickets.written_time("s"), raw, "s string")
    assert (None if v is None else v.strftime("%Y-%m-%d %H:%M:%S")) == expected


def test_weekday_and_hour_ignore_zone(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00+05:30",)], "s string")
    r = df.select(F.weekday(tickets.written_time("s")).alias("d"), F.hour(tickets.written_time("s")).alias("h")).first()
    assert (r["d"], r["h"]) == (0, 23)


def test_fixed_decimals_match_exact_binary_rounding(spark):
    values = [12.96345, 77.58465, 12.96875, 13.00005, 12.8, 77.4, 12.123449999999, 0.00005, 1.00015]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["s"] for r in df.select(geo.fixed_decimals("x", 4).alias("s")).collect()]
    assert got == [f"{v:.4f}" for v in values]


@pytest.mark.parametrize("lanes,expected", [("3;2", 3.0), ("0", 2.0), ("two", 2.0), ("NaN", 2.0), (None, 2.0),
                                            (" 2", 2.0), ("1.5", 1.5)])
def test_lanes(spark, lanes, expected):
    assert one(spark, roads.lanes_num("l"), lanes, "l string") == expected


@pytest.mark.parametrize("speed,expected", [("30 mph", 40.0), ("40;60", 40.0), ("none", 40.0), ("0", 40.0),
                                            ("60", 60.0)])
def test_speed(spark, speed, expected):
    assert one(spark, roads.speed_kmh("s"), speed, "s string") == expected


def test_road_class_weight_and_volume_casing(spark):
    df = spark.createDataFrame([("Primary",), ("primary;secondary",), ("primary_link",), (None,)], "h string")
    rows = df.select(roads.road_weight(roads.road_class("h")).alias("w"),
                     roads.vehicles_per_lane(roads.road_class("h")).alias("v")).collect()
    assert [(r["w"], r["v"]) for r in rows] == [(1.0, 1200.0), (3.0, 1200.0), (1.0, 200.0), (1.0, 200.0)]


@pytest.mark.parametrize("details,mult", [
    ("Old Hospital Annex (school)", 1.5), ("A (school), B (school), C (school)", 1.1),
    ("X (bus_station)", 1.3), ("None", 1.0), ("Y (cafe)", 1.0)])
def test_poi_multiplier(spark, details, mult):
    assert one(spark, roads.poi_multiplier("p"), details, "p string") == mult


@pytest.mark.parametrize("n,lanes,cls,speed,expected", [
    (0.0, 2.0, "primary", 40.0, 3.686400), (1.0, 2.0, "primary", 40.0, 7.891925),
    (5.0, 2.0, "primary", 40.0, 39.687790), (7.0, 2.0, "primary", 40.0, 58.982400),
    (100.0, 2.0, "primary", 40.0, 58.982400), (10.0, 1.0, "tertiary", 40.0, 14.467593),
    (3.0, 3.0, "secondary", 60.0, 1.388518), (3.0, 2.0, "residential", 40.0, 0.002601)])
def test_bpr_delay_values(spark, n, lanes, cls, speed, expected):
    df = spark.createDataFrame([(n, lanes, cls, speed)], "n double, l double, c string, s double")
    v = df.select(impact.bpr_delay("n", "l", roads.vehicles_per_lane("c"), "s").alias("d")).first()["d"]
    assert math.isclose(v, expected, abs_tol=5e-6)


def test_delay_never_falls_as_count_rises(spark):
    df = spark.range(0, 400).select((F.col("id") / 20.0).alias("n"))
    vals = [r["d"] for r in df.orderBy("n").select(impact.bpr_delay("n", F.lit(2.0), F.lit(1200.0), F.lit(40.0)).alias("d")).collect()]
    assert all(b >= a for a, b in zip(vals, vals[1:]))


@pytest.mark.parametrize("share,unit", [(55.0, "1 Wheel-Locking Patrol Unit"), (54.9, "2 Tow-Trucks"), (None, "2 Tow-Trucks")])
def test_enforcement_unit(spark, share, unit):
    assert one(spark, impact.enforcement_unit("s"), share, "s double") == unit


@pytest.mark.parametrize("cid,name,hw,pois,expected", [
    (1, "Unnamed Road", "living_street", "City Clinic, East (hospital)", "Living_street near City Clinic"),
    (7, "Unnamed Road", "residential", "None", "Arterial Corridor (Cluster #7)"),
    (8, None, "PRIMARY", "Mall (mall)", "Primary near Mall"),
    (9, "MG Road", "primary", "None", "MG Road")])
def test_display_name(spark, cid, name, hw, pois, expected):
    df = spark.createDataFrame([(cid, name, hw, pois)], "c long, n string, h string, p string")
    assert df.select(text.display_name("c", "n", "h", "p").alias("d")).first()["d"] == expected


def test_haversine_and_segment_distance(spark):
    df = spark.createDataFrame([(12.97, 77.59)], "la double, lo double")
    d = df.select(geo.haversine_m("la", "lo", F.lit(12.97 + 250 / 111195.08), "lo").alias("d")).first()["d"]
    assert abs(d - 250.0) < 0.5
    # a long segment passing 100 m north of the centre, both ends far away
    off = 100 / 111195.08
    seg = df.select(geo.segment_distance_m("la", "lo", F.col("la") + off, F.col("lo") - 0.01,
                                           F.col("la") + off, F.col("lo") + 0.01).alias("d")).first()["d"]
    assert abs(seg - 100.0) < 1e-6


def test_aliases_win_over_generated_names(spark):
    from trafficlens.plans.reports import hotspot_names
    scored = spark.createDataFrame([(1, "A"), (2, "B")], "cluster_id long, display_name string")
    aliases = spark.createDataFrame([(2, "Market Road")], "cluster_id long, alias string")
    got = {r.cluster_id: r.display_name for r in hotspot_names(scored, aliases).collect()}
    assert got == {1: "A", 2: "Market Road"}


def test_display_strings_keep_nulls(spark):
    df = spark.createDataFrame([(None,), (1234.56,)], "x double")
    rows = df.select(text.one_decimal("x").alias("a"), text.grouped("x", 1).alias("b")).collect()
    assert (rows[0].a, rows[0].b) == (None, None) and (rows[1].a, rows[1].b) == ("1234.6", "1,234.6")


def test_grid_cell_of_unusable_coordinates_is_null(spark):
    df = spark.createDataFrame([(12.97,), (float("nan"),), (1e300,), (None,)], "c double")
    cells = [r[0] for r in df.select(tickets.grid_cell("c")).collect()]
    assert cells[0] is not None and cells[1:] == [None] * 3
