"""Reports over small built hotspots, with values worked out by hand."""

import pytest

from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions.roads import tdi
from trafficlens.plans import clusters, jobs, reports

SCORED = ("cluster_id long, display_name string, tdi double, two_wheeler_pct double, poi_details string, lanes_num double, "
          "vehicles_per_lane double, speed_kmh double, violation_count long, helmet_count long, one_way_count long")
HOTSPOTS = [(1, "Mill Road", 50.0, 60.0, "None", 2.0, 800.0, 40.0, 100, 7, 3),
            (2, "Mill Road", 90.0, 20.0, "A (school)", 2.0, 800.0, 40.0, 80, 0, 1),
            (3, "Quay", 90.0, 55.0, "None", 2.0, 800.0, 40.0, 60, 2, 0),
            (4, "Hill", 10.0, 54.9, "None", 2.0, 800.0, 40.0, 40, 1, 9)]
FORECAST = [(1, 1, 0, 9, 30.0), (2, 1, 0, 9, 4.0), (3, 1, 0, 9, 4.0), (4, 1, 0, 9, 2.0),
            (1, 1, 0, 10, 1.0), (2, 1, 0, 10, 1.0), (3, 1, 0, 10, 2.0), (4, 1, 0, 10, 40.0)]


@pytest.fixture
def built(spark, monkeypatch):
    """Jobs that find the built hotspots and forecasts instead of those of a folder."""
    scored = spark.createDataFrame(HOTSPOTS, SCORED)
    forecast = spark.createDataFrame(FORECAST, "cluster_id long, month int, day_of_week int, hour int, predicted_count double")
    monkeypatch.setattr(jobs, "scored_hotspots", lambda *_: scored)
    monkeypatch.setattr(jobs, "forecast_table", lambda *_: forecast)
    return scored


def test_index_of_one_hotspot(spark):
    # 120 tickets on a secondary road (2.2) with 3 lanes, near a school (1.3)
    value = spark.range(1).select(tdi(F.lit(120), F.lit(2.2), F.lit(3.0), F.lit(1.3))).first()[0]
    assert value == pytest.approx(114.4)


def test_clusters_sum_their_cells_without_noise(spark):
    cells = spark.createDataFrame(
        [(7, 3, 38.7, 232.5, 2, 1, 0, 1, 0), (7, 1, 12.94, 77.54, 1, 1, 1, 0, 0), (-1, 9, 116.1, 697.5, 9, 9, 9, 9, 9), (8, 1, 13.0, 77.6, 0, 0, 0, 0, 1)],
        "cluster_id long, count long, lat_sum double, lon_sum double, id_count long, two_wheeler_count long, helmet_count long, "
        "one_way_count long, plate_count long")
    got = {r.cluster_id: r for r in clusters.summarize_clusters(cells).collect()}
    assert set(got) == {7, 8}
    seven = got[7]
    assert (seven.center_lat, seven.center_lon) == (pytest.approx(12.91), pytest.approx(77.51))
    assert (seven.violation_count, seven.two_wheeler_count, seven.helmet_count, seven.one_way_count) == (3, 2, 1, 1)
    assert seven.two_wheeler_pct == pytest.approx(200 / 3)
    assert got[8].violation_count == 0 and got[8].two_wheeler_pct is None


def test_offences_of_the_most_disruptive(built):
    got = sorted(tuple(r) for r in reports.offence_breakdown(built, 2).collect())
    assert got == [(2, 1, "helmet", 0), (2, 1, "one_way", 1), (2, 1, "parking", 80),
                   (3, 2, "helmet", 2), (3, 2, "one_way", 0), (3, 2, "parking", 60)]


def test_dispatch_goes_where_most_time_is_lost(spark, built):
    got = {r.hour: r for r in jobs.recommend_dispatch(spark, "").collect()}
    assert {h: r.cluster_id for h, r in got.items()} == {9: 1, 10: 4}
    assert all(r.loss_inr == pytest.approx(250 * r.delay_vh) and r.delay_vh > 0 for r in got.values())
    assert got[9].unit != got[10].unit


def test_patrols_cover_the_most_disruptive_in_every_slot(spark, built):
    got = sorted((r.hour, r["rank"], r.cluster_id, r.team, r.predicted_count, r.slot_total) for r in jobs.patrol_schedule(spark, "", 2).collect())
    assert got == [(9, 1, 2, config.TEAM_TOW, 4.0, 40.0), (9, 2, 3, config.TEAM_WHEEL_LOCK, 4.0, 40.0),
                   (10, 1, 2, config.TEAM_TOW, 1.0, 44.0), (10, 2, 3, config.TEAM_WHEEL_LOCK, 2.0, 44.0)]


def test_forecast_order_and_lookup_by_name(spark, built):
    ranks = {(r.hour, r.cluster_id): r.forecast_rank for r in jobs.rank_by_forecast(spark, "").collect()}
    assert ranks == {(9, 1): 1, (9, 2): 2, (9, 3): 3, (9, 4): 4, (10, 4): 1, (10, 3): 2, (10, 2): 3, (10, 1): 4}
    # two hotspots share the name; the more disruptive one is meant
    named = jobs.rank_by_forecast(spark, "", "Mill Road").collect()
    assert sorted((r.hour, r.cluster_id, r.forecast_rank) for r in named) == [(9, 2, 2), (10, 2, 3)]
    assert jobs.rank_by_forecast(spark, "", "Nowhere").count() == 0


def test_day_profile_of_the_most_disruptive(spark, built):
    assert sorted((r.cluster_id, r.hour, r.predicted_count) for r in jobs.day_profile(spark, "").collect()) == [(2, 9, 4.0), (2, 10, 1.0)]
