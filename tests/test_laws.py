"""Laws that the jobs' results must satisfy, checked on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_funnel_is_ordered(spark, root):
    r = jobs.ingest_funnel(spark, root).first()
    assert r.rows_read >= r.rows_in_box >= r.parking_in_box > 0


def test_cells_and_tickets(spark, root):
    cells = jobs.dbscan_cells(spark, root)
    tickets = jobs.assign_clusters(spark, root)
    assert tickets.count() == jobs.ingest_funnel(spark, root).first().parking_in_box
    assert cells.agg(F.sum("count")).first()[0] == tickets.count()
    ids = sorted(r.cluster_id for r in cells.where("cluster_id >= 0").select("cluster_id").distinct().collect())
    assert ids == list(range(len(ids)))


def test_top_hotspots_and_ranks(spark, root):
    top = jobs.top_hotspots_by_volume(spark, root).orderBy("volume_rank").collect()
    assert [r.volume_rank for r in top] == list(range(1, len(top) + 1)) and len(top) == 60
    counts = [(-r.violation_count, r.cluster_id) for r in top]
    assert counts == sorted(counts)
    ranks = jobs.rank_hotspots(spark, root).collect()
    n = len(ranks)
    assert sorted(r.tdi_rank for r in ranks) == list(range(1, n + 1))
    assert sorted(r.violation_rank for r in ranks) == list(range(1, n + 1))
    assert sum(r.rank_change for r in ranks) == 0
    climber = jobs.biggest_climber(spark, root).collect()
    assert len(climber) <= 1 and all(c.rank_change == max(r.rank_change for r in ranks) > 0 for c in climber)


def test_hourly_table_sums_to_timed_hotspot_tickets(spark, root):
    hourly = jobs.build_hourly_trends(spark, root)
    assert hourly.where("violation_count < 1").count() == 0
    assert hourly.groupBy("cluster_id", "date", "hour").count().where("count > 1").count() == 0
    peak = {r.cluster_id: r.timed_tickets for r in jobs.peak_hour_by_hotspot(spark, root).collect()}
    per = {r.cluster_id: r.n for r in hourly.groupBy("cluster_id").agg(F.sum("violation_count").alias("n")).collect()}
    assert all(per.get(c, 0) == t for c, t in peak.items())


def test_clearance_laws(spark, root):
    rows = jobs.clearance_savings(spark, root).orderBy("clearance_pct").collect()
    saved = [r.saved_delay_vh for r in rows]
    assert saved[0] == 0 and all(b >= a - 1e-9 for a, b in zip(saved, saved[1:]))
    req = jobs.request_clearance_savings(spark, root).collect()
    by_rate = {r.clearance_pct: r for r in rows}
    tow = {r.clearance_pct: r for r in jobs.towing_workload(spark, root).collect()}
    for r in req:
        assert math.isclose(r.saved_delay_vh, by_rate[r.clearance_pct].saved_delay_vh, abs_tol=1e-9)
        assert r.cars_cleared == tow[r.clearance_pct].cars_cleared


def test_routes_chain_and_visit_targets_once(spark, root):
    legs = jobs.plan_routes(spark, root).collect()
    by = {}
    for leg in sorted(legs, key=lambda x: (x.request_id, x.stop_no)):
        by.setdefault(leg.request_id, []).append(leg)
    for route in by.values():
        assert [x.stop_no for x in route] == list(range(1, len(route) + 1))
        assert len({x.cluster_id for x in route}) == len(route)
        for a, b in zip(route, route[1:]):
            assert (b.start_lat, b.start_lon) == (a.end_lat, a.end_lon)
    itin = jobs.route_itinerary(spark, root).groupBy("request_id").count().collect()
    assert all(r["count"] == len(by[r.request_id]) + 1 for r in itin)


def test_sensitivity_agrees_with_clustering(spark, root):
    rows = {(r.eps_cells, r.min_cells): r for r in jobs.cluster_sensitivity(spark, root).collect()}
    cells = jobs.dbscan_cells(spark, root)
    n = cells.count()
    assert all(r.core_cells + r.border_cells + r.noise_cells == n for r in rows.values())
    base = rows[(5, 3)]
    assert base.clusters == cells.where("cluster_id >= 0").select("cluster_id").distinct().count()
    assert base.noise_cells == cells.where("cluster_id < 0").count()


def test_quantiles_are_ordered(spark, root):
    assert jobs.approx_hourly_count_quantiles(spark, root).where("p50 > p90 OR p90 > p99").count() == 0


def test_late_bands_sum(spark, root):
    for r in jobs.late_arrivals(spark, root).collect():
        assert r.early + r.on_time + r.within_1d + r.within_7d + r.later == r.tickets


def test_duplicates_agree_with_quality_report(spark, root):
    dups = jobs.exact_duplicate_tickets(spark, root).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert dups == jobs.data_quality_report(spark, root).first().exact_repeats


def test_share_of_road_classes(spark, root):
    total = sum(r.share_pct for r in jobs.hotspot_road_class_mix(spark, root).collect())
    assert math.isclose(total, 100.0, abs_tol=1e-9)
