"""Dispatch cards: every request answered as one interaction of the planning dashboard.

Per-slot answers are computed once per calendar slot (12 months × 7 weekdays × 24 hours,
a bounded grid exploded onto the bounded hotspot table) and per clearance rate, then joined
to the requests by equi-joins on the slot and rate, so the work per request is a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions.impact import cost_inr, enforcement_unit
from trafficlens.plans import dispatch as D
from trafficlens.plans import impact as I
from trafficlens.plans.reports import top_by_tdi

SLOT = ["month", "day_of_week", "hour"]


def slot_forecasts(forecasts: DataFrame, scored: DataFrame) -> DataFrame:
    """Forecast of every hotspot in every calendar slot, with its delay at no clearance."""
    f = forecasts.select("cluster_id", *SLOT, "predicted_count")
    df = scored.select("cluster_id", "display_name", "tdi", "two_wheeler_pct", "poi_details", "lanes_num",
                       "vehicles_per_lane", "speed_kmh").join(f, "cluster_id")
    return I.with_delay(df)


def build_cards(valid: DataFrame, depots: DataFrame, scored: DataFrame, forecasts: DataFrame,
                towing: DataFrame) -> DataFrame:
    """One card per valid request: slot forecast, recommended hotspot, clearance savings,
    patrol list and route."""
    best = forecasts.groupBy(*SLOT).agg(
        F.sum("predicted_count").alias("slot_forecast"),
        F.min_by(F.struct("cluster_id", "display_name", "predicted_count", "delay_vh", "two_wheeler_pct"),
                 F.struct(-F.col("delay_vh"), F.col("cluster_id"))).alias("b"))
    recommended = best.select(*SLOT, "slot_forecast", F.struct(
        "b.cluster_id", "b.display_name", "b.predicted_count", "b.delay_vh",
        cost_inr("b.delay_vh").alias("loss_inr"), enforcement_unit("b.two_wheeler_pct").alias("unit")
    ).alias("recommended"))
    savings = (I.clearance_savings(scored, forecasts.select("cluster_id", *SLOT, "predicted_count"), by=tuple(SLOT))
               .select(*SLOT, "clearance_pct", "base_delay_vh", "enforced_delay_vh", "saved_delay_vh", "saved_inr",
                       "saved_co2_kg"))
    top3 = top_by_tdi(scored, 3).select("cluster_id", F.col("tdi_rank").alias("rank"))
    team = enforcement_unit("two_wheeler_pct", wheel_lock=config.TEAM_WHEEL_LOCK, tow=config.TEAM_TOW)
    patrol = (forecasts.join(F.broadcast(top3), "cluster_id")
              .groupBy(*SLOT).agg(F.array_sort(F.collect_list(F.struct(
                  "rank", "cluster_id", "display_name", "predicted_count", team.alias("team"),
                  "two_wheeler_pct", "poi_details"))).alias("patrol")))
    legs = D.route_legs(valid, depots, scored)
    routes = legs.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct(
        "stop_no", "cluster_id", "display_name", "start_lat", "start_lon", "end_lat", "end_lon"))).alias("route"))
    tow = towing.select("clearance_pct", "cars_cleared", "lane_metres")
    cards = (valid.select("request_id", "depot_id", *SLOT, "stops", "clearance_pct")
             .join(recommended, SLOT, "left").join(savings, SLOT + ["clearance_pct"], "left")
             .join(F.broadcast(tow), "clearance_pct", "left").join(patrol, SLOT, "left")
             .join(routes, "request_id", "left"))
    return cards.select("request_id", "depot_id", *SLOT, "stops", "clearance_pct", "slot_forecast", "recommended",
                        "base_delay_vh", "enforced_delay_vh", "saved_delay_vh", "saved_inr", "saved_co2_kg",
                        "cars_cleared", "lane_metres", "patrol", "route")


def dispatch_cards(spark: SparkSession, root: str, aliases: DataFrame | None = None) -> DataFrame:
    from trafficlens.plans import jobs
    from trafficlens.sources import tables
    scored = jobs.scored_hotspots(spark, root, aliases)
    req, dep = tables.read_dispatch_requests(spark, root), tables.read_depots(spark, root)
    forecasts = slot_forecasts(jobs.calendar_forecasts(spark, root), scored)
    return build_cards(D.valid_requests(req, dep), dep, scored, forecasts, I.towing_workload(scored))
