"""Dispatch requests: validation, clearance savings, tow routes and itineraries.

Routes are planned for every request in one job. The candidate targets are the TDI top
``MAX_STOPS`` hotspots, a bounded table, grouped into one target list per stop count and
broadcast; each request then runs the greedy nearest-neighbour walk over its list with
higher-order array functions, inside whole-stage codegen, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.plans.reports import top_by_tdi

CHECKS = ("depot", "month", "day_of_week", "hour", "stops", "clearance_pct")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests once each; rows sharing a request id are copies."""
    return requests.dropDuplicates(["request_id"])


def check_requests(requests: DataFrame, depots: DataFrame) -> DataFrame:
    """Requests with ``valid`` and ``reasons`` (names of failed checks, in a fixed order)."""
    known = depots.select("depot_id", F.lit(True).alias("_known")).dropDuplicates(["depot_id"])
    df = distinct_requests(requests).join(known, "depot_id", "left")

    def fails(ok):
        return ~F.coalesce(ok, F.lit(False))

    conditions = {
        "depot": F.col("_known"),
        "month": F.col("month").between(1, 12),
        "day_of_week": F.col("day_of_week").between(0, 6),
        "hour": F.col("hour").between(0, 23),
        "stops": F.col("stops").between(config.MIN_STOPS, config.MAX_STOPS),
        "clearance_pct": F.col("clearance_pct").between(0, 100) & (F.col("clearance_pct") % 5 == 0),
    }
    reasons = F.filter(F.array(*[F.when(fails(conditions[c]), F.lit(c)) for c in CHECKS]),
                       lambda x: x.isNotNull())
    return (df.withColumn("reasons", reasons).drop("_known")
            .withColumn("valid", F.size("reasons") == 0))


def validate_requests(requests: DataFrame, depots: DataFrame) -> DataFrame:
    return check_requests(requests, depots).select("request_id", "valid", "reasons")


def valid_requests(requests: DataFrame, depots: DataFrame) -> DataFrame:
    return check_requests(requests, depots).where("valid").drop("valid", "reasons")


def request_clearance_savings(valid: DataFrame, savings: DataFrame, towing: DataFrame) -> DataFrame:
    """Each valid request with the network savings of its clearance rate (rate tables
    have one row per rate and are broadcast)."""
    tow = towing.select("clearance_pct", "cars_cleared", "lane_metres")
    return (valid.select("request_id", "clearance_pct")
            .join(F.broadcast(savings), "clearance_pct").join(F.broadcast(tow), "clearance_pct")
            .select("request_id", F.col("clearance_pct").cast("int"), "base_delay_vh", "enforced_delay_vh",
                    "saved_delay_vh", "saved_inr", "saved_co2_kg", "cars_cleared", "lane_metres"))


TARGET = "struct<tdi_rank:int,cluster_id:bigint,lat:double,lon:double,display_name:string>"
LEG = ("struct<stop_no:int,start_lat:double,start_lon:double,end_lat:double,end_lon:double,"
       "cluster_id:bigint,display_name:string>")


def target_lists(scored: DataFrame, max_stops: int = config.MAX_STOPS) -> DataFrame:
    """One row per stop count 1..max_stops with the TDI top targets for it (at most
    ``max_stops`` rows of at most ``max_stops`` targets)."""
    top = top_by_tdi(scored, max_stops)
    t = top.select(F.struct(F.col("tdi_rank").cast("int").alias("tdi_rank"), "cluster_id",
                            F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"),
                            "display_name").alias("t"),
                   F.explode(F.sequence(F.col("tdi_rank").cast("int"), F.lit(max_stops))).alias("stops"))
    return t.groupBy("stops").agg(F.array_sort(F.collect_list("t")).alias("targets"))


def greedy_route(targets, start_lat, start_lon):
    """Legs of the greedy nearest-neighbour walk from a start through every target.

    Each step moves to the unvisited target nearest by Euclidean distance in degrees, a tie
    going to the better TDI rank. Returns an array of legs.
    """
    init = F.struct(start_lat.alias("lat"), start_lon.alias("lon"),
                    F.array().cast("array<int>").alias("seen"),
                    F.array().cast(f"array<{LEG}>").alias("legs"))

    def step(acc, i):
        left = F.filter(targets, lambda t: ~F.array_contains(acc["seen"], t["tdi_rank"]))
        scored = F.transform(left, lambda t: F.struct(
            (F.pow(t["lat"] - acc["lat"], 2) + F.pow(t["lon"] - acc["lon"], 2)).alias("d2"),
            t["tdi_rank"].alias("tdi_rank"), t.alias("t")))
        best = F.array_min(scored)["t"]
        leg = F.struct(i.cast("int").alias("stop_no"), acc["lat"].alias("start_lat"), acc["lon"].alias("start_lon"),
                       best["lat"].alias("end_lat"), best["lon"].alias("end_lon"),
                       best["cluster_id"].alias("cluster_id"), best["display_name"].alias("display_name"))
        return F.struct(best["lat"].alias("lat"), best["lon"].alias("lon"),
                        F.concat(acc["seen"], F.array(best["tdi_rank"])).alias("seen"),
                        F.concat(acc["legs"], F.array(leg)).alias("legs"))

    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(targets)))
    return F.when(F.size(targets) > 0, F.aggregate(steps, init, step)["legs"]) \
        .otherwise(F.array().cast(f"array<{LEG}>"))


def route_legs(valid: DataFrame, depots: DataFrame, scored: DataFrame) -> DataFrame:
    """Per valid request the ordered legs, with the depot kept for itineraries."""
    lists = target_lists(scored)
    d = depots.select("depot_id", "depot", F.col("lat").alias("depot_lat"), F.col("lon").alias("depot_lon"))
    req = (valid.select("request_id", "depot_id", "stops")
           .join(d, "depot_id").join(F.broadcast(lists), "stops"))
    legs = req.select("request_id", "depot_id", "depot", "depot_lat", "depot_lon",
                      F.explode(greedy_route(F.col("targets"), F.col("depot_lat"), F.col("depot_lon"))).alias("leg"))
    return legs.select("request_id", "depot_id", "depot", "depot_lat", "depot_lon", "leg.*")


ROUTE_COLUMNS = ["request_id", "stop_no", "start_lat", "start_lon", "end_lat", "end_lon",
                 "cluster_id", "display_name"]


def plan_routes(legs: DataFrame) -> DataFrame:
    return legs.select(*ROUTE_COLUMNS)


def route_itinerary(legs: DataFrame) -> DataFrame:
    """Waypoint 0 at the depot, then one numbered stop per leg."""
    depot_rows = (legs.where(F.col("stop_no") == 1)
                  .select("request_id", F.lit(0).alias("waypoint"), F.col("depot_lat").alias("lat"),
                          F.col("depot_lon").alias("lon"), F.col("depot").alias("label"),
                          F.lit(None).cast("long").alias("cluster_id")))
    stop_rows = legs.select("request_id", F.col("stop_no").alias("waypoint"), F.col("end_lat").alias("lat"),
                            F.col("end_lon").alias("lon"),
                            F.concat(F.lit("Stop "), F.col("stop_no").cast("string"), F.lit(": "),
                                     F.col("display_name")).alias("label"), "cluster_id")
    return depot_rows.unionByName(stop_rows).withColumn("waypoint", F.col("waypoint").cast("int"))


# Reference SQL (DuckDB): request checks over the requests and depots tables.
VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM dispatch_requests),
c AS (SELECT r.request_id, list_filter([
        CASE WHEN d.depot_id IS NULL THEN 'depot' END,
        CASE WHEN NOT coalesce(r.month BETWEEN 1 AND 12, false) THEN 'month' END,
        CASE WHEN NOT coalesce(r.day_of_week BETWEEN 0 AND 6, false) THEN 'day_of_week' END,
        CASE WHEN NOT coalesce(r.hour BETWEEN 0 AND 23, false) THEN 'hour' END,
        CASE WHEN NOT coalesce(r.stops BETWEEN 2 AND 5, false) THEN 'stops' END,
        CASE WHEN NOT coalesce(r.clearance_pct BETWEEN 0 AND 100 AND r.clearance_pct % 5 = 0, false)
             THEN 'clearance_pct' END], lambda x: x IS NOT NULL) AS reasons
      FROM r LEFT JOIN (SELECT DISTINCT depot_id FROM depots) d ON d.depot_id = r.depot_id)
SELECT request_id, len(reasons) = 0 AS valid, reasons FROM c
"""
