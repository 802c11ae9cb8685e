"""Tow routes and police stations' reach along real streets, and parking tickets per street."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions.geo import haversine_m
from trafficlens.operators import driving
from trafficlens.operators.spatial import nearest, nearest_by_tile, nearest_way
from trafficlens.plans import jobs
from trafficlens.plans import pipeline as P
from trafficlens.session import materialize
from trafficlens.sources import tables

#: Largest first tile in the search for the nearest junction, about 550 m. Where junctions lie denser, tiles are smaller.
NODE_TILE_DEG = 0.005
NODES_PER_TILE = 2


def node_tile(nodes: DataFrame) -> float:
    """Side in degrees of tiles that hold ``NODES_PER_TILE`` of the nodes on average, so that the work per
    place doesn't grow with the network."""
    tile = [F.floor(F.col(c) / NODE_TILE_DEG) for c in ("lat", "lon")]
    held = nodes.groupBy(*tile).count().agg(F.avg("count")).first()[0] or 1.0
    return NODE_TILE_DEG * min(1.0, (NODES_PER_TILE / held) ** 0.5)


def nearest_nodes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """``places`` (distinct ``lat, lon`` with other columns) with the nearest ``node``, ties to the smaller one.

    It is null for places without a position.
    """
    near = materialize(nearest_by_tile(places, nodes, "node_id", node_tile(nodes)).withColumnRenamed("node_id", "node"), "near-nodes")
    rest = near.where("node is null").drop("node")
    lone = rest.where("lat is not null and lon is not null").select(
        F.struct("lat", "lon").alias("cluster_id"), F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon"))
    if lone.isEmpty():
        return near
    far = nearest(lone, nodes, "node_id", NODE_TILE_DEG).select("cluster_id.lat", "cluster_id.lon", F.col("node_id").alias("node"))
    return near.where("node is not null").unionByName(rest.join(far, ["lat", "lon"], "left"))


def drive_legs(legs: DataFrame, nodes: DataFrame, links: DataFrame, part_nodes: int = driving.PART_NODES) -> DataFrame:
    """Driving time and path of each leg (``start_lat, start_lon, end_lat, end_lon``).

    Legs end at a few hotspots but begin at any station, so one search runs back from each end. Legs
    without a way keep null for both.
    """
    ends = [legs.select(F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lon").alias("lon")) for side in ("start", "end")]
    at = materialize(nearest_nodes(ends[0].unionByName(ends[1]).distinct(), nodes).where("node is not null"), "leg-nodes")
    named = lambda side: at.select(F.col("lat").alias(f"{side}_lat"), F.col("lon").alias(f"{side}_lon"), F.col("node").alias(f"{side}_node"))
    legs = materialize(legs.join(named("start"), ["start_lat", "start_lon"]).join(named("end"), ["end_lat", "end_lon"]), "placed-legs")
    back = driving.open_links(links, backwards=True)
    parts = driving.street_parts(nodes, back, part_nodes)
    targets = legs.select(F.col("end_node").alias("search")).distinct()
    found = driving.quickest(back, parts, targets.select("search", F.col("search").alias("node"), F.col("search").alias("origin")))
    asked = legs.select(F.col("end_node").alias("search"), F.col("start_node").alias("begin")).distinct()
    reached = found.select("search", F.col("node").alias("begin"), F.col("seconds").alias("drive_s"))
    asked = materialize(asked.join(reached, ["search", "begin"]), "drives")
    ways = asked.join(driving.ways_to_start(found, asked), ["search", "begin"])
    return legs.join(ways.select(F.col("search").alias("end_node"), F.col("begin").alias("start_node"), "drive_s", "path"), ["start_node", "end_node"], "left")


def drive_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every leg of the planned tow routes along open streets, with driving time and junctions passed."""
    legs = drive_legs(jobs.plan_routes(spark, root), tables.read_table(spark, root, "street_nodes"), tables.read_table(spark, root, "street_links"))
    return legs.select("request_id", "stop_no", "start_node", "end_node", "drive_s", "path")


def response_areas(tickets: DataFrame, depots: DataFrame, nodes: DataFrame, links: DataFrame, part_nodes: int = driving.PART_NODES) -> DataFrame:
    """Tickets (``lat, lon``) that each station reaches first, and how long the drive takes.

    One row per station, and one with a null station for tickets that none can reach, if any.
    """
    placed = nearest_nodes(tickets.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")), nodes)
    at = nearest_nodes(depots.select("lat", "lon").distinct(), nodes)
    ahead = driving.open_links(links)
    starts = depots.join(at, ["lat", "lon"]).select(F.lit(0).cast("long").alias("search"), "node", F.col("depot_id").alias("origin"))
    found = driving.quickest(ahead, driving.street_parts(nodes, ahead, part_nodes), starts)
    per_node = placed.groupBy("node").agg(F.sum("n").alias("n"))
    reached = per_node.join(found.select("node", F.col("origin").alias("depot_id"), "seconds"), "node", "left")
    areas = reached.groupBy("depot_id").agg(F.sum("n").alias("tickets"), (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_drive_s"),
                                            F.max("seconds").alias("max_drive_s"))
    areas = materialize(areas, "response-areas")
    columns = ["depot_id", "depot", F.coalesce("tickets", F.lit(0)).alias("tickets"), "mean_drive_s", "max_drive_s"]
    alone = areas.where("depot_id is null").withColumn("depot", F.lit(None).cast("string"))
    return depots.select("depot_id", "depot").join(areas, "depot_id", "left").select(columns).unionByName(alone.select(columns))


def station_response_areas(spark: SparkSession, root: str) -> DataFrame:
    """The part of the city's parking tickets that each police station's tow trucks reach first."""
    tickets = P.parking(spark, root).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return response_areas(tickets, tables.read_depots(spark, root), tables.read_table(spark, root, "street_nodes"), tables.read_table(spark, root, "street_links"))


def parking_load(parking: DataFrame, segments: DataFrame, box=config.CITY_BOX) -> DataFrame:
    """Parking tickets per way and kilometre; each ticket belongs to the nearest way within 150 m.

    Tickets without a way share one row that holds only their number. Tickets written at one place are
    counted before they meet the roads, so a reference point with a large share of them is one place.
    """
    places = parking.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(F.count(F.lit(1)).alias("n"))
    placed = [~F.isnan(c) for c in ("lat1", "lon1", "lat2", "lon2")]
    pieces = segments.where(F.col("highway").isNotNull() & placed[0] & placed[1] & placed[2] & placed[3])
    tickets = nearest_way(places, pieces, box).groupBy("way_id").agg(F.sum("n").alias("tickets"))
    ways = pieces.groupBy("way_id").agg(F.min_by(F.struct("highway", "name"), "seq").alias("tags"),
                                        F.sum(haversine_m("lat1", "lon1", "lat2", "lon2")).alias("length_m"))
    per_km = F.when(F.col("length_m") > 0, F.col("tickets") / F.col("length_m") * 1000.0)
    return (tickets.join(ways, "way_id", "left")
            .select("way_id", "tags.highway", "tags.name", "length_m", "tickets", per_km.alias("tickets_per_km")))


def street_parking_load(spark: SparkSession, root: str) -> DataFrame:
    """Streets by parking tickets per kilometre, also those that never become a hotspot."""
    return parking_load(P.parking(spark, root), tables.read_road_segments(spark, root))
