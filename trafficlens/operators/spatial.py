"""Distance joins between hotspot centres and mapped roads or points of interest.

A bare distance predicate plans as a nested loop. Both joins instead key rows by square
tiles of ``tile_deg`` degrees: each road piece is exploded to the tiles its box, padded by
the radius, covers (a number that grows with the piece's length, not with the data), and
each centre is keyed by its own tile. Boxes are cut to the area that holds centres, so a piece with
a wrong end point stays cheap. The equi-join on the tile key is followed by the exact
distance filter. The centre side is a top-k table of bounded size and is broadcast, so the
map-data side is never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import geo
from trafficlens.session import materialize

DEFAULT_TILE_DEG = 0.01


def _tile(c, tile_deg: float):
    return F.floor(c / F.lit(tile_deg))


def _piece_tiles(pieces: DataFrame, area, radius_m: float, tile_deg: float) -> DataFrame:
    """Road pieces once per tile that their box, padded by the radius, shares with ``area``.

    ``area`` is (south, north, west, east) in degrees; nulls, as for no places at all, leave no piece.
    """
    pad_lat = geo.lat_pad_degrees(radius_m)
    lat_lo = F.least("lat1", "lat2") - F.lit(pad_lat)
    lat_hi = F.greatest("lat1", "lat2") + F.lit(pad_lat)
    pad_lon = geo.lon_pad_degrees(F.greatest(F.abs(F.col("lat1")), F.abs(F.col("lat2"))), radius_m)
    lon_lo = F.least("lon1", "lon2") - pad_lon
    lon_hi = F.greatest("lon1", "lon2") + pad_lon
    south, north, west, east = (_tile(F.lit(c).cast("double"), tile_deg) for c in area)
    return (pieces.select("way_id", "lat1", "lon1", "lat2", "lon2",
                          F.greatest(_tile(lat_lo, tile_deg), south).alias("south"), F.least(_tile(lat_hi, tile_deg), north).alias("north"),
                          F.greatest(_tile(lon_lo, tile_deg), west).alias("west"), F.least(_tile(lon_hi, tile_deg), east).alias("east"))
            .where((F.col("south") <= F.col("north")) & (F.col("west") <= F.col("east")))
            .withColumn("tile_lat", F.explode(F.sequence("south", "north")))
            .withColumn("tile_lon", F.explode(F.sequence("west", "east")))
            .drop("south", "north", "west", "east"))


def nearest_way(places: DataFrame, segments: DataFrame, area, radius_m: float = config.ROAD_RADIUS_M,
                tie_m: float = 0.01, tile_deg: float = 0.002) -> DataFrame:
    """``places`` (distinct ``lat, lon`` with other columns) and the ``way_id`` that passes nearest to each.

    Of ways less than ``tie_m`` farther than the nearest the smallest counts; it is null when none passes
    within ``radius_m``. Both sides may be large: they meet by small tiles, and a place lies in one tile
    only, so the nearest way is found without a further shuffle. ``area`` bounds the places.
    """
    tile = ["tile_lat", "tile_lon"]
    placed = places.select("*", _tile(F.col("lat"), tile_deg).alias("tile_lat"), _tile(F.col("lon"), tile_deg).alias("tile_lon"))
    near = (placed.join(_piece_tiles(segments, area, radius_m, tile_deg), tile, "left")
            .withColumn("away", geo.segment_distance_m("lat", "lon", "lat1", "lon1", "lat2", "lon2")))
    least = F.min(F.when(F.col("away") <= radius_m, F.col("away"))).over(Window.partitionBy(*tile, "lat", "lon"))
    return (near.withColumn("least", least).groupBy(*tile, *places.columns)
            .agg(F.min(F.when(F.col("away") < F.col("least") + tie_m, F.col("way_id"))).alias("way_id")).drop(*tile))


def roads_within(centres: DataFrame, segments: DataFrame,
                 radius_m: float = config.ROAD_RADIUS_M,
                 tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Every way with a road class passing within ``radius_m`` of a centre.

    ``centres``: ``cluster_id, center_lat, center_lon``. One row per matching
    ``(cluster_id, way_id)`` with the smallest piece distance and the tags of the way's
    first piece (smallest ``seq``). Of a way whose pieces differ in road class, only pieces that
    have one count, for distance and tags alike.
    """
    seg = segments.where(F.col("highway").isNotNull())
    area = centres.agg(F.min("center_lat"), F.max("center_lat"), F.min("center_lon"), F.max("center_lon")).first()
    pieces = _piece_tiles(seg, area, radius_m, tile_deg)
    keyed = centres.select("cluster_id", "center_lat", "center_lon",
                           _tile(F.col("center_lat"), tile_deg).alias("tile_lat"),
                           _tile(F.col("center_lon"), tile_deg).alias("tile_lon"))
    dist = geo.segment_distance_m("center_lat", "center_lon", "lat1", "lon1", "lat2", "lon2")
    matches = (pieces.join(F.broadcast(keyed), ["tile_lat", "tile_lon"])
               .withColumn("distance_m", dist)
               .where(F.col("distance_m") <= F.lit(radius_m))
               .groupBy("cluster_id", "way_id").agg(F.min("distance_m").alias("distance_m")))
    tags = (seg.join(matches.select("way_id").distinct(), "way_id", "left_semi")
            .groupBy("way_id")
            .agg(F.min_by(F.struct("highway", "name", "lanes", "maxspeed"), F.col("seq")).alias("t")))
    return (matches.join(tags, "way_id")
            .select("cluster_id", "way_id", "distance_m",
                    F.col("t.highway").alias("highway"), F.col("t.name").alias("name"),
                    F.col("t.lanes").alias("lanes"), F.col("t.maxspeed").alias("maxspeed")))


def pick_road(roads: DataFrame, major=config.MAJOR_ROAD_CLASSES) -> DataFrame:
    """Per centre: the smallest way id among named major roads, else the smallest way id."""
    preferred = F.col("name").isNotNull() & F.col("highway").isin(*major)
    order = F.struct(F.when(preferred, F.lit(0)).otherwise(F.lit(1)), F.col("way_id"))
    best = roads.groupBy("cluster_id").agg(
        F.min_by(F.struct("way_id", "highway", "name", "lanes", "maxspeed"), order).alias("r"))
    return best.select("cluster_id", "r.way_id", "r.highway", "r.name", "r.lanes", "r.maxspeed")


def sensitive_amenity(amenity, keywords=config.SENSITIVE_AMENITIES):
    """The amenity text contains one of the keywords, case-sensitively; null does not."""
    hit = None
    for k in keywords:
        h = F.col(amenity).contains(k) if isinstance(amenity, str) else amenity.contains(k)
        hit = h if hit is None else (hit | h)
    return F.coalesce(hit, F.lit(False))


def places_near(centres: DataFrame, places: DataFrame, radius_m: float, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """``places`` (``lat, lon`` and others) with each centre within ``radius_m`` (haversine), as
    ``cluster_id`` and ``distance_m``. Centres, a table of bounded size, are broadcast."""
    pad_lat = geo.earth_lat_pad_degrees(radius_m)
    pad_lon = F.lit(pad_lat) / F.cos(F.radians(F.least(F.lit(89.0), F.abs(F.col("center_lat")) + F.lit(pad_lat))))
    keyed = (centres.select("cluster_id", "center_lat", "center_lon", pad_lon.alias("pad_lon"))
             .select("*", F.explode(F.sequence(_tile(F.col("center_lat") - F.lit(pad_lat), tile_deg),
                                               _tile(F.col("center_lat") + F.lit(pad_lat), tile_deg))).alias("tile_lat"))
             .select("*", F.explode(F.sequence(_tile(F.col("center_lon") - F.col("pad_lon"), tile_deg),
                                               _tile(F.col("center_lon") + F.col("pad_lon"), tile_deg))).alias("tile_lon"))
             .drop("pad_lon"))
    placed = places.withColumns({"tile_lat": _tile(F.col("lat"), tile_deg), "tile_lon": _tile(F.col("lon"), tile_deg)})
    return (placed.join(F.broadcast(keyed), ["tile_lat", "tile_lon"])
            .withColumn("distance_m", geo.haversine_m("center_lat", "center_lon", "lat", "lon"))
            .where(F.col("distance_m") <= F.lit(radius_m)))


def pois_within(centres: DataFrame, pois: DataFrame,
                radius_m: float = config.POI_RADIUS_M,
                tile_deg: float = DEFAULT_TILE_DEG,
                keywords=config.SENSITIVE_AMENITIES) -> DataFrame:
    """Sensitive POIs within ``radius_m`` (haversine) of each centre, ranked by kind, id."""
    cand = pois.where(sensitive_amenity("amenity", keywords)).select("poi_id", "kind", "lat", "lon", "amenity", "name")
    hits = places_near(centres, cand, radius_m, tile_deg)
    w = Window.partitionBy("cluster_id").orderBy("kind", "poi_id")
    return hits.select(
        "cluster_id", "kind", "poi_id", F.col("amenity").alias("type"),
        F.coalesce(F.col("name"), F.lit(config.UNNAMED_POI)).alias("name"), "distance_m",
        F.row_number().over(w).cast("int").alias("poi_rank"))


def _sure_reach_m(lat, tile_deg: float):
    """Metres within which no point outside the 3 × 3 tiles around a place can lie: such a point is at
    least one tile away in latitude or longitude."""
    return F.lit(0.9 * config.EARTH_RADIUS_M * math.radians(tile_deg)) * \
        F.cos(F.radians(F.least(F.lit(89.0), F.abs(lat) + F.lit(2 * tile_deg))))


def nearest(centres: DataFrame, points: DataFrame, point_key: str, tile_deg: float = 0.02) -> DataFrame:
    """For each centre, the point with the smallest haversine distance, ties to the smaller key.

    An exact search over tiles of doubling size. At each level an unsettled centre probes the
    3 × 3 tiles around its own and is joined with the points on the tile key. A centre is settled
    once its best candidate is nearer than any point outside the probed block can be; the rest move
    to tiles twice as large. At the last level a tile spans the globe, so every centre is settled.
    Points with a NaN position are never nearest.
    """
    points = points.where(~F.isnan("lat") & ~F.isnan("lon"))
    levels = int(math.ceil(math.log2(360.0 / tile_deg))) + 1
    todo = centres.select("cluster_id", "center_lat", "center_lon")
    dist = geo.haversine_m("center_lat", "center_lon", "lat", "lon")
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    found = []
    for level in range(levels):
        size = tile_deg * (2 ** level)
        probe = (todo.select("*", F.explode(shifts).alias("s"))
                 .select("cluster_id", "center_lat", "center_lon",
                         (_tile(F.col("center_lat"), size) + F.col("s.dy")).alias("tile_lat"),
                         (_tile(F.col("center_lon"), size) + F.col("s.dx")).alias("tile_lon")))
        keyed = points.select(point_key, "lat", "lon", _tile(F.col("lat"), size).alias("tile_lat"),
                              _tile(F.col("lon"), size).alias("tile_lon"))
        best = (keyed.join(probe, ["tile_lat", "tile_lon"]).withColumn("distance_m", dist)
                .groupBy("cluster_id", "center_lat")
                .agg(F.min_by(F.struct(point_key, "distance_m"), F.struct("distance_m", point_key)).alias("n")))
        last = level == levels - 1
        if not last:
            best = best.where(F.col("n.distance_m") <= _sure_reach_m(F.col("center_lat"), size))
        done = materialize(best.select("cluster_id", F.col(f"n.{point_key}").alias(point_key),
                                       F.col("n.distance_m").alias("distance_m")), "nearest")
        found.append(done)
        if last:
            break
        todo = materialize(todo.join(done.select("cluster_id"), "cluster_id", "left_anti"), "nearest-todo")
        if todo.limit(1).count() == 0:
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_by_tile(places: DataFrame, points: DataFrame, point_key: str, tile_deg: float) -> DataFrame:
    """``places`` (``lat, lon`` with other columns) with the nearest point of the 3 × 3 tiles around each.

    Ties go to the smaller ``point_key``, which is null where no other point is sure to be farther;
    :func:`nearest` finds the rest. A tile's points travel as one array, so a large table of places is
    neither copied nor grouped. With few points per tile nearly all places are settled.
    """
    around = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    # of points at one position only the smallest key can be nearest
    once = points.where(~F.isnan("lat") & ~F.isnan("lon")).groupBy("lat", "lon").agg(F.min(point_key).alias("key"))
    tiles = (once.select(F.struct("lat", "lon", "key").alias("point"), F.explode(around).alias("s"))
             .groupBy((_tile(F.col("point.lat"), tile_deg) + F.col("s.dy")).alias("tile_lat"),
                      (_tile(F.col("point.lon"), tile_deg) + F.col("s.dx")).alias("tile_lon"))
             .agg(F.collect_list("point").alias("points")))
    placed = places.select("*", _tile(F.col("lat"), tile_deg).alias("tile_lat"), _tile(F.col("lon"), tile_deg).alias("tile_lon"))
    away = F.transform("points", lambda p: F.struct(geo.haversine_m(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("m"), p["key"].alias("key")))
    found = placed.join(tiles, ["tile_lat", "tile_lon"], "left").select(*places.columns, F.array_min(away).alias("near"))
    return found.select(*places.columns, F.when(F.col("near.m") <= _sure_reach_m(F.col("lat"), tile_deg), F.col("near.key")).alias(point_key))
