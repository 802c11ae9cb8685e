"""Road and POI context of hotspots: cache lookups, distance joins, and the merged view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import geo
from trafficlens.functions import roads as R
from trafficlens.sources.cache import ENTRY_COLUMNS, POI_PREFIX, ROAD_PREFIX


def centre_keys(hotspots: DataFrame) -> DataFrame:
    """Cache keys of each centre: prefix, then latitude and longitude at 4 decimals."""
    coords = F.concat(geo.fixed_decimals("center_lat", 4), F.lit("_"), geo.fixed_decimals("center_lon", 4))
    return hotspots.select("cluster_id", F.concat(F.lit(ROAD_PREFIX), coords).alias("road_key"),
                           F.concat(F.lit(POI_PREFIX), coords).alias("poi_key"))


def lookup_context(hotspots: DataFrame, entries: DataFrame) -> DataFrame:
    """Hotspots split into cache hits and misses for roads and POIs.

    The cache side is first reduced to the hotspots' keys by a semi-join against a broadcast
    of those keys (two per hotspot, a bounded table), so a large cache is scanned, not
    shuffled.
    """
    keys = centre_keys(hotspots)
    wanted = keys.select(F.col("road_key").alias("key")).union(keys.select(F.col("poi_key").alias("key")))
    found = entries.join(F.broadcast(wanted), "key", "left_semi").select("key")
    road_found = found.select(F.col("key").alias("road_key"), F.lit(True).alias("road_hit"))
    poi_found = found.select(F.col("key").alias("poi_key"), F.lit(True).alias("poi_hit"))
    return (keys.join(road_found, "road_key", "left").join(poi_found, "poi_key", "left")
            .select("cluster_id", "road_key", F.coalesce("road_hit", F.lit(False)).alias("road_hit"),
                    "poi_key", F.coalesce("poi_hit", F.lit(False)).alias("poi_hit")))


def cached_context(hotspots: DataFrame, entries: DataFrame) -> DataFrame:
    """Hotspot keys with their cached road tags and POI list, where the cache has them."""
    keys = centre_keys(hotspots)
    wanted = keys.select(F.col("road_key").alias("key")).union(keys.select(F.col("poi_key").alias("key")))
    hits = entries.join(F.broadcast(wanted), "key", "left_semi")
    road = hits.where(F.col("kind") == "road").select(
        F.col("key").alias("road_key"), F.lit(True).alias("road_hit"),
        *[F.col(c).alias(f"cached_{c}") for c in ("highway", "name", "lanes", "maxspeed")])
    poi = hits.where(F.col("kind") == "poi").select(
        F.col("key").alias("poi_key"), F.lit(True).alias("poi_hit"), F.col("pois").alias("cached_pois"))
    return (keys.join(road, "road_key", "left").join(poi, "poi_key", "left")
            .withColumn("road_hit", F.coalesce("road_hit", F.lit(False)))
            .withColumn("poi_hit", F.coalesce("poi_hit", F.lit(False))))


def _poi_text(name, type_):
    return F.concat(F.coalesce(name, F.lit("None")), F.lit(" ("), F.coalesce(type_, F.lit("None")), F.lit(")"))


def attach_context(hotspots: DataFrame, entries: DataFrame, picked: DataFrame,
                   nearby_pois: DataFrame, keep: int = config.POI_DETAILS_KEEP) -> DataFrame:
    """Road tags and POI summary per hotspot: the cache where it hits, else the distance
    joins, with defaults for anything missing.

    For POIs found by the distance join only the count and the first ``keep`` matches are
    gathered, so no hotspot's full match list is collected.
    """
    cached = cached_context(hotspots, entries)
    fresh_counts = nearby_pois.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("fresh_count"))
    fresh_first = (nearby_pois.where(F.col("poi_rank") <= keep).groupBy("cluster_id")
                   .agg(F.array_sort(F.collect_list(F.struct("poi_rank", "type", "name"))).alias("fresh_first")))
    road_cols = ("highway", "name", "lanes", "maxspeed")
    joined = (cached.join(picked.select("cluster_id", *[F.col(c).alias(f"picked_{c}") for c in road_cols]),
                          "cluster_id", "left")
              .join(fresh_counts, "cluster_id", "left").join(fresh_first, "cluster_id", "left"))
    road = {c: F.coalesce(F.when(F.col("road_hit"), F.col(f"cached_{c}")).otherwise(F.col(f"picked_{c}")),
                          F.lit(config.ROAD_DEFAULTS[c])) for c in road_cols}
    cached_list = F.coalesce(F.col("cached_pois"), F.array().cast("array<struct<type:string,name:string>>"))
    cached_text = F.array_join(F.transform(F.slice(cached_list, 1, keep), lambda p: _poi_text(p["name"], p["type"])), ", ")
    fresh_list = F.coalesce(F.col("fresh_first"),
                            F.array().cast("array<struct<poi_rank:int,type:string,name:string>>"))
    fresh_text = F.array_join(F.transform(fresh_list, lambda p: _poi_text(p["name"], p["type"])), ", ")
    count = F.when(F.col("poi_hit"), F.size(cached_list).cast("long")) \
        .otherwise(F.coalesce(F.col("fresh_count"), F.lit(0)).cast("long"))
    text = F.when(F.col("poi_hit"), cached_text).otherwise(fresh_text)
    return joined.select(
        "cluster_id", *[road[c].alias(c) for c in road_cols],
        count.alias("poi_count"),
        F.when(count == 0, F.lit(config.NO_POIS_TEXT)).otherwise(text).alias("poi_details"),
    )


def road_factors(context: DataFrame) -> DataFrame:
    """Cleaned road class, lanes and speed, and the weight and volume they imply."""
    rc = R.road_class("highway")
    return context.select(
        "cluster_id", rc.alias("road_class"), R.road_weight(rc).alias("road_weight"),
        R.lanes_num("lanes").alias("lanes_num"), R.speed_kmh("maxspeed").alias("speed_kmh"),
        R.vehicles_per_lane(rc).alias("vehicles_per_lane"))


def poi_multiplier(context: DataFrame) -> DataFrame:
    return context.select("cluster_id", R.poi_multiplier("poi_details").alias("multiplier"))


def fresh_cache_entries(hotspots: DataFrame, entries: DataFrame, picked: DataFrame,
                        nearby_pois: DataFrame) -> DataFrame:
    """New cache entries for hotspot keys missing from the cache.

    A road entry holds the chosen way (none when no way is near); a POI entry lists every
    match by kind then id, and is stored even when empty. Hotspots sharing a key give one
    entry, from the smaller cluster id.
    """
    keys = centre_keys(hotspots)
    road_rows = (keys.join(picked, "cluster_id")
                 .select(F.col("road_key").alias("key"), F.lit("road").alias("kind"), "cluster_id",
                         "highway", "name", "lanes", "maxspeed",
                         F.lit(None).cast("array<struct<type:string,name:string>>").alias("pois")))
    lists = (nearby_pois.groupBy("cluster_id")
             .agg(F.array_sort(F.collect_list(F.struct("kind", "poi_id", "type", "name"))).alias("m")))
    poi_rows = (keys.join(lists, "cluster_id", "left")
                .select(F.col("poi_key").alias("key"), F.lit("poi").alias("kind"), "cluster_id",
                        *[F.lit(None).cast("string").alias(c) for c in ("highway", "name", "lanes", "maxspeed")],
                        F.coalesce(F.transform("m", lambda p: F.struct(p["type"].alias("type"), p["name"].alias("name"))),
                                   F.array().cast("array<struct<type:string,name:string>>")).alias("pois")))
    fresh = road_rows.unionByName(poi_rows)
    w = Window.partitionBy("key").orderBy("cluster_id")
    fresh = fresh.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "cluster_id")
    missing = fresh.join(entries.select("key"), "key", "left_anti")
    return missing.withColumn("cached_at", F.lit(None).cast("timestamp")).select(*ENTRY_COLUMNS)


def upsert_context_cache(entries: DataFrame, fresh: DataFrame) -> DataFrame:
    """Existing entries unchanged (source ``cache``) plus fresh ones for new keys (``fresh``)."""
    new = fresh.join(entries.select("key"), "key", "left_anti")
    return (entries.select(*ENTRY_COLUMNS).withColumn("source", F.lit("cache"))
            .unionByName(new.select(*ENTRY_COLUMNS).withColumn("source", F.lit("fresh"))))
