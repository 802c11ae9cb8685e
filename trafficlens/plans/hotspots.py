"""The hotspot table: clusters, context, disruption index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import roads as R
from trafficlens.functions.text import display_name

HOTSPOT_COLUMNS = [
    "cluster_id", "center_lat", "center_lon", "violation_count", "two_wheeler_count",
    "helmet_count", "one_way_count", "plate_count", "two_wheeler_pct", "highway", "name",
    "lanes", "maxspeed", "poi_count", "poi_details", "road_weight", "tdi",
]


def score_hotspots(top: DataFrame, context: DataFrame, factors: DataFrame,
                   multipliers: DataFrame) -> DataFrame:
    """Hotspots with context, road factors, multiplier, TDI and display name.

    All inputs have one row per hotspot; the result keeps the factor columns so that
    downstream delay and ranking jobs need no further joins.
    """
    scored = (top.join(context, "cluster_id").join(factors, "cluster_id").join(multipliers, "cluster_id")
              .withColumn("tdi", R.tdi("violation_count", "road_weight", "lanes_num", "multiplier")))
    return scored.withColumn("display_name",
                             display_name("cluster_id", "name", "highway", "poi_details"))


def hotspot_table(scored: DataFrame) -> DataFrame:
    """The seventeen published columns, in TDI order."""
    return scored.select(*HOTSPOT_COLUMNS).orderBy(F.desc("tdi"), F.asc("cluster_id"))


def write_hotspots(hotspots: DataFrame, path: str) -> None:
    """Write the hotspot table as one CSV file with a header row, in TDI order."""
    (hotspots.select(*HOTSPOT_COLUMNS).repartition(1)
     .sortWithinPartitions(F.desc("tdi"), F.asc("cluster_id"))
     .write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
