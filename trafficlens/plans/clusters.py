"""Parking tickets to density clusters and the top hotspots by volume.

Tickets collapse to grid cells before anything else: every per-cluster figure is a sum of
per-cell partial aggregates, so the ticket table is scanned once, aggregated map-side, and
never shuffled row by row. A cell holding a third of all tickets costs one partial
aggregate per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import tickets as T
from trafficlens.operators.dbscan import dbscan_cells as _dbscan

# Exact decimal type for coordinate sums, so centres do not depend on summation order.
COORD_DECIMAL = "decimal(18,10)"


def parking_tickets(violations: DataFrame, box=config.CITY_BOX) -> DataFrame:
    """Parking tickets inside the box, with their grid cell. Repeated rows all count."""
    return (violations.where(T.box_predicate("latitude", "longitude", box) & T.is_parking("violation_type"))
            .withColumn("lat_cell", T.grid_cell("latitude"))
            .withColumn("lon_cell", T.grid_cell("longitude")))


def cell_aggregates(parking: DataFrame) -> DataFrame:
    """One row per occupied cell: ticket count and the partial sums the summaries need."""
    flags = T.offence_flags("violation_type")
    return parking.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("latitude").cast(COORD_DECIMAL)).alias("lat_sum"),
        F.sum(F.col("longitude").cast(COORD_DECIMAL)).alias("lon_sum"),
        F.count("id").alias("id_count"),
        F.count_if(T.is_two_wheeler("vehicle_type")).alias("two_wheeler_count"),
        F.count_if(flags["is_helmet"]).alias("helmet_count"),
        F.count_if(flags["is_one_way"]).alias("one_way_count"),
        F.count_if(flags["is_plate"]).alias("plate_count"),
    )


def label_cells(cells: DataFrame, eps_cells: int = config.EPS_CELLS,
                min_cells: int = config.MIN_CELLS) -> DataFrame:
    """Cells with ``cluster_id`` (-1 for noise) and ``is_core``."""
    return _dbscan(cells, eps_cells, min_cells)


def dbscan_output(labelled: DataFrame) -> DataFrame:
    return labelled.select("lat_cell", "lon_cell", "count", "cluster_id")


def assign_clusters(parking: DataFrame, labels: DataFrame) -> DataFrame:
    """Every parking ticket with its cell's cluster label.

    An equi-join on the cell key; AQE broadcasts the labels when they are small and splits
    skewed ticket partitions otherwise, since one cell may hold a large share of tickets.
    """
    lab = labels.select("lat_cell", "lon_cell", "cluster_id")
    return (parking.join(lab, ["lat_cell", "lon_cell"], "left")
            .withColumn("cluster_id", F.coalesce("cluster_id", F.lit(-1)).cast("long")))


def drop_noise(labelled: DataFrame) -> DataFrame:
    """Rows whose cluster label is not noise."""
    return labelled.where(F.col("cluster_id") != -1)


def summarize_clusters(labelled_cells: DataFrame) -> DataFrame:
    """Per cluster: mean raw coordinates, ticket count (non-null ids), offence counts."""
    agg = (drop_noise(labelled_cells).groupBy("cluster_id").agg(
        F.sum("count").alias("tickets"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lon_sum").alias("lon_sum"),
        F.sum("id_count").alias("violation_count"),
        F.sum("two_wheeler_count").alias("two_wheeler_count"),
        F.sum("helmet_count").alias("helmet_count"),
        F.sum("one_way_count").alias("one_way_count"),
        F.sum("plate_count").alias("plate_count"),
    ))
    n = F.col("tickets").cast("decimal(18,0)")
    return agg.select(
        F.col("cluster_id").cast("long"),
        (F.col("lat_sum").cast("decimal(30,10)") / n).cast("double").alias("center_lat"),
        (F.col("lon_sum").cast("decimal(30,10)") / n).cast("double").alias("center_lon"),
        F.col("violation_count").cast("long"),
        F.col("two_wheeler_count").cast("long"),
        F.col("helmet_count").cast("long"),
        F.col("one_way_count").cast("long"),
        F.col("plate_count").cast("long"),
        (F.try_divide(F.col("two_wheeler_count").cast("double"), F.col("violation_count").cast("double"))
         * F.lit(100.0)).alias("two_wheeler_pct"),
    )


def top_by_volume(summary: DataFrame, k: int = config.TOP_HOTSPOTS) -> DataFrame:
    """The ``k`` clusters with most tickets, ties to the smaller id, with ``volume_rank``.

    The sort-and-limit plans as a distributed top-k (TakeOrderedAndProject); the k rows
    are then ranked, a window over at most k rows.
    """
    top = summary.orderBy(F.desc("violation_count"), F.asc("cluster_id")).limit(k)
    w = Window.orderBy(F.desc("violation_count"), F.asc("cluster_id"))
    return top.withColumn("volume_rank", F.row_number().over(w).cast("int"))
