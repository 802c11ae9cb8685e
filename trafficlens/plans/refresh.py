"""Incremental refresh: hotspots and hourly table follow each new batch of tickets.

The state lies in one folder: clusters of cells, totals per cell, and counts per cell, date and hour.
A batch is added to the tiles and dates that it touches; all other files stay as they are. The new
clusters are matched to the previous ones by the core cells they share. A new cluster keeps the old id
when each is the other's best match (most shared core cells, ties to the smaller id); splits, mergers
and new clusters get fresh ids above those of the previous run, numbered in the order of the clusters'
own ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.tickets import local_instant
from trafficlens.operators.growing import TILE_CELLS, add_cells, labelled_cells
from trafficlens.operators.indexing import with_global_index
from trafficlens.plans import clusters as C
from trafficlens.plans import trends as TR
from trafficlens.session import inputs_state, materialize, memo, work_path
from trafficlens.sources import runs, tables

HOURS = "lat_cell long, lon_cell long, date date, hour int, n long"
TOTALS = ("lat_cell long, lon_cell long, count long, lat_sum decimal(28,10), lon_sum decimal(28,10), id_count long, "
          "two_wheeler_count long, helmet_count long, one_way_count long, plate_count long")


def add_tickets(tickets: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of tickets, with a name of its own, to the state in ``folder``.

    A batch counts once: one that was added before is skipped, and one that failed half-way can be
    added again.
    """
    parking = C.parking_tickets(tickets)
    totals = materialize(C.cell_aggregates(parking), "refresh-totals")
    add_cells(totals, f"{folder}/clusters", batch)
    tile = F.concat_ws("_", *[F.floor(F.col(c) / TILE_CELLS) for c in ("lat_cell", "lon_cell")])
    runs.add_counts(totals, f"{folder}/totals", tile, ["lat_cell", "lon_cell"], TOTALS, batch)
    runs.add_counts(TR.hourly_cells(parking), f"{folder}/hours", F.col("date"), ["lat_cell", "lon_cell", "date", "hour"], HOURS, batch)


def refreshed_cells(spark, folder: str) -> DataFrame:
    """Labelled cells with their totals, as a full clustering gives them."""
    return runs.read(spark, f"{folder}/totals", TOTALS).join(labelled_cells(spark, f"{folder}/clusters"), ["lat_cell", "lon_cell"])


def refreshed_hourly(spark, folder: str, labels: DataFrame, top: DataFrame) -> DataFrame:
    """The hourly table of the hotspots ``top``."""
    return TR.hourly_of_cells(runs.read(spark, f"{folder}/hours", HOURS), labels, top)


def last_month_refresh(spark, root: str) -> dict[str, DataFrame]:
    """The feed's last month of receipt added to all that came before it.

    Returns the labelled ``cells``, those of the run ``before``, the hotspots ``top`` and the ``hourly`` table.
    """
    def build():
        feed, folder = tables.read_violations(spark, root), work_path(spark, "refresh")
        month = F.date_trunc("month", "received_at")
        last = feed.agg(F.max(month)).first()[0]
        add_tickets(feed.where(month < F.lit(last)), folder, "before")
        before = materialize(refreshed_cells(spark, folder), "refresh-cells")
        add_tickets(feed.where(month == F.lit(last)), folder, "last-month")
        cells = materialize(refreshed_cells(spark, folder), "refresh-cells")
        top = materialize(C.top_by_volume(C.summarize_clusters(cells)), "refresh-top")
        return {"before": before, "cells": cells, "top": top, "hourly": materialize(refreshed_hourly(spark, folder, cells, top), "refresh-hourly")}
    return memo(spark, f"refresh@{root.rstrip('/')}@{inputs_state(spark, root)}", build)


def incremental_hotspot_refresh(spark, root: str) -> DataFrame:
    """Hotspots after the last month of tickets, under the ids they had before where they are the same.

    ``hours`` and ``last_date`` tell how far the hourly table of each hotspot reaches.
    """
    state = last_month_refresh(spark, root)
    hours = state["hourly"].groupBy("cluster_id").agg(F.count(F.lit(1)).alias("hours"), F.max("date").alias("last_date"))
    top = with_stable_ids(state["top"].join(hours, "cluster_id", "left"), identity_map(state["before"], state["cells"]))
    return top.select("cluster_id", "run_cluster_id", "kept_id", "center_lat", "center_lon", "violation_count", "volume_rank",
                      F.coalesce("hours", F.lit(0)).alias("hours"), "last_date")


def shared_core_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of an old and a new cluster with the core cells that they share.

    A cluster that shares none has one row, with the other id null. ``same_hotspot`` is true when each
    shares most with the other, ties to the smaller id.
    """
    core = lambda cells, name: cells.where("is_core").select("lat_cell", "lon_cell", F.col("cluster_id").alias(name))
    a, b = core(old, "old_cluster_id"), core(new, "new_cluster_id")
    shared = materialize(a.join(b.hint("merge"), ["lat_cell", "lon_cell"]).groupBy("old_cluster_id", "new_cluster_id")
                         .agg(F.count(F.lit(1)).alias("shared_core_cells")), "shared-core-cells")
    most = lambda by, other: shared.groupBy(by).agg(F.min_by(other, F.struct(-F.col("shared_core_cells"), F.col(other))).alias(other))
    same = most("old_cluster_id", "new_cluster_id").join(most("new_cluster_id", "old_cluster_id").hint("merge"), ["old_cluster_id", "new_cluster_id"])
    pairs = shared.join(same.withColumn("same", F.lit(True)).hint("merge"), ["old_cluster_id", "new_cluster_id"], "left")
    alone = [cells.select(name).distinct().join(shared.hint("merge"), name, "left_anti") for cells, name in ((a, "old_cluster_id"), (b, "new_cluster_id"))]
    return (pairs.unionByName(alone[0], allowMissingColumns=True).unionByName(alone[1], allowMissingColumns=True)
            .select("old_cluster_id", "new_cluster_id", F.coalesce("shared_core_cells", F.lit(0)).alias("shared_core_cells"),
                    F.coalesce("same", F.lit(False)).alias("same_hotspot")))


#: Successive exports overlap: the older one ends at the second date, the newer one begins at the first.
OVERLAP = ("2024-03-01", "2024-04-01")


def hotspot_identity_map(spark, root: str) -> DataFrame:
    """Clusters of two overlapping exports of the feed, each clustered by itself, and which are the same."""
    feed = tables.read_violations(spark, root)
    begin, end = (local_instant(F.lit(d).cast("timestamp_ntz")) for d in OVERLAP)
    label = lambda some: C.label_cells(materialize(C.parking_tickets(some).select("lat_cell", "lon_cell").distinct(), "export-cells"))
    return shared_core_cells(label(feed.where(F.col("received_at") < end)), label(feed.where(F.col("received_at") >= begin)))


def identity_map(previous: DataFrame, current: DataFrame) -> DataFrame:
    """``cluster_id`` of the current run → ``stable_id`` and whether it kept an old id.

    Both inputs are labelled cells with ``lat_cell, lon_cell, cluster_id, is_core``.
    """
    p = previous.where("is_core").select("lat_cell", "lon_cell", F.col("cluster_id").alias("prev_id"))
    c = current.where("is_core").select("lat_cell", "lon_cell", "cluster_id")
    shared = c.join(p.hint("merge"), ["lat_cell", "lon_cell"]).groupBy("cluster_id", "prev_id").agg(F.count(F.lit(1)).alias("n"))
    best_prev = shared.groupBy("cluster_id").agg(
        F.min_by("prev_id", F.struct(-F.col("n"), F.col("prev_id"))).alias("prev_id"))
    best_new = shared.groupBy("prev_id").agg(
        F.min_by("cluster_id", F.struct(-F.col("n"), F.col("cluster_id"))).alias("cluster_id"))
    mutual = best_prev.join(best_new, ["cluster_id", "prev_id"])
    ids = current.where(F.col("cluster_id") >= 0).select("cluster_id").distinct()
    matched = ids.join(mutual, "cluster_id", "left")
    top_prev = previous.agg(F.coalesce(F.max("cluster_id"), F.lit(-1)).alias("top_prev"))
    fresh = with_global_index(matched.where(F.col("prev_id").isNull()).select("cluster_id"), ["cluster_id"], "k")
    fresh = fresh.withColumn("_j", F.lit(1)).join(F.broadcast(top_prev.withColumn("_j", F.lit(1))), "_j")
    fresh = fresh.select("cluster_id", (F.col("top_prev") + 1 + F.col("k")).alias("stable_id"),
                         F.lit(False).alias("kept_id"))
    kept = matched.where(F.col("prev_id").isNotNull()).select(
        "cluster_id", F.col("prev_id").alias("stable_id"), F.lit(True).alias("kept_id"))
    return kept.unionByName(fresh)


def with_stable_ids(hotspots: DataFrame, ids: DataFrame) -> DataFrame:
    """Hotspot rows with ``cluster_id`` replaced by the stable id (``run_cluster_id`` keeps the run's)."""
    return (hotspots.withColumnRenamed("cluster_id", "run_cluster_id")
            .join(ids.withColumnRenamed("cluster_id", "run_cluster_id"), "run_cluster_id")
            .withColumnRenamed("stable_id", "cluster_id"))
