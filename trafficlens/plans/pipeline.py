"""Shared intermediates of the hotspot workload, bound to a folder of input tables.

Clustering, the hotspot table, the hourly table and the forecaster feed most jobs. Each is
computed once per Spark application and input folder, written to the shared checkpoint
folder, and read back by every job that needs it, so a run of many jobs clusters the
tickets once and a lost executor re-reads files instead of re-clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import spatial
from trafficlens.plans import clusters as C
from trafficlens.plans import context as X
from trafficlens.plans import hotspots as H
from trafficlens.session import inputs_state, materialize, memo
from trafficlens.sources import tables
from trafficlens.sources.cache import load_context_cache


def _key(spark: SparkSession, root: str, what: str) -> str:
    return f"{what}@{root.rstrip('/')}@{inputs_state(spark, root)}"


def violations(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_violations(spark, root)


def parking(spark: SparkSession, root: str) -> DataFrame:
    return C.parking_tickets(violations(spark, root))


def labelled_cells(spark: SparkSession, root: str) -> DataFrame:
    """Occupied parking cells with partial aggregates, ``cluster_id`` and ``is_core``."""
    def build():
        cells = materialize(C.cell_aggregates(parking(spark, root)), "cells")
        return materialize(C.label_cells(cells), "labelled-cells")
    return memo(spark, _key(spark, root, "labelled_cells"), build)


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.summarize_clusters(labelled_cells(spark, root))


def top_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The hotspots by volume (at most ``TOP_HOTSPOTS`` rows)."""
    return memo(spark, _key(spark, root, "top_hotspots"),
                lambda: materialize(C.top_by_volume(cluster_summary(spark, root)), "top-hotspots"))


def cache_rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_context_cache_rows(spark, root)


def cache_entries(spark: SparkSession, root: str) -> DataFrame:
    return memo(spark, _key(spark, root, "cache_entries"),
                lambda: materialize(load_context_cache(cache_rows(spark, root)), "cache-entries"))


def centres(spark: SparkSession, root: str) -> DataFrame:
    return top_hotspots(spark, root).select("cluster_id", "center_lat", "center_lon")


def roads_near(spark: SparkSession, root: str) -> DataFrame:
    return memo(spark, _key(spark, root, "roads_near"), lambda: materialize(
        spatial.roads_within(centres(spark, root), tables.read_road_segments(spark, root)), "roads-near"))


def pois_near(spark: SparkSession, root: str) -> DataFrame:
    return memo(spark, _key(spark, root, "pois_near"), lambda: materialize(
        spatial.pois_within(centres(spark, root), tables.read_pois(spark, root)), "pois-near"))


def picked_roads(spark: SparkSession, root: str) -> DataFrame:
    return spatial.pick_road(roads_near(spark, root))


def context(spark: SparkSession, root: str) -> DataFrame:
    return X.attach_context(top_hotspots(spark, root), cache_entries(spark, root),
                            picked_roads(spark, root), pois_near(spark, root))


def scored_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Hotspots with context, factors, multiplier, TDI and display name (one row each)."""
    def build():
        # the context is written once, so the factor and multiplier tables derived from it
        # do not re-run the cache lookups and distance joins
        ctx = materialize(context(spark, root), "context")
        scored = H.score_hotspots(top_hotspots(spark, root), ctx, X.road_factors(ctx), X.poi_multiplier(ctx))
        return materialize(scored, "scored-hotspots")
    return memo(spark, _key(spark, root, "scored_hotspots"), build)


def hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The published hotspot table."""
    return H.hotspot_table(scored_hotspots(spark, root))
