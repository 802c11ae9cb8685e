"""Density clusters that grow as new cells arrive, without clustering all cells again.

Cells are only ever added, so a core cell stays core and clusters only grow or merge. What can
change lies near the new cells: cells within eps of one may become core, and these link to clusters
close by. Only tiles around new cells are read and replaced. A core cell keeps the name of the
component that it joined; a second table, one row per component, says which components have merged,
so a merger rewrites none of their cells. Labels are those of :func:`trafficlens.operators.dbscan.dbscan_cells`
over all cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.operators.dbscan import connected_components, near_blocks, node_id
from trafficlens.operators.indexing import with_global_index
from trafficlens.session import materialize
from trafficlens.sources import runs

#: ``touches`` holds the component of a core cell, or those next to a cell that is not core.
CELLS = "lat_cell long, lon_cell long, is_core boolean, touches array<long>, tile string"
COMPONENTS = "component long, root long"
#: Side in cells of the tiles that are read and replaced.
TILE_CELLS = 512


def _tile(lat, lon):
    return F.concat_ws("_", F.floor(lat / TILE_CELLS).cast("string"), F.floor(lon / TILE_CELLS).cast("string"))


def _read(spark: SparkSession, folder: str, schema: str, parts=None) -> DataFrame:
    return runs.read(spark, folder, schema, parts) if runs.complete_runs(spark, folder) else spark.createDataFrame([], schema)


def add_cells(cells: DataFrame, folder: str, batch: str, eps_cells: int = config.EPS_CELLS, min_cells: int = config.MIN_CELLS) -> list[str]:
    """Add ``cells`` (``lat_cell, lon_cell``) to the clusters kept in ``folder``; returns the replaced tiles.

    Cells that are there already change nothing. A batch that was added before is skipped, and one that
    failed half-way can be added again.
    """
    spark = cells.sparkSession
    if runs.holds(spark, f"{folder}/cells", batch):
        return []
    arrived = materialize(cells.select("lat_cell", "lon_cell").where("lat_cell is not null and lon_cell is not null").distinct(), "arrived-cells")
    # cells within eps of a new one may become core and link to core cells eps farther on, whose own
    # neighbours lie another eps away
    reach = F.array(*[F.lit(d) for d in (-3 * eps_cells, 3 * eps_cells)])
    corners = (arrived.select("lat_cell", "lon_cell", F.explode(reach).alias("dy")).select("*", F.explode(reach).alias("dx"))
               .select(_tile(F.col("lat_cell") + F.col("dy"), F.col("lon_cell") + F.col("dx")).alias("tile")).distinct())
    # at most one name per tile of the map
    tiles = [r.tile for r in corners.collect()]
    old = materialize(_read(spark, f"{folder}/cells", CELLS, tiles), "old-cells")
    new = materialize(arrived.join(old, ["lat_cell", "lon_cell"], "left_anti"), "new-cells")
    if new.isEmpty():
        return []
    components = _read(spark, f"{folder}/components", COMPONENTS)
    none = F.array().cast("array<long>")
    every = old.select("lat_cell", "lon_cell", "is_core", "touches").unionByName(
        new.select("lat_cell", "lon_cell", F.lit(False).alias("is_core"), none.alias("touches")))
    near = materialize(near_blocks(every, [(eps_cells, min_cells)]), "near-blocks")
    roles = near.where("is_core is not null").select("node", F.col("is_core").alias("dense"), "blocks")
    known = materialize(every.withColumn("node", node_id(F.lit(0), F.col("lat_cell"), F.col("lon_cell"))).join(roles, "node"), "known-cells")

    # a block of core cells goes by its smallest one; it is linked to the component it belongs to so far and to blocks next to it
    core = known.where("dense").select("node", "is_core", F.col("blocks")[0].alias("block"), F.when(F.col("is_core"), F.get("touches", F.lit(0))).alias("component"))
    blocks = materialize(core.join(components, "component", "left").groupBy("block").agg(
        F.min("node").alias("first"), F.min("component").alias("component"), F.min("root").alias("root")), "core-blocks")
    sides = near.where("is_core is null").select(F.col("node").alias("block"), F.explode("blocks").alias("other"))
    links = (sides.join(blocks.select("block", F.col("first").alias("src")), "block")
             .join(blocks.select(F.col("block").alias("other"), F.col("first").alias("dst")), "other").select("src", "dst")
             .unionByName(blocks.where("root is not null").select(F.col("first").alias("src"), F.col("root").alias("dst"))))
    roots = materialize(connected_components(links).select(F.col("node").alias("was"), F.col("root").alias("becomes")), "grown-roots")
    named = materialize(blocks.join(roots, F.col("first") == F.col("was"), "left").select(
        "block", F.coalesce("component", "becomes", "first").alias("component"), F.coalesce("becomes", "first").alias("root")), "named-blocks")
    merged = (components.join(roots, components.root == roots.was, "left").select("component", F.coalesce("becomes", "root").alias("root"))
              .unionByName(named.select("component", "root")).groupBy("component").agg(F.min("root").alias("root")))

    # a new core cell joins the component of its block; cells that are not core take note of those next to them
    beside = (known.where(~F.col("is_core")).select("node", F.explode("blocks").alias("block")).join(named, "block")
              .groupBy("node").agg(F.collect_set("component").alias("more")))
    more = F.coalesce("more", none)
    changed = (known.join(beside, "node", "left")
               .select("lat_cell", "lon_cell", (F.col("is_core") | F.col("dense")).alias("is_core"),
                       F.when(F.col("is_core"), F.col("touches")).when(F.col("dense"), more)
                       .otherwise(F.array_union("touches", more)).alias("touches"),
                       _tile(F.col("lat_cell"), F.col("lon_cell")).alias("tile")))
    # mergers first: until the cells follow, they add only components without cells
    runs.replace(merged, f"{folder}/components", batch=batch)
    runs.replace(changed, f"{folder}/cells", part="tile", batch=batch)
    return tiles


def labelled_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All cells with ``is_core`` and ``cluster_id``, -1 for noise."""
    cells = _read(spark, f"{folder}/cells", CELLS)
    components = _read(spark, f"{folder}/components", COMPONENTS)
    near = cells.select("lat_cell", "lon_cell", "is_core", F.explode_outer("touches").alias("component")).join(components, "component", "left")
    rooted = materialize(near.groupBy("lat_cell", "lon_cell", "is_core").agg(F.min("root").alias("root")), "rooted-cells")
    numbers = with_global_index(rooted.where("is_core").select("root").distinct(), ["root"], "cluster_id")
    return rooted.join(numbers, "root", "left").select("lat_cell", "lon_cell", "is_core", F.coalesce("cluster_id", F.lit(-1)).cast("long").alias("cluster_id"))
