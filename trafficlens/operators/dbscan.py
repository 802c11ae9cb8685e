"""Density clustering (DBSCAN) of occupied grid cells, distributed.

Cells are integer ``(lat_cell, lon_cell)`` pairs. Two cells are neighbours when
Δlat² + Δlon² ≤ eps² (a cell neighbours itself); a cell is core when it has at least
``min_cells`` neighbours, whatever its ticket count. Core cells joined through chains of
neighbouring core cells form a cluster; a non-core cell next to a core cell is a border
cell of the lowest-numbered such cluster; other cells are noise (-1). Clusters are numbered
0, 1, … in ascending order of their smallest core cell.

The plan, after Ester et al. (KDD 1996) with components found as in Kiveris et al.
(SoCC 2014):

1. Cells are dealt to square tiles, each with the cells up to twice eps around it. A tile holds
   a bounded number of distinct cells however skewed the tickets are, and finds the degrees and
   core cells of its own cells by itself, so neighbour pairs are never listed or shuffled.
2. Core cells are contracted into blocks of side ⌊eps/√2⌋ + 1, whose cells are all mutual
   neighbours, so a block is one node of the component graph (up to 16 times fewer nodes
   for eps 5). A tile returns the links of its blocks, and the blocks next to each cell that
   is not core.
3. Components of the block graph come from alternating large-star and small-star contraction;
   every round is written to the shared checkpoint folder, and the job fails when the
   round limit is reached rather than return a partial labelling.
4. Cluster numbers by a distributed index over the smallest core cell of each component.
5. Border cells take the lowest cluster of the blocks next to them.

Several parameter settings can run as one job: rows carry a ``setting`` id, node ids carry
it in their high bits, and no link ever crosses settings.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.operators.indexing import with_global_index
from trafficlens.session import materialize, remove_work, write_work

_LAT_BIAS = 1 << 20
_LON_BIAS = 1 << 21
_LON_BITS = 22
_SETTING_SHIFT = 43
_NEAR = pa.schema([("setting", pa.int32()), ("node", pa.int64()), ("is_core", pa.bool_()), ("blocks", pa.list_(pa.int64()))])
#: Side in cells of the tiles that are searched for neighbours, one at a time.
TILE_CELLS = 256


def block_side(eps_cells: int) -> int:
    """Side of square blocks whose cells are all within ``eps_cells`` of each other."""
    side = int(math.floor(eps_cells / math.sqrt(2.0))) + 1
    while side > 1 and 2 * (side - 1) ** 2 > eps_cells * eps_cells:
        side -= 1
    return side


class RoundLimitError(RuntimeError):
    """Connected components did not converge within the allowed rounds."""


def node_id(setting, lat_cell, lon_cell):
    """A long that orders like (setting, lat_cell, lon_cell)."""
    return (F.shiftleft(setting.cast("long"), _SETTING_SHIFT)
            + F.shiftleft(lat_cell + F.lit(_LAT_BIAS), _LON_BITS)
            + (lon_cell + F.lit(_LON_BIAS)))


def _stars(edges: DataFrame) -> bool:
    """True when every node points to exactly one root and roots point nowhere.

    One aggregation over the edges seen from both ends: a node fails when it points to two
    different nodes, or when it both points somewhere and is pointed to.
    """
    ends = edges.select(F.col("src").alias("v"), F.col("dst").alias("to"), F.lit(True).alias("out")).unionByName(
        edges.select(F.col("dst").alias("v"), F.lit(None).cast("long").alias("to"), F.lit(False).alias("out")))
    per = ends.groupBy("v").agg(F.min("to").alias("lo"), F.max("to").alias("hi"),
                                F.max("out").alias("has_out"), F.min("out").alias("all_out"))
    bad = per.where((F.col("lo") != F.col("hi")) | (F.col("has_out") & ~F.col("all_out")))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = config.MAX_CC_ROUNDS) -> DataFrame:
    """Component root (its smallest node) of every node that has an edge.

    ``edges`` holds undirected edges ``(src, dst)`` of longs in any orientation. Edges are
    kept pointing from the larger to the smaller node; each round applies large-star then
    small-star and writes the result, so lineage stays one round deep. Both sides of its joins
    grow with the graph, so neither is sent through the driver, however well its files compress.
    """
    spark = edges.sparkSession
    d = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
         .where(F.col("src") != F.col("dst")).distinct())
    d, d_path = write_work(d, "cc-round")
    for _ in range(max_rounds):
        # large-star: each node's larger neighbours move to the node's smallest neighbour
        mins = d.groupBy(F.col("src").alias("dst")).agg(F.min("dst").alias("m"))
        large = d.join(mins.hint("merge"), "dst", "left").select("src", F.coalesce("m", "dst").alias("dst"))
        # small-star: a node and its smaller neighbours move to the smallest of them
        small_min = large.groupBy("src").agg(F.min("dst").alias("m"))
        moved = (large.join(small_min.hint("merge"), "src").where(F.col("dst") != F.col("m"))
                 .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
        d_next = moved.union(small_min.select("src", F.col("m").alias("dst"))).distinct()
        d_next, next_path = write_work(d_next, "cc-round")
        remove_work(spark, d_path)
        d, d_path = d_next, next_path
        if _stars(d):
            roots = d.select(F.col("src").alias("node"), F.col("dst").alias("root"))
            ends = d.select(F.col("dst").alias("node")).distinct().withColumn("root", F.col("node"))
            return roots.unionByName(ends).distinct()
    raise RoundLimitError(f"connected components did not converge in {max_rounds} rounds")


def _near_blocks(lat: np.ndarray, lon: np.ndarray, tile: tuple[int, int], side: int, halo: int, settings: list[tuple[int, int]]) -> pa.Table:
    """Roles of a tile's cells and links of its blocks, from all cells of the tile and its halo."""
    reach = max(eps for eps, _ in settings)
    low = np.array(tile) * side - halo - reach
    taken = np.zeros((side + 2 * (halo + reach),) * 2, dtype=bool)
    taken[lat - low[0], lon - low[1]] = True
    own = (lat // side == tile[0]) & (lon // side == tile[1])
    lat, lon = lat[own], lon[own]
    y, x = lat - low[0], lon - low[1]
    out = []

    def add(setting, nodes, is_core, first, touched):
        """Rows of the touched blocks, which are given by their places around the block ``first``."""
        at, place = np.nonzero(touched)
        ends = np.concatenate(([0], np.cumsum(touched.sum(axis=1)))).astype(np.int32)
        out.append(pa.table([pa.array(np.full(len(nodes), setting, np.int32)), pa.array(nodes), is_core,
                             pa.ListArray.from_arrays(pa.array(ends), pa.array(first[at] + around[place]))], schema=_NEAR))

    for setting, (eps, least) in enumerate(settings):
        shifts = [(dy, dx) for dy in range(-eps, eps + 1) for dx in range(-eps, eps + 1) if dy * dy + dx * dx <= eps * eps]
        inner = slice(reach, len(taken) - reach)
        degree = np.zeros(taken[inner, inner].shape, dtype=np.int32)
        for dy, dx in shifts:
            degree += taken[reach + dy:len(taken) - reach + dy, reach + dx:len(taken) - reach + dx]
        core = np.zeros_like(taken)
        core[inner, inner] = taken[inner, inner] & (degree >= least)
        block = block_side(eps)
        far = -(-eps // block)  # blocks between a cell's own and the farthest that it can touch
        wide = 2 * far + 1
        around = (((np.arange(wide) - far) << _LON_BITS)[:, None] + (np.arange(wide) - far)).ravel()
        touched = np.zeros((len(lat), wide * wide), dtype=bool)
        for dy, dx in shifts:
            hit = np.flatnonzero(core[y + dy, x + dx])
            up, right = ((v[hit] + d) // block - v[hit] // block + far for v, d in ((lat, dy), (lon, dx)))
            touched[hit, up * wide + right] = True
        pack = lambda a, b: (setting << _SETTING_SHIFT) + ((a + _LAT_BIAS) << _LON_BITS) + b + _LON_BIAS
        nodes, blocks, is_core = pack(lat, lon), pack(lat // block, lon // block), core[y, x]
        mine = np.arange(wide * wide) == far * wide + far
        add(setting, nodes, pa.array(is_core), blocks, np.where(is_core[:, None], mine, touched))
        order = np.flatnonzero(is_core)[np.argsort(blocks[is_core], kind="stable")]
        if len(order):
            starts = np.flatnonzero(np.concatenate(([True], np.diff(blocks[order]) != 0)))
            linked = np.logical_or.reduceat(touched[order], starts) & ~mine
            names = blocks[order][starts]
            add(setting, names, pa.nulls(len(names), pa.bool_()), names, linked)
    return pa.concat_tables(out)


def near_blocks(cells: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
    """Under every setting, each cell with ``is_core`` and the ``blocks`` whose core cells decide its
    cluster: its own for a core cell, else all with a core cell next to it. Rows with a null
    ``is_core`` are blocks, with the blocks that they are linked to.

    Whether a neighbour is core depends on cells up to twice eps away, so a tile gets these too.
    """
    reach = max(int(eps) for eps, _ in settings)
    side, halo = max(TILE_CELLS, 4 * reach), 2 * reach
    known = [(int(eps), int(least)) for eps, least in settings]
    tiles = lambda c: F.explode(F.array_distinct(F.array(*[F.floor((F.col(c) + F.lit(d)) / F.lit(side)) for d in (-halo, halo)])))

    def in_tile(key, table):
        lat, lon = (table[c].to_numpy() for c in ("lat_cell", "lon_cell"))
        return _near_blocks(lat, lon, (key[0].as_py(), key[1].as_py()), side, halo, known)

    return (cells.select(F.col("lat_cell").cast("long"), F.col("lon_cell").cast("long"))
            .where("lat_cell is not null and lon_cell is not null")
            .select("*", tiles("lat_cell").alias("tile_lat")).select("*", tiles("lon_cell").alias("tile_lon"))
            .groupBy("tile_lat", "tile_lon").applyInArrow(in_tile, "setting int, node long, is_core boolean, blocks array<long>"))


def dbscan_settings(cells: DataFrame, settings: list[tuple[int, int]],
                    max_rounds: int = config.MAX_CC_ROUNDS) -> DataFrame:
    """Cluster distinct cells under several settings at once.

    ``cells``: ``lat_cell, lon_cell`` (distinct) plus any payload columns such as a count.
    ``settings``: ``(eps_cells, min_cells)`` pairs; setting ``i`` is the i-th pair.
    Returns every cell once per setting with ``setting, lat_cell, lon_cell, is_core,
    cluster_id`` and the payload columns.
    """
    near = materialize(near_blocks(cells, settings), "dbscan-near")
    links = near.where("is_core is null").select(F.col("node").alias("src"), F.explode("blocks").alias("dst"))
    linked = connected_components(links, max_rounds).withColumnRenamed("node", "block")
    roles = near.where("is_core is not null")
    blocks = roles.where("is_core").groupBy("setting", F.col("blocks")[0].alias("block")).agg(F.min("node").alias("first"))
    blocks = materialize(blocks.join(linked.hint("merge"), "block", "left").withColumn("root", F.coalesce("root", "block")), "dbscan-blocks")
    # a cluster is numbered by its smallest core cell
    numbered = with_global_index(blocks.groupBy("setting", "root").agg(F.min("first").alias("first")), ["first"], "global_index")
    start = numbered.groupBy("setting").agg(F.min("global_index").alias("start"))
    clusters = (numbered.join(F.broadcast(start), "setting")
                .select("root", (F.col("global_index") - F.col("start")).alias("cluster_id")))
    # ids take little room in files but much in memory: by file size, Spark would send the blocks through the driver
    by_block = blocks.select("block", "root").hint("merge").join(clusters, "root").select("block", "cluster_id")
    labels = (roles.select("node", "is_core", F.explode_outer("blocks").alias("block")).join(by_block.hint("merge"), "block", "left")
              .groupBy("node").agg(F.first("is_core").alias("is_core"), F.min("cluster_id").alias("cluster_id")))
    keyed = _attach_settings(cells, settings)
    node = node_id(F.col("setting"), F.col("lat_cell"), F.col("lon_cell"))
    return (keyed.withColumn("node", node).join(labels.hint("merge"), "node", "left")
            .withColumn("is_core", F.coalesce("is_core", F.lit(False)))
            .withColumn("cluster_id", F.coalesce("cluster_id", F.lit(-1)).cast("long"))
            .drop("node", "eps", "min_cells"))


def _attach_settings(cells: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
    """Repeat every cell once per setting; settings are a few parameters, expanded from an
    array literal."""
    arr = F.array(*[F.struct(F.lit(i).alias("setting"), F.lit(int(eps)).alias("eps"),
                             F.lit(int(m)).alias("min_cells"))
                    for i, (eps, m) in enumerate(settings)])
    return (cells.withColumn("_s", F.explode(arr))
            .select("*", "_s.setting", "_s.eps", "_s.min_cells").drop("_s"))


def dbscan_cells(cells: DataFrame, eps_cells: int = config.EPS_CELLS,
                 min_cells: int = config.MIN_CELLS,
                 max_rounds: int = config.MAX_CC_ROUNDS) -> DataFrame:
    """Cluster distinct cells with one setting; returns the input columns plus ``cluster_id``
    and ``is_core``."""
    return dbscan_settings(cells, [(eps_cells, min_cells)], max_rounds).drop("setting")
