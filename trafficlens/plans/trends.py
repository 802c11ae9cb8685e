"""Time profiles, approximate summaries and clustering sensitivity of the hotspots.

Ticket-level work is pre-aggregated per grid cell (and hour) before the join with the
cell labels, so the join handles one row per cell and hour instead of one per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import tickets as T
from trafficlens.functions.roads import strip_ws
from trafficlens.operators.dbscan import dbscan_settings


def hotspot_cells(labels: DataFrame, top: DataFrame) -> DataFrame:
    """Cells of the top hotspots with the hotspot centre (a semi-join on a bounded table)."""
    return (labels.select("lat_cell", "lon_cell", "cluster_id")
            .join(F.broadcast(top.select("cluster_id", "center_lat", "center_lon")), "cluster_id"))


def hourly_cells(parking: DataFrame) -> DataFrame:
    """Tickets per cell, date and hour of writing; those without a readable time are left out."""
    timed = parking.withColumn("t", T.written_time("created_datetime")).where(F.col("t").isNotNull())
    return timed.groupBy("lat_cell", "lon_cell", F.to_date("t").alias("date"),
                         F.hour("t").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def hourly_of_cells(per_cell: DataFrame, labels: DataFrame, top: DataFrame) -> DataFrame:
    """Counts per cell and hour added up to hotspots.

    The hotspots' cells grow with the tickets, so they are not sent through the driver."""
    joined = per_cell.join(hotspot_cells(labels, top).hint("merge"), ["lat_cell", "lon_cell"])
    agg = joined.groupBy("cluster_id", "date", "hour", "center_lat", "center_lon") \
        .agg(F.sum("n").cast("long").alias("violation_count"))
    return agg.select("cluster_id", "date", F.month("date").cast("int").alias("month"),
                      F.weekday("date").cast("int").alias("day_of_week"), F.col("hour").cast("int"),
                      "violation_count", "center_lat", "center_lon")


def hourly_trends(parking: DataFrame, labels: DataFrame, top: DataFrame) -> DataFrame:
    """One row per hotspot, date and hour with tickets; no zero rows.

    Tickets are first counted per cell and hour, so the join with the hotspots' cells handles
    the much smaller counts and a crowded cell costs one row per hour.
    """
    return hourly_of_cells(hourly_cells(parking), labels, top)


def _in_history(date_col: str = "date"):
    return F.col(date_col).between(F.lit(config.HISTORY_START).cast("date"), F.lit(config.HISTORY_END).cast("date"))


def monthly_trend(hourly: DataFrame, top: DataFrame, months=config.SLOT_MONTHS) -> DataFrame:
    """Tickets per hotspot and month of the history period, with month-on-month change."""
    agg = (hourly.where(_in_history()).groupBy("cluster_id", "month")
           .agg(F.sum("violation_count").alias("tickets")))
    grid = top.select("cluster_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    df = grid.join(agg, ["cluster_id", "month"], "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("long"))
    prev = F.lag("tickets").over(Window.partitionBy("cluster_id").orderBy("month"))
    df = df.withColumn("prev_tickets", prev.cast("long"))
    change = F.when(F.col("prev_tickets").isNotNull() & (F.col("prev_tickets") != 0),
                    (F.col("tickets") - F.col("prev_tickets")).cast("double") / F.col("prev_tickets") * 100.0)
    return df.select("cluster_id", F.col("month").cast("int"), "tickets", "prev_tickets", change.alias("change_pct"))


def weekly_profile(hourly: DataFrame, top: DataFrame) -> DataFrame:
    """Mean tickets per weekday and hour over the history period, zero hours included."""
    spark = hourly.sparkSession
    agg = (hourly.where(_in_history()).groupBy("cluster_id", "day_of_week", "hour")
           .agg(F.sum("violation_count").alias("tickets")))
    days = (spark.range(1).select(F.explode(F.sequence(F.lit(config.HISTORY_START).cast("date"),
                                                       F.lit(config.HISTORY_END).cast("date"))).alias("d"))
            .groupBy(F.weekday("d").alias("day_of_week")).agg(F.count(F.lit(1)).cast("int").alias("days")))
    grid = (top.select("cluster_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    df = (grid.join(agg, ["cluster_id", "day_of_week", "hour"], "left")
          .join(F.broadcast(days), "day_of_week")
          .withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("long")))
    return df.select("cluster_id", F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "tickets", "days",
                     (F.col("tickets").cast("double") / F.col("days")).alias("mean_per_hour"))


def peak_hours(hourly: DataFrame, top: DataFrame) -> DataFrame:
    """Busiest hour of day per hotspot (ties to the earlier hour) and its ticket share."""
    per_hour = hourly.groupBy("cluster_id", "hour").agg(F.sum("violation_count").alias("n"))
    best = per_hour.groupBy("cluster_id").agg(
        F.sum("n").alias("timed_tickets"),
        F.min_by(F.struct("hour", "n"), F.struct(-F.col("n"), F.col("hour"))).alias("p"))
    df = top.select("cluster_id").join(best, "cluster_id", "left")
    return df.select("cluster_id", F.coalesce("timed_tickets", F.lit(0)).cast("long").alias("timed_tickets"),
                     F.col("p.hour").cast("int").alias("peak_hour"), F.col("p.n").cast("long").alias("peak_tickets"),
                     (F.col("p.n").cast("double") / F.col("timed_tickets") * 100.0).alias("share_pct"))


def hourly_quantiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of hourly counts per hotspot (values are
    taken from the data, with rank error at most 1/accuracy of the rows)."""
    q = F.percentile_approx("violation_count", [0.5, 0.9, 0.99], accuracy)
    agg = hourly.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("q"))
    return agg.select("cluster_id", "rows", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_vehicles(parking: DataFrame, labels: DataFrame, top: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct vehicle tokens per hotspot from mergeable HLL sketches.

    Each cell's tokens are sketched first and the cell sketches are unioned per hotspot, so a
    ticket row is never shuffled.
    """
    per_cell = parking.groupBy("lat_cell", "lon_cell").agg(F.hll_sketch_agg("vehicle_token", lg_k).alias("s"))
    joined = per_cell.join(hotspot_cells(labels, top), ["lat_cell", "lon_cell"])
    est = joined.groupBy("cluster_id").agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("distinct_vehicles"))
    return (top.select("cluster_id").join(est, "cluster_id", "left")
            .select("cluster_id", F.coalesce("distinct_vehicles", F.lit(0)).cast("long").alias("distinct_vehicles")))


def top_cells(cells: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cells with most parking tickets, ranked; counts come from the per-cell
    partial aggregation, so they are exact, which is within any stated error."""
    w = Window.orderBy(F.desc("count"), F.asc("lat_cell"), F.asc("lon_cell"))
    top = cells.select("lat_cell", "lon_cell", "count").orderBy(F.desc("count"), "lat_cell", "lon_cell").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lat_cell", "lon_cell",
                      F.col("count").cast("long").alias("est_count"))


SENSITIVITY_GRID = tuple((e, m) for e in (3, 5, 7) for m in (3, 5, 10))


def cluster_sensitivity(cells: DataFrame, grid=SENSITIVITY_GRID) -> DataFrame:
    """Cluster counts, cell roles and ticket coverage for every (eps, min cells) setting,
    all settings clustered in one job."""
    labelled = dbscan_settings(cells.select("lat_cell", "lon_cell", "count"), list(grid))
    per_cluster = (labelled.where(F.col("cluster_id") >= 0).groupBy("setting", "cluster_id")
                   .agg(F.sum("count").alias("tickets")))
    clusters = per_cluster.groupBy("setting").agg(F.count(F.lit(1)).alias("clusters"),
                                                  F.max("tickets").alias("largest_cluster_tickets"))
    roles = labelled.groupBy("setting").agg(
        F.count_if(F.col("is_core")).alias("core_cells"),
        F.count_if(~F.col("is_core") & (F.col("cluster_id") >= 0)).alias("border_cells"),
        F.count_if(F.col("cluster_id") < 0).alias("noise_cells"),
        F.coalesce(F.sum(F.when(F.col("cluster_id") >= 0, F.col("count"))), F.lit(0)).alias("tickets_clustered"))
    spark = cells.sparkSession
    settings = spark.createDataFrame([(i, e, m) for i, (e, m) in enumerate(grid)],
                                     "setting int, eps_cells int, min_cells int")
    df = settings.join(roles, "setting", "left").join(clusters, "setting", "left")
    return df.select(
        "eps_cells", "min_cells",
        F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("core_cells", "border_cells", "noise_cells")],
        F.coalesce("largest_cluster_tickets", F.lit(0)).cast("long").alias("largest_cluster_tickets"),
        F.coalesce("tickets_clustered", F.lit(0)).cast("long").alias("tickets_clustered"))


def hotspot_junctions(parking: DataFrame, labels: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` named junctions with most parking tickets at each hotspot, with their share.

    Tickets are counted per cell and junction before the join with the hotspots' cells, so a
    hot junction costs one partial row per task. The top ``k`` per hotspot come from a ranked
    window that Spark plans as a per-group limit.
    """
    per_cell = (parking.groupBy("lat_cell", "lon_cell", strip_ws(F.col("junction_name")).alias("junction"))
                .agg(F.count(F.lit(1)).alias("n")))
    tagged = per_cell.join(hotspot_cells(labels, top), ["lat_cell", "lon_cell"])
    per_hot = (tagged.where(F.col("junction").isNotNull() & (F.col("junction") != ""))
               .groupBy("cluster_id", "junction").agg(F.sum("n").alias("tickets")))
    totals = tagged.groupBy("cluster_id").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("cluster_id").orderBy(F.desc("tickets"), F.asc("junction"))
    ranked = per_hot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(totals, "cluster_id")
            .select("cluster_id", F.col("rank").cast("int"), "junction", F.col("tickets").cast("long"),
                    (F.col("tickets").cast("double") / F.col("total") * 100.0).alias("share_pct")))


def missed_hotspots(parking: DataFrame, labels: DataFrame, top: DataFrame, k: int = config.TOP_HOTSPOTS) -> DataFrame:
    """Cells that clustering leaves out as noise although they hold enough tickets for a top hotspot.

    One point with many addresses suggests a reference coordinate instead of a measured position.
    ``top`` holds the ``k`` largest clusters, whose counts are all that the rank needs.
    """
    counts = F.array(*[F.lit(r["violation_count"]) for r in top.select("violation_count").collect()]).cast("array<long>")
    rank = F.size(F.filter(counts, lambda c: c > F.col("violation_count"))) + 1
    missed = (labels.where("cluster_id = -1").select("lat_cell", "lon_cell", F.col("id_count").alias("violation_count"))
              .withColumn("would_rank", rank.cast("long")).where(F.col("would_rank") <= k))
    cell = ["lat_cell", "lon_cell"]
    tickets = (parking.select(*cell, "latitude", "longitude", "location", "junction_name")
               .join(missed.select(*cell), cell, "left_semi"))
    # counted by name first, so that a cell with a large share of all tickets is many small sums
    named = (tickets.where("junction_name is not null").groupBy(*cell, "junction_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*cell).agg(F.min_by("junction_name", F.struct(-F.col("n"), "junction_name")).alias("junction_name")))
    spots = tickets.groupBy(*cell).agg(F.countDistinct(F.struct("latitude", "longitude")).alias("points"),
                                       F.countDistinct("location").alias("addresses"))
    return (missed.join(spots, cell).join(named, cell, "left")
            .select(*cell, "violation_count", "would_rank", "points", "addresses", "junction_name"))


def junction_aliases(parking: DataFrame, labels: DataFrame, top: DataFrame) -> DataFrame:
    """``cluster_id, alias``: the junction named most often on each hotspot's tickets, if any names one."""
    per_cell = (parking.where(strip_ws(F.col("junction_name")) != "").groupBy("lat_cell", "lon_cell", "junction_name")
                .agg(F.count(F.lit(1)).alias("n")))
    per_hotspot = (per_cell.join(hotspot_cells(labels, top), ["lat_cell", "lon_cell"])
                   .groupBy("cluster_id", "junction_name").agg(F.sum("n").alias("n")))
    return per_hotspot.groupBy("cluster_id").agg(
        F.min_by("junction_name", F.struct(-F.col("n"), "junction_name")).alias("alias"))


# Reference SQL (DuckDB): the 100 grid cells with most parking tickets, exact counts.
TOP_CELLS_SQL = """
WITH p AS (
  SELECT CAST(round_even(latitude * 10000, 0) AS BIGINT) AS lat_cell,
         CAST(round_even(longitude * 10000, 0) AS BIGINT) AS lon_cell
  FROM violations
  WHERE latitude BETWEEN 12.8 AND 13.1 AND longitude BETWEEN 77.4 AND 77.8
    AND coalesce(contains(upper(violation_type), 'PARKING'), false)),
c AS (SELECT lat_cell, lon_cell, count(*) AS est_count FROM p GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, lat_cell, lon_cell) AS INTEGER) AS rank,
       lat_cell, lon_cell, est_count
FROM c ORDER BY est_count DESC, lat_cell, lon_cell LIMIT 100
"""
