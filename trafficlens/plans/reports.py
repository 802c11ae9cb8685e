"""Ranking, naming and validation reports over the hotspot table and field surveys."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators import spatial


def rank_hotspots(scored: DataFrame) -> DataFrame:
    """Rank by TDI and by ticket count (ties to the smaller id) and their difference.

    The hotspot table is a top-k result, so these windows rank a bounded number of rows.
    """
    by_tdi = Window.orderBy(F.desc("tdi"), F.asc("cluster_id"))
    by_count = Window.orderBy(F.desc("violation_count"), F.asc("cluster_id"))
    df = (scored.select("cluster_id", "name", "highway", "violation_count", "tdi")
          .withColumn("tdi_rank", F.row_number().over(by_tdi).cast("int"))
          .withColumn("violation_rank", F.row_number().over(by_count).cast("int")))
    return df.withColumn("rank_change", (F.col("violation_rank") - F.col("tdi_rank")).cast("int"))


def biggest_climber(ranks: DataFrame) -> DataFrame:
    """The hotspot lifted furthest by the TDI, or no row when none is lifted."""
    return ranks.where(F.col("rank_change") > 0).orderBy(F.desc("rank_change"), F.asc("cluster_id")).limit(1)


def top_by_tdi(scored: DataFrame, k: int) -> DataFrame:
    w = Window.orderBy(F.desc("tdi"), F.asc("cluster_id"))
    return (scored.orderBy(F.desc("tdi"), F.asc("cluster_id")).limit(k)
            .withColumn("tdi_rank", F.row_number().over(w).cast("int")))


def forecast_for_name(ranked: DataFrame, scored: DataFrame, name: str) -> DataFrame:
    """Forecast rows of the first hotspot, in TDI order, whose display name is ``name``."""
    first = (scored.where(F.col("display_name") == name).orderBy(F.desc("tdi"), F.asc("cluster_id"))
             .limit(1).select("cluster_id"))
    return ranked.join(F.broadcast(first), "cluster_id")


def offence_breakdown(scored: DataFrame, k: int = 10) -> DataFrame:
    """Parking, helmet and one-way counts of the ``k`` most disruptive hotspots, long form."""
    top = top_by_tdi(scored, k)
    return top.select("cluster_id", "tdi_rank", F.expr(
        "stack(3, 'parking', violation_count, 'helmet', helmet_count, 'one_way', one_way_count) "
        "as (offence, count)")).select("cluster_id", "tdi_rank", "offence", F.col("count").cast("long"))


def hotspot_names(scored: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Display name per hotspot; an optional ``aliases`` table (``cluster_id, alias``) wins."""
    names = scored.select("cluster_id", "display_name")
    if aliases is None:
        return names
    alias = aliases.select("cluster_id", "alias").dropDuplicates(["cluster_id"])
    return (names.join(alias, "cluster_id", "left")
            .select("cluster_id", F.coalesce("alias", "display_name").alias("display_name")))


def with_aliases(scored: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Hotspots shown under their alias where ``aliases`` has one, in everything made from them."""
    if aliases is None:
        return scored
    return scored.drop("display_name").join(hotspot_names(scored, aliases), "cluster_id").select(scored.columns)


def forecasts_by_name(forecasts: DataFrame, named: DataFrame) -> DataFrame:
    """Forecasts by display name; of hotspots that share one, the most disruptive answers."""
    owners = named.groupBy(F.col("display_name").alias("name")).agg(
        F.min_by("cluster_id", F.struct(-F.col("tdi"), "cluster_id")).alias("cluster_id"))
    return (forecasts.join(owners, "cluster_id")
            .select("name", "month", "day_of_week", "hour", "cluster_id", "predicted_count"))


def match_surveys(surveys: DataFrame, scored: DataFrame, radius_m: float = 150.0) -> DataFrame:
    """Each speed survey with the nearest hotspot within ``radius_m`` and that hotspot's index."""
    once = surveys.dropDuplicates(["survey_id"])
    near = (spatial.places_near(scored, once, radius_m).groupBy("survey_id")
            .agg(F.min(F.struct("distance_m", "cluster_id")).alias("at")))
    matched = near.select("survey_id", "at.*").join(scored.select("cluster_id", F.col("tdi").alias("hotspot_tdi")), "cluster_id")
    return once.join(matched, "survey_id", "left").select(
        "survey_id", "location", "cluster_id", "distance_m", "hotspot_tdi", F.col("tdi").alias("survey_tdi"), "speed_drop")


def fit_surveys(matched: DataFrame) -> tuple[DataFrame, dict]:
    """Matched surveys with ``fitted_drop``, the speed drop that the line through all of them expects,
    and the line's ``n``, ``r2`` and ``pearson_r``. All are null with fewer than two different indexes."""
    usable = matched.where(F.col("hotspot_tdi").isNotNull() & (F.abs("speed_drop") < float("inf")))
    line = usable.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("speed_drop", "hotspot_tdi").alias("slope"),
                      F.regr_intercept("speed_drop", "hotspot_tdi").alias("intercept"), F.regr_r2("speed_drop", "hotspot_tdi").alias("r2"),
                      F.corr("speed_drop", "hotspot_tdi").alias("pearson_r"),
                      (F.min("hotspot_tdi") < F.max("hotspot_tdi")).alias("varies")).first().asDict()
    if not line["varies"]:
        line |= dict.fromkeys(("slope", "intercept", "r2", "pearson_r"))
    fitted = F.lit(line["intercept"]).cast("double") + F.lit(line["slope"]).cast("double") * F.col("hotspot_tdi")
    return matched.withColumn("fitted_drop", fitted), {c: line[c] for c in ("n", "r2", "pearson_r")}


def road_class_mix(scored: DataFrame) -> DataFrame:
    """Hotspots, tickets, mean TDI and ticket share per road class."""
    total = F.sum("tickets").over(Window.partitionBy())
    agg = scored.groupBy("road_class").agg(F.count(F.lit(1)).cast("long").alias("hotspots"),
                                           F.sum("violation_count").cast("long").alias("tickets"),
                                           F.avg("tdi").alias("mean_tdi"))
    return agg.withColumn("share_pct", F.col("tickets").cast("double") / total.cast("double") * 100.0)


def nearest_depot(scored: DataFrame, depots: DataFrame) -> DataFrame:
    """The closest depot to each hotspot by great-circle distance, ties to the smaller id."""
    near = spatial.nearest(scored.select("cluster_id", "center_lat", "center_lon"),
                           depots.select("depot_id", "lat", "lon"), "depot_id")
    return (near.join(depots.select("depot_id", "depot"), "depot_id")
            .select("cluster_id", "depot_id", "depot", "distance_m"))


def survey_pairs(surveys: DataFrame) -> DataFrame:
    """Survey rows with a usable index and speed drop (non-null and not NaN)."""
    ok = (F.col("tdi").isNotNull() & F.col("speed_drop").isNotNull()
          & ~F.isnan("tdi") & ~F.isnan("speed_drop"))
    return surveys.where(ok)


def slope_pvalue(pairs: DataFrame) -> float:
    """P-value of the slope of speed drop on TDI."""
    rows = VectorAssembler(inputCols=["tdi"], outputCol="features").transform(
        pairs.select(F.col("tdi").cast("double"), F.col("speed_drop").cast("double")))
    return LinearRegression(labelCol="speed_drop", solver="normal").fit(rows).summary.pValues[0]


def validate_index(surveys: DataFrame) -> DataFrame:
    """Least-squares line of speed drop on TDI, R², Pearson r and the slope's p-value.

    The sums are one distributed aggregation. With fewer than 3 pairs or a constant index the statistics are null.
    """
    pairs = survey_pairs(surveys)
    agg = pairs.agg(F.count(F.lit(1)).cast("long").alias("n"),
                    F.regr_slope("speed_drop", "tdi").alias("slope"),
                    F.regr_intercept("speed_drop", "tdi").alias("intercept"),
                    F.regr_r2("speed_drop", "tdi").alias("r2"),
                    F.corr("tdi", "speed_drop").alias("pearson_r"),
                    F.var_pop("tdi").alias("var_x"))
    usable = (F.col("n") >= 3) & F.col("var_x").isNotNull() & (F.col("var_x") > 0)
    line = agg.select("n", *[F.when(usable, F.col(c)).alias(c) for c in ("slope", "intercept", "r2", "pearson_r")])
    r = line.first()["pearson_r"]
    p = None if r is None else 0.0 if abs(r) >= 1.0 else slope_pvalue(pairs)
    return line.withColumn("p_value", F.lit(p).cast("double"))


TDI_BANDS = (0.0, 2000.0, 5000.0, 10000.0, 20000.0)


def tdi_speed_bands(surveys: DataFrame, bands=TDI_BANDS) -> DataFrame:
    """Observed speed drop by TDI band; every band appears, empty ones with nulls."""
    pairs = survey_pairs(surveys)
    band = None
    for lo in reversed(bands[1:]):
        band = F.when(F.col("tdi") >= lo, F.lit(lo)) if band is None else band.when(F.col("tdi") >= lo, F.lit(lo))
    band = band.otherwise(F.lit(bands[0]))
    agg = pairs.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).cast("long").alias("surveys"), F.avg("speed_drop").alias("mean_speed_drop"),
        F.min("speed_drop").alias("min_speed_drop"), F.max("speed_drop").alias("max_speed_drop"))
    spark = surveys.sparkSession
    all_bands = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in bands])).alias("band_low"))
    return (all_bands.join(agg, "band_low", "left")
            .select("band_low", F.coalesce("surveys", F.lit(0)).cast("long").alias("surveys"),
                    "mean_speed_drop", "min_speed_drop", "max_speed_drop"))


# Reference SQL (DuckDB): speed drop by TDI band from the field surveys.
TDI_SPEED_BANDS_SQL = """
WITH p AS (SELECT tdi, speed_drop FROM speed_surveys
           WHERE tdi IS NOT NULL AND speed_drop IS NOT NULL AND NOT isnan(tdi) AND NOT isnan(speed_drop)),
b AS (SELECT CASE WHEN tdi >= 20000 THEN 20000.0 WHEN tdi >= 10000 THEN 10000.0 WHEN tdi >= 5000 THEN 5000.0
                  WHEN tdi >= 2000 THEN 2000.0 ELSE 0.0 END AS band_low, speed_drop FROM p)
SELECT g.band_low, count(b.speed_drop) AS surveys, avg(b.speed_drop) AS mean_speed_drop,
       min(b.speed_drop) AS min_speed_drop, max(b.speed_drop) AS max_speed_drop
FROM (VALUES (0.0), (2000.0), (5000.0), (10000.0), (20000.0)) g(band_low)
LEFT JOIN b ON b.band_low = g.band_low GROUP BY g.band_low
"""

# Reference SQL (DuckDB): least-squares line and correlation of speed drop on TDI
# (the p-value needs a t distribution and is left out).
VALIDATE_INDEX_SQL = """
WITH p AS (SELECT tdi, speed_drop FROM speed_surveys
           WHERE tdi IS NOT NULL AND speed_drop IS NOT NULL AND NOT isnan(tdi) AND NOT isnan(speed_drop))
SELECT count(*) AS n, regr_slope(speed_drop, tdi) AS slope, regr_intercept(speed_drop, tdi) AS intercept,
       regr_r2(speed_drop, tdi) AS r2, corr(tdi, speed_drop) AS pearson_r
FROM p
"""
