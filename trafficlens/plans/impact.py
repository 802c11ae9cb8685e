"""Delay, cost and clearance jobs over the hotspot table.

The parameter grids (clearance rates, cleared vehicles) are small literal sequences that
are exploded onto the hotspot rows, so every scenario is answered by one aggregation and
no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import impact as I
from trafficlens.functions import text as TX


def fallback_forecast(hotspots: DataFrame, periods: int = config.FALLBACK_PERIODS) -> DataFrame:
    """Stand-in hourly forecast with no model: the ticket count spread over ``periods``."""
    return hotspots.select("cluster_id",
                           (F.col("violation_count").cast("double") / F.lit(float(periods))).alias("predicted_count"))


def with_delay(df: DataFrame, count: str = "predicted_count", clearance_pct=0,
               out: str = "delay_vh") -> DataFrame:
    """Add the BPR delay of ``count`` vehicles under a clearance rate (needs road factors)."""
    return df.withColumn(out, I.bpr_delay(count, "lanes_num", "vehicles_per_lane", "speed_kmh", clearance_pct))


def bpr_delay(scored: DataFrame, forecast: DataFrame) -> DataFrame:
    """Delay, money and CO2 lost per hotspot under ``forecast`` and no clearance."""
    df = with_delay(scored.select("cluster_id", "lanes_num", "vehicles_per_lane", "speed_kmh")
                    .join(forecast, "cluster_id"))
    return df.select("cluster_id", "predicted_count", "delay_vh",
                     I.cost_inr("delay_vh").alias("cost_inr"), I.co2_kg("delay_vh").alias("co2_kg"))


def _rates(rates=config.CLEARANCE_RATES):
    return F.explode(F.array(*[F.lit(int(r)) for r in rates])).alias("clearance_pct")


def clearance_savings(scored: DataFrame, forecast: DataFrame, rates=config.CLEARANCE_RATES,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Network delay saved at each clearance rate; ``by`` adds grouping keys such as a slot
    (``forecast`` then carries those keys too)."""
    base = (scored.select("cluster_id", "lanes_num", "vehicles_per_lane", "speed_kmh")
            .join(forecast, "cluster_id"))
    base = with_delay(base, out="base_vh").select("*", _rates(rates))
    base = with_delay(base, clearance_pct="clearance_pct", out="enforced_vh")
    agg = base.groupBy(*by, "clearance_pct").agg(F.sum("base_vh").alias("base_delay_vh"),
                                                 F.sum("enforced_vh").alias("enforced_delay_vh"))
    saved = F.col("base_delay_vh") - F.col("enforced_delay_vh")
    return agg.select(*by, F.col("clearance_pct").cast("int"), "base_delay_vh", "enforced_delay_vh",
                      saved.alias("saved_delay_vh"), (saved * 60.0).alias("saved_minutes"),
                      I.cost_inr(saved).alias("saved_inr"), I.co2_kg(saved).alias("saved_co2_kg"))


def towing_workload(hotspots: DataFrame, rates=config.CLEARANCE_RATES,
                    car_length_m: float = config.CAR_LENGTH_M) -> DataFrame:
    """Cars to tow and lane-metres recovered per clearance rate, from ticket history."""
    total = hotspots.agg(F.coalesce(F.sum("violation_count"), F.lit(0)).cast("long").alias("total_violations"))
    rows = total.select("total_violations", _rates(rates))
    cars = (F.col("total_violations").cast("double") * (F.col("clearance_pct").cast("double") / 100.0)).cast("long")
    return rows.select(F.col("clearance_pct").cast("int"), "total_violations", cars.alias("cars_cleared"),
                       (cars.cast("double") * F.lit(car_length_m)).alias("lane_metres"))


def clearance_curve(scored: DataFrame, forecast: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Per hotspot, delay saved by towing 0, 1, …, max(1, ceil(n)) of its n predicted vehicles.

    A curve's length grows with its hotspot's forecast, so it is generated in chunks of
    ``chunk`` points: the chunk starts are exploded and spread over the cluster first, and
    each task expands only its own chunks.
    """
    base = (scored.select("cluster_id", "lanes_num", "vehicles_per_lane", "speed_kmh")
            .join(forecast, "cluster_id"))
    upper = F.greatest(F.lit(1), F.ceil("predicted_count").cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("upper"), F.lit(chunk).cast("long"))
    chunks = (base.withColumn("upper", upper).select("*", F.explode(starts).alias("start"))
              .repartition("cluster_id", "start"))
    stop = F.least(F.col("upper"), F.col("start") + F.lit(chunk - 1))
    rows = chunks.select("*", F.explode(F.sequence(F.col("start"), stop)).alias("cleared"))
    rows = with_delay(rows, out="full_vh")
    rows = rows.withColumn("left", F.greatest(F.lit(0.0), F.col("predicted_count") - F.col("cleared")))
    rows = with_delay(rows, count="left", out="left_vh")
    saved = F.greatest(F.lit(0.0), F.col("full_vh") - F.col("left_vh"))
    default = F.greatest(F.lit(1), F.floor(F.col("upper") / 2).cast("int"))
    return rows.select("cluster_id", F.col("cleared").cast("int"), saved.alias("saved_delay_vh"),
                       I.cost_inr(saved).alias("saved_inr"), I.co2_kg(saved).alias("saved_co2_kg"),
                       (F.col("cleared") == default).alias("is_default"))


def network_kpis(hotspots: DataFrame, forecast: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hotspot count, total tickets, peak TDI and total forecast: one row, or one per ``by``
    group (for example a road class)."""
    df = hotspots.select("cluster_id", *by, "violation_count", "tdi").join(forecast, "cluster_id", "left")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("hotspots"),
        F.coalesce(F.sum("violation_count"), F.lit(0)).cast("long").alias("total_violations"),
        F.max("tdi").alias("peak_tdi"),
        F.coalesce(F.sum("predicted_count"), F.lit(0.0)).alias("total_forecast"))


def map_layer(scored: DataFrame, delays: DataFrame, cuts=config.SEVERITY_CUTS) -> DataFrame:
    """Map rows: colour band, circle radius, unit and display strings per hotspot."""
    low, high = cuts
    color = (F.when(F.col("tdi") > high, F.array(*[F.lit(v) for v in config.COLOR_HIGH]))
             .when(F.col("tdi") > low, F.array(*[F.lit(v) for v in config.COLOR_MEDIUM]))
             .otherwise(F.array(*[F.lit(v) for v in config.COLOR_LOW])))
    largest = F.max("violation_count").over(Window.partitionBy())
    radius = F.lit(config.RADIUS_MIN) + F.sqrt(F.col("violation_count").cast("double")) / \
        F.sqrt(largest.cast("double")) * F.lit(config.RADIUS_SPAN)
    df = scored.join(delays.select("cluster_id", "predicted_count", "delay_vh", "cost_inr"), "cluster_id")
    return df.select(
        "cluster_id", color.alias("color"), radius.alias("radius"),
        I.enforcement_unit("two_wheeler_pct").alias("unit"),
        TX.one_decimal("predicted_count").alias("predicted_str"),
        TX.one_decimal("two_wheeler_pct").alias("share_str"),
        TX.one_decimal("delay_vh").alias("delay_str"),
        TX.grouped("tdi", 1).alias("tdi_str"),
        TX.grouped("cost_inr", 0).alias("loss_str"))
