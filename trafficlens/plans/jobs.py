"""One function per job, taking ``(spark, root)`` where ``root`` is a folder of input tables.

These are the entry points a scheduler calls. Each reads the tables it needs, reuses the
shared intermediates of :mod:`trafficlens.plans.pipeline`, and returns its result as a
DataFrame. Jobs that publish tables also write them under ``output_root(spark, root)``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions.impact import cost_inr, enforcement_unit
from trafficlens.plans import audit, towing
from trafficlens.plans import clusters as C
from trafficlens.plans import context as X
from trafficlens.plans import dispatch as D
from trafficlens.plans import feed as FD
from trafficlens.plans import forecast as M
from trafficlens.plans import impact as I
from trafficlens.plans import pipeline as P
from trafficlens.plans import reports as RP
from trafficlens.plans import trends as TR
from trafficlens.plans.hotspots import HOTSPOT_COLUMNS, write_hotspots
from trafficlens.session import inputs_state, materialize, memo, work_path
from trafficlens.sources import files, tables
from trafficlens.sources.cache import skipped_rows


def output_root(spark: SparkSession, root: str) -> str:
    """A fresh folder for the tables and models of one build, so a failed build can be repeated."""
    return work_path(spark, f"out-{inputs_state(spark, root)}")


def _once(spark, root, what, build):
    return memo(spark, f"{what}@{root.rstrip('/')}@{inputs_state(spark, root)}", build)


# ---- feed -----------------------------------------------------------------------------

def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    return FD.ingest_funnel(P.violations(spark, root))


def ingest_violations(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticket table (written partitioned by month) and quarantine; returns clean rows."""
    def build():
        out = output_root(spark, root)
        classified = FD.classify(P.violations(spark, root))
        kept = F.col("reason").isNull()
        funnel = Observation()
        counted = classified.observe(funnel, F.count(F.lit(1)).alias("read"), F.count_if(kept).alias("kept"),
                                     F.count_if(kept & F.col("is_parking")).alias("parking"))
        FD.write_clean_tickets(FD.clean_tickets(counted), f"{out}/tickets")
        FD.quarantined_tickets(classified).write.mode("errorifexists").parquet(f"{out}/tickets_quarantine")
        print(f"rows read {funnel.get['read']}, rows kept {funnel.get['kept']}, "
              f"parking rows kept {funnel.get['parking']}")
        return f"{out}/tickets"
    path = _once(spark, root, "ingest", build)
    return spark.read.parquet(path).select(*FD.CLEAN_COLUMNS)


def dedupe_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current record per ticket id; null ids go to a quarantine."""
    def build():
        out = output_root(spark, root)
        feed = P.violations(spark, root)
        FD.null_id_rows(feed).write.mode("errorifexists").parquet(f"{out}/current_quarantine")
        FD.merge_current(None, feed).write.mode("errorifexists").parquet(f"{out}/current")
        return f"{out}/current"
    return spark.read.parquet(_once(spark, root, "dedupe", build)).select(*FD.FEED_COLUMNS)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return FD.data_quality(P.violations(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return FD.late_arrivals(P.violations(spark, root))


def exact_duplicate_tickets(spark: SparkSession, root: str) -> DataFrame:
    return FD.exact_duplicates(P.violations(spark, root))


def offence_phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    return FD.offence_phrases(P.violations(spark, root))


def station_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    return FD.station_monthly_workload(P.violations(spark, root))


def two_wheeler_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return FD.two_wheeler_share_by_hour(P.violations(spark, root))


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return FD.device_daily_activity(P.violations(spark, root))


def hotspot_junctions(spark: SparkSession, root: str) -> DataFrame:
    return TR.hotspot_junctions(P.parking(spark, root), P.labelled_cells(spark, root), P.top_hotspots(spark, root))


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    return FD.repeat_offenders(P.violations(spark, root))


def ticket_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.ticket_history(P.violations(spark, root))


def suspect_plates(spark: SparkSession, root: str) -> DataFrame:
    return audit.suspect_plates(P.violations(spark, root))


# ---- clustering -----------------------------------------------------------------------

def dbscan_cells(spark: SparkSession, root: str) -> DataFrame:
    return C.dbscan_output(P.labelled_cells(spark, root))


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    labelled = C.assign_clusters(P.parking(spark, root), P.labelled_cells(spark, root))
    return labelled.select("id", "latitude", "longitude", "lat_cell", "lon_cell", "cluster_id")


def summarize_clusters(spark: SparkSession, root: str) -> DataFrame:
    return P.cluster_summary(spark, root)


def top_hotspots_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.top_hotspots(spark, root)


def cluster_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return TR.cluster_sensitivity(P.labelled_cells(spark, root))


def approx_top_cells(spark: SparkSession, root: str) -> DataFrame:
    return TR.top_cells(P.labelled_cells(spark, root))


def missed_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return TR.missed_hotspots(P.parking(spark, root), P.labelled_cells(spark, root), P.top_hotspots(spark, root))


def approx_distinct_vehicles_per_hotspot(spark: SparkSession, root: str) -> DataFrame:
    return TR.distinct_vehicles(P.parking(spark, root), P.labelled_cells(spark, root), P.top_hotspots(spark, root))


# ---- context --------------------------------------------------------------------------

def load_context_cache(spark: SparkSession, root: str) -> DataFrame:
    return P.cache_entries(spark, root)


def lookup_context(spark: SparkSession, root: str) -> DataFrame:
    return X.lookup_context(P.top_hotspots(spark, root), P.cache_entries(spark, root))


def roads_within(spark: SparkSession, root: str) -> DataFrame:
    return P.roads_near(spark, root)


def pick_road(spark: SparkSession, root: str) -> DataFrame:
    return P.picked_roads(spark, root)


def pois_within(spark: SparkSession, root: str) -> DataFrame:
    return P.pois_near(spark, root)


def attach_context(spark: SparkSession, root: str) -> DataFrame:
    return P.scored_hotspots(spark, root).select("cluster_id", "highway", "name", "lanes", "maxspeed",
                                                  "poi_count", "poi_details")


def road_factors(spark: SparkSession, root: str) -> DataFrame:
    return P.scored_hotspots(spark, root).select("cluster_id", "road_class", "road_weight", "lanes_num",
                                                  "speed_kmh", "vehicles_per_lane")


def poi_multiplier(spark: SparkSession, root: str) -> DataFrame:
    return P.scored_hotspots(spark, root).select("cluster_id", "multiplier")


def fresh_context(spark: SparkSession, root: str) -> DataFrame:
    return X.fresh_cache_entries(P.top_hotspots(spark, root), P.cache_entries(spark, root),
                                 P.picked_roads(spark, root), P.pois_near(spark, root))


def upsert_context_cache(spark: SparkSession, root: str) -> DataFrame:
    """The cache with fresh lookups added, written to a new location."""
    def build():
        path = f"{output_root(spark, root)}/context_cache"
        X.upsert_context_cache(P.cache_entries(spark, root), fresh_context(spark, root)) \
            .write.mode("errorifexists").parquet(path)
        return path
    return spark.read.parquet(_once(spark, root, "upsert_cache", build))


def context_cache_coverage(spark: SparkSession, root: str) -> DataFrame:
    look = X.lookup_context(P.top_hotspots(spark, root), P.cache_entries(spark, root))
    hits = look.agg(F.count(F.lit(1)).alias("hotspots"), F.count_if("road_hit").alias("road_hits"),
                    F.count_if("poi_hit").alias("poi_hits"),
                    F.count_if(F.col("road_hit") & F.col("poi_hit")).alias("both_hits"))
    entries = P.cache_entries(spark, root).agg(F.count(F.lit(1)).alias("cache_entries"))
    skipped = skipped_rows(P.cache_rows(spark, root))
    one = F.lit(1).alias("_k")
    df = hits.select("*", one).join(entries.select("*", one), "_k").join(skipped.select("*", one), "_k")
    fresh = (F.col("hotspots") - F.col("road_hits")) + (F.col("hotspots") - F.col("poi_hits"))
    return df.select(*[F.col(c).cast("long") for c in ("hotspots", "road_hits", "poi_hits", "both_hits")],
                     fresh.cast("long").alias("fresh_lookups"), F.col("cache_entries").cast("long"),
                     F.col("skipped_rows").cast("long"))


# ---- hotspots -------------------------------------------------------------------------

def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    return _once(spark, root, "hourly", lambda: materialize(
        TR.hourly_trends(P.parking(spark, root), P.labelled_cells(spark, root), P.top_hotspots(spark, root)),
        "hourly"))


def build_hourly_trends(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table, also written as CSV with a header."""
    return files.read_hourly(spark, _once(spark, root, "hourly_csv", lambda: _write_hourly(spark, root)))


def build_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The main batch job: hotspot table (CSV, TDI order), upserted cache, hourly table."""
    def build():
        out = output_root(spark, root)
        funnel = FD.ingest_funnel(P.violations(spark, root)).first()
        print(f"rows read {funnel['rows_read']}, in the box {funnel['rows_in_box']}, "
              f"parking in the box {funnel['parking_in_box']}")
        write_hotspots(P.hotspots(spark, root), f"{out}/hotspots_csv")
        upsert_context_cache(spark, root)
        build_hourly_trends(spark, root)
        return f"{out}/hotspots_csv"
    path = _once(spark, root, "hotspots_csv", build)
    return files.read_hotspots(spark, path).select(*HOTSPOT_COLUMNS)


def scored_hotspots(spark: SparkSession, root: str, aliases: DataFrame | None = None) -> DataFrame:
    """Hotspots with context, road factors, multiplier, TDI and display name; ``aliases``
    (``cluster_id, alias``) go before display names here and in every job that takes them."""
    return RP.with_aliases(P.scored_hotspots(spark, root), aliases)


def junction_aliases(spark: SparkSession, root: str) -> DataFrame:
    """An alias list from the tickets themselves: the junction that officers name most often."""
    return TR.junction_aliases(P.parking(spark, root), P.labelled_cells(spark, root), P.top_hotspots(spark, root))


def rank_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return RP.rank_hotspots(scored_hotspots(spark, root))


def biggest_climber(spark: SparkSession, root: str) -> DataFrame:
    return RP.biggest_climber(RP.rank_hotspots(scored_hotspots(spark, root)))


def offence_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return RP.offence_breakdown(scored_hotspots(spark, root))


def hotspot_names(spark: SparkSession, root: str) -> DataFrame:
    return RP.hotspot_names(scored_hotspots(spark, root))


def hotspot_road_class_mix(spark: SparkSession, root: str) -> DataFrame:
    return RP.road_class_mix(scored_hotspots(spark, root))


def nearest_depot(spark: SparkSession, root: str) -> DataFrame:
    return RP.nearest_depot(scored_hotspots(spark, root), tables.read_depots(spark, root))


def validate_index(spark: SparkSession, root: str) -> DataFrame:
    return RP.validate_index(tables.read_speed_surveys(spark, root))


def tdi_speed_bands(spark: SparkSession, root: str) -> DataFrame:
    return RP.tdi_speed_bands(tables.read_speed_surveys(spark, root))


def survey_hotspot_match(spark: SparkSession, root: str) -> DataFrame:
    """Speed surveys matched to hotspots by position, with the speed drop that the index expects."""
    matched = materialize(RP.match_surveys(tables.read_speed_surveys(spark, root), scored_hotspots(spark, root)), "matched-surveys")
    fitted, line = RP.fit_surveys(matched)
    print(f"matched surveys {line['n']}, R squared {line['r2']}, Pearson r {line['pearson_r']}")
    return fitted


# ---- impact ---------------------------------------------------------------------------

def fallback_forecast(spark: SparkSession, root: str) -> DataFrame:
    return I.fallback_forecast(scored_hotspots(spark, root))


def bpr_delay(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    return I.bpr_delay(s, I.fallback_forecast(s))


def hotspot_map_layer(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    return I.map_layer(s, I.bpr_delay(s, I.fallback_forecast(s)))


def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    return I.network_kpis(s, I.fallback_forecast(s))


def clearance_savings(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    return I.clearance_savings(s, I.fallback_forecast(s))


def towing_workload(spark: SparkSession, root: str) -> DataFrame:
    return I.towing_workload(scored_hotspots(spark, root))


def clearance_curve(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    return I.clearance_curve(s, I.fallback_forecast(s))


# ---- dispatch -------------------------------------------------------------------------

def _requests(spark, root):
    return tables.read_dispatch_requests(spark, root), tables.read_depots(spark, root)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request checks; invalid requests are also written to a quarantine."""
    req, dep = _requests(spark, root)
    checked = D.check_requests(req, dep)

    def build():
        path = f"{output_root(spark, root)}/requests_quarantine"
        checked.where(~F.col("valid")).write.mode("errorifexists").parquet(path)
        return path
    _once(spark, root, "requests_quarantine", build)
    return checked.select("request_id", "valid", "reasons")


def request_clearance_savings(spark: SparkSession, root: str) -> DataFrame:
    req, dep = _requests(spark, root)
    s = scored_hotspots(spark, root)
    return D.request_clearance_savings(D.valid_requests(req, dep), I.clearance_savings(s, I.fallback_forecast(s)),
                                       I.towing_workload(s))


def _legs(spark, root, aliases):
    req, dep = _requests(spark, root)
    return D.route_legs(D.valid_requests(req, dep), dep, scored_hotspots(spark, root, aliases))


def plan_routes(spark: SparkSession, root: str, aliases: DataFrame | None = None) -> DataFrame:
    return D.plan_routes(_legs(spark, root, aliases))


def route_itinerary(spark: SparkSession, root: str, aliases: DataFrame | None = None) -> DataFrame:
    return D.route_itinerary(_legs(spark, root, aliases))


# ---- forecaster -----------------------------------------------------------------------

def _models(spark: SparkSession, root: str):
    """Train the hold-out and served forests once; save the served one."""
    def build():
        out = output_root(spark, root)
        hourly = build_hourly_trends(spark, root)
        # the two forests are independent; fitting them side by side overlaps one fit's
        # driver-side split search with the other's distributed passes
        with ThreadPoolExecutor(max_workers=2) as pool:
            served_fit = pool.submit(M.fit, M.training_rows(hourly), config.SERVED_DEPTH)
            holdout_model, metrics, _ = M.train_and_evaluate(hourly)
            served = served_fit.result()
        metrics = materialize(metrics, "forecast-metrics")
        m = metrics.first()
        print(f"hold-out mae {m['mae']:.4f}, rmse {m['rmse']:.4f}, r2 {m['r2']:.4f}")
        M.save_forecaster(holdout_model, f"{out}/forecaster_holdout")
        M.save_forecaster(served, f"{out}/forecaster")
        return {"metrics": metrics, "holdout": f"{out}/forecaster_holdout", "served": f"{out}/forecaster"}
    return _once(spark, root, "models", build)


def _write_hourly(spark, root):
    path = f"{output_root(spark, root)}/hourly_csv"
    files.write_csv_table(hourly_table(spark, root), path)
    return path


def served_model_path(spark: SparkSession, root: str) -> str:
    return _models(spark, root)["served"]


def served_model(spark: SparkSession, root: str):
    """The saved served forecaster, loaded once per application."""
    path = served_model_path(spark, root)
    return memo(spark, f"served_model@{path}", lambda: M.load_forecaster(path))


def train_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root)["metrics"]


def calendar_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for every hotspot in every month, weekday and hour, scored once.

    Scoring costs mostly the broadcast of the forest, whatever the row count, so the whole
    calendar is scored in one pass and every forecast job reads this table.
    """
    return _once(spark, root, "calendar_forecasts", lambda: materialize(
        M.forecast_slots(served_model(spark, root), P.top_hotspots(spark, root), months=tuple(range(1, 13))),
        "forecasts"))


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for every hotspot and planning slot (the months with ticket history)."""
    return calendar_forecasts(spark, root).where(F.col("month").isin(*config.SLOT_MONTHS))


def forecast_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return forecast_table(spark, root)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the hold-out forecaster on months that it has not seen."""
    return M.backtest(hourly_table(spark, root))


def named_hotspot_forecast(spark: SparkSession, root: str, aliases: DataFrame | None = None) -> DataFrame:
    """Forecasts by the name officers use: an alias, or else the display name.

    Without an alias list, the junctions named on the tickets serve as one.
    """
    named = scored_hotspots(spark, root, junction_aliases(spark, root) if aliases is None else aliases)
    return RP.forecasts_by_name(forecast_table(spark, root), named)


def tow_allocation(spark: SparkSession, root: str, tows: int = 20) -> DataFrame:
    """How many of each slot's tows go to which hotspot, to save the most delay."""
    return towing.allocate_tows(forecast_table(spark, root), scored_hotspots(spark, root), tows)


def _slot_delays(spark, root):
    s = scored_hotspots(spark, root)
    f = forecast_table(spark, root)
    df = s.select("cluster_id", "display_name", "tdi", "two_wheeler_pct", "poi_details", "lanes_num",
                  "vehicles_per_lane", "speed_kmh").join(f, "cluster_id")
    return I.with_delay(df)


def recommend_dispatch(spark: SparkSession, root: str) -> DataFrame:
    df = _slot_delays(spark, root)
    best = df.groupBy("month", "day_of_week", "hour").agg(F.min_by(
        F.struct("cluster_id", "display_name", "predicted_count", "delay_vh", "two_wheeler_pct"),
        F.struct(-F.col("delay_vh"), F.col("cluster_id"))).alias("b"))
    return best.select("month", "day_of_week", "hour", "b.cluster_id", "b.display_name", "b.predicted_count",
                       "b.delay_vh", cost_inr("b.delay_vh").alias("loss_inr"), "b.two_wheeler_pct",
                       enforcement_unit("b.two_wheeler_pct").alias("unit"))


def patrol_schedule(spark: SparkSession, root: str, k: int = 3, aliases: DataFrame | None = None) -> DataFrame:
    s = scored_hotspots(spark, root, aliases)
    f = forecast_table(spark, root)
    totals = f.groupBy("month", "day_of_week", "hour").agg(F.sum("predicted_count").alias("slot_total"))
    top = RP.top_by_tdi(s, k).select(F.col("tdi_rank").alias("rank"), "cluster_id", "display_name", "tdi",
                                     "two_wheeler_pct", "poi_details")
    team = enforcement_unit("two_wheeler_pct", wheel_lock=config.TEAM_WHEEL_LOCK, tow=config.TEAM_TOW)
    return (f.join(F.broadcast(top), "cluster_id").join(totals, ["month", "day_of_week", "hour"])
            .select("month", "day_of_week", "hour", F.col("rank").cast("int"), "cluster_id", "display_name", "tdi",
                    "two_wheeler_pct", "poi_details", team.alias("team"), "predicted_count", "slot_total"))


def rank_by_forecast(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Hotspots of every slot by falling forecast; with ``name`` only the hotspot shown under it."""
    s = scored_hotspots(spark, root)
    f = forecast_table(spark, root)
    w = Window.partitionBy("month", "day_of_week", "hour").orderBy(F.desc("predicted_count"), F.desc("tdi"),
                                                                  F.asc("cluster_id"))
    ranked = (f.join(s.select("cluster_id", "display_name", "tdi"), "cluster_id")
              .select("month", "day_of_week", "hour", "cluster_id", "display_name", "predicted_count",
                      F.row_number().over(w).cast("int").alias("forecast_rank")))
    return ranked if name is None else RP.forecast_for_name(ranked, s, name).select(ranked.columns)


def day_profile(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Hour-by-hour forecasts at the ``k`` most disruptive hotspots for every month and weekday."""
    top = RP.top_by_tdi(scored_hotspots(spark, root), k).select("cluster_id")
    return (forecast_table(spark, root).join(F.broadcast(top), "cluster_id")
            .select("cluster_id", "month", "day_of_week", "hour", "predicted_count"))


def surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    model = served_model(spark, root)
    hourly = hourly_table(spark, root)
    scored = M.score_rows(model, hourly)
    ratio = F.col("violation_count") / F.col("predicted_count")
    return (scored.where((F.col("violation_count") >= 2 * F.col("predicted_count"))
                         & (F.col("violation_count") - F.col("predicted_count") >= 5))
            .select("cluster_id", "date", "hour", "violation_count", "predicted_count", ratio.alias("ratio")))


def forecast_accuracy_by_hotspot(spark: SparkSession, root: str) -> DataFrame:
    model = M.load_forecaster(_models(spark, root)["holdout"])
    rows = M.training_rows(hourly_table(spark, root)).withColumn("holdout", M.is_holdout())
    test = model.transform(M.spread(rows.where("holdout")))
    err = F.col("prediction") - F.col("label")
    agg = test.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(err)).alias("mae"),
                                         F.avg(err).alias("bias"), F.avg("label").alias("mean_label"))
    ids = hourly_table(spark, root).select("cluster_id").distinct()
    return (ids.join(agg, "cluster_id", "left")
            .select("cluster_id", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                    "mae", "bias", "mean_label"))


def forecast_clearance_scenarios(spark: SparkSession, root: str) -> DataFrame:
    s = scored_hotspots(spark, root)
    f = forecast_table(spark, root)
    out = I.clearance_savings(s, f, by=("month", "day_of_week", "hour"))
    return out.drop("saved_minutes")


# ---- time profiles --------------------------------------------------------------------

def monthly_hotspot_trend(spark: SparkSession, root: str) -> DataFrame:
    return TR.monthly_trend(hourly_table(spark, root), P.top_hotspots(spark, root))


def weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    return TR.weekly_profile(hourly_table(spark, root), P.top_hotspots(spark, root))


def peak_hour_by_hotspot(spark: SparkSession, root: str) -> DataFrame:
    return TR.peak_hours(hourly_table(spark, root), P.top_hotspots(spark, root))


def approx_hourly_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return TR.hourly_quantiles(hourly_table(spark, root))
