"""Jobs over the raw ticket feed: ingestion, current records, data quality and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import tickets as T
from trafficlens.functions.roads import strip_ws
from trafficlens.sources.tables import VIOLATIONS_SCHEMA

FEED_COLUMNS = VIOLATIONS_SCHEMA.fieldNames()


def ingest_funnel(violations: DataFrame, box=config.CITY_BOX) -> DataFrame:
    """Rows read, rows in the box, parking rows in the box, as one row."""
    inside = T.in_box("latitude", "longitude", box)
    return violations.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(inside).alias("rows_in_box"),
                          F.count_if(inside & T.is_parking("violation_type")).alias("parking_in_box"))


CLEAN_COLUMNS = ["id", "latitude", "longitude", "violation_type", "vehicle_type", "police_station",
                 "received_at", "is_parking", "is_helmet", "is_one_way", "is_plate", "is_two_wheeler",
                 "event_time", "lat_cell", "lon_cell"]


def classify(violations: DataFrame) -> DataFrame:
    """Every row with offence flags, written time, grid cell and a quarantine reason."""
    flags = T.offence_flags("violation_type")
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("null_coordinate"))
              .when(~T.in_box("latitude", "longitude"), F.lit("outside_box")))
    return violations.select(
        *FEED_COLUMNS, *[flags[k].alias(k) for k in ("is_parking", "is_helmet", "is_one_way", "is_plate")],
        T.is_two_wheeler("vehicle_type").alias("is_two_wheeler"),
        T.written_time("created_datetime").alias("event_time"),
        T.grid_cell("latitude").alias("lat_cell"), T.grid_cell("longitude").alias("lon_cell"),
        reason.alias("reason"))


def clean_tickets(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_tickets(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def write_clean_tickets(clean: DataFrame, path: str) -> None:
    """Write the clean ticket table partitioned by month of written time."""
    (clean.withColumn("event_month", F.date_format("event_time", "yyyy-MM"))
     .write.mode("errorifexists").partitionBy("event_month").parquet(path))


TIE_BREAK_COLUMNS = ["violation_type", "created_datetime", "location"] + [
    c for c in FEED_COLUMNS if c not in ("received_at", "violation_type", "created_datetime", "location")]


def winner_order():
    """Sort key of the current record: latest receipt (none at all comes last), then smaller offence text,
    written time and address, then the remaining columns in table order, each with nulls
    last, so that every pair of distinct rows is ordered."""
    parts = [F.col("received_at").isNull().alias("undated"), (-F.unix_micros("received_at")).alias("k0")]
    for c in TIE_BREAK_COLUMNS:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    return F.struct(*parts)


def current_records(feed: DataFrame) -> DataFrame:
    """One row per non-null id: its winning version, all columns unchanged.

    A grouped minimum keeps one candidate per id and task before the shuffle, so repeated
    and re-sent rows are combined map-side. The sort key holds every column, so rows travel
    once. The rule is idempotent and order-free, so merging batches in any split and order
    gives the same table.
    """
    win = feed.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(winner_order()).alias("w"))
    return win.select(*[(F.timestamp_micros(-F.col("w.k0")) if c == "received_at" else F.col(f"w.v_{c}")).alias(c)
                        for c in FEED_COLUMNS])


def merge_current(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a current-record table (a newer receipt replaces)."""
    rows = batch.select(*FEED_COLUMNS) if table is None else table.select(*FEED_COLUMNS).unionByName(batch.select(*FEED_COLUMNS))
    return current_records(rows)


def null_id_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("id").isNull()).select(*FEED_COLUMNS).withColumn("reason", F.lit("null_id"))


def exact_duplicates(violations: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copies."""
    return (violations.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).withColumn("copies", F.col("copies").cast("long")))


def data_quality(violations: DataFrame) -> DataFrame:
    """One-row quality summary of the feed.

    Equal rows are counted first, then added up by id, so the feed is read once.
    """
    t = T.written_time("created_datetime")
    lat, lon = F.col("latitude"), F.col("longitude")
    null_coord = lat.isNull() | lon.isNull()
    faults = {
        "null_id": F.col("id").isNull(),
        "null_coordinate": null_coord,
        "outside_box": ~null_coord & ~T.in_box("latitude", "longitude"),
        "zero_point": (lat == 0) & (lon == 0),
        "bad_time": t.isNull(),
        "late_1d": t.isNotNull() & (T.lag_micros("received_at", t) > F.lit(T.DAY_MICROS)),
    }
    versions = violations.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    ids = versions.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("exact_repeats"),
        *[F.sum(F.when(fault, F.col("copies")).otherwise(0)).alias(name) for name, fault in faults.items()])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return ids.agg(total("rows"), total("null_id"),
                   F.count_if(F.col("id").isNotNull() & (F.col("rows") > 1)).cast("long").alias("repeated_ids"),
                   *[total(c) for c in ("exact_repeats", "null_coordinate", "outside_box", "zero_point", "bad_time", "late_1d")])


def _history_month(t):
    return F.when((F.year(t) == config.HISTORY_YEAR) & F.month(t).between(1, 5), F.month(t))


def late_arrivals(violations: DataFrame) -> DataFrame:
    """Records per month written, in lateness bands (upper bounds inclusive)."""
    t = T.written_time("created_datetime")
    df = violations.select(_history_month(t).alias("month"), T.lag_micros("received_at", t).alias("lag"))
    df = df.where(F.col("month").isNotNull())
    lag, h, d = F.col("lag"), T.HOUR_MICROS, T.DAY_MICROS
    agg = df.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(lag < 0).alias("early"),
        F.count_if((lag >= 0) & (lag <= h)).alias("on_time"),
        F.count_if((lag > h) & (lag <= d)).alias("within_1d"),
        F.count_if((lag > d) & (lag <= 7 * d)).alias("within_7d"),
        F.count_if(lag > 7 * d).alias("later"))
    spark = violations.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(5))).alias("month"))
    out = months.join(agg, "month", "left")
    cols = ("tickets", "early", "on_time", "within_1d", "within_7d", "later")
    return out.select(F.col("month").cast("int"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


WS = r"(?U)\s+"


def offence_phrases(violations: DataFrame) -> DataFrame:
    """Normalised offence phrases with the rows containing them and their occurrences."""
    pieces = F.transform(F.split(F.col("violation_type"), ","),
                         lambda p: F.upper(F.regexp_replace(F.regexp_replace(p, r"(?U)^\s+|\s+$", ""), WS, " ")))
    df = violations.where(F.col("violation_type").isNotNull()).select(
        F.filter(pieces, lambda p: p != "").alias("ps"))
    per_row = df.select("ps", F.explode(F.array_distinct("ps")).alias("phrase"))
    per_row = per_row.select("phrase", F.size(F.filter("ps", lambda x: x == F.col("phrase"))).alias("occ"))
    agg = per_row.groupBy("phrase").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                         F.sum("occ").cast("long").alias("pieces"))
    return agg.withColumn("is_parking_phrase", F.col("phrase").contains("PARKING"))


def station_monthly_workload(violations: DataFrame) -> DataFrame:
    """Tickets per station and month of the history period, with shares."""
    t = T.written_time("created_datetime")
    df = violations.select(F.upper(strip_ws(F.col("police_station"))).alias("station"),
                           _history_month(t).alias("month"),
                           T.is_parking("violation_type").alias("p"), T.in_box("latitude", "longitude").alias("b"),
                           T.is_two_wheeler("vehicle_type").alias("w")).where(F.col("month").isNotNull())
    agg = df.groupBy("station", "month").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"), F.count_if("p").cast("long").alias("parking_tickets"),
        F.count_if("b").cast("long").alias("in_box"), F.count_if("w").alias("tw"))
    return agg.select("station", F.col("month").cast("int"), "tickets", "parking_tickets", "in_box",
                      (F.col("tw").cast("double") * 100.0 / F.col("tickets")).alias("two_wheeler_pct"))


def two_wheeler_share_by_hour(violations: DataFrame) -> DataFrame:
    """Share of two-wheelers among timed parking tickets, per hour of day (all 24)."""
    t = T.written_time("created_datetime")
    df = (violations.where(T.box_predicate("latitude", "longitude") & T.is_parking("violation_type"))
          .select(F.hour(t).alias("hour"), T.is_two_wheeler("vehicle_type").alias("w"))
          .where(F.col("hour").isNotNull()))
    agg = df.groupBy("hour").agg(F.count(F.lit(1)).alias("tickets"), F.count_if("w").alias("two_wheelers"))
    spark = violations.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = hours.join(agg, "hour", "left")
    tk = F.coalesce("tickets", F.lit(0)).cast("long")
    tw = F.coalesce("two_wheelers", F.lit(0)).cast("long")
    return out.select(F.col("hour").cast("int"), tk.alias("tickets"), tw.alias("two_wheelers"),
                      F.when(tk > 0, tw.cast("double") / tk * 100.0).alias("share_pct"))


def device_daily_activity(violations: DataFrame) -> DataFrame:
    """Tickets per handheld device and written date: parking count, stations, active hours
    and first and last written time. A device writing for many stations or hours in one day
    points to a shared or faulty device."""
    t = T.written_time("created_datetime")
    df = (violations.where(F.col("device_id").isNotNull())
          .select("device_id", t.alias("t"), T.is_parking("violation_type").alias("p"),
                  F.upper(strip_ws(F.col("police_station"))).alias("station"))
          .where(F.col("t").isNotNull()))
    return df.groupBy("device_id", F.to_date("t").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("tickets"), F.count_if("p").cast("long").alias("parking_tickets"),
        F.count_distinct("station").cast("long").alias("stations"),
        F.count_distinct(F.hour("t")).cast("long").alias("active_hours"),
        F.min("t").alias("first_written"), F.max("t").alias("last_written"))


def repeat_offenders(violations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with most distinct tickets, with parking share and station spread.

    Tickets alone decide who is among them, so all vehicles are ranked on their ids only (a
    distributed sort-and-limit), and the other figures are worked out for the ``k`` vehicles.
    """
    seen = violations.where(F.col("vehicle_token").isNotNull())
    most = (seen.groupBy("vehicle_token").agg(F.count_distinct("id").alias("tickets"))
            .orderBy(F.desc("tickets"), F.asc("vehicle_token")).limit(k))
    df = seen.join(F.broadcast(most), "vehicle_token").select(
        "vehicle_token", "tickets", "id", F.upper(strip_ws(F.col("police_station"))).alias("station"),
        T.is_parking("violation_type").alias("p"), "received_at")
    top = df.groupBy("vehicle_token", "tickets").agg(
        F.count_distinct(F.when(F.col("p"), F.col("id"))).alias("parking_tickets"),
        F.count_distinct("station").alias("stations"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    w = Window.orderBy(F.desc("tickets"), F.asc("vehicle_token"))
    return top.select("vehicle_token", F.row_number().over(w).cast("int").alias("rank"),
                      F.col("tickets").cast("long"), F.col("parking_tickets").cast("long"),
                      F.col("stations").cast("long"), "first_seen", "last_seen")


# ---- reference SQL (DuckDB, over the input tables registered as views) ---------------------

# Written time as a naive timestamp, or NULL when the text is not a readable written time.
_WRITTEN_TIME_SQL = (
    "CASE WHEN regexp_matches(created_datetime, "
    "'^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?$') "
    "THEN try_strptime(substr(created_datetime, 1, 10) || ' ' || substr(created_datetime, 12, 8), "
    "'%Y-%m-%d %H:%M:%S') END")
_IN_BOX_SQL = "coalesce(latitude BETWEEN 12.8 AND 13.1 AND longitude BETWEEN 77.4 AND 77.8, false)"
_PARKING_SQL = "coalesce(contains(upper(violation_type), 'PARKING'), false)"
_TWO_WHEELER_SQL = ("coalesce(contains(upper(vehicle_type), 'SCOOTER') OR contains(upper(vehicle_type), 'MOTOR CYCLE') "
                    "OR contains(upper(vehicle_type), 'MOPED'), false)")
# Microseconds from the written time, read at UTC+05:30, to receipt.
_LAG_SQL = f"(epoch_us(received_at) - (epoch_us({_WRITTEN_TIME_SQL}) - 19800000000))"

INGEST_FUNNEL_SQL = f"""
SELECT count(*) AS rows_read, count_if({_IN_BOX_SQL}) AS rows_in_box,
       count_if({_IN_BOX_SQL} AND {_PARKING_SQL}) AS parking_in_box
FROM violations
"""

DATA_QUALITY_SQL = f"""
WITH base AS (
  SELECT count(*) AS rows, count_if(id IS NULL) AS null_id,
         count_if(latitude IS NULL OR longitude IS NULL) AS null_coordinate,
         count_if(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT {_IN_BOX_SQL}) AS outside_box,
         count_if(latitude = 0 AND longitude = 0) AS zero_point,
         count_if({_WRITTEN_TIME_SQL} IS NULL) AS bad_time,
         count_if({_LAG_SQL} > 86400000000) AS late_1d
  FROM violations),
ids AS (SELECT count(*) AS repeated_ids FROM (SELECT id FROM violations WHERE id IS NOT NULL
        GROUP BY id HAVING count(*) > 1)),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM violations))
SELECT rows, null_id, repeated_ids, rows - distinct_rows AS exact_repeats, null_coordinate,
       outside_box, zero_point, bad_time, late_1d
FROM base, ids, d
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT {_WRITTEN_TIME_SQL} AS wt, {_LAG_SQL} AS lag FROM violations),
m AS (SELECT month(wt) AS month, lag FROM t WHERE year(wt) = 2024 AND month(wt) BETWEEN 1 AND 5)
SELECT g.month, count(lag) AS tickets, count_if(lag < 0) AS early,
       count_if(lag >= 0 AND lag <= 3600000000) AS on_time,
       count_if(lag > 3600000000 AND lag <= 86400000000) AS within_1d,
       count_if(lag > 86400000000 AND lag <= 604800000000) AS within_7d,
       count_if(lag > 604800000000) AS later
FROM range(1, 6) g(month) LEFT JOIN m ON m.month = g.month
GROUP BY g.month
"""

EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM violations GROUP BY ALL HAVING count(*) >= 2
"""

OFFENCE_PHRASES_SQL = """
WITH rows AS (SELECT row_number() OVER () AS r, violation_type FROM violations WHERE violation_type IS NOT NULL),
pieces AS (SELECT r, upper(regexp_replace(trim(p, ' \t\n\r\v\f'), '\\s+', ' ', 'g')) AS phrase
           FROM rows, unnest(string_split(violation_type, ',')) AS u(p))
SELECT phrase, count(DISTINCT r) AS rows, count(*) AS pieces, contains(phrase, 'PARKING') AS is_parking_phrase
FROM pieces WHERE phrase <> '' GROUP BY phrase
"""

STATION_WORKLOAD_SQL = f"""
WITH t AS (SELECT upper(trim(police_station, ' \t\n\r\v\f')) AS station, {_WRITTEN_TIME_SQL} AS wt,
                  {_PARKING_SQL} AS p, {_IN_BOX_SQL} AS b, {_TWO_WHEELER_SQL} AS w FROM violations)
SELECT station, month(wt) AS month, count(*) AS tickets, count_if(p) AS parking_tickets, count_if(b) AS in_box,
       100.0 * count_if(w) / count(*) AS two_wheeler_pct
FROM t WHERE year(wt) = 2024 AND month(wt) BETWEEN 1 AND 5 GROUP BY ALL
"""

TWO_WHEELER_BY_HOUR_SQL = f"""
WITH t AS (SELECT hour({_WRITTEN_TIME_SQL}) AS hour, {_TWO_WHEELER_SQL} AS w FROM violations
           WHERE {_IN_BOX_SQL} AND {_PARKING_SQL})
SELECT g.hour, count(t.hour) AS tickets, count_if(t.w) AS two_wheelers,
       CASE WHEN count(t.hour) > 0 THEN count_if(t.w) * 100.0 / count(t.hour) END AS share_pct
FROM range(0, 24) g(hour) LEFT JOIN t ON t.hour = g.hour GROUP BY g.hour
"""

REPEAT_OFFENDERS_SQL = """
WITH per AS (
  SELECT vehicle_token, count(DISTINCT id) AS tickets,
         count(DISTINCT CASE WHEN coalesce(contains(upper(violation_type), 'PARKING'), false) THEN id END) AS parking_tickets,
         count(DISTINCT upper(trim(police_station, ' \t\n\r\v\f'))) AS stations,
         min(received_at) AS first_seen, max(received_at) AS last_seen
  FROM violations WHERE vehicle_token IS NOT NULL GROUP BY vehicle_token)
SELECT vehicle_token, CAST(row_number() OVER (ORDER BY tickets DESC, vehicle_token) AS INTEGER) AS rank,
       tickets, parking_tickets, stations, first_seen, last_seen
FROM per ORDER BY tickets DESC, vehicle_token LIMIT 100
"""

DEVICE_DAILY_SQL = f"""
WITH t AS (SELECT device_id, {_WRITTEN_TIME_SQL} AS wt, {_PARKING_SQL} AS p,
                  upper(trim(police_station, ' \t\n\r\v\f')) AS station
           FROM violations WHERE device_id IS NOT NULL)
SELECT device_id, CAST(wt AS DATE) AS date, count(*) AS tickets, count_if(p) AS parking_tickets,
       count(DISTINCT station) AS stations, count(DISTINCT hour(wt)) AS active_hours,
       min(wt) AS first_written, max(wt) AS last_written
FROM t WHERE wt IS NOT NULL GROUP BY ALL
"""

CURRENT_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, violation_type ASC NULLS LAST,
                               created_datetime ASC NULLS LAST, location ASC NULLS LAST, id ASC NULLS LAST,
                               latitude ASC NULLS LAST, longitude ASC NULLS LAST, vehicle_type ASC NULLS LAST,
                               vehicle_token ASC NULLS LAST, police_station ASC NULLS LAST,
                               junction_name ASC NULLS LAST, device_id ASC NULLS LAST) AS rn
  FROM violations WHERE id IS NOT NULL) WHERE rn = 1
"""
