"""Streaming jobs over the ticket feed.

Each job reads the feed with ``readStream`` and a declared schema and applies every
micro-batch with ``foreachBatch``. The result is a table of :mod:`trafficlens.sources.runs`: a batch
is merged into the parts that it touches (months, or ranges of ticket numbers), so reading takes one
file set per part however many batches there were. A batch replayed after a crash counts once: counts
remember their batches, and merging current records twice changes nothing. Side tables get a folder
per batch, which a replay overwrites. Together with the checkpointed offsets this gives exactly-once
results across stops and restarts. A table and its checkpoint belong together: start a new table with
a new checkpoint.

Lateness is a per-row rule (receipt more than N hours after the written time), not a watermark, so
batching and arrival order cannot change which rows count.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import tickets as T
from trafficlens.functions.roads import strip_ws
from trafficlens.plans import feed as FD
from trafficlens.session import inputs_state, materialize, memo, run_root
from trafficlens.sources import runs
from trafficlens.sources.tables import VIOLATIONS_SCHEMA


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """The ticket feed as a stream of Parquet files in the folder ``source``; with
    ``file_pattern`` only matching file names are read."""
    reader = spark.readStream.schema(VIOLATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _read_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """The result table; before the first batch it is empty."""
    return runs.read(spark, table, schema) if runs.complete_runs(spark, table) else spark.createDataFrame([], schema)


# ---- current records -------------------------------------------------------------------

#: Ticket numbers in one part of the table. They grow with time, so a batch touches few parts.
PART_IDS = 10_000_000

def run_current_records(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None,
                        part_ids: int = PART_IDS) -> None:
    """Keep the current-record table of the feed up to date from a stream."""
    part = F.floor(F.col("id") / part_ids).cast("string")

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = materialize(FD.current_records(batch).withColumn("part", part), "stream-current")
        before = runs.touched(current, table, VIOLATIONS_SCHEMA)
        merged = current.drop("part") if before is None else FD.current_records(before.unionByName(current.drop("part")))
        runs.replace(merged.withColumn("part", part), table, part="part")
        FD.null_id_rows(batch).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
    _run(feed_stream(spark, source, max_files_per_trigger, file_pattern), apply, checkpoint)


def read_current_records(spark: SparkSession, table: str) -> DataFrame:
    """The current-record table after all applied batches."""
    return _read_table(spark, table, VIOLATIONS_SCHEMA)


# ---- hourly cell counts ----------------------------------------------------------------

CELL_COUNT_SCHEMA = "lat_cell bigint, lon_cell bigint, hour_start timestamp_ntz, count bigint"


def _hour_start(t):
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def run_hourly_cell_counts(spark: SparkSession, source: str, table: str, late_table: str, checkpoint: str,
                           max_late_hours: int = 48, max_files_per_trigger: int | None = None,
                           file_pattern: str | None = None) -> None:
    """Counts of parking tickets per cell and written hour; late rows
    (received more than ``max_late_hours`` after the written time) go to a side table."""
    limit = max_late_hours * T.HOUR_MICROS

    def apply(batch: DataFrame, batch_id: int) -> None:
        t = T.written_time("created_datetime")
        rows = (batch.where(T.box_predicate("latitude", "longitude") & T.is_parking("violation_type"))
                .withColumn("t", t).where(F.col("t").isNotNull())
                .withColumn("late", T.lag_micros("received_at", "t") > F.lit(limit)))
        rows.where("late").select(*FD.FEED_COLUMNS).write.mode("overwrite").parquet(_batch_path(late_table, batch_id))
        counts = (rows.where(~F.col("late"))
                  .groupBy(T.grid_cell("latitude").alias("lat_cell"), T.grid_cell("longitude").alias("lon_cell"),
                           _hour_start(F.col("t")).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("count")))
        runs.add_counts(counts, table, F.date_format("hour_start", "yyyy-MM"), ["lat_cell", "lon_cell", "hour_start"], CELL_COUNT_SCHEMA, str(batch_id))
    _run(feed_stream(spark, source, max_files_per_trigger, file_pattern), apply, checkpoint)


def read_hourly_cell_counts(spark: SparkSession, table: str) -> DataFrame:
    return _read_table(spark, table, CELL_COUNT_SCHEMA)


# ---- station daily counts --------------------------------------------------------------

STATION_COUNT_SCHEMA = "station string, date date, tickets bigint, parking_tickets bigint"


def run_station_daily_counts(spark: SparkSession, source: str, table: str, late_table: str, checkpoint: str,
                             max_late_days: int = 7, max_files_per_trigger: int | None = None,
                             file_pattern: str | None = None) -> None:
    """Counts of all tickets per station and written date; rows received
    more than ``max_late_days`` after the written time go to a side table."""
    limit = max_late_days * T.DAY_MICROS

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("t", T.written_time("created_datetime")).where(F.col("t").isNotNull())
                .withColumn("late", T.lag_micros("received_at", "t") > F.lit(limit)))
        rows.where("late").select(*FD.FEED_COLUMNS).write.mode("overwrite").parquet(_batch_path(late_table, batch_id))
        counts = (rows.where(~F.col("late"))
                  .groupBy(F.upper(strip_ws(F.col("police_station"))).alias("station"), F.to_date("t").alias("date"))
                  .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(T.is_parking("violation_type")).alias("parking_tickets")))
        runs.add_counts(counts, table, F.date_format("date", "yyyy-MM"), ["station", "date"], STATION_COUNT_SCHEMA, str(batch_id))
    _run(feed_stream(spark, source, max_files_per_trigger, file_pattern), apply, checkpoint)


def read_station_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return _read_table(spark, table, STATION_COUNT_SCHEMA)


# ---- jobs over a folder of input tables --------------------------------------------------

def _folders(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    base = f"{run_root(spark)}/stream-{name}-{tag}"
    return {"table": f"{base}/table", "side": f"{base}/side", "checkpoint": f"{base}/checkpoint"}


def _feed(root: str) -> str:
    """The ticket table as a pattern: unlike a plain path it may be one file or a folder of files."""
    return f"{root.rstrip('/')}/violations.parque[t]"


def stream_ingest_violations(spark: SparkSession, root: str) -> DataFrame:
    f = _folders(spark, root, "current")
    memo(spark, f"stream_current@{root}@{inputs_state(spark, root)}", lambda: run_current_records(
        spark, _feed(root), f["table"], f["side"], f["checkpoint"]) or True)
    return read_current_records(spark, f["table"])


def stream_hourly_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    f = _folders(spark, root, "cells")
    memo(spark, f"stream_cells@{root}@{inputs_state(spark, root)}", lambda: run_hourly_cell_counts(
        spark, _feed(root), f["table"], f["side"], f["checkpoint"]) or True)
    return read_hourly_cell_counts(spark, f["table"])


def stream_station_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    f = _folders(spark, root, "stations")
    memo(spark, f"stream_stations@{root}@{inputs_state(spark, root)}", lambda: run_station_daily_counts(
        spark, _feed(root), f["table"], f["side"], f["checkpoint"]) or True)
    return read_station_daily_counts(spark, f["table"])
