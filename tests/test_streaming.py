"""Streaming jobs: same final table for any batching, stop and restart."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from trafficlens.functions.tickets import written_time
from trafficlens.plans import feed as FD
from trafficlens.plans import jobs
from trafficlens.sources import runs
from trafficlens.streaming import feed as S


def split_feed(spark, data_dir, folder, parts):
    """Write the small feed as several files ordered by receipt, the stream's arrival order."""
    v = spark.read.parquet(f"{data_dir}/odd/violations.parquet")
    ranked = v.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/feed/part={p:03d}")
    return v


def test_current_records_survive_restart(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    v = split_feed(spark, data_dir, src, 6)
    out, side, ckpt = f"{work}/table", f"{work}/side", f"{work}/ckpt"
    # first run sees only the first three files, then the job stops
    first = f"{work}/first"
    for p in range(1, 4):
        spark.read.parquet(f"{src}/feed/part={p:03d}").write.parquet(f"{first}/part={p:03d}")
    S.run_current_records(spark, first, out, side, ckpt, max_files_per_trigger=1, part_ids=1000)
    # restart from the same checkpoint on the full feed, one file per batch, then again
    for p in range(4, 7):
        spark.read.parquet(f"{src}/feed/part={p:03d}").write.parquet(f"{first}/part={p:03d}")
    S.run_current_records(spark, first, out, side, ckpt, max_files_per_trigger=1, part_ids=1000)
    S.run_current_records(spark, first, out, side, ckpt, max_files_per_trigger=2, part_ids=1000)
    got = S.read_current_records(spark, out)
    exp = FD.current_records(v)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert spark.read.parquet(side).count() == v.where(F.col("id").isNull()).count()


def test_counts_do_not_depend_on_batching(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_feed(spark, data_dir, work, 4)
    a = f"{work}/a"
    S.run_hourly_cell_counts(spark, f"{work}/feed", f"{a}/t", f"{a}/s", f"{a}/c", max_files_per_trigger=1)
    b = f"{work}/b"
    S.run_hourly_cell_counts(spark, f"{work}/feed", f"{b}/t", f"{b}/s", f"{b}/c")
    ta, tb = S.read_hourly_cell_counts(spark, f"{a}/t"), S.read_hourly_cell_counts(spark, f"{b}/t")
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0
    c = f"{work}/c"
    S.run_station_daily_counts(spark, f"{work}/feed", f"{c}/t", f"{c}/s", f"{c}/c", max_files_per_trigger=1)
    d = f"{work}/d"
    S.run_station_daily_counts(spark, f"{work}/feed", f"{d}/t", f"{d}/s", f"{d}/c")
    sc, sd = S.read_station_daily_counts(spark, f"{c}/t"), S.read_station_daily_counts(spark, f"{d}/t")
    assert sc.exceptAll(sd).count() == 0 and sd.exceptAll(sc).count() == 0
    total = sc.agg(F.sum("tickets")).first()[0] + spark.read.parquet(f"{c}/s").count()
    timed = spark.read.parquet(f"{data_dir}/odd/violations.parquet").where(
        written_time("created_datetime").isNotNull()).count()
    assert total == timed


def test_jobs_read_a_folder_of_files_and_what_is_added_to_it(spark, data_dir, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/violations.parquet")
    whole = {job: job(spark, f"{data_dir}/sf0.001").count() for job in
             (S.stream_ingest_violations, S.stream_hourly_cell_counts, S.stream_station_daily_counts)}
    early = F.xxhash64("id") % 2 == 0
    feed.where(early).repartition(3).write.parquet(f"{tmp_path}/violations.parquet")
    assert 0 < S.stream_ingest_violations(spark, str(tmp_path)).count() < whole[S.stream_ingest_violations]
    feed.where(~F.coalesce(early, F.lit(False))).repartition(2).write.mode("append").parquet(f"{tmp_path}/violations.parquet")
    assert {job: job(spark, str(tmp_path)).count() for job in whole} == whole
    assert jobs.dedupe_violations(spark, str(tmp_path)).count() == whole[S.stream_ingest_violations]


def test_a_replayed_batch_counts_once_and_leaves_other_days_alone(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "station string, date date, tickets long"
    def add(batch, *rows):
        counts = spark.createDataFrame(rows, "station string, date string, tickets long").withColumn("date", F.to_date("date"))
        runs.add_counts(counts, table, F.col("date"), ["station", "date"], schema, batch)
    add("0", ("A", "2024-01-01", 2), (None, "2024-01-02", 1))
    first = set(runs.read(spark, table, schema).inputFiles())
    add("1", (None, "2024-01-02", 4), ("B", "2024-01-02", 3))
    add("1", (None, "2024-01-02", 4), ("B", "2024-01-02", 3))
    rows = runs.read(spark, table, schema)
    assert {(r.station, str(r.date), r.tickets) for r in rows.collect()} == {("A", "2024-01-01", 2), (None, "2024-01-02", 5), ("B", "2024-01-02", 3)}
    assert {f for f in rows.inputFiles() if "2024-01-01" in f} == {f for f in first if "2024-01-01" in f} != set()
