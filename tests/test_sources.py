"""Round trips of the hand-over tables and the raw CSV reader, on built rows."""

import datetime
import tempfile

import pytest

from trafficlens.plans.hotspots import HOTSPOT_COLUMNS, write_hotspots
from trafficlens.sources import files
from trafficlens.sources.tables import read_violations_csv


def test_hotspot_csv_round_trip_keeps_tdi_order(spark):
    rows = [(i, 12.9 + i / 1000, 77.5, 100 - i, 1, 0, 0, 0, 1.0, "primary;secondary", 'Road "A", east' if i == 2 else None,
             "3;2", "30 mph", 2, "X (school), Y (mall)", 3.0, float(i * 7 % 5)) for i in range(6)]
    df = spark.createDataFrame(rows, files.HOTSPOTS_SCHEMA)
    path = tempfile.mkdtemp(prefix="hot-") + "/h"
    write_hotspots(df, path)
    back = files.read_hotspots(spark, path)
    assert back.columns == HOTSPOT_COLUMNS
    got = [tuple(r) for r in back.collect()]
    exp = sorted([tuple(r) for r in df.collect()], key=lambda r: (-r[-1], r[0]))
    assert got == exp


def test_hourly_csv_round_trip(spark):
    rows = [(1, datetime.date(2024, 1, 1), 1, 0, 23, 5, 12.9, 77.5), (2, datetime.date(2024, 5, 31), 5, 4, 0, 1, 13.0, 77.6)]
    df = spark.createDataFrame(rows, files.HOURLY_SCHEMA)
    path = tempfile.mkdtemp(prefix="hourly-") + "/h"
    files.write_csv_table(df, path)
    assert sorted(tuple(r) for r in files.read_hourly(spark, path).collect()) == sorted(rows)


def test_missing_table_is_an_error(spark):
    with pytest.raises(files.MissingTableError):
        files.read_hourly(spark, tempfile.mkdtemp(prefix="none-") + "/absent")


def test_raw_csv_binds_by_name(spark):
    # made-up ticket rows for the test, with reordered and extra columns and a bad number
    text = ("vehicle_type,id,latitude,longitude,violation_type,created_datetime,extra\n"
            "SCOOTER,1,12.9,77.5,\"NO PARKING, HELMET\",2024-01-01T10:00:00,x\n"
            "CAR,abc,13.0,77.6,WRONG PARKING,NA,y\n")
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/t.csv", "w") as fh:
        fh.write(text)
    rows = read_violations_csv(spark, folder).orderBy("latitude").collect()
    assert (rows[0].id, rows[0].violation_type, rows[0].vehicle_type, rows[0].latitude) == (1, "NO PARKING, HELMET", "SCOOTER", 12.9)
    assert rows[1].id is None and rows[1].received_at is None and rows[1].created_datetime == "NA"


def test_command_line_lists_jobs(capsys):
    from trafficlens.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"build_hotspots", "plan_routes", "dispatch_cards", "stream_ingest_violations"} <= set(jobs)
    assert "output_root" not in jobs
    main(["--list"])
    assert "build_hotspots" in capsys.readouterr().out.split()


def test_ingest_splits_clean_and_quarantine(spark):
    import os

    from trafficlens.plans import feed as FD
    from trafficlens.sources.tables import VIOLATIONS_SCHEMA
    # made-up ticket rows for the test: in the box, on its edge, outside, and without coordinates
    received = datetime.datetime(2024, 1, 2, 0, 0)
    base = [None, None, None, None, "x", "WRONG PARKING", "SCOOTER", "t", "PS", "J", "D", received]
    rows = []
    for i, (lat, lon, written) in enumerate([(12.9, 77.5, "2024-01-01T10:00:00"), (13.1, 77.8, "2024-02-01 10:00:00"),
                                             (13.2, 77.5, "2024-01-01T10:00:00"), (None, 77.5, "NA"),
                                             (12.9, 77.5, "bad")]):
        r = list(base)
        r[0], r[1], r[2], r[3] = i, written, lat, lon
        rows.append(tuple(r))
    v = spark.createDataFrame(rows, VIOLATIONS_SCHEMA)
    classified = FD.classify(v)
    clean = FD.clean_tickets(classified)
    quarantine = {r.id: r.reason for r in FD.quarantined_tickets(classified).collect()}
    assert sorted(r.id for r in clean.collect()) == [0, 1, 4]
    assert quarantine == {2: "outside_box", 3: "null_coordinate"}
    assert clean.where("id = 0").first().is_parking and clean.where("id = 0").first().is_two_wheeler
    path = tempfile.mkdtemp(prefix="clean-") + "/t"
    FD.write_clean_tickets(clean, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("event_month="))
    assert parts == ["event_month=2024-01", "event_month=2024-02", "event_month=__HIVE_DEFAULT_PARTITION__"]
