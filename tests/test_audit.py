"""Ticket versions and suspect plates. All tickets here are made up for the test."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.plans import audit
from trafficlens.plans.feed import FEED_COLUMNS, current_records, repeat_offenders
from trafficlens.sources.tables import VIOLATIONS_SCHEMA


def tickets(spark, *rows):
    at = lambda h: None if h is None else datetime(2024, 3, 1, h, tzinfo=timezone.utc)
    filled = [{**dict.fromkeys(FEED_COLUMNS), **r, "received_at": at(r.get("received_at"))} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) for r in filled], VIOLATIONS_SCHEMA)


def test_versions_open_only_when_something_changes(spark):
    feed = tickets(spark, *[dict(id=1, received_at=h, violation_type=v, location=p) for h, v, p in [
        (3, "B", None), (1, "A", "x"), (1, "A", "x"), (2, "A", "x"), (4, "B", None), (5, "A", "x"), (5, "C", "x")]],
        dict(id=2, violation_type="D"), dict(id=2, received_at=6, violation_type="E"), dict(received_at=1, violation_type="no id"))
    got = audit.ticket_history(feed).orderBy("id", "version").select(
        "id", "version", F.hour("valid_from"), F.hour("valid_to"), "changed", "violation_type").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 1, 3, [], "A"), (1, 2, 3, 5, ["location", "violation_type"], "B"), (1, 3, 5, None, ["location", "violation_type"], "A"),
        (2, 1, None, 6, [], "D"), (2, 2, 6, None, ["violation_type"], "E")]
    assert audit.ticket_history(feed.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9, 1.0])
def test_history_reproduces_the_records_of_any_time(spark, data_dir, share):
    feed = spark.read.parquet(f"{data_dir}/odd/violations.parquet")
    t = feed.agg(F.percentile_approx("received_at", share)).first()[0]
    then = audit.ticket_history(feed).where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    columns = [c for c in FEED_COLUMNS if c != "received_at"]
    expected = current_records(feed.where(F.col("received_at") <= t)).select(columns)
    got = then.select(columns)
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_plates_too_far_apart_for_the_time_between(spark):
    def at(i, time, lat, token="t", **more):
        return dict(id=i, created_datetime=f"2024-03-{time}", latitude=lat, longitude=77.5, vehicle_token=token, received_at=1, **more)
    feed = tickets(spark,
                   at(1, "01T10:00:00", 12.90), at(2, "01T10:01:00", 12.95),        # 5.6 km in a minute
                   at(3, "01T23:59:30", 12.95), at(4, "02T00:00:30", 12.90),        # the same over midnight
                   at(5, "09T08:00:00", 12.90), at(6, "09T08:00:00", 12.92),        # two places at once, a week later
                   at(7, "09T08:00:01", 12.921),                                    # fast, but next door
                   at(8, "09T12:00:00", 13.05),                                     # far, but hours later
                   at(9, "09T12:00:01", 14.00), at(10, "NA", 12.90),                # outside the city, and no time
                   at(11, "09T12:00:01", 12.90, None), at(12, "09T12:00:01", 12.90, "u"))
    got = {(r.id, r.next_id): (round(r.distance_m), r.speed_kmh and round(r.speed_kmh)) for r in audit.suspect_plates(feed).collect()}
    assert got == {(1, 2): (5560, 334), (3, 4): (5560, 334), (5, 6): (2224, None)}


def test_plates_equal_a_plain_walk_over_each_vehicle(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.01/violations.parquet")
    # few tokens, so that each vehicle has many tickets
    feed = feed.withColumn("vehicle_token", F.substring("vehicle_token", 1, 1))
    got = {(r.id, r.next_id) for r in audit.suspect_plates(feed).collect()}
    rows = (current_records(feed).where("vehicle_token is not null and latitude between 12.8 and 13.1 and longitude between 77.4 and 77.8")
            .select("vehicle_token", audit.T.written_time().alias("time"), "id", "latitude", "longitude").where("time is not null").toPandas()
            .sort_values(["vehicle_token", "time", "id"]))
    a, b = rows.iloc[:-1], rows.iloc[1:]
    la, lb, oa, ob = (np.radians(x.to_numpy()) for x in (a.latitude, b.latitude, a.longitude, b.longitude))
    away = 2 * 6371008.8 * np.arcsin(np.sqrt(np.sin((lb - la) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((ob - oa) / 2) ** 2))
    seconds = (b.time.to_numpy() - a.time.to_numpy()) / np.timedelta64(1, "s")
    bad = (a.vehicle_token.to_numpy() == b.vehicle_token.to_numpy()) & (away > 1000) & (away * 3.6 > 100 * seconds)
    assert got == set(zip(a.id.to_numpy()[bad].tolist(), b.id.to_numpy()[bad].tolist())) and len(got) > 100


def test_only_the_worst_offenders_are_worked_out_in_full(spark, capsys):
    """Made-up vehicles: ``a`` and ``c`` have two tickets each, ``b`` one and ``d`` one without a number."""
    rows = [("a", 1, "PARKING", " north", 1), ("a", 1, "HELMET", "North", 9), ("a", 2, "HELMET", None, 3), ("b", 3, "PARKING", "x", 1),
            ("c", 4, "no parking", "x", 5), ("c", 5, "PARKING", "y", 4), ("c", None, "PARKING", "z", 2), ("d", None, "PARKING", "x", 1), (None, 6, "PARKING", "x", 1)]
    feed = spark.createDataFrame(rows, "vehicle_token string, id long, violation_type string, police_station string, s long").selectExpr(
        "*", "timestamp_seconds(s) as received_at")
    full = lambda k: [(r.vehicle_token, r["rank"], r.tickets, r.parking_tickets, r.stations, r.first_seen.second, r.last_seen.second)
                      for r in repeat_offenders(feed, k).orderBy("rank").collect()]
    assert full(2) == [("a", 1, 2, 1, 1, 1, 9), ("c", 2, 2, 2, 3, 2, 5)]
    assert full(9)[2:] == [("b", 3, 1, 1, 1, 1, 1), ("d", 4, 0, 0, 1, 1, 1)]
    repeat_offenders(feed, 2).explain()
    plan = capsys.readouterr().out
    # rows are multiplied for several distinct counts only above the choice of vehicles
    assert 0 <= plan.index("Expand") < plan.index("TakeOrderedAndProject")
