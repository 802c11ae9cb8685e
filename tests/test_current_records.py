"""Which version of a ticket is the current one."""

from datetime import datetime

from trafficlens.plans import feed
from trafficlens.sources.tables import VIOLATIONS_SCHEMA


def test_the_latest_receipt_wins_and_undated_rows_never_beat_dated_ones(spark):
    # made-up tickets
    row = lambda i, kind, at: (i, None, 12.9, 77.5, None, kind, None, None, None, None, None, at and datetime(2024, 1, at))
    rows = [row(1, "A", None), row(1, "B", 2), row(1, "C", 5), row(1, "D", 5), row(2, None, None), row(2, "E", None), row(None, "F", 3)]
    table = spark.createDataFrame(rows, VIOLATIONS_SCHEMA)
    got = {r.id: (r.violation_type, r.received_at) for r in feed.current_records(table).collect()}
    assert got == {1: ("C", datetime(2024, 1, 5)), 2: ("E", None)}
    half = feed.merge_current(feed.merge_current(None, table.limit(3)), table)
    assert {r.id: r.violation_type for r in half.collect()} == {1: "C", 2: "E"}
