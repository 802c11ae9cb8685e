"""Audits of the ticket feed: every version of a ticket, and plates seen in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import tickets as T
from trafficlens.functions.geo import haversine_m
from trafficlens.plans.feed import FEED_COLUMNS, current_records, winner_order

VERSION_COLUMNS = [c for c in FEED_COLUMNS if c not in ("id", "received_at")]


def ticket_history(feed: DataFrame) -> DataFrame:
    """Every version of each ticket with the time from which and until which it was the current one.

    Of rows received at the same instant only the one that becomes the current record counts, and a
    row that repeats the version before it opens no new one. Rows without an id are left out; a row
    without a time of receipt comes before all others. Copies are combined before the first shuffle, so
    a ticket sent a million times at one instant is one row by the time its versions are ordered.
    """
    sent = feed.where("id is not null").groupBy("id", "received_at").agg(F.min(winner_order()).alias("w"))
    sent = sent.select("id", "received_at", F.struct(*[F.col(f"w.v_{c}").alias(c) for c in VERSION_COLUMNS]).alias("now"))
    by_receipt = Window.partitionBy("id").orderBy("received_at")
    before = sent.withColumn("before", F.lag("now").over(by_receipt))
    differs = F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSION_COLUMNS])
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    versions = before.withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
    return versions.select("id", F.row_number().over(by_receipt).cast("int").alias("version"), F.col("received_at").alias("valid_from"),
                           F.lead("received_at").over(by_receipt).alias("valid_to"), "changed", "now.*")


def suspect_plates(feed: DataFrame, min_distance_m: float = 1000.0, max_speed_kmh: float = 100.0) -> DataFrame:
    """Consecutive tickets of one vehicle that are too far apart for the time between them.

    Tickets are ordered within a vehicle's days; the last ticket of a day is followed by the first of
    the vehicle's next day. So a token that stands for many vehicles is spread over as many tasks as it
    has days.
    """
    seen = (current_records(feed).where(F.col("vehicle_token").isNotNull() & T.box_predicate())
            .select("vehicle_token", "id", T.written_time().alias("time"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
            .where("time is not null").withColumn("day", F.to_date("time")))
    ticket = F.struct("time", "id", "lat", "lon")
    followed = seen.withColumn("next", F.lead(ticket).over(Window.partitionBy("vehicle_token", "day").orderBy("time", "id")))
    firsts = seen.groupBy("vehicle_token", "day").agg(F.min(ticket).alias("first"))
    later = firsts.select("vehicle_token", "day", F.lead("first").over(Window.partitionBy("vehicle_token").orderBy("day")).alias("later"))
    pairs = (followed.join(later, ["vehicle_token", "day"]).withColumn("next", F.coalesce("next", "later")).where("next is not null")
             .withColumn("distance_m", haversine_m("lat", "lon", "next.lat", "next.lon")))
    seconds = F.unix_seconds(T.local_instant("next.time")) - F.unix_seconds(T.local_instant("time"))
    speed = F.when(seconds > 0, F.col("distance_m") / seconds * 3.6)
    return (pairs.withColumn("speed_kmh", speed)
            .where((F.col("distance_m") > min_distance_m) & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > max_speed_kmh)))
            .select("vehicle_token", "id", F.col("next.id").alias("next_id"), "time", F.col("next.time").alias("next_time"),
                    "distance_m", "speed_kmh"))
