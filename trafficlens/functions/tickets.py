"""Ticket-level expressions: offence flags, city box, grid cells and written time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import config

# Written time: date, `T` or a space, time, then an optional fraction and zone suffix.
WRITTEN_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: str | Column, phrases: tuple[str, ...]) -> Column:
    """True when the upper-cased text contains one of the phrases; false for null text."""
    upper = F.upper(_col(text))
    hit = reduce(lambda a, b: a | b, [upper.contains(p) for p in phrases])
    return F.coalesce(hit, F.lit(False))


def offence_flag(violation_type: str | Column, flag: str) -> Column:
    return contains_any(violation_type, config.OFFENCE_PHRASES[flag])


def offence_flags(violation_type: str | Column = "violation_type") -> dict[str, Column]:
    """The four offence flags, keyed by column name."""
    return {name: contains_any(violation_type, phrases)
            for name, phrases in config.OFFENCE_PHRASES.items()}


def is_parking(violation_type: str | Column = "violation_type") -> Column:
    return offence_flag(violation_type, "is_parking")


def is_two_wheeler(vehicle_type: str | Column = "vehicle_type") -> Column:
    """Scooter, motor cycle or moped; the single word MOTORCYCLE does not match."""
    return contains_any(vehicle_type, config.TWO_WHEELER_PHRASES)


def in_box(lat: str | Column = "latitude", lon: str | Column = "longitude",
           box: tuple[float, float, float, float] = config.CITY_BOX) -> Column:
    """Both coordinates non-null and inside the box, edges included."""
    lat_c, lon_c = _col(lat), _col(lon)
    lat_min, lat_max, lon_min, lon_max = box
    inside = (lat_c.between(lat_min, lat_max) & lon_c.between(lon_min, lon_max))
    return F.coalesce(inside, F.lit(False))


def box_predicate(lat: str = "latitude", lon: str = "longitude",
                  box: tuple[float, float, float, float] = config.CITY_BOX) -> Column:
    """The box test as plain range comparisons, for filters: the Parquet reader receives it
    as pushed range filters and can skip row groups outside the box."""
    lat_min, lat_max, lon_min, lon_max = box
    return ((F.col(lat) >= lat_min) & (F.col(lat) <= lat_max)
            & (F.col(lon) >= lon_min) & (F.col(lon) <= lon_max))


def grid_cell(coord: str | Column, scale: int = config.CELL_SCALE) -> Column:
    """Cell index: the double product coord × scale rounded half to even; null when that is no
    whole number of 64 bits, as for NaN."""
    return F.rint(_col(coord) * F.lit(float(scale))).try_cast("long")


def written_time(created: str | Column = "created_datetime") -> Column:
    """The written local wall-clock time as TIMESTAMP_NTZ, or null when unreadable.

    Fractions of a second and zone suffixes are ignored; impossible dates give null.
    """
    c = _col(created)
    # once the pattern matches, the date and the clock sit at fixed positions
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(WRITTEN_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def local_instant(local_time: str | Column, utc_offset: str = config.FEED_UTC_OFFSET) -> Column:
    """The absolute instant of a wall-clock TIMESTAMP_NTZ read at a fixed UTC offset."""
    t = _col(local_time)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.second(t).cast("decimal(8,6)"), F.lit(utc_offset),
    )


def lag_micros(received_at: str | Column, local_time: str | Column,
               utc_offset: str = config.FEED_UTC_OFFSET) -> Column:
    """Microseconds from the written time (at the feed's UTC offset) to receipt."""
    return F.unix_micros(_col(received_at)) - F.unix_micros(local_instant(local_time, utc_offset))


HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def station_key(station: str | Column = "police_station") -> Column:
    """Police station name trimmed and upper-cased, so both casings group together."""
    return F.upper(F.trim(_col(station)))
