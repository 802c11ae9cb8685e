"""Road and POI factors of the disruption index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import config

# A decimal number as written: digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def first_token(text: str | Column) -> Column:
    """Text up to its first semicolon, trimmed (multi-valued tags keep their first value)."""
    return strip_ws(F.substring_index(_col(text), ";", 1))


def road_class(highway: str | Column = "highway") -> Column:
    return first_token(highway)


def _lookup(key: Column, table: dict[str, float], default: float) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def road_weight(road_class_col: str | Column,
                weights: dict[str, float] = config.ROAD_WEIGHTS,
                default: float = config.DEFAULT_ROAD_WEIGHT) -> Column:
    """Disruption weight of a road class, looked up case-sensitively."""
    return _lookup(_col(road_class_col), weights, default)


def vehicles_per_lane(road_class_col: str | Column,
                      volumes: dict[str, float] = config.VEHICLES_PER_LANE,
                      default: float = config.DEFAULT_VEHICLES_PER_LANE) -> Column:
    """Hourly vehicles per lane of a road class, looked up lower-cased."""
    return _lookup(F.lower(_col(road_class_col)), volumes, default)


def positive_number(text: str | Column, default: float) -> Column:
    """First token read as a decimal number; unreadable, NaN or not above 0 gives ``default``."""
    token = first_token(text)
    value = F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
    ok = value.isNotNull() & ~F.isnan(value) & (value > 0)
    return F.when(ok, value).otherwise(F.lit(default))


def lanes_num(lanes: str | Column = "lanes", default: float = config.DEFAULT_LANES) -> Column:
    return positive_number(lanes, default)


def speed_kmh(maxspeed: str | Column = "maxspeed", default: float = config.DEFAULT_SPEED_KMH) -> Column:
    return positive_number(maxspeed, default)


def poi_multiplier(poi_details: str | Column = "poi_details",
                   tiers=config.POI_MULTIPLIER_TIERS,
                   default: float = config.DEFAULT_POI_MULTIPLIER) -> Column:
    """Sensitivity multiplier: the first tier whose keyword occurs in the lower-cased summary."""
    text = F.lower(_col(poi_details))
    expr = None
    for value, words in tiers:
        hit = F.coalesce(reduce(lambda a, b: a | b, [text.contains(w) for w in words]), F.lit(False))
        expr = F.when(hit, F.lit(value)) if expr is None else expr.when(hit, F.lit(value))
    return expr.otherwise(F.lit(default))


def tdi(violation_count: str | Column, weight: str | Column, lanes: str | Column,
        multiplier: str | Column) -> Column:
    """Traffic disruption index ((count × weight) / lanes) × multiplier, in doubles."""
    return ((_col(violation_count).cast("double") * _col(weight)) / _col(lanes)) * _col(multiplier)
