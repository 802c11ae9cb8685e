"""BPR delay, cost and CO2 of blocked lanes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import config


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def bpr_delay(count, lanes, vehicles_per_lane, speed, clearance_pct=0) -> Column:
    """Vehicle-hours of delay per hour at a hotspot with ``count`` blocking vehicles.

    remaining = count × (1 − r/100); blocked = min(1, ln(1 + remaining) / 2) when remaining
    is above 0, else 0; capacity = max(300, (lanes − blocked) × 1500); volume = lanes ×
    vehicles per lane; free = 60 / speed; delay = free × 0.15 × (volume / capacity)^4 / 60 ×
    volume. The delay is above zero with no blocking vehicle and saturates once one lane is
    blocked. A NaN count blocks nothing.
    """
    n, ln, vpl, sp, r = (_col(count), _col(lanes), _col(vehicles_per_lane), _col(speed),
                         _col(clearance_pct))
    remaining = n * (F.lit(1.0) - r.cast("double") / F.lit(100.0))
    blocked = F.when(~F.isnan(remaining) & (remaining > 0),
                     F.least(F.lit(1.0), F.log1p(remaining) / F.lit(2.0))).otherwise(F.lit(0.0))
    capacity = F.greatest(F.lit(config.MIN_CAPACITY), (ln - blocked) * F.lit(config.LANE_CAPACITY))
    volume = ln * vpl
    free = F.lit(60.0) / sp
    return free * F.lit(config.BPR_ALPHA) * F.pow(volume / capacity, F.lit(float(config.BPR_BETA))) \
        / F.lit(60.0) * volume


def cost_inr(delay_vh, rate: float = config.INR_PER_VEHICLE_HOUR) -> Column:
    return _col(delay_vh) * F.lit(rate)


def co2_kg(delay_vh, per_vh: float = config.CO2_KG_PER_VEHICLE_HOUR) -> Column:
    return _col(delay_vh) * F.lit(per_vh)


def enforcement_unit(two_wheeler_pct, threshold: float = config.WHEEL_LOCK_SHARE_PCT,
                     wheel_lock: str = config.UNIT_WHEEL_LOCK, tow: str = config.UNIT_TOW) -> Column:
    """Wheel-locking unit when the two-wheeler share reaches the threshold, else tow trucks."""
    share = _col(two_wheeler_pct)
    return F.when(share.isNotNull() & ~F.isnan(share) & (share >= threshold), F.lit(wheel_lock)) \
        .otherwise(F.lit(tow))
