"""Sharing a limited number of tows among the hotspots of each planning slot."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.impact import bpr_delay

SLOT = ["month", "day_of_week", "hour"]


def savings_by_tows(forecasts: DataFrame, scored: DataFrame, tows: int) -> DataFrame:
    """Forecasts with ``saved``: the delay saved by 0, 1, … tows, up to the vehicles that are expected."""
    factors = [F.col(c) for c in ("lanes_num", "vehicles_per_lane", "speed_kmh")]
    n = F.col("predicted_count")
    most = F.least(F.lit(tows), F.greatest(F.lit(1), F.ceil(n).cast("int")))
    saved = F.transform(F.sequence(F.lit(0), most), lambda k: F.greatest(
        F.lit(0.0), bpr_delay(n, *factors) - bpr_delay(F.greatest(F.lit(0.0), n - k), *factors)))
    return (forecasts.join(scored.select("cluster_id", "lanes_num", "vehicles_per_lane", "speed_kmh"), "cluster_id")
            .select(*SLOT, "cluster_id", "predicted_count", saved.alias("saved")))


def share_out(curves: list[np.ndarray], tows: int) -> list[int]:
    """Tows for each curve of savings so that their sum is largest, with at most ``tows`` in all.

    The first tows at a busy place may save nothing while later ones do, so taking the best next tow
    fails. Instead, the best sum is kept for each number of tows while places are added one by one.
    """
    best, taken = np.zeros(tows + 1), []
    for curve in curves:
        sums = np.full((len(curve), tows + 1), -np.inf)
        for k, saved in enumerate(curve[:tows + 1]):
            sums[k, k:] = best[:tows + 1 - k] + saved
        taken.append(sums.argmax(axis=0))
        best = sums.max(axis=0)
    shares = []
    for choice in reversed(taken):
        shares.append(int(choice[tows]))
        tows -= shares[-1]
    return shares[::-1]


def allocate_tows(forecasts: DataFrame, scored: DataFrame, tows: int = 20) -> DataFrame:
    """Where ``tows`` tows save the most delay in each slot; hotspots without any appear too.

    A slot is one group of at most as many rows as there are hotspots, which is a fixed number.
    """
    def one_slot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cluster_id")
        shares = share_out(list(rows["saved"]), tows)
        return rows.assign(tows=shares, saved_delay_vh=[s[k] for s, k in zip(rows["saved"], shares)]).drop(columns="saved")

    return savings_by_tows(forecasts, scored, tows).groupBy(*SLOT).applyInPandas(
        one_slot, "month int, day_of_week int, hour int, cluster_id long, predicted_count double, tows int, saved_delay_vh double")
