"""Tows shared out among hotspots."""

import itertools
import math
import random

import numpy as np

from trafficlens.plans import towing


def test_no_other_choice_saves_more():
    rng = random.Random(5)
    for _ in range(60):
        # flat beginnings, as at places where one lane stays blocked until many vehicles are gone
        curves = [np.array([0.0, *sorted(rng.choice([0, 0, rng.random()]) for _ in range(rng.randint(1, 5)))]) for _ in range(rng.randint(1, 4))]
        tows = rng.randint(0, 7)
        shares = towing.share_out(curves, tows)
        best = max(sum(c[k] for c, k in zip(curves, ks)) for ks in itertools.product(*(range(len(c)) for c in curves)) if sum(ks) <= tows)
        assert sum(shares) <= tows
        assert math.isclose(sum(c[k] for c, k in zip(curves, shares)), best, abs_tol=1e-12)


def test_slots_are_independent_and_keep_every_hotspot(spark):
    scored = spark.createDataFrame([(1, 2.0, 900.0, 30.0), (2, 3.0, 1200.0, 40.0), (3, 1.0, 300.0, 20.0)],
                                   "cluster_id long, lanes_num double, vehicles_per_lane double, speed_kmh double")
    rows = [(m, 0, 9, c, n) for m in (1, 2) for c, n in ((1, 12.5), (2, 0.0), (3, 3.2))]
    forecasts = spark.createDataFrame(rows, "month int, day_of_week int, hour int, cluster_id long, predicted_count double")
    got = {(r.month, r.cluster_id): (r.tows, r.saved_delay_vh) for r in towing.allocate_tows(forecasts, scored, 8).collect()}
    assert len(got) == 6 and all(got[1, c] == got[2, c] for c in (1, 2, 3))
    # with 12.5 vehicles a lane stays blocked until 6.39 are left, so 8 tows there free part of it

    def delay(n, lanes, per_lane, speed):
        blocked = min(1, math.log1p(n) / 2)
        return 60 / speed * 0.15 * (lanes * per_lane / max(300, (lanes - blocked) * 1500)) ** 4 / 60 * lanes * per_lane
    saved = lambda n, k, *road: max(0, delay(n, *road) - delay(max(0, n - k), *road))
    best = max(saved(12.5, i, 2, 900, 30) + saved(3.2, k, 1, 300, 20) for i in range(9) for k in range(min(4, 8 - i) + 1))
    assert math.isclose(sum(got[1, c][1] for c in (1, 2, 3)), best, rel_tol=1e-9)
    assert sum(got[1, c][0] for c in (1, 2, 3)) <= 8 and got[1, 2][1] == 0
    assert towing.allocate_tows(forecasts.limit(0), scored).count() == 0
