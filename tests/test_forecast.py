"""Forecaster properties on a built table with a planted hourly signal."""

import datetime
import random
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trafficlens.plans import forecast as M


def hourly(spark):
    rnd = random.Random(4)
    rows = []
    day0 = datetime.date(2024, 1, 1)
    for c in range(6):
        lat, lon = 12.9 + c * 0.01, 77.5 + c * 0.01
        for d in range(40):
            date = day0 + datetime.timedelta(days=d)
            for h in range(24):
                level = 2 + (10 if 8 <= h <= 11 else 0) + c
                rows.append((c, date, date.month, date.weekday(), h, level + rnd.randint(0, 2), lat, lon))
    return spark.createDataFrame(rows, "cluster_id long, date date, month int, day_of_week int, hour int, "
                                       "violation_count long, center_lat double, center_lon double")


def test_forest_beats_mean_and_split_is_stable(spark):
    h = hourly(spark)
    model, metrics, rows = M.train_and_evaluate(h, holdout_depth=6, trees=10)
    m = metrics.first()
    assert m.mae < m.baseline_mae
    assert 0.15 <= m.test_rows / (m.train_rows + m.test_rows) <= 0.25
    again = M.training_rows(h.repartition(7)).withColumn("holdout", M.is_holdout())
    a = {(r.cluster_id, r.date, r.hour) for r in rows.where("holdout").collect()}
    b = {(r.cluster_id, r.date, r.hour) for r in again.where("holdout").collect()}
    assert a == b


def test_saved_model_gives_same_predictions(spark):
    h = hourly(spark)
    model = M.fit(M.training_rows(h), depth=5, trees=5)
    path = tempfile.mkdtemp(prefix="forest-test-") + "/m"
    model.write().save(path)
    hot = h.select("cluster_id", "center_lat", "center_lon").distinct()
    a = M.forecast_slots(model, hot)
    b = M.forecast_slots(PipelineModel.load(path), hot)
    assert a.count() == 6 * 5 * 7 * 24
    assert a.exceptAll(b).count() == 0
    lo, hi = h.agg(F.min("violation_count"), F.max("violation_count")).first()
    p = a.agg(F.min("predicted_count"), F.max("predicted_count")).first()
    assert lo <= p[0] and p[1] <= hi


def test_forest_needs_little_memory_and_stays_the_same(spark, monkeypatch):
    assert 2 * 4 * M.STATISTICS_MB <= 1024  # two forests fitted side by side on an executor of four cores
    rows = M.training_rows(hourly(spark))
    trees = []
    for mb in (1, 2048):
        monkeypatch.setattr(M, "STATISTICS_MB", mb)
        trees.append(M.fit(rows, depth=8, trees=5).stages[-1].toDebugString.split("\n", 1)[1])
    assert trees[0] == trees[1]


def test_a_forest_is_saved_and_applied_in_small_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(M, "TREES_AT_ONCE", 3)
    h = hourly(spark)
    model = M.fit(M.training_rows(h), depth=5, trees=7)
    M.save_forecaster(model, f"{tmp_path}/first")
    saved = M.load_forecaster(f"{tmp_path}/first")
    assert [len(trees) for trees in saved.batches()] == [3, 3, 1]
    M.save_forecaster(saved, f"{tmp_path}/copy")
    expected = M.score_rows(model, h).drop("features")
    for path in ("first", "copy"):
        found = M.score_rows(M.load_forecaster(f"{tmp_path}/{path}"), h).select(expected.columns)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_split_statistics_leave_most_of_an_executor_free():
    forest = M.forest(depth=14).getStages()[-1]
    assert 4 * forest.getMaxMemoryInMB() <= 1800 / 8  # four cores that share a heap of 1.8 GB
