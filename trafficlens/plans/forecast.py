"""Hourly ticket forecaster: MLlib random forest on hotspot centre and calendar slot.

The hold-out split hashes ``(cluster_id, date, hour)`` with seed 42, so a row's side of the
split does not depend on partitioning or on row order. Training and scoring are MLlib jobs
over the hourly table; slots to score are exploded from literal calendars.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.session import materialize

_HASH_MIN = -(1 << 63)

# Partitions of the bounded training and scoring tables, whatever the cluster.
PARTITIONS = 16

# Split statistics that one task gathers in a pass; an executor holds them once per core, next to the cached
# training rows of every forest that is being fitted.
STATISTICS_MB = 32

# Trees of a saved forest that are read and applied together, and that are written or read side by side.
TREES_AT_ONCE = 25
TREES_IN_FLIGHT = 8


def holdout_threshold(fraction: float = config.HOLDOUT_FRACTION) -> int:
    """Hashes below this value (the lowest ``fraction`` of the 64-bit range) are held out."""
    return _HASH_MIN + int(fraction * (1 << 64))


def is_holdout(fraction: float = config.HOLDOUT_FRACTION):
    """Deterministic split flag; Spark's xxhash64 is seeded with 42."""
    return F.xxhash64("cluster_id", "date", "hour") < F.lit(holdout_threshold(fraction))


def forest(depth: int, trees: int = config.FOREST_TREES, seed: int = config.FOREST_SEED,
           features=config.FEATURES) -> Pipeline:
    """Assembler and random forest: all features at every split, 64 bins.

    Node ids are cached between levels. Every task holds up to ``STATISTICS_MB`` of split
    statistics; a deep forest takes more passes over the training rows instead of more memory,
    and comes out the same.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                               numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="all",
                               maxBins=config.FOREST_MAX_BINS, maxMemoryInMB=STATISTICS_MB, cacheNodeIds=True)
    return Pipeline(stages=[assembler, rf])


def training_rows(hourly: DataFrame) -> DataFrame:
    return hourly.select("cluster_id", "date", *config.FEATURES,
                         F.col("violation_count").cast("double").alias("label"))


def spread(rows: DataFrame) -> DataFrame:
    """Spread rows to be scored: tables that come from one small file, or a few hotspots
    exploded to many slots, would otherwise be scored in one task."""
    return rows.repartition(PARTITIONS)


def fit(rows: DataFrame, depth: int, trees: int = config.FOREST_TREES) -> PipelineModel:
    """Fit a forest. It draws its samples per partition, so rows are dealt and sorted the same
    way on every cluster, which makes the forest the same too."""
    keys = ["cluster_id", "date", "hour"]
    return forest(depth, trees).fit(rows.repartition(PARTITIONS, *keys).sortWithinPartitions(*keys))


def holdout_metrics(scored: DataFrame, train_mean) -> DataFrame:
    """MAE, RMSE, R² (1 − SSE/SST) and the MAE of predicting the training mean."""
    err = F.col("prediction") - F.col("label")
    m = F.lit(train_mean)
    agg = scored.agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("n"), F.sum("label").alias("sy"),
        F.sum(F.col("label") * F.col("label")).alias("syy"),
        F.avg(F.abs(F.col("label") - m)).alias("baseline_mae"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return agg.select("mae", "rmse", (F.lit(1.0) - F.col("sse") / sst).alias("r2"), "baseline_mae")


def train_and_evaluate(hourly: DataFrame, holdout_depth: int = config.HOLDOUT_DEPTH,
                       trees: int = config.FOREST_TREES):
    """Fit the hold-out forest; return (model, metrics row, split-flagged rows)."""
    rows = training_rows(hourly).withColumn("holdout", is_holdout())
    train = rows.where(~F.col("holdout"))
    test = rows.where(F.col("holdout"))
    model = fit(train, holdout_depth, trees)
    train_stats = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg("label").alias("train_mean")).first()
    scored = model.transform(test)
    metrics = holdout_metrics(scored, float(train_stats["train_mean"] or 0.0))
    counts = rows.agg(F.count_if(~F.col("holdout")).cast("long").alias("train_rows"),
                      F.count_if(F.col("holdout")).cast("long").alias("test_rows"))
    one = F.lit(1).alias("_k")
    out = counts.select("*", one).join(metrics.select("*", one), "_k").drop("_k")
    return model, out.select("train_rows", "test_rows", "mae", "rmse", "r2", "baseline_mae"), rows


ERRORS = ("mae", "rmse", "bias", "baseline_mae")


def backtest(hourly: DataFrame, year: int = config.HISTORY_YEAR, months=config.SLOT_MONTHS[1:],
             depth: int = config.HOLDOUT_DEPTH, trees: int = config.FOREST_TREES) -> DataFrame:
    """Errors of a forecaster that knows only what came before the month it forecasts, one row per month.

    Errors are null when there is nothing to train on or to test. The months' forests are independent
    and are fitted side by side.
    """
    rows = training_rows(hourly)

    def one_month(month: int) -> tuple:
        start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        train, test = rows.where(F.col("date") < start), rows.where(F.trunc("date", "month") == start)
        known = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
        tested = test.count()
        if not known["n"] or not tested:
            return (month, known["n"], tested, None, None, None, None)
        err = F.col("prediction") - F.col("label")
        errors = fit(train, depth, trees).transform(spread(test)).agg(
            F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias"),
            F.avg(F.abs(F.col("label") - F.lit(known["mean"]))).alias("baseline_mae")).first()
        return (month, known["n"], tested, *(errors[c] for c in ERRORS))

    with ThreadPoolExecutor(max_workers=2) as pool:
        found = list(pool.map(one_month, months))
    return hourly.sparkSession.createDataFrame(
        found, "test_month int, train_rows long, test_rows long, " + ", ".join(f"{c} double" for c in ERRORS))


def slots(months=config.SLOT_MONTHS, weekdays=config.SLOT_WEEKDAYS, hours=config.SLOT_HOURS):
    """Explode the planning calendar onto a table of hotspots."""
    def explode(values, name):
        return F.explode(F.array(*[F.lit(int(v)) for v in values])).alias(name)
    return explode(months, "month"), explode(weekdays, "day_of_week"), explode(hours, "hour")


def forecast_slots(model: PipelineModel | SavedForecaster, hotspots: DataFrame, months=config.SLOT_MONTHS,
                   weekdays=config.SLOT_WEEKDAYS, hours=config.SLOT_HOURS) -> DataFrame:
    """Predicted tickets per hotspot for every month, weekday and hour slot."""
    m, d, h = slots(months, weekdays, hours)
    grid = (hotspots.select("cluster_id", "center_lat", "center_lon").select("*", m).select("*", d).select("*", h))
    return (model.transform(spread(grid))
            .select("cluster_id", F.col("month").cast("int"), F.col("day_of_week").cast("int"),
                    F.col("hour").cast("int"), F.col("prediction").alias("predicted_count")))


class SavedForecaster:
    """A forest on disk, one MLlib model per tree.

    A deep forest is too large to be sent or held as one piece, so only ``TREES_AT_ONCE`` of its trees
    are in memory at a time. Predictions equal those of the forest that was saved.
    """

    def __init__(self, path: str):
        self.path = path

    def batches(self):
        """The trees in their order, a few at a time."""
        count = SparkSession.active().read.parquet(f"{self.path}/trees").count()
        for start in range(0, count, TREES_AT_ONCE):
            with ThreadPoolExecutor(max_workers=TREES_IN_FLIGHT) as pool:
                yield list(pool.map(lambda i: DecisionTreeRegressionModel.load(f"{self.path}/tree-{i}"),
                                    range(start, min(start + TREES_AT_ONCE, count))))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the mean ``prediction`` of all trees."""
        assembler, count = VectorAssembler(inputCols=list(config.FEATURES), outputCol="features"), 0
        scored = rows.withColumn("prediction", F.lit(0.0))
        for trees in self.batches():
            scored = assembler.transform(scored)
            for tree in trees:
                scored = (tree.setPredictionCol("_tree").transform(scored)
                          .withColumn("prediction", F.col("prediction") + F.col("_tree")).drop("_tree"))
            scored = materialize(scored.drop("features"), "predictions")
            count += len(trees)
        return scored.withColumn("prediction", F.col("prediction") / count)


def save_forecaster(model: PipelineModel | SavedForecaster, path: str) -> None:
    """Save a forecaster tree by tree (fails if ``path`` holds one). The list of trees comes last, so
    a forest that was saved only in part cannot be opened."""
    count = 0
    for trees in model.batches() if isinstance(model, SavedForecaster) else [model.stages[-1].trees]:
        with ThreadPoolExecutor(max_workers=TREES_IN_FLIGHT) as pool:
            list(pool.map(lambda i, tree: tree.write().save(f"{path}/tree-{i}"), range(count, count + len(trees)), trees))
        count += len(trees)
    SparkSession.active().range(count).coalesce(1).write.mode("errorifexists").parquet(f"{path}/trees")


def load_forecaster(path: str) -> SavedForecaster:
    return SavedForecaster(path)


def score_rows(model: PipelineModel | SavedForecaster, rows: DataFrame) -> DataFrame:
    return model.transform(spread(rows)).withColumnRenamed("prediction", "predicted_count")
