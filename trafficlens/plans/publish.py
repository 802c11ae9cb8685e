"""Results under fixed names in one place, for later applications.

Each name is a table of :mod:`trafficlens.sources.runs`: publishing again replaces it as a whole, and
readers see either the old or the new one. The forecaster's files are written first, and then a table
that tells where they lie.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans import forecast as M
from trafficlens.plans import jobs
from trafficlens.session import work_path
from trafficlens.sources import runs

TABLES = {"tickets": jobs.ingest_violations, "hotspots": jobs.build_hotspots, "hourly": jobs.build_hourly_trends,
          "lookup_cache": jobs.upsert_context_cache}


def publish(spark: SparkSession, root: str, place: str) -> None:
    """Build all results from the tables in ``root`` and publish them in the folder ``place``."""
    for name, build in TABLES.items():
        runs.replace(build(spark, root), f"{place}/{name}")
    folder = f"forecaster-{uuid.uuid4().hex[:12]}"
    M.save_forecaster(jobs.served_model(spark, root), f"{place}/{folder}")
    runs.replace(spark.range(1).select(F.lit(folder).alias("folder")), f"{place}/forecaster")


def open_table(spark: SparkSession, place: str, name: str) -> DataFrame:
    """A published table; raises MissingTableError when it was never published."""
    return runs.read(spark, f"{place}/{name}")


def open_forecaster(spark: SparkSession, place: str) -> PipelineModel:
    """The published forecaster, ready to predict."""
    return M.load_forecaster(f"{place}/{open_table(spark, place, 'forecaster').first()['folder']}")


def published(spark: SparkSession, place: str) -> DataFrame:
    """What a later application finds in ``place``: rows and columns of each name.

    For the forecaster these are its forecasts for the published hotspots.
    """
    found = {name: open_table(spark, place, name) for name in TABLES}
    found["forecaster"] = M.forecast_slots(open_forecaster(spark, place), found["hotspots"])
    rows = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows", F.array(*map(F.lit, df.columns)).alias("columns"))
            for name, df in found.items()]
    return reduce(DataFrame.unionByName, rows)


def publish_results(spark: SparkSession, root: str) -> DataFrame:
    """Publish all results in a new place and list what a later application finds there."""
    place = work_path(spark, "published")
    publish(spark, root, place)
    return published(spark, place)
