"""CSV tables handed between jobs: the hotspot table and the hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

HOTSPOTS_SCHEMA = StructType([
    StructField("cluster_id", LongType()), StructField("center_lat", DoubleType()),
    StructField("center_lon", DoubleType()), StructField("violation_count", LongType()),
    StructField("two_wheeler_count", LongType()), StructField("helmet_count", LongType()),
    StructField("one_way_count", LongType()), StructField("plate_count", LongType()),
    StructField("two_wheeler_pct", DoubleType()), StructField("highway", StringType()),
    StructField("name", StringType()), StructField("lanes", StringType()),
    StructField("maxspeed", StringType()), StructField("poi_count", LongType()),
    StructField("poi_details", StringType()), StructField("road_weight", DoubleType()),
    StructField("tdi", DoubleType()),
])

HOURLY_SCHEMA = StructType([
    StructField("cluster_id", LongType()), StructField("date", DateType()),
    StructField("month", IntegerType()), StructField("day_of_week", IntegerType()),
    StructField("hour", IntegerType()), StructField("violation_count", LongType()),
    StructField("center_lat", DoubleType()), StructField("center_lon", DoubleType()),
])


class MissingTableError(FileNotFoundError):
    """A table that a job needs has not been written yet."""


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
    except Exception:
        import os
        return os.path.exists(path.replace("file:", ""))


def read_csv_table(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read a CSV table with a header and a declared schema; a missing table is an error."""
    if not _exists(spark, path):
        raise MissingTableError(f"{what} table not found at {path}; run the job that writes it first")
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_hotspots(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, HOTSPOTS_SCHEMA, "hotspot")


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, HOURLY_SCHEMA, "hourly")


def write_csv_table(df: DataFrame, path: str) -> None:
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
