"""Declared schemas and readers of the raw input tables.

Every reader binds a declared schema, so no type is inferred from the data, and selects
columns by name; Catalyst then prunes the scan to the columns a job uses and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

VIOLATIONS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("created_datetime", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("location", StringType()),
    StructField("violation_type", StringType()),
    StructField("vehicle_type", StringType()),
    StructField("vehicle_token", StringType()),
    StructField("police_station", StringType()),
    StructField("junction_name", StringType()),
    StructField("device_id", StringType()),
    StructField("received_at", TimestampType()),
])

ROAD_SEGMENTS_SCHEMA = StructType([
    StructField("way_id", LongType()),
    StructField("seq", IntegerType()),
    StructField("lat1", DoubleType()),
    StructField("lon1", DoubleType()),
    StructField("lat2", DoubleType()),
    StructField("lon2", DoubleType()),
    StructField("highway", StringType()),
    StructField("name", StringType()),
    StructField("lanes", StringType()),
    StructField("maxspeed", StringType()),
])

POIS_SCHEMA = StructType([
    StructField("poi_id", LongType()),
    StructField("kind", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("amenity", StringType()),
    StructField("name", StringType()),
])

CONTEXT_CACHE_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("payload", StringType()),
    StructField("cached_at", TimestampType()),
])

DEPOTS_SCHEMA = StructType([
    StructField("depot_id", LongType()),
    StructField("depot", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

DISPATCH_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("depot_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("month", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("stops", IntegerType()),
    StructField("clearance_pct", IntegerType()),
])

SPEED_SURVEYS_SCHEMA = StructType([
    StructField("survey_id", LongType()),
    StructField("location", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("surveyed_at", TimestampType()),
    StructField("tdi", DoubleType()),
    StructField("speed_drop", DoubleType()),
])

STREET_NODES_SCHEMA = StructType([
    StructField("node_id", LongType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

STREET_LINKS_SCHEMA = StructType([
    StructField("link_id", LongType()),
    StructField("from_node", LongType()),
    StructField("to_node", LongType()),
    StructField("seconds", IntegerType()),
])

SCHEMAS = {
    "violations": VIOLATIONS_SCHEMA,
    "road_segments": ROAD_SEGMENTS_SCHEMA,
    "pois": POIS_SCHEMA,
    "context_cache": CONTEXT_CACHE_SCHEMA,
    "depots": DEPOTS_SCHEMA,
    "dispatch_requests": DISPATCH_REQUESTS_SCHEMA,
    "speed_surveys": SPEED_SURVEYS_SCHEMA,
    "street_nodes": STREET_NODES_SCHEMA,
    "street_links": STREET_LINKS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_violations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "violations")


def read_road_segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_segments")


def read_pois(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pois")


def read_context_cache_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "context_cache")


def read_depots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depots")


def read_dispatch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dispatch_requests")


def read_speed_surveys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "speed_surveys")


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw ticket export in CSV with a header.

    Every column is read as text (no type is inferred), then bound by name and converted
    with ``try_cast``, so a column order that differs from the declared one, extra columns or
    a malformed value cannot shift or abort the read. Missing columns become nulls.
    """
    from pyspark.sql import functions as F
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    present = set(raw.columns)
    cols = []
    for field in VIOLATIONS_SCHEMA.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            cols.append((c if isinstance(field.dataType, StringType) else c.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
