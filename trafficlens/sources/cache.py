"""The lookup cache of earlier road and POI answers.

The cache is a log of writes ``(key, payload, cached_at)``. Keys are ``road_<lat>_<lon>``
(payload: a JSON object with ``highway, name, lanes, maxspeed``) or ``poi_<lat>_<lon>``
(payload: a JSON array of ``{type, name}`` objects). The current entry of a key is its
latest valid write; invalid payloads and unknown prefixes are skipped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROAD_PREFIX = "road_"
POI_PREFIX = "poi_"
ROAD_STRUCT = "struct<highway:string,name:string,lanes:string,maxspeed:string>"
POI_ARRAY = "array<struct<type:string,name:string>>"

ENTRY_COLUMNS = ["key", "kind", "highway", "name", "lanes", "maxspeed", "pois", "cached_at"]


def _is_object(value: F.Column) -> F.Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def _with_validity(rows: DataFrame) -> DataFrame:
    key, payload = F.col("key"), F.col("payload")
    kind = (F.when(key.startswith(ROAD_PREFIX), F.lit("road"))
            .when(key.startswith(POI_PREFIX), F.lit("poi")))
    # inside brackets, text after the value makes the whole invalid instead of being ignored
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    value = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    is_object = _is_object(value)
    is_object_array = F.forall(F.try_variant_get(value, "$", "array<variant>"), _is_object)
    valid = F.coalesce((kind == "road") & is_object, F.lit(False)) | \
        F.coalesce((kind == "poi") & is_object_array, F.lit(False))
    return rows.withColumn("kind", kind).withColumn("valid", valid)


def skipped_rows(rows: DataFrame) -> DataFrame:
    """One row: the number of cache writes with an unknown key prefix or invalid payload."""
    return _with_validity(rows).agg(F.count_if(~F.col("valid")).alias("skipped_rows"))


def load_context_cache(rows: DataFrame) -> DataFrame:
    """Current typed entry per key: the valid write with the greatest ``cached_at``, ties to
    the smaller payload text. Road keys fill the four tags, POI keys the ``pois`` list."""
    valid = _with_validity(rows).where("valid")
    latest = (valid.groupBy("key")
              .agg(F.min_by(F.struct("kind", "payload", "cached_at"),
                            F.struct(-F.unix_micros("cached_at"), F.col("payload"))).alias("w"))
              .select("key", "w.kind", "w.payload", "w.cached_at"))
    road = F.from_json(F.col("payload"), ROAD_STRUCT)
    is_road = F.col("kind") == "road"
    return latest.select(
        "key", "kind",
        *[F.when(is_road, road.getField(f)).alias(f) for f in ("highway", "name", "lanes", "maxspeed")],
        F.when(~is_road, F.from_json(F.col("payload"), POI_ARRAY)).alias("pois"),
        "cached_at",
    )


def road_payload() -> F.Column:
    """JSON text of a road entry, for writing the cache back in its own format."""
    return F.to_json(F.struct("highway", "name", "lanes", "maxspeed"), {"ignoreNullFields": "false"})


def poi_payload() -> F.Column:
    return F.to_json(F.col("pois"))


# Reference SQL (DuckDB): current typed entry per cache key over the context_cache table.
LOAD_CONTEXT_CACHE_SQL = """
WITH v AS (
  SELECT key, payload, cached_at,
         CASE WHEN starts_with(key, 'road_') THEN 'road' WHEN starts_with(key, 'poi_') THEN 'poi' END AS kind
  FROM context_cache),
ok AS (
  SELECT * FROM v
  WHERE json_valid(payload) AND (
        (kind = 'road' AND json_type(payload) = 'OBJECT') OR
        (kind = 'poi' AND json_type(payload) = 'ARRAY' AND coalesce(list_bool_and(
            list_transform(json_extract(payload, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)))),
w AS (
  SELECT key, arg_min(kind, (-epoch_us(cached_at), payload)) AS kind,
         arg_min(payload, (-epoch_us(cached_at), payload)) AS payload,
         arg_min(cached_at, (-epoch_us(cached_at), payload)) AS cached_at
  FROM ok GROUP BY key)
SELECT key, kind,
       CASE WHEN kind = 'road' THEN json_extract_string(payload, '$.highway') END AS highway,
       CASE WHEN kind = 'road' THEN json_extract_string(payload, '$.name') END AS name,
       CASE WHEN kind = 'road' THEN json_extract_string(payload, '$.lanes') END AS lanes,
       CASE WHEN kind = 'road' THEN json_extract_string(payload, '$.maxspeed') END AS maxspeed,
       CASE WHEN kind = 'poi' THEN from_json(payload, '[{"type": "VARCHAR", "name": "VARCHAR"}]') END AS pois,
       cached_at
FROM w
"""
