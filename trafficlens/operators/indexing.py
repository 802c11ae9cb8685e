"""Distributed dense numbering of a sorted table.

A global ``row_number()`` window without a partition key runs in one task. Here the table
is range-partitioned and sorted, each row gets its position inside its partition, and the
partition offsets come from a table with one row per partition, which is broadcast. No
task sees more than one range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import materialize

_POSITION_BITS = 33


def with_global_index(df: DataFrame, order_cols: list[str], index_col: str = "index",
                      partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: 0, 1, 2, … in ascending order of ``order_cols`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_row_tag", F.monotonically_increasing_id()))
    ranked = materialize(ranked, "indexed")
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    mask = (1 << _POSITION_BITS) - 1
    return (ranked.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(index_col, F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(mask)))
            .drop("_part", "_offset", "_row_tag"))
