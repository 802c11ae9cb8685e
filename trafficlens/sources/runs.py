"""Tables that are replaced as a whole or part by part, without touching what is in use.

A table is a folder with one subfolder per run. A run holds the parts that it replaces, each in a
folder of its own, and counts once Spark has marked it complete. Readers take every part from the
newest complete run that has it: they never see half-written rows, the files of other parts stay as
they are, and nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens.session import materialize
from trafficlens.sources.files import MissingTableError

_RUN = re.compile(r"run=(\d+)(?:-(.*))?$")


def _children(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def _runs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and name of all runs, complete or not."""
    return {int(m[1]): m[0] for m in map(_RUN.match, _children(spark, folder)) if m}


def complete_runs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete runs, oldest first."""
    return [name for _, name in sorted(_runs(spark, folder).items()) if "_SUCCESS" in _children(spark, f"{folder}/{name}")]


def holds(spark: SparkSession, folder: str, batch: str) -> bool:
    """Whether a complete run of this batch exists."""
    return any(_RUN.match(name)[2] == batch for name in complete_runs(spark, folder))


def replace(df: DataFrame, folder: str, part: str | None = None, batch: str | None = None) -> None:
    """Write ``df`` as a new run: the whole table, or the values of column ``part`` that it holds."""
    spark = df.sparkSession
    name = f"run={max(_runs(spark, folder), default=0) + 1:08d}" + (f"-{batch}" if batch else "")
    if part is None:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return
    # few files per part, while a large part is still written by several tasks
    value = F.coalesce(F.col(part).cast("string"), F.lit("null"))
    df.withColumn("_part", value).hint("rebalance", "_part").write.partitionBy("_part").mode("errorifexists").parquet(f"{folder}/{name}")


def read(spark: SparkSession, folder: str, schema=None, parts: list[str] | None = None) -> DataFrame:
    """The newest rows of every part, or only of ``parts``; raises MissingTableError if there is no run.

    A table that is always replaced as a whole needs no ``schema``.
    """
    newest: dict[str, str] = {}
    runs = complete_runs(spark, folder)
    if not runs:
        raise MissingTableError(f"no table at {folder}; run the job that writes it first")
    for name in runs:
        children = _children(spark, f"{folder}/{name}")
        if any(child.startswith("part-") for child in children):
            newest = {"": f"{folder}/{name}"}
        newest |= {child: f"{folder}/{name}/{child}" for child in children if child.startswith("_part=")}
    paths = [path for child, path in newest.items() if parts is None or child[6:] in parts]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], schema)


def touched(rows: DataFrame, folder: str, schema, part: str = "part") -> DataFrame | None:
    """What the table holds in the parts that ``rows`` fall in; None before its first run."""
    spark = rows.sparkSession
    if not complete_runs(spark, folder):
        return None
    return read(spark, folder, schema, [r[0] for r in rows.select(part).distinct().collect()])


def add_counts(rows: DataFrame, folder: str, part: Column, keys: list[str], schema: str, batch: str) -> None:
    """Add counts to those of a table, in the parts that they fall in. A batch counts once."""
    if holds(rows.sparkSession, folder, batch):
        return
    keyed = materialize(rows.withColumn("part", part.cast("string")), "counts")
    before = touched(keyed, folder, schema)
    if before is not None:
        keyed = before.withColumn("part", part.cast("string")).unionByName(keyed)
    sums = [F.sum(c).alias(c) for c in keyed.columns if c not in (*keys, "part")]
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    replace(keyed.groupBy("part", *keys).agg(*sums).select("part", *typed), folder, part="part", batch=batch)
