"""Ticket exports in CSV, the form in which the city hands over its data.

Files are bound by the names in their header lines, so columns may stand in any order and others are
ignored. All values are read as text first. Rows with a value that its column can't hold, or with too
many fields, go to a quarantine with the reasons.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import materialize
from trafficlens.sources.files import MissingTableError
from trafficlens.sources.tables import VIOLATIONS_SCHEMA, table_path

#: An empty field is null and a quoted empty one is text; quotes within quotes are doubled, and a value
#: in quotes may hold line breaks.
FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "nullValue": None, "columnNameOfCorruptRecord": "_broken"}


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """CSV files below a folder by their columns; reads no more than the first line of each."""
    jvm = spark._jvm
    top = jvm.org.apache.hadoop.fs.Path(folder)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    paths, listed = [], fs.listFiles(top, True) if fs.exists(top) else None
    while listed is not None and listed.hasNext():
        file = listed.next()
        if file.getPath().getName().endswith(".csv") and file.getLen():
            paths.append(file.getPath())

    def header(path):
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            return tuple(next(csv.reader([lines.readLine().lstrip("﻿")])))
        finally:
            lines.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for path, columns in zip(paths, pool.map(header, paths)):
            found.setdefault(columns, []).append(path.toString())
    return found


def read_tickets_csv(spark: SparkSession, folder: str, line_end: str = "\n") -> DataFrame:
    """All rows of an export with the columns of the ticket table and ``reasons``, empty for good rows.

    Text keeps every character. Missing columns are null. Lines end in ``line_end``.
    """
    found = _files_by_header(spark, folder)
    if not found:
        raise MissingTableError(f"no CSV files with a header below {folder}")
    parts = []
    for columns, paths in sorted(found.items()):
        names = [f"{i}_{c}" for i, c in enumerate(columns)]
        schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in [*names, "_broken"])
        raw = spark.read.schema(schema).options(**FORMAT, emptyValue="", lineSep=line_end).csv(paths)
        text = {f.name: F.col(f"`{names[columns.index(f.name)]}`") if f.name in columns else F.lit(None).cast("string") for f in VIOLATIONS_SCHEMA}
        typed = {f.name: text[f.name].try_cast(f.dataType) for f in VIOLATIONS_SCHEMA}
        faults = [F.when(text[c].isNotNull() & typed[c].isNull(), F.concat(F.lit(c + ": "), text[c])) for c in typed]
        faults.append(F.when(F.col("_broken").isNotNull(), F.concat(F.lit("fields: "), F.col("_broken"))))
        parts.append(raw.select(*[v.alias(c) for c, v in typed.items()], F.array_compact(F.array(*faults)).alias("reasons")))
    return reduce(DataFrame.unionByName, parts)


def import_tickets_csv(spark: SparkSession, folder: str, root: str, line_end: str = "\n") -> DataFrame:
    """Write an export as the ticket table of the folder ``root``, from which every job can then run.

    Rows that can't be read go to the table ``violations_quarantine`` beside it. Returns the tickets.
    """
    counts = Observation()
    good = F.size("reasons") == 0
    rows = materialize(read_tickets_csv(spark, folder, line_end).observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(good).alias("kept")), "csv-tickets")
    print(f"rows read {counts.get['read']}, rows kept {counts.get['kept']}")
    rows.where(~good).write.mode("errorifexists").parquet(table_path(root, "violations_quarantine"))
    rows.where(good).drop("reasons").write.mode("errorifexists").parquet(table_path(root, "violations"))
    return spark.read.schema(VIOLATIONS_SCHEMA).parquet(table_path(root, "violations"))
