"""Removal of repeated runs of lines.

Every three consecutive lines form a window, and windows overlap. A window found anywhere
earlier in the corpus covers its lines, and all covered lines go. Blank lines do not count, so
they neither hide nor make a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
#: Places of one passage are dealt to so many tasks, since a passage may stand in most documents.
SALTS = 8
_LAST = (1 << 63) - 1


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _windows(lines: Column, window: int) -> Column:
    """First and last line number of each window, with two hashes of its lines."""
    return _once(F.filter(F.transform(lines, lambda x, i: F.struct(F.btrim(x, F.lit(" \t\r\v\f")).alias("line"), i.alias("at"))),
                          lambda x: x["line"] != ""), lambda solid: _runs(solid, window))


def _runs(solid: Column, window: int) -> Column:
    def at(i):
        inside = [F.get(solid, i + k) for k in range(window)]
        texts = [x["line"] for x in inside]
        return F.struct(inside[0]["at"].alias("begin"), inside[-1]["at"].alias("end"),
                        F.xxhash64(*texts).alias("x"), F.xxhash64(F.lit(window), *texts).alias("y"))

    count = F.size(solid) - (window - 1)
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), at))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Drop the lines of every ``window``-line passage that occurs earlier in the corpus.

    Earlier means a smaller id, or a smaller position in the same document; rows with a null id
    come last. Lines are compared without white space at their ends. Texts with fewer non-blank
    lines stay as they are, as do null texts. Repeated rows with equal id and text count as one
    document. Returns the input's rows and columns with the shortened text, and ``n_lines`` and
    ``n_removed`` (null for a null text), which replace input columns of these names.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("_id"),
                        F.xxhash64(text_column).alias("_text"), F.col(text_column).alias("text"))
    found = texts.select("_id", "_text", F.explode(_windows(F.split("text", "\n", -1), window)).alias("w")).select(
        "_id", "_text", F.col("w.begin").alias("begin"), F.col("w.end").alias("end"), F.col("w.x").alias("x"), F.col("w.y").alias("y"))
    place = F.struct("_id", "_text", "begin")
    repeated = (found.groupBy("x", "y").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first < last").select("x", "y", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = found.withColumn("salt", F.pmod(F.xxhash64("_id", "_text"), F.lit(SALTS)).cast("int"))
    covered = (salted.join(repeated, ["x", "y", "salt"]).where(place > F.col("first"))
               .groupBy("_id", "_text").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_cut")))
    # input columns stay in one struct, so their names can't clash with those added here
    kept = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("_id"),
                       F.xxhash64(text_column).alias("_text")).join(covered, ["_id", "_text"], "left")
    text, cut = F.col("row")[text_column], F.col("_cut")

    # windows are in order of both ends, so what stays is the stretch before each and after the last
    def uncovered(lines):
        def stretch(i):
            begin = F.when(i == 0, 0).otherwise(F.get(cut, i - 1)["end"] + 1)
            end = F.when(i == F.size(cut), F.size(lines)).otherwise(F.get(cut, i)["begin"])
            return F.slice(lines, begin + 1, F.greatest(end - begin, F.lit(0)))

        left = F.flatten(F.transform(F.sequence(F.lit(0), F.size(cut)), stretch))
        return _once(left, lambda x: F.struct(F.array_join(x, "\n").alias("text"), F.size(x).alias("n")))

    breaks = lambda t: F.char_length(t) - F.char_length(F.replace(t, F.lit("\n"), F.lit(""))) + 1
    kept = kept.withColumn("_left", F.when(cut.isNotNull(), _once(F.split(text, "\n", -1), uncovered)))
    n = breaks(text)
    return kept.select(*[F.coalesce("_left.text", text).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in columns],
                       n.cast("long").alias("n_lines"), (n - F.coalesce("_left.n", n)).cast("long").alias("n_removed"))


def line_report(spark, root: str) -> DataFrame:
    """Documents without their repeated lines."""
    kept = remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")
