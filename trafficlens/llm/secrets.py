"""Secret scans that never read the same content twice.

Every version of every file is a blob, named by the SHA-256 digest of its text. A ledger keeps,
for each blob, which rule versions have scanned it and what they found. A scan looks up its blobs,
reads only those that miss a rule version, adds them to the ledger, and joins the findings back to
all paths that hold the content. Changing a rule means raising its version: only that rule runs
again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import work_path


class Rule(NamedTuple):
    """A pattern whose leftmost non-overlapping matches count when ``group`` has ``least``
    characters or more. ``hint`` is a cheaper pattern that every match contains."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which findings that start together are listed.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}"),
)
SPAN = "array<struct<rule:string,begin:int,end:int>>"
#: Paths of one content are dealt to so many tasks when findings are joined back to them.
SALTS = 16
LEDGER = f"blob string, rules array<string>, findings {SPAN}"


def running_sums(numbers: Column) -> Column:
    """Sums of all entries up to each one. Each round doubles how far a sum reaches back."""
    def reach(total, k):
        return F.transform(total, lambda x, i: x + F.when(i >= k, F.get(total, i - k)).otherwise(0))

    return F.aggregate(F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda k: k < F.size(numbers)), numbers, reach)


def spans(text: Column, rule: Rule) -> Column:
    """Findings of one rule, in code points with an exclusive end.

    Matches and the gaps between them alternate, so their lengths give all positions.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    zipped = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    lengths = F.transform(F.filter(zipped, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        *[F.char_length(m[c]).alias(c) for c in ("gap", "whole", "part")]))

    def place(m):
        ends = running_sums(F.transform(m, lambda x: x["gap"] + x["whole"]))
        placed = F.transform(F.arrays_zip(m.alias("m"), ends.alias("end")), lambda x: F.struct(
            F.lit(rule.name).alias("rule"), (x["end"] - x["m"]["whole"]).alias("begin"), x["end"].alias("end"), x["m"]["part"].alias("part")))
        return F.transform(F.filter(placed, lambda x: x["part"] >= rule.least), lambda x: F.struct(x["rule"], x["begin"], x["end"]))

    # the lengths are used several times but worked out once
    found = F.get(F.transform(F.array(lengths), place), F.lit(0))
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast(SPAN)).cast(SPAN)


def read_ledger(spark, ledger: str) -> DataFrame:
    """All ledger entries; a ledger that does not exist yet is empty."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LEDGER)


def unseen_blobs(blobs: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """One row of ``(blob, at, text)`` per content that misses a rule version, with the
    ``missing`` ones."""
    names = F.array(*[F.lit(r.name) for r in rules])
    done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    # the copy to read is chosen by digest and place only, so texts move once
    first = (blobs.groupBy("blob").agg(F.min("at").alias("at")).join(done, "blob", "left")
             .withColumn("missing", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
             .where(F.size("missing") > 0).select("blob", "at", "missing"))
    return blobs.join(first, ["blob", "at"])


def scan_secrets(docs: DataFrame, ledger: str, rules=RULES, path_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Find secrets in every text and record them in the ledger folder.

    Returns one row per input row: ``path``, ``blob`` and ``findings``, an array of rule, begin and
    end in order of begin and then of the rules. A null text counts as empty. Several rows may
    share a path, as versions of one file; rows with a null path are scanned too. A scan that
    failed can run again: entries written twice count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    blobs = docs.select(F.col(path_column).alias("path"), F.coalesce(text_column, F.lit("")).alias("text")).select(
        "path", "text", F.sha2("text", 256).alias("blob"))
    placed = blobs.select("blob", "text", F.xxhash64("path").alias("at"))
    scanned = unseen_blobs(placed, read_ledger(spark, ledger), rules).select(
        "blob", F.col("missing").alias("rules"),
        F.concat(*[F.when(F.array_contains("missing", r.name), spans(F.col("text"), r)).otherwise(F.array().cast(SPAN))
                   for r in rules]).alias("findings"))
    scanned.write.mode("append").parquet(ledger)
    rank = F.array(*[F.lit(r.name) for r in rules])
    # most contents hold nothing, so only those with findings are repeated for each salt
    # a pair of content and rule may stand in the ledger twice, with the same findings
    known = (read_ledger(spark, ledger).where(F.size("findings") > 0)
             .select("blob", "findings", F.explode(F.array_intersect("rules", rank)).alias("rule"))
             .groupBy("blob", "rule").agg(F.first(F.filter("findings", lambda f: f["rule"] == F.col("rule"))).alias("found"))
             .groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("some")))
    ordered = F.transform(F.array_sort(F.transform("some", lambda f: F.struct(
        f["begin"].alias("begin"), F.array_position(rank, f["rule"]).alias("rank"), f["end"].alias("end"), f["rule"].alias("rule")))),
        lambda f: F.struct(f["rule"].alias("rule"), f["begin"].alias("begin"), f["end"].alias("end")))
    salted = known.select("blob", ordered.alias("found"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    paths = blobs.select("path", "blob", F.pmod(F.xxhash64("path"), F.lit(SALTS)).cast("int").alias("salt"))
    findings = F.coalesce("found", F.array().cast(SPAN))
    return paths.join(salted, ["blob", "salt"], "left").select("path", "blob", findings.alias("findings"))


def secret_report(spark, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans as ``kind:start:end``."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"), work_path(spark, "secret-ledger"))
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    listed = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", kind(f), f["begin"], f["end"])), ",")
    count = lambda k: F.size(F.filter("findings", lambda f: kind(f) == k)).cast("long")
    return found.select(F.col("path").alias("doc_id"), *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
