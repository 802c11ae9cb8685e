"""Mixing of sources to target sizes by entropy balancing.

Each source must contribute a given number of words. Among all document rates that do so, the mix
takes those closest to one in relative entropy. Document ``i`` then has the rate ``exp(λ g_i)``, at
most the largest number of copies: λ is one multiplier per source, and ``g_i`` the logarithm of the
document's size. So long documents move first, but gently. The multipliers minimise a convex dual.
Every Newton step sums its gradient and Hessian over the documents of all sources at once, as counts
of equal sizes, and sums are exact decimals, so reruns agree. Rates are then rounded to whole copies:
documents go by falling size, and each rounding repays what the ones before it left over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.indexing import with_global_index
from trafficlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 60
MISS = 1e-6
GROUP_DOCUMENTS = 1000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> DataFrame:
    """Word targets of ``(source, source_size, documents)`` rows, one per source.

    Sources in code-point order, null last, take the weights in turn. They share ``share`` times
    all words by weight; a source stops at ``most`` times its size, and the rest is shared again
    among the others until none is above.
    """
    ordered = with_global_index(sizes, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))).cast("int"))
    ordered = materialize(ordered.withColumn("weight", weight), "mix-sources")
    total = ordered.agg(F.sum("source_size")).first()[0] or 0
    cap, unit = F.col("source_size") * float(most), 0.0
    while True:
        full = cap <= F.col("weight") * unit
        row = ordered.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("full"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        raised = (share * total - row["full"]) / row["open"]
        if raised <= unit * (1 + 1e-12):
            break
        unit = raised
    return ordered.withColumn("target", F.least(cap, F.col("weight") * unit)).drop("place", "weight")


def _tilted(multiplier: Column, size: Column, most: int) -> Column:
    """A document's rate; one for a document without words."""
    return F.least(F.exp(multiplier * F.log2(size + 1.0)), F.lit(float(most)))


def source_multipliers(sizes: DataFrame, targets: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """The multiplier of each source, by Newton's method on all sources side by side.

    ``sizes`` counts the documents ``n`` of each ``source`` and ``size``; ``targets`` holds ``source``,
    ``source_size`` and ``target``. A step that leaves the range known to hold the solution is
    replaced by that range's middle. The multiplier is null where a source has no target, and
    infinite where it is taken ``most`` times as a whole.
    """
    ratio, top = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), math.log(most)
    whole = ratio >= most * (1 - 1e-12)
    solved, fixed = (ratio <= 0) | whole, F.when(whole, float("inf"))
    state = targets.select(
        "source", "source_size", "target", solved.alias("solved"), F.when(solved, fixed).otherwise(0.0).alias("multiplier"),
        F.least(F.lit(0.0), F.log(ratio)).alias("low"), F.when(ratio > 1, top).otherwise(0.0).alias("high"))
    state = materialize(state, "mix-multipliers")
    sizes = sizes.where("size > 0").withColumnRenamed("source", "of")
    m, g = F.col("multiplier"), F.log2(F.col("size") + 1.0)
    rate = _tilted(m, F.col("size"), most)
    words = F.col("n") * F.col("size") * rate
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")
    for _ in range(NEWTON_STEPS):
        if state.where("not solved").isEmpty():
            break
        open_ = state.where("not solved").join(sizes, F.col("source").eqNullSafe(F.col("of")))
        sums = open_.groupBy(*state.columns).agg((exact(words) - F.col("target")).alias("gradient"),
                                                 exact(F.when(rate < most, words * g).otherwise(0.0)).alias("hessian"))
        near = F.abs("gradient") <= MISS * F.col("target")
        low = F.when(F.col("gradient") < 0, m).otherwise(F.col("low"))
        high = F.when(F.col("gradient") > 0, m).otherwise(F.col("high"))
        newton = m - F.try_divide("gradient", "hessian")
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        moved = sums.select("source", "source_size", "target", near.alias("solved"), F.when(near, m).otherwise(step).alias("multiplier"),
                            low.alias("low"), high.alias("high"))
        state = materialize(state.where("solved").unionByName(moved), "mix-multipliers")
    return state.select("source", "multiplier")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MAX_COPIES,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """How many copies of each document a mix with the wanted source sizes takes.

    Returns one row per input row: ``doc_id``, ``text_hash`` (of the text, to find rows with null or
    repeated ids), ``size`` in words (0 for a null text), ``source_size``, ``target``, ``rate`` and
    ``copies``, at most ``most``. A null source is a source of its own. The result depends on the
    rows only, not on their order or partitions. Other columns are ignored.
    """
    sized = materialize(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
        F.xxhash64(text_column).alias("text_hash"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = materialize(source_targets(sizes, weights, share, most), "mix-targets")
    multipliers = source_multipliers(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), targets, most)
    targets = (targets.withColumnRenamed("source", "of").join(multipliers, F.col("source").eqNullSafe(F.col("of"))).drop("source")
               .withColumn("groups", F.ceil(F.col("documents") / group_documents)))
    rate = F.when(F.col("multiplier") == float("inf"), float(most)).otherwise(_tilted(F.col("multiplier"), F.col("size"), most))
    rated = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", F.when(F.col("multiplier").isNull(), 0.0).otherwise(rate)))
    # groups of bounded size, so a source with a third of all documents spreads over the cluster
    grouped = (rated.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_hash"), "groups"))
               .groupBy("source", "group", "source_size", "target")
               .agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("less"), "text_hash", "doc_id", "rate"))).alias("docs")))

    def take(state, doc):
        size, whole = -doc["less"], F.floor(doc["rate"])
        due = state["due"] + (doc["rate"] - whole) * size
        more = F.when((due * 2 >= size) & (size > 0) & (whole < most), 1).otherwise(0)
        return F.struct((due - more * size).alias("due"), F.concat(state["more"], F.array(more)).alias("more"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<int>").alias("more"))
    picked = grouped.withColumn("more", F.aggregate("docs", start, take)["more"])
    return picked.select("source_size", "target", F.explode(F.arrays_zip("docs", "more")).alias("d")).select(
        F.col("d.docs.doc_id").alias("doc_id"), F.col("d.docs.text_hash").alias("text_hash"),
        (-F.col("d.docs.less")).alias("size"), "source_size", "target", F.col("d.docs.rate").alias("rate"),
        (F.floor("d.docs.rate") + F.col("d.more")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as :func:`mix_sources` takes it."""
    copies = (mix_sources(docs, **options).where("copies > 0")
              .groupBy(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_text"))
              .agg(F.max("copies").alias("_copies")))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(options.get("id_column", "doc_id")).cast("long"), F.lit(0)).alias("_id"),
                        F.xxhash64(options.get("text_column", "text")).alias("_text"))
    return (keyed.join(copies, ["_id", "_text"]).withColumn("_again", F.explode(F.sequence(F.lit(1), "_copies")))
            .select("row.*"))


def mix_report(spark, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside the target of its source."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
