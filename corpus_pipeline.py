"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost executor
repeats at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import lines, mixing, packing, similar, toxicity
from trafficlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not read as toxic, judged by the labels in ``root``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of lines that stand earlier; those of which nothing stays go."""
    left = lines.remove_repeated_lines(docs).where((F.coalesce("n_removed", F.lit(0)) == 0) | (F.btrim("text", F.lit(" \n\t\r")) != ""))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of one length, as pieces of documents."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_repeated_lines), ("near_duplicates", drop_near_copies),
          ("mixing", mix_sources), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents in ``root`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
