"""Turns raw documents into packed training sequences.

Each stage reads what its predecessor kept, and all but the last return the columns of
``documents``.  ``run`` writes every stage's result as Parquet in the session's shared
checkpoint folder and hands on what it reads back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm import decontamination, line_dedup, packing, quality_rules, queries, simhash
from confluo.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_rules.judge_documents(docs).where("kept").select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that repeat this id are one document and stay once; documents without an id stay.
    """
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id").groupBy("doc_id").agg(
        F.min(F.struct("text", *(c for c in COLUMNS if c not in ("doc_id", "text")))).alias("_r"))
    return (kept.select("doc_id", "_r.*").select(*COLUMNS)
            .unionByName(docs.where(F.col("doc_id").isNull()).select(*COLUMNS)))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_items(docs, items).where(F.size("matches") == 0).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = queries.documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
