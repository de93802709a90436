"""Reports of the text operators over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``conversations``.

Each function takes ``(spark, root)``, applies one operator to whole tables and returns its result,
with digests in place of long texts.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm import chat_format, chunk_dedup, decontamination, hard_negatives, line_dedup, packing, phrases
from confluo.llm import quality_classifier, quality_rules, simhash, surrogates, token_counts, token_files
from confluo.session import run_folder


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and returns turn counts and digests of texts and loss mask."""
    return chat_format.formatted_digests(chat_format.format_conversations(turns))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of each document, with its host's failure rate."""
    docs = documents(spark, root).select("doc_id", "source", "text")
    judged = quality_rules.judge_documents(docs, keep_text=False)
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "host_failure_rate")


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = line_dedup.drop_shared_lines(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def replace_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Document texts with surrogates for personal data and credentials."""
    docs = documents(spark, root).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key=os.environ.get("SURROGATE_KEY", "example key"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents: one row for each document and item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.find_items(documents(spark, root).select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.start", "m.edits")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(documents(spark, root))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document by a classifier that never saw a fifth of the labels."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    model = quality_classifier.fit_quality(docs, labels)
    return quality_classifier.with_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id files and returns what the files hold for each."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, root), folder, tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2048 tokens."""
    docs = documents(spark, root).select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path("word_bpe_49k.json")).drop("text")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two to four words of each language."""
    return phrases.mine_phrases(documents(spark, root).select("lang", "text"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, and which document of each stays."""
    docs = documents(spark, root).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return chunk_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh row gets a wrong label to learn from.

    Components are taken in steps of 1/256, so that scores are whole numbers.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select(
        F.col("vec_id").alias("id"), wrong.alias("label"), F.transform(x, lambda c: F.floor(256 * c)).alias("v"),
        (F.col("vec_id") % 50 == 0).alias("is_anchor"))
    return hard_negatives.mine_hard_negatives(rows)
