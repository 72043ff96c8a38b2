"""Turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays, personal data is masked, sources are
mixed to their target shares, and the result is packed into sequences. Each stage reads what the one before
wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.mixing import mix_sources
from prodlens.llm.near_duplicates import near_duplicate_classes
from prodlens.llm.packing import pack_documents
from prodlens.llm.personal_data import redact_personal_data
from prodlens.llm.toxicity import fit_toxicity, held_out, score_toxicity
from prodlens.sources.workspace import remove_run_dir, run_dir

def _with_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit(""))))


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labels in ``data_dir``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out()))).where("toxicity.score < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    kept = near_duplicate_classes(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_kept")).distinct()
    found = _with_hash(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_kept")))
    return found.dropDuplicates(["_id", "_kept"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind in place of each piece of personal data."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; equal ones share their copies by chance."""
    mix = (mix_sources(docs).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_mixed"))
           .agg(F.avg("copies").alias("_copies")).where("_copies > 0"))
    rows = _with_hash(docs).withColumn("_coin", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30))
    taken = rows.join(mix, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_hash") == F.col("_mixed")))
    return taken.withColumn("_copies", F.floor(F.col("_copies") + F.col("_coin")).cast("int")).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``; what stages hand on is removed at the end."""
    docs, written = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        written.append(run_dir(spark, f"corpus-{name}"))
        stage(spark, docs, data_dir).write.parquet(written[-1])
        docs = spark.read.parquet(written[-1])
    packed = STAGES[-1][1](spark, docs, data_dir).checkpoint()
    for folder in written:
        remove_run_dir(spark, folder)
    return packed
