"""Prepare a training corpus: ``documents`` in, packed token sequences out.

Each stage takes what the stage before it kept, written as Parquet and read
again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm import ngram_join, packing, quality, secret_scan, source_mix
from contrail.llm.text import read_corpus
from contrail.session import fresh_subdir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    kept = quality.judge_quality(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id."""
    groups = ngram_join.near_copy_groups(docs)
    first = groups.filter("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys; every document stays."""
    ratios = secret_scan.train_randomness(secret_scan.labelled_strings(docs))
    scanned = secret_scan.scan_secrets(docs, ratios)
    return with_lengths(scanned.withColumn("text", secret_scan.mask_secrets(F.col("text"), F.col("spans"))))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source reaches its target share of words."""
    schedule, _ = source_mix.mix_sources(docs)
    return with_lengths(source_mix.mixed_documents(docs, schedule))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack_documents(docs, "word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{fresh_subdir(spark, 'corpus')}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
