"""Corpus jobs: each reads the tables it needs from a folder and runs one operator over all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm import (licenses, neighbours, ngram_join, packing, quality, secret_scan, sharding, source_mix,
                          substring_dedup, token_counts, toxicity)
from contrail.llm.text import read_corpus


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan training cost and find texts over the context length."""
    return token_counts.count_tokens(read_corpus(spark, folder), "piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, folder), "word_bpe_49k.json")


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    schedule, documents = source_mix.mix_sources(read_corpus(spark, folder))
    return source_mix.words_taken(schedule, documents)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the ids."""
    docs = read_corpus(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels, 1500, 50_000))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, with the statistics that decide it."""
    return quality.judge_quality(read_corpus(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, tokens and keys."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    ratios = secret_scan.train_randomness(secret_scan.labelled_strings(docs))
    scanned = secret_scan.scan_secrets(docs, ratios)
    base = F.filter("spans", lambda span: span["kind"] < len(secret_scan.BASE))

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(secret_scan.BASE)]
    return scanned.select("doc_id", *counts, F.sha2(secret_scan.write_spans(base), 256).alias("base_sha256"),
                          secret_scan.write_spans(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_copy_groups(read_corpus(spark, folder), n=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, to judge how well an embedding groups its input."""
    vectors = read_corpus(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_corpus(spark, folder)
    model = licenses.train_licences(licenses.ordinary_paragraphs(docs))
    return licenses.find_licences(docs, model)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    return substring_dedup.remove_repeats(read_corpus(spark, folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equal numbers of documents, most of which stay where they are when a shard is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
