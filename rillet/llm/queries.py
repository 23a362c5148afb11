"""The corpus jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (exact_dedup, lines, mixing, near_dedup, neighbours, passages, pieces, quality,
                        sharding, strings, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """One document in five, by its id's checksum, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.learn(docs, labels.where(~held_out()))
    scores = quality.score_documents(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards, and where it would go with one more."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=24)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 20 words that appeared earlier."""
    kept = passages.drop_repeated_passages(table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur elsewhere."""
    kept = strings.drop_repeated_strings(table(spark, folder, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents go into a mix with more even sources and languages."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, decoded again as a check."""
    return pieces.encode_documents(table(spark, folder, "documents"), piece_model())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that say what an earlier line said."""
    return lines.repeated_lines(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the eight leading components, each scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=8)
