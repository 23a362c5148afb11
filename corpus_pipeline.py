"""A cleaned, mixed and tokenised training corpus from a folder of raw documents.

Each stage takes (spark, docs, folder) and works on all documents that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import exact_dedup, mixing, near_dedup, pieces, quality
from rillet.llm.frames import stored
from rillet.llm.queries import piece_model, table


def keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is listed, with their own columns; rows without an id stay too."""
    listed = docs.join(ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)
    return listed.unionByName(docs.where("doc_id IS NULL"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the labelled documents' vote rejects."""
    model = quality.learn(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality.keep_above(docs, model, 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text but for the case of A-Z, keep one."""
    return keep(docs, exact_dedup.exact_groups(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep one."""
    return keep(docs, near_dedup.near_duplicates(docs).where("kept").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out overrepresented sources and languages."""
    return mixing.mix(docs).where("kept").select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read back."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
