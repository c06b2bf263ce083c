"""Prepare a corpus for training: from raw documents to a mix of encoded texts.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result as Parquet below the folder that the session shares
between executors, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bit_neighbours, exact_copies, language, mixture, segmentation
from paddock.sources.storage import shared_root


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or whose language can't be told; the labelled ones teach the rest."""
    return language.identified(docs, language.learn_languages(docs.where(~language.held_out())))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with one text.

    A row that is there several times stays once. Rows without a doc_id are left
    out, as no later stage could tell them apart.
    """
    kept = exact_copies.exact_copies(docs).where("kept").select("doc_id")
    # The join has brought rows with one doc_id together, so this needs no further shuffle.
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents with close fingerprints."""
    groups = bit_neighbours.near_copies(docs, shingle=3, radius=2)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages and repeats so that the sources have their target weights."""
    return mixture.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into pieces."""
    return segmentation.encode(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    root = shared_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
