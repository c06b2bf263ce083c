"""The corpus operators applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import (
    bit_neighbours,
    exact_copies,
    language,
    licences,
    mixture,
    page_text,
    pivot_search,
    segmentation,
    token_lengths,
    vector_forest,
    whitening,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by equal text; the first of each group stays."""
    return exact_copies.exact_copies(_table(spark, base, "documents"))


def near_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles that differ in two bits at most."""
    return bit_neighbours.near_copies(_table(spark, base, "documents"), shingle=3, radius=2)


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix weighing sources 3, 1, 2 in turn takes from each document."""
    return mixture.words_taken(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    return language.cross_checked(_table(spark, base, "documents"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document as pieces of a public vocabulary, with its next best segmentations."""
    return segmentation.encode(_table(spark, base, "documents"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(_table(spark, base, "pages"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_lengths.token_lengths(_table(spark, base, "documents"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings, linked where their cosine is 0.9 or more."""
    return vector_forest.linked_vectors(_table(spark, base, "embeddings"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """All licence notices in the documents."""
    return licences.find_licences(_table(spark, base, "documents"))


def highest_products(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product."""
    vectors = _table(spark, base, "embeddings")
    return pivot_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whitened(_table(spark, base, "embeddings"))
