"""Jobs of (spark, data_dir) over the tables of documents, vectors, pages and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import bpe, disclosure, jaccard, languages, mixing, repetition, sentences, token_counts, weak_labels
from tripflow.sources.tables import read_named


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_rules(read_named(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.jaccard_components(read_named(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the weighted mix takes from every document."""
    return mixing.mix_sources(read_named(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded."""
    return bpe.encode_documents(read_named(spark, data_dir, "documents"), with_ids=False)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_named(spark, data_dir, "documents"))


def disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document."""
    return disclosure.find_disclosures(read_named(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return sentences.remove_repeated_passages(read_named(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a scorer trained on the votes of simple rules."""
    return weak_labels.classify_quality(read_named(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with word models from the labelled documents."""
    return languages.identify_languages(read_named(spark, data_dir, "pages"), read_named(spark, data_dir, "documents"))
