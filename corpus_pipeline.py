"""Preparation of a text corpus for training, from raw documents to batches.

Each stage takes the documents that the one before it kept and returns those that
stay, with the same columns; the last one deals them into batches.  Every stage's
result is written to the shared work folder before the next one begins, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.decontaminate import leaks
from quayline.llm.exact_dedup import exact_duplicates
from quayline.llm.language_id import UNKNOWN, fit, identified
from quayline.llm.ngram_join import similar_documents
from quayline.llm.packing import packed
from quayline.llm.storage import written
from quayline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognized.

    If no language can be learned, as from documents without labels, only those
    without a letter are dropped.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identified(docs, model, *(F.col(c) for c in docs.columns)) \
        .where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with the same text."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word n-grams."""
    return docs.join(similar_documents(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into length buckets and token-budget batches."""
    return packed(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("similar documents", one_of_similar),
    ("benchmark leaks", without_benchmark),
    ("batches", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
