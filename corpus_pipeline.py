"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
before the next stage reads it.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.contamination import find_contamination
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import score_quality
from candlewick.llm.queries import ACCEPTED, fitted_quality, read, tokenizer_file
from candlewick.llm.substrings import remove_repeats
from candlewick.session import fresh_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_quality(docs, fitted_quality(spark, folder))
    return scored.where(F.col("score") >= ACCEPTED).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    later = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that an earlier document has too, and drop what is left empty."""
    cut = remove_repeats(docs, keep_spacing=True).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    dirty = found.where("n_hit > 0 and n_hit * 20 >= n_words").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
