"""The operators applied to the tables of a folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.archive import read_archive, write_archive
from candlewick.llm.chat import format_conversations, read_conversations
from candlewick.llm.collocations import collocations
from candlewick.llm.contamination import find_contamination
from candlewick.llm.language import fit_languages, identify_languages
from candlewick.llm.likelihood import score_likelihood
from candlewick.llm.main_text import extract_main_text
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.neighbours import nearest_neighbours
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import fit_quality, score_quality
from candlewick.llm.substrings import remove_repeats
from candlewick.session import fresh_path
from candlewick.sources.tables import table_path


ACCEPTED = 0.3  # the lowest quality score that counts as good


def held_out() -> Column:
    """A fifth of the documents, by their ids, whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """The definition of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document belongs to 13-word passages of benchmark items?"""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are connected by a 5-word shingle similarity of 0.75 or more?"""
    return near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones?"""
    cut = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document go in sequences of 2,048 tokens?"""
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten vectors are nearest to every hundredth one?"""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is the article on each page?"""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and learned text."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    back = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def fitted_quality(spark: SparkSession, folder: str):
    """Quality weights learned from the labels that are not held out."""
    return fit_quality(read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document to be of good quality?"""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fitted_quality(spark, folder))
    accepted = (F.col("score") >= ACCEPTED).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", accepted.alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, read the archive back and list its records."""
    path = fresh_path(spark, "archive")
    write_archive(read(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable are each document's words from the words around them?"""
    return score_likelihood(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document written in?"""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out()).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Which phrases of each language are more than the sum of their words?"""
    return collocations(read(spark, folder, "documents"))
