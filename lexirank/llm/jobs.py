"""Jobs over a folder of Parquet tables; each returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.decontamination import find_benchmark_items
from lexirank.llm.exact_dedup import exact_duplicates
from lexirank.llm.language import identify_languages
from lexirank.llm.line_dedup import remove_repeated_passages
from lexirank.llm.near_dedup import near_duplicates
from lexirank.llm.packing import pack
from lexirank.llm.scoring import score_texts
from lexirank.llm.sharding import shard_by_bytes
from lexirank.llm.vector_dedup import near_duplicate_vectors
from lexirank.llm.warc import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 1


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 ids."""
    return pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    found = identify_languages(table(spark, folder, "documents"), ~held_out(3))
    return found.select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_by_bytes(table(spark, folder, "documents").select("doc_id", "text"), 16)
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that others have as well."""
    return remove_repeated_passages(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads every record back through the index."""
    return read_archives(write_archives(table(spark, folder, "pages")), payloads=False).drop("payload", "key")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from four fifths of them."""
    return score_texts(table(spark, folder, "documents"), held_out(5))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within each label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
