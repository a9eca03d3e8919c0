"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the stage before it kept, and its result is
written and read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.decontamination import find_benchmark_items
from lexirank.llm.exact_dedup import exact_duplicates
from lexirank.llm.language import UNDETERMINED, identify_languages
from lexirank.llm.near_dedup import near_duplicates
from lexirank.llm.packing import pack
from lexirank.llm.storage import stage

#: Below this mean probability of the best language, a text is no prose in any of them.
LEAST_SCORE = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The other documents. Dropped ids are written first, so that Spark knows their size: a small list is broadcast, and no text is shuffled."""
    ids = stage(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language: without letters, or unlike all languages learned from the labelled ones."""
    found = identify_languages(docs, F.lit(True))
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_SCORE)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 ids; each piece carries its ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
