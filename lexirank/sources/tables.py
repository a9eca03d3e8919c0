"""Readers for the raw input tables, each with a declared schema.

Nothing is inferred: a schema drift in the landing data fails the read instead
of silently changing types.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("collection", T.StringType(), False),
    T.StructField("written_at", T.TimestampType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

SEARCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("asked_at", T.TimestampType(), False),
    T.StructField("text", T.StringType(), True),
])

STOP_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("entry", T.StringType(), False),
])

RELEVANCE_JUDGMENTS_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("relevant", T.BooleanType(), True),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("text", T.StringType(), True),
])

BENCHMARK_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file deliveries: one row per delivery, repeats included."""
    return read_table(spark, table_path(tables_dir, "doc_files"), DOC_FILES_SCHEMA)


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search log: one row per logged search, repeats included."""
    return read_table(spark, table_path(tables_dir, "search_requests"), SEARCH_REQUESTS_SCHEMA)


def read_stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word file, one row per line as stored."""
    return read_table(spark, table_path(tables_dir, "stop_lines"), STOP_LINES_SCHEMA)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The untagged shared corpus (doc_id, text)."""
    return read_table(spark, table_path(tables_dir, "documents"), DOCUMENTS_SCHEMA)


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items (item_id, text), each a long query."""
    return read_table(spark, table_path(tables_dir, "benchmark"), BENCHMARK_SCHEMA)


def read_relevance_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers' verdicts on pairs of a search and a file, repeats included."""
    return read_table(spark, table_path(tables_dir, "relevance_judgments"), RELEVANCE_JUDGMENTS_SCHEMA)


def table_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A name for the present content of some tables: it changes with the files' paths, sizes or times."""
    parts = []
    for name in names:
        files = spark.read.parquet(table_path(tables_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.bit_xor(F.xxhash64(*files.columns)).alias("files")).first().files)
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
