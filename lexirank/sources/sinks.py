"""Text exports and durable tables.

Numbers in text exports use Java's shortest round-trip rendering of a
double ('1.0', '0.0', '2.321928094887362', '1.0E-4'), which is what Spark's
cast of a double to string produces.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.session import ensure_storage


def render_double(col: Column) -> Column:
    return col.cast("string")


def doc_length_lines(lengths: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(key, line): 'id<TAB>length' per document."""
    return lengths.select(F.col(id_col).alias("key"),
                          F.concat_ws("\t", F.col(id_col), render_double(F.col("length"))).alias("line"))


def index_lines(inverted: DataFrame, id_col: str = "file_name", value_col: str = "weight") -> DataFrame:
    """(key, line): 'term<TAB>[(id, w), (id, w)]' per term, postings in id order."""
    pairs = F.transform("postings", lambda p: F.concat(F.lit("("), p[id_col].cast("string"), F.lit(", "),
                                                       render_double(p[value_col]), F.lit(")")))
    return inverted.select(F.col("term").alias("key"),
                           F.concat(F.col("term"), F.lit("\t["), F.array_join(pairs, ", "), F.lit("]"))
                           .alias("line"))


def export_lines(keyed_lines: DataFrame, path: str) -> DataFrame:
    """Writes lines as text files at ``path``, a new folder, and returns them; both in order of their keys.

    The part files follow one another in key order, as do the rows returned.
    Lines are sorted once: ``orderBy`` deals them out by ranges of keys, and the
    checkpoint keeps the sorted ranges for the files and for the caller.
    """
    ensure_storage(keyed_lines.sparkSession)
    ordered = keyed_lines.orderBy("key").select("line").checkpoint()
    ordered.write.text(path)
    return ordered


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def add_note(spark: SparkSession, note: dict, path: str) -> None:
    """Adds a small record to the folder of notes at ``path``; earlier ones stay."""
    spark.createDataFrame([(json.dumps(note, sort_keys=True),)], "value string").coalesce(1).write.mode("append").text(path)


def read_notes(spark: SparkSession, path: str) -> list[dict]:
    """The records added at ``path``, in no particular order; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    return [json.loads(row.value) for row in spark.read.schema("value string").text(path).collect()]


def store_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Writes ``df`` as a table bucketed and sorted by ``key`` at ``path``, a new folder, and reopens it.

    Readers joining or grouping on ``key`` with the same bucket count skip the
    shuffle, and a filter on ``key`` reads only the matching bucket.
    """
    spark = df.sparkSession
    (df.write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return spark.table(table)
