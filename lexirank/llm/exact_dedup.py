"""Exact duplicates through an extendible-hash index on shared files.

The index has one entry per distinct text. Entries lie in buckets by the
leading bits of the text's hash; a directory maps those bits to buckets. While
a bucket holds too many entries, the directory doubles (it reads one more bit)
and the bucket splits. Different texts with one hash form a chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm.storage import stage

MAX_DEPTH = 16


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(loads: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The buckets as (first cell, cells), in key order.

    ``loads`` counts the entries of each cell, one of the ``2**max_depth``
    equal ranges of hashes. A bucket over ``capacity`` splits in two halves
    until it is one cell, which then may hold more.
    """
    buckets, depth = {0: sum(loads.values())}, 0
    while depth < max_depth and any(load > capacity for load in buckets.values()):
        depth += 1
        width = 1 << max_depth - depth
        full = {first for first, load in buckets.items() if load > capacity}
        halves = {first + half * width: 0 for first in full for half in (0, 1)}
        for cell, load in loads.items():
            first = cell - cell % width
            if first - first % (2 * width) in full and first in halves:
                halves[first] += load
        buckets = {first: load for first, load in buckets.items() if first not in full} | halves
    firsts = sorted(buckets)
    return [(first, after - first) for first, after in zip(firsts, [*firsts[1:], 1 << max_depth])]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1 << 20) -> DataFrame:
    """The stored index: bucket, key, chain, digest, keep_id and group_size of each distinct text.

    Tasks compare whole texts byte by byte within each hash, after copies have
    been counted where they were read; a text with very many copies thus takes
    one row per reading task. Then each bucket's owner writes its range of
    keys, with the chain number telling apart texts of equal hash.
    """
    text = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text"))
    entries = stage(
        text.groupBy(F.xxhash64("text").alias("key"), "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"), "entries")
    cell = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    loads = {row.cell: row["count"] for row in entries.groupBy(cell.alias("cell")).count().toLocalIterator()}
    buckets = directory(loads, capacity)
    owners = docs.sparkSession.createDataFrame(
        [(number, first + step) for number, (first, width) in enumerate(buckets) for step in range(width)], "bucket int, cell int")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("keep_id", "digest"))
    return stage(
        entries.withColumn("cell", cell).join(F.broadcast(owners), "cell").drop("cell")
        .repartitionById(len(buckets), "bucket").withColumn("chain", chain), "index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1 << 20) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical once each run of white space is one
    space; null counts as empty, so null and empty texts form one group. The
    smallest id of a group is kept. Rows that repeat that id are all kept.
    """
    index = build_index(docs, id_col, text_col, capacity).select("key", "digest", "keep_id", "group_size")
    text = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text"))
    return (text.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest")).join(index, ["key", "digest"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))
