"""Removes passages of more than a number of words that repeat across documents.

At every line a chunk opens, and it closes with the line that takes it over that
number of words. Another chunk ends at every line and reaches back until it is
over that number. A passage is thus cut alike wherever it stands, whatever lines
surround it, and each of its lines lies in a chunk within it. A hash that rolls over the lines' hashes tells which chunks may
repeat; only their texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm.storage import stage


def _chunks(lines: DataFrame, words: int, *more) -> DataFrame:
    """id, first, count and print of the chunk that opens at each line and of the one that ends there, and ``more`` columns over its lines.

    Words are counted by the spaces between them; an empty line counts as one.
    """
    line = lines.select("id", F.posexplode("lines").alias("first", "line")).withColumn("words", F.size(F.split("line", " ")).cast("long"))
    needed = line.select("id", "first", "words", F.xxhash64("line").alias("hash"), *(["line"] if more else []))
    placed = needed.withColumn("upto", F.sum("words").over(Window.partitionBy("id").orderBy("first"))).withColumn("before", F.col("upto") - F.col("words"))
    opens = Window.partitionBy("id").orderBy("before").rangeBetween(0, words)
    ends = Window.partitionBy("id").orderBy("upto").rangeBetween(-words, 0)
    both = placed.select("id", *(F.struct(
        F.min("first").over(chunk).alias("first"), F.sum("words").over(chunk).alias("words"), F.count("*").over(chunk).cast("int").alias("count"),
        F.xxhash64(F.collect_list("hash").over(chunk)).alias("print"), *(column.over(chunk).alias(name) for name, column in more)).alias(side)
        for side, chunk in (("opened", opens), ("ended", ends))))
    return both.select("id", F.inline(F.array("opened", "ended"))).filter(F.col("words") > words).drop("words")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50) -> DataFrame:
    """One row per document: its id, text without repeated passages, lines and removed_lines.

    A passage is a run of whole lines with more than ``words`` words. It stays in
    the document with the smallest id that has it, as often as it stands there,
    and goes from all others. A null text becomes an empty one. Ids must be unique.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n").alias("lines"))
    prints = stage(_chunks(lines, words).select("id", "print"), "prints")
    shared = stage(prints.groupBy("print").agg(F.min("id").alias("one"), F.max("id").alias("other")).filter("one != other").select("print"), "shared")
    suspects = lines.join(prints.join(shared, "print", "left_semi").select("id").distinct(), "id", "left_semi")
    texts = stage(_chunks(suspects, words, ("text", F.collect_list("line"))).join(shared, "print", "left_semi")
                  .select("id", "first", "count", F.array_join("text", "\n").alias("text")), "passages")
    keepers = texts.groupBy("text").agg(F.min("id").alias("keep_id")).select(F.sha2("text", 256).alias("digest"), "keep_id")
    repeats = texts.select("id", "first", "count", F.sha2("text", 256).alias("digest")).join(keepers, "digest").filter("id != keep_id")
    removed = repeats.select("id", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("at")).groupBy("id").agg(F.collect_set("at").alias("removed"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = lines.join(removed, "id", "left").withColumn("kept", F.when(F.col("removed").isNull(), every).otherwise(F.array_except(every, "removed")))
    return kept.select(F.col("id").alias(id_col), F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
                       F.size("lines").alias("lines"), (F.size("lines") - F.size("kept")).alias("removed_lines"))
