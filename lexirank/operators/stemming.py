"""Stemming jobs.

The stemmer is a per-word helper; these jobs decide where it runs. Text is
lowercased on the JVM side (Unicode), and the helper only sees distinct
words: the vocabulary for the dictionary, or per-document pre-aggregated
tokens in the indexing pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import LETTER_RUN_PATTERN, stem


def stem_vocabulary(tokens_df: DataFrame, token_col: str = "token") -> DataFrame:
    """(token, term): each distinct lowercased token and its stem.

    ``distinct`` is a partial-then-final aggregation, so each task ships only
    its own distinct words; the stem helper runs once per word.
    """
    vocab = tokens_df.select(F.lower(F.col(token_col)).alias("token")).distinct()
    return vocab.select("token", stem(F.col("token")).alias("term"))


def stem_text_rewrite(docs: DataFrame, id_col: str = "file_name", text_col: str = "body",
                      out_col: str = "stemmed_body") -> DataFrame:
    """Every maximal run of Unicode letters replaced by the stem of its lowercase form.

    All other characters stay where they were. The body is cut into alternating
    letter and non-letter runs, letter runs are stemmed, and the pieces are
    joined back in position order. Grouping is by document id; documents
    partitioned by id need no shuffle.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTER_RUN_PATTERN}|\\P{{L}}+"), 0)
    pieces = (docs.select(id_col, F.posexplode_outer(runs).alias("pos", "piece"))
              .withColumn("is_word", F.col("piece").rlike(f"^{LETTER_RUN_PATTERN}$")))
    words = (pieces.filter("is_word")
             .groupBy(id_col, "piece").agg(F.collect_list("pos").alias("positions"))
             .withColumn("stemmed", stem(F.lower("piece")))
             .select(id_col, F.explode("positions").alias("pos"), "stemmed"))
    others = pieces.filter(~F.col("is_word")).select(id_col, "pos", F.col("piece").alias("stemmed"))
    rebuilt = (words.unionByName(others)
               .groupBy(id_col)
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "stemmed"))),
                                             lambda p: p["stemmed"]), "").alias(out_col)))
    return (docs.select(id_col, text_col)
            .join(rebuilt, id_col, "left")
            .select(id_col, F.when(F.col(text_col).isNull(), F.lit(None).cast("string"))
                    .otherwise(F.coalesce(F.col(out_col), F.lit(""))).alias(out_col)))
