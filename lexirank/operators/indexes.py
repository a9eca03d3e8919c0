"""Nested index layouts built from the long postings table.

The long table (one row per posting) is what searches read. These nested
forms exist for export and inspection: one row per term (inverted index) or
per document (forward index). A term's row holds its whole posting list, so
its size grows with the term's document frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inverted_index(postings: DataFrame, value_col: str = "weight", id_col: str = "file_name") -> DataFrame:
    """(term, postings): (id, value) pairs sorted by id (byte order), each id once."""
    entry = F.struct(F.col(id_col).alias(id_col), F.col(value_col).alias(value_col))
    return postings.groupBy("term").agg(F.array_sort(F.collect_list(entry)).alias("postings"))


def doc_term_vectors(postings: DataFrame, lengths: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(id, terms, length): each document's (term, weight) list sorted by term."""
    entry = F.struct(F.col("term").alias("term"), F.col("weight").alias("weight"))
    vectors = postings.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("terms"))
    return vectors.join(lengths, id_col).select(id_col, "terms", "length")
