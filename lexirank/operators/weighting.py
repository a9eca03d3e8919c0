"""TF, document frequency, IDF, TF-IDF weights and document lengths.

    tf(d, t)  = cnt(d, t) / max_u cnt(d, u)            floating division
    idf(t)    = log_b(N div df(t))                     integer division by default
    w(d, t)   = tf(d, t) * idf(t)                      zero weights are kept
    |d|       = sqrt(sum_t w(d, t)^2)

N counts every current document, including those without terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.options import DEFAULT, IndexOptions
from lexirank.session import partition_by


def tf_max_norm(counts: DataFrame, id_col: str = "file_name") -> DataFrame:
    """Adds tf = cnt / largest cnt of the document (a per-document window)."""
    per_doc = Window.partitionBy(id_col)
    return counts.withColumn("tf", F.col("cnt") / F.max("cnt").over(per_doc))


def doc_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): documents containing each term.

    ``counts`` has one row per (document, term), so a count per term is the
    document frequency; partial counts per task are merged after the shuffle,
    so a term found in most documents costs one row per task, not per posting.
    """
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(n_docs: int, options: IndexOptions = DEFAULT):
    if options.idf_division == "truncate":
        ratio = F.expr(f"CAST({int(n_docs)} AS BIGINT) div df").cast("double")
    else:
        ratio = F.lit(float(n_docs)) / F.col("df")
    return F.log(float(options.log_base), ratio)


def idf_table(df_table: DataFrame, n_docs: int, options: IndexOptions = DEFAULT) -> DataFrame:
    """(term, df, idf). ``n_docs`` below a term's df is an error raised at run time."""
    idf = (F.when(F.col("df") > F.lit(n_docs),
                  F.raise_error(F.concat(F.lit("N is smaller than the df of term "), F.col("term")))
                  .cast("double"))
           .otherwise(idf_column(n_docs, options)))
    return df_table.select("term", "df", idf.alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Adds idf and weight = tf * idf to each (document, term).

    Spark broadcasts an IDF table that is small enough: the postings then keep
    their partitioning by document. A larger one is joined by a shuffle on the
    term, and adaptive execution splits the partitions of frequent terms.
    """
    return tf.join(idf.select("term", "idf"), "term").withColumn("weight", F.col("tf") * F.col("idf"))


def weigh(counts: DataFrame, idf: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(term, id, cnt, tf, idf, weight): what ``tfidf`` gives for the counts' TF, partitioned by document.

    TF and weights are computed after the join with the IDF table, so where that
    is a shuffle they are not part of it.
    """
    known = partition_by(counts.select(id_col, "term", "cnt").join(idf.select("term", "idf"), "term", "left"), id_col)
    return (tf_max_norm(known, id_col).filter(F.col("idf").isNotNull()).withColumn("weight", F.col("tf") * F.col("idf"))
            .select("term", id_col, "cnt", "tf", "idf", "weight"))


def doc_lengths(postings: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(id, length): Euclidean norm of each document's weights."""
    return postings.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
