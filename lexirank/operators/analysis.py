"""From documents to terms: sections, tokens, stop test, lowercase, stem.

The pipeline counts tokens per document before stemming, so the stemmer
sees each distinct (document, lowercased token) once and the per-document
aggregations reuse the documents' partitioning by id: given documents
hash-partitioned by id, the whole analysis runs without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import stem
from lexirank.operators.sections import kept_text_frame
from lexirank.operators.stopwords import StopList
from lexirank.operators.tokens import tokenize
from lexirank.options import DEFAULT, IndexOptions
from lexirank.session import materialize_by, partition_by

#: Share of all (document, word) counts above which a word is common. At most the inverse of it are.
COMMON_SHARE = 1e-3


def document_lines(docs: DataFrame, id_col: str, text_col: str, tagged: bool) -> DataFrame:
    """(id, line): the text that is indexed, whole or its TITLE and TEXT lines joined."""
    if tagged:
        return kept_text_frame(docs, id_col, text_col)
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("line"))


def document_tokens(docs: DataFrame, stops: StopList | None, id_col: str = "file_name",
                    text_col: str = "body", options: IndexOptions = DEFAULT) -> DataFrame:
    """(id, token): surviving token occurrences, case kept, after the stop test."""
    toks = tokenize(document_lines(docs, id_col, text_col, options.tagged), id_col, "line",
                    options.tokenizer)
    return toks if stops is None else stops.remove(toks, "token")


def token_counts(docs: DataFrame, stops: StopList | None, id_col: str = "file_name",
                 text_col: str = "body", options: IndexOptions = DEFAULT) -> DataFrame:
    """(id, token, n): occurrences of each lowercased surviving token per document.

    Given documents partitioned by id this runs without an exchange.
    """
    return (document_tokens(docs, stops, id_col, text_col, options)
            .groupBy(id_col, F.lower("token").alias("token"))
            .agg(F.count(F.lit(1)).alias("n")))


def stem_counts(lowered: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(id, term, cnt) from stored token counts (id, token, n).

    Each distinct word is stemmed once, at any size. The dictionary has the
    number of documents of each word, so the common ones are known: their few
    stems are broadcast, and rows that have one go to the join with the other
    words under a key of their document's. However that join is carried out, no
    word brings a task more than ``COMMON_SHARE`` of all counts. Spark
    broadcasts the other words as well if they are few enough; the counts then
    keep their partitioning by document. Otherwise they go back to it at once,
    and are added up and stored without another shuffle.
    """
    dictionary = materialize_by(lowered.groupBy("token").agg(F.count(F.lit(1)).alias("docs"))
                                .select("token", stem(F.col("token")).alias("term"), "docs"), "token")
    total = dictionary.agg(F.sum("docs").alias("n")).first().n or 0
    common = F.col("docs") > COMMON_SHARE * total
    keyed = join_keys(lowered, dictionary.filter(common), id_col)
    others = dictionary.filter(~common).select(F.col("token").alias("key"), F.col("term").alias("other"))
    stemmed = keyed.join(others, "key", "left").select(id_col, F.coalesce("stem", "other").alias("term"), "n")
    return partition_by(stemmed, id_col).groupBy(id_col, "term").agg(F.sum("n").alias("cnt"))


def join_keys(lowered: DataFrame, common: DataFrame, id_col: str) -> DataFrame:
    """Adds the stem of words in ``common`` (token, term), and a key: the word, or one made of the document's id if the stem is known."""
    stems = F.broadcast(common.select("token", F.col("term").alias("stem")))
    spread = F.concat(F.lit("\0"), F.col(id_col).cast("string"))
    return lowered.join(stems, "token", "left").withColumn("key", F.when(F.col("stem").isNull(), F.col("token")).otherwise(spread))


def term_counts(docs: DataFrame, stops: StopList | None, id_col: str = "file_name",
                text_col: str = "body", options: IndexOptions = DEFAULT) -> DataFrame:
    """(id, term, cnt): occurrences of each stemmed term in each document.

    Per-document token counts are stored bucketed by id before they are stemmed.
    """
    return stem_counts(materialize_by(token_counts(docs, stops, id_col, text_col, options), id_col), id_col)


def term_occurrences(counts: DataFrame, id_col: str = "file_name") -> DataFrame:
    """(id, term): one row per occurrence, the bag of words of each document."""
    return counts.select(id_col, F.explode(F.array_repeat(F.col("term"), F.col("cnt").cast("int")))
                         .alias("term"))
