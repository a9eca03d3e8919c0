"""Ranked retrieval for whole tables of queries.

    q(t)       = (qcnt(t) div max_u qcnt(u)) * idf(t)     or qcnt / max with query_tf="exact"
    score(q,d) = sum_t q(t) * w(d,t) / (|q| * |d|)         0.0 when either norm is 0

The max is over all the query's terms, known to the index or not; terms the
index lacks have no weight. Hits are ranked by score rounded to 9 decimals,
descending, then document id.

Queries are answered per *signature*: queries whose analyzed terms and counts
are equal (the same text typed many times, or differing only in case) are
scored once and fanned out to their ids afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from lexirank.functions.text import stem
from lexirank.operators.matching import cosines, match_in_parts, weight_maps
from lexirank.operators.scoring import SCORE_DECIMALS, best_in_parts
from lexirank.operators.stopwords import StopList
from lexirank.operators.tokens import token_array
from lexirank.options import DEFAULT, IndexOptions
from lexirank.session import materialize


def query_terms(queries: DataFrame, stops: StopList | None, options: IndexOptions = DEFAULT,
                qid: str = "query_id", text_col: str = "text") -> DataFrame:
    """(qid, term, qcnt): stemmed terms of each query with their counts.

    Rows with equal ids are one query. Punctuation splits tokens; the stop test
    (when ``options.query_stopwords``) comes before lowercasing.
    """
    q = queries.select(qid, text_col).dropDuplicates([qid])
    toks = q.select(qid, F.explode(token_array(F.coalesce(F.col(text_col), F.lit("")), "split"))
                    .alias("token"))
    if options.query_stopwords and stops is not None:
        toks = stops.remove(toks, "token")
    lowered = toks.groupBy(qid, F.lower("token").alias("token")).agg(F.count(F.lit(1)).alias("n"))
    return (lowered.select(qid, stem(F.col("token")).alias("term"), "n")
            .groupBy(qid, "term").agg(F.sum("n").alias("qcnt")))


def query_signatures(qterms: DataFrame, qid: str = "query_id") -> DataFrame:
    """(qid, sig): a key equal for queries with the same terms and counts."""
    terms = F.array_sort(F.collect_list(F.struct("term", "qcnt")))
    return (qterms.groupBy(qid).agg(terms.alias("terms"))
            .select(qid, F.sha2(F.to_json("terms"), 256).alias("sig")))


def signature_terms(qterms: DataFrame, sigs: DataFrame, qid: str = "query_id") -> DataFrame:
    """(sig, term, qcnt): the distinct signatures' terms."""
    return (qterms.join(sigs, qid).select("sig", "term", "qcnt")
            .dropDuplicates(["sig", "term"]))


def query_weights(qterms: DataFrame, idf: DataFrame, options: IndexOptions = DEFAULT,
                  qid: str = "query_id") -> DataFrame:
    """(qid, term, qweight, qnorm) for the query terms the index knows."""
    per_query = Window.partitionBy(qid)
    with_max = qterms.withColumn("maxq", F.max("qcnt").over(per_query))
    if options.query_tf == "truncate":
        qtf = F.expr("qcnt div maxq").cast("double")
    else:
        qtf = F.col("qcnt") / F.col("maxq")
    known = with_max.join(idf.select("term", "idf"), "term")
    weighted = known.select(qid, "term", (qtf * F.col("idf")).alias("qweight"))
    return weighted.withColumn("qnorm", F.sqrt(F.sum(F.col("qweight") * F.col("qweight")).over(per_query)))


@dataclass(frozen=True)
class Lookup:
    """The postings of every known query term, zeros included.

    They are as many as queries times documents, so they are brought together
    only where they are used: ``rows`` lists them.
    """

    asked: DataFrame       # (qid, term)
    postings: DataFrame    # (id, term, weight)
    id_col: str
    qid: str

    def rows(self) -> DataFrame:
        """(qid, term, id, weight)."""
        return self.asked.join(self.postings, "term").select(self.qid, "term", self.id_col, "weight")


def postings_lookup(qterms: DataFrame, postings: DataFrame, id_col: str = "file_name",
                    qid: str = "query_id") -> Lookup:
    """Looks up the postings of each known query term.

    The query side is written first, so that Spark knows its size: a batch of
    queries is broadcast, and the postings are not shuffled.
    """
    return Lookup(materialize(qterms.select(qid, "term")), postings.select("term", id_col, "weight"), id_col, qid)


def candidate_docs(lookup: Lookup) -> DataFrame:
    """(qid, id, matches): each candidate with a map of its shared terms' weights."""
    none = F.lit(0.0)
    return match_in_parts(lookup.asked.withColumn("qweight", none).withColumn("norm", none), lookup.postings.withColumn("norm", none),
                          lookup.qid, lookup.id_col, weight_maps, "matches", MapType(StringType(), DoubleType()))


def safe_score(dot, qnorm, length):
    denom = qnorm * length
    return F.when(denom > 0, F.least(dot / denom, F.lit(1.0))).otherwise(F.lit(0.0))


def cosine_scores(lookup: Lookup, qweights: DataFrame, lengths: DataFrame,
                  id_col: str = "file_name", qid: str = "query_id") -> DataFrame:
    """(qid, id, score) for every candidate; no cut-off."""
    weights = qweights.select(qid, "term", "qweight", F.col("qnorm").alias("norm"))
    return match_in_parts(lookup.asked.join(weights, [qid, "term"]), lookup.postings.join(lengths.withColumnRenamed("length", "norm"), id_col),
                          qid, id_col, cosines, "score", DoubleType())


def rank_hits(scores: DataFrame, k: int, id_col: str, qid: str) -> DataFrame:
    """Best k per query: score rounded to 9 decimals descending, then id."""
    order = Window.partitionBy(qid).orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col(id_col).asc())
    return (scores.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(qid, F.col("rank").cast("int").alias("rank"), id_col, "score"))


def posting_heads(postings: DataFrame, depth: int, id_col: str = "file_name") -> DataFrame:
    """(term, id): each term's ``depth`` smallest document ids.

    A ranked window with a literal limit: Spark keeps a partial top ``depth``
    per term in every task before the shuffle, so a term found in most
    documents ships ``depth`` rows per task.
    """
    order = Window.partitionBy("term").orderBy(F.col(id_col).asc())
    return (postings.select("term", id_col)
            .withColumn("_r", F.row_number().over(order))
            .filter(F.col("_r") <= depth)
            .select("term", id_col))


def score_matches(matches: DataFrame, lengths: DataFrame, id_col: str) -> DataFrame:
    """(sig, id, score) from matches (sig, qweight, qnorm, id, weight) of query terms and postings."""
    dots = (matches.groupBy("sig", id_col)
            .agg(F.sum(F.col("qweight") * F.col("weight")).alias("dot"),
                 F.first("qnorm").alias("qnorm")))
    return dots.join(lengths, id_col).select(
        "sig", id_col, safe_score(F.col("dot"), F.col("qnorm"), F.col("length")).alias("score"))


def positive_hits(scored: DataFrame, k: int, id_col: str) -> DataFrame:
    """(sig, rank, id, score): the best k of each signature that have a score at all; written."""
    return materialize(rank_hits(scored.filter(F.round("score", SCORE_DECIMALS) > 0), k, id_col, "sig"))


def fill_hits(positive: DataFrame, sig_weights: DataFrame, postings: DataFrame, k: int, id_col: str) -> DataFrame:
    """Positive hits, and for signatures with fewer than k the candidates that score 0.

    These are the candidates with the smallest ids; they score 0 at 9 decimals,
    and get 0. They come exactly from each term's 2k smallest ids: with fewer
    than k positive hits, the j-th smallest remaining candidate (j <= k) is
    preceded in its own posting list by fewer than 2k ids. Only postings of
    short signatures' terms are read for it.
    """
    full = positive.filter(F.col("rank") == k).select("sig")
    short_terms = materialize(sig_weights.select("sig", "term").join(full, "sig", "left_anti"))
    if short_terms.isEmpty():
        return positive
    heads = posting_heads(postings.join(short_terms.select("term").distinct(), "term", "left_semi"), 2 * k, id_col)
    fill = (short_terms.join(heads, "term")
            .select("sig", id_col).distinct()
            .join(positive.select("sig", id_col), ["sig", id_col], "left_anti")
            .withColumn("score", F.lit(0.0)))
    return rank_hits(positive.drop("rank").unionByName(fill), k, id_col, "sig")


def top_k_by_signature(sig_weights: DataFrame, postings: DataFrame, lengths: DataFrame,
                       k: int, id_col: str = "file_name") -> DataFrame:
    """(sig, rank, id, score): the best k documents of each query signature.

    Only terms with nonzero query weight and nonzero document weight can give a
    positive score, so scoring skips every zero-weight posting, in particular
    the long posting lists of terms found in more than half of the documents
    (idf 0). Of all scores, only the best k of each part of the documents leave
    the task that computes them.
    """
    best = best_in_parts(sig_weights, postings, lengths, k, id_col)
    return fill_hits(positive_hits(best, k, id_col), sig_weights, postings, k, id_col)


def explain_hits(hits: DataFrame, qterms: DataFrame, postings: DataFrame, id_col: str = "file_name",
                 qid: str = "query_id") -> DataFrame:
    """(qid, rank, id, term, weight): each hit's query terms that the document holds, with weights."""
    wanted = materialize(hits.join(qterms.select(qid, "term"), qid))
    return (wanted.join(postings.select(id_col, "term", "weight"), [id_col, "term"])
            .select(qid, "rank", id_col, "term", "weight"))


def analyze_queries(queries: DataFrame, stops: StopList | None, idf: DataFrame, options: IndexOptions = DEFAULT,
                    qid: str = "query_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Signatures (qid, sig) and their weights (sig, term, qweight, qnorm).

    Both are small (one row per query term) and are written once, so the Python
    stem stage runs once.
    """
    qterms = materialize(query_terms(queries, stops, options, qid, text_col))
    sigs = materialize(query_signatures(qterms, qid))
    return sigs, materialize(query_weights(signature_terms(qterms, sigs, qid), idf, options, "sig"))


def search(queries: DataFrame, stops: StopList | None, idf: DataFrame, postings: DataFrame,
           lengths: DataFrame, k: int = 10, options: IndexOptions = DEFAULT,
           id_col: str = "file_name", qid: str = "query_id", text_col: str = "text") -> DataFrame:
    """(qid, rank, id, score): the best k documents for every query of the table."""
    sigs, sig_weights = analyze_queries(queries, stops, idf, options, qid, text_col)
    hits = top_k_by_signature(sig_weights, postings, lengths, k, id_col)
    return sigs.join(hits, "sig").select(qid, "rank", id_col, "score")
