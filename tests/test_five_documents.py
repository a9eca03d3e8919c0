"""The five-document corpus worked by hand: weights, lengths and rankings."""

import math

import pytest

from lexirank.operators import search
from lexirank.operators.stopwords import StopList
from lexirank.options import DEFAULT
from lexirank.plans.index import build_index

STOP_WORDS = ["of", "the"]

DOCS = [("d1", "wings wing flow"), ("d2", "shock-wave flow"), ("d3", "shock-wave flow"),
        ("d4", "The wing of the cat"), ("d5", "of the")]


@pytest.fixture(scope="module")
def index(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, text string")
    return build_index(docs, StopList.from_words(STOP_WORDS), DEFAULT.with_(tagged=False),
                       id_col="doc_id", text_col="text")


def test_counts_and_weights(index):
    rows = {(r.doc_id, r.term): r for r in index.postings.collect()}
    assert index.n_docs == 5
    assert rows[("d1", "wing")].cnt == 2 and rows[("d1", "flow")].cnt == 1
    assert rows[("d1", "wing")].weight == pytest.approx(1.0)
    assert rows[("d1", "flow")].weight == 0.0
    assert rows[("d4", "the")].weight == pytest.approx(math.log2(5))
    assert rows[("d4", "cat")].weight == pytest.approx(2.321928, abs=1e-6)
    assert not any(d == "d5" for d, _ in rows)


def test_lengths(index):
    got = {r.doc_id: r.length for r in index.lengths.collect()}
    assert set(got) == {"d1", "d2", "d3", "d4"}
    assert got["d1"] == pytest.approx(1.0)
    assert got["d2"] == pytest.approx(1.414214, abs=1e-6)
    assert got["d4"] == pytest.approx(3.432594, abs=1e-6)


def _hits(spark, index, text, options=DEFAULT):
    q = spark.createDataFrame([(1, text)], "query_id bigint, text string")
    rows = search.search(q, index.stops, index.idf, index.postings, index.lengths, 10, options,
                         id_col="doc_id").orderBy("rank").collect()
    return [(r.doc_id, round(r.score, 6)) for r in rows]


def test_rankings(spark, index):
    assert _hits(spark, index, "wing") == [("d1", 1.0), ("d4", 0.291325)]
    assert _hits(spark, index, "shock") == [("d2", 0.707107), ("d3", 0.707107)]
    assert _hits(spark, index, "flow") == [("d1", 0.0), ("d2", 0.0), ("d3", 0.0)]
    assert _hits(spark, index, "wings wing cat") == [("d1", 1.0), ("d4", 0.291325)]
    exact = DEFAULT.with_(query_tf="exact")
    assert _hits(spark, index, "wings wing cat", exact) == [("d4", 0.702647), ("d1", 0.652628)]
    for text in ("zebra", "of the", "", None):
        assert _hits(spark, index, text) == []


def test_cosine_scores_keep_zero_rows(spark, index):
    q = spark.createDataFrame([(1, "flow")], "query_id bigint, text string")
    qterms = search.query_terms(q, index.stops)
    lookup = search.postings_lookup(qterms, index.postings, "doc_id")
    scores = search.cosine_scores(lookup, search.query_weights(qterms, index.idf), index.lengths, "doc_id")
    assert sorted((r.doc_id, r.score) for r in scores.collect()) == [("d1", 0.0), ("d2", 0.0), ("d3", 0.0)]


def test_n_below_df_is_rejected(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, text string")
    with pytest.raises(Exception, match="smaller than the df"):
        build_index(docs, StopList.from_words(STOP_WORDS), DEFAULT.with_(tagged=False),
                    id_col="doc_id", text_col="text", n_docs=1)


def test_shuffled_idf_join_equals_broadcast(spark, index):
    from lexirank.operators import weighting
    tf = weighting.tf_max_norm(index.counts, "doc_id")
    cols = ["doc_id", "term", "weight"]
    broadcast = sorted(weighting.tfidf(tf, index.idf).select(*cols).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(weighting.tfidf(tf, index.idf).select(*cols).collect()) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
