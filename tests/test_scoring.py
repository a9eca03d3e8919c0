"""Scores are added up within parts of the queries and documents; only each part's best leave it. All words are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexirank.operators import scoring, search
from lexirank.operators.stopwords import StopList
from lexirank.options import DEFAULT
from lexirank.plans.index import build_index


@pytest.fixture(scope="module")
def index(spark):
    draw = random.Random(5)
    words = [f"w{i}x" for i in range(80)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(80)], k=draw.choice((3, 10, 40)))) for _ in range(300)]
    docs = spark.createDataFrame([(f"d{i:04}", text) for i, text in enumerate(texts + texts[:100])], "file_name string, body string")
    return build_index(docs, StopList.from_words([]), DEFAULT.with_(tagged=False))


def _rows(df):
    return sorted((r.sig, r.rank, r.file_name, round(r.score, 9)) for r in df.collect())


def test_best_of_small_parts(spark, index, monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(90)}x" for _ in range(draw.choice((1, 2, 6)))) for _ in range(70)]
    queries = spark.createDataFrame(list(enumerate([*texts, None, "", "unknown"])), "query_id long, text string")
    _, weights = search.analyze_queries(queries, index.stops, index.idf)
    matches = weights.filter("qweight != 0").join(index.postings.filter("weight != 0").select("term", "file_name", "weight"), "term")
    scores = search.score_matches(matches, index.lengths, "file_name")
    for name, value in (("DOCUMENT_TERMS", 1000), ("QUERY_TERMS", 50), ("CELLS", 300)):
        monkeypatch.setattr(scoring, name, value)
    found = scoring.best_in_parts(weights, index.postings, index.lengths, 4)
    assert _rows(search.rank_hits(found, 4, "file_name", "sig")) == _rows(search.rank_hits(scores, 4, "file_name", "sig"))
    assert found.count() < scores.count() / 2
    unwanted = search.rank_hits(scores, 2, "file_name", "sig").select("sig", "file_name")
    left = scores.join(unwanted, ["sig", "file_name"], "left_anti")
    found = scoring.best_in_parts(weights, index.postings, index.lengths, 4, skipped=unwanted)
    assert _rows(search.rank_hits(found, 4, "file_name", "sig")) == _rows(search.rank_hits(left, 4, "file_name", "sig"))


def test_no_queries_or_documents(index):
    weights = index.postings.limit(3).select(F.col("file_name").alias("sig"), "term", F.lit(1.0).alias("qweight"), F.lit(1.0).alias("qnorm"))
    assert scoring.best_in_parts(weights.limit(0), index.postings, index.lengths, 4).isEmpty()
    assert scoring.best_in_parts(weights, index.postings.limit(0), index.lengths, 4).isEmpty()


def test_rounding_is_that_of_the_ranking(spark):
    scores = np.array([0.0000000005, 0.1234567885, 0.1234567895, 0.5, 1.0, 0.9999999995, 0.0000000015, 0.3333333333333333])
    expected = [r[0] for r in spark.createDataFrame([(float(x),) for x in scores], "x double").select(F.round("x", 9)).collect()]
    assert [x / 1e9 for x in scoring.rounded(scores)] == expected


def test_best_places_of_wide_rows():
    draw = np.random.default_rng(7)
    scores = draw.integers(0, 200, (20, 5000)) / 200.0
    row, column = scoring.best_places(scores, 10)
    assert column.reshape(20, 10).tolist() == np.argsort(-scores, axis=1, kind="stable")[:, :10].tolist() and (row == np.repeat(np.arange(20), 10)).all()


def test_few_copies_are_dealt_out():
    for document_terms, query_terms, hits in ((5_000_000, 100_000, 190_000), (50_000_000, 1_000_000, 1_700_000)):
        parts, query_parts = scoring.part_numbers(document_terms, query_terms, hits, 12)
        assert document_terms <= parts * scoring.DOCUMENT_TERMS and query_terms <= query_parts * scoring.QUERY_TERMS and parts * query_parts >= 24
        assert query_parts * document_terms + parts * (query_terms + 3 * hits) < 4 * document_terms
    assert scoring.part_numbers(0, 0, 0, 12) == (1, 1)
