"""Approximate statistics stay within their stated errors."""

import pytest

from conftest import data_dir
from lexirank.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_doc_frequency_within_five_percent(spark, folder):
    exact = {r.term: r.df for r in jobs.doc_frequency(spark, folder).collect()}
    est = {r.term: r.df_estimate for r in jobs.approx_doc_frequency(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - df) <= 0.05 * df for t, df in exact.items())


def test_vocabulary_within_two_percent(spark, folder):
    exact = jobs.doc_frequency(spark, folder).count()
    est = jobs.approx_vocabulary_size(spark, folder).first().n_terms_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_length_quantiles_within_rank_error(spark, folder):
    lengths = sorted(r.length for r in jobs.doc_lengths(spark, folder).collect())
    rows = jobs.approx_doc_length_quantiles(spark, folder).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.length in lengths
        frac = sum(1 for v in lengths if v <= r.length) / len(lengths)
        assert r.quantile - 0.01 <= frac <= r.quantile + 0.01 or len(lengths) < 100


def test_pruned_search_is_exact_without_pruning(spark, folder):
    full = jobs.answer_search_log(spark, folder).collect()
    unpruned = jobs.approx_top_k_search(spark, folder, per_term=10**6).collect()
    key = lambda r: (r.query_id, r.rank, r.file_name, round(r.score, 9))
    assert sorted(map(key, unpruned)) == sorted(map(key, full))
