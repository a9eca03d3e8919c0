"""Physical plans keep the shuffles the design promises."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lexirank.operators import weighting
from lexirank.operators.analysis import join_keys, stem_counts, term_counts
from lexirank.plans import jobs
from lexirank.session import materialize, materialize_by
from planning import plan_text, shuffle_count


def _tree(df) -> str:
    return plan_text(df).split("\n\n")[0]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_analysis_of_stored_corpus(spark, folder):
    from lexirank.operators.analysis import token_counts
    corpus = jobs.current_corpus(spark, folder)
    stops = jobs.stop_list(spark, folder)
    # Sections and per-file token counts read the corpus bucketed by file:
    # no shuffle, no window, no sort of the text.
    tokens = _tree(token_counts(corpus, stops))
    assert shuffle_count(tokens) == 0 and "Window" not in tokens and "Sort " not in tokens, tokens
    # With a small vocabulary the stem dictionary is broadcast and counts need no shuffle.
    assert shuffle_count(_tree(term_counts(corpus, stops))) == 0


def test_common_words_are_spread_over_the_shuffled_join(spark):
    # "flow" is a third of all counts, and the dictionary is too large to broadcast.
    rows = [(f"d{i}", token, 1) for i in range(1000) for token in ("flow", f"word{2 * i}", f"word{2 * i + 1}")]
    lowered = materialize_by(spark.createDataFrame(rows, "file_name string, token string, n long"), "file_name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stem_counts(lowered)
        tree = _tree(found)
        assert found.filter("term = 'flow'").count() == 1000 and found.count() == 3000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in tree and "BroadcastHashJoin" in tree, tree
    keys = join_keys(lowered, spark.createDataFrame([("flow", "flow")], "token string, term string"), "file_name")
    assert keys.filter("key = 'flow'").isEmpty() and keys.groupBy("key").count().agg(F.max("count")).first()[0] == 1


def test_large_dictionaries_cost_one_shuffle_each_way(spark):
    rows = [(f"d{i}", f"word{i}", 1) for i in range(1000)]
    lowered = materialize_by(spark.createDataFrame(rows, "file_name string, token string, n long"), "file_name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = materialize_by(stem_counts(lowered), "file_name")
        idf = materialize(weighting.idf_table(weighting.doc_frequency(counts), 1000))
        # To the word and back to the document; the dictionary is stored by word, the IDF table is not.
        assert shuffle_count(_tree(stem_counts(lowered))) == 2
        postings = weighting.weigh(counts, idf)
        assert shuffle_count(_tree(postings)) == 3
        columns = ["file_name", "term", "cnt", "tf", "idf", "weight"]
        expected = weighting.tfidf(weighting.tf_max_norm(counts), idf)
        assert sorted(postings.select(columns).collect()) == sorted(expected.select(columns).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_per_file_steps_read_stages_without_exchange(spark, folder):
    index = jobs.file_index(spark, folder)
    assert "Exchange" not in _tree(index.lengths)
    assert "Exchange" not in _tree(weighting.tf_max_norm(index.counts))


def test_small_idf_is_broadcast(spark, folder):
    index = jobs.file_index(spark, folder)
    tf = weighting.tf_max_norm(index.counts)
    tree = _tree(weighting.tfidf(tf, index.idf))
    assert "BroadcastHashJoin" in tree, tree
    assert "SortMergeJoin" not in tree, tree


def test_scan_reads_only_needed_columns(spark, folder):
    from lexirank.sources import tables
    tree = plan_text(tables.read_doc_files(spark, folder).select("file_name", "written_at"))
    assert "ReadSchema: struct<file_name:string,written_at:timestamp>" in tree, tree
