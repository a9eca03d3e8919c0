"""The Spark jobs against their DuckDB statements on the same tables."""

import math

import duckdb
import pytest

from conftest import data_dir
from lexirank.plans import jobs, statements

TABLES = ["doc_files", "stop_lines", "search_requests", "documents", "benchmark"]

# job name -> key columns (rows are unique by these; other values are compared with a tolerance)
KEYS = {
    "ingest_doc_files": ["file_name"],
    "load_stop_list": ["word"],
    "superseded_deliveries": ["file_name", "written_at"],
    "extract_sections": ["file_name", "line_no"],
    "tokenize_split": ["file_name", "token"],
    "tokenize_joined": ["file_name", "token"],
    "filter_stop_words": ["file_name", "token"],
    "stem_vocabulary": ["token"],
    "term_counts": ["file_name", "term"],
    "term_doc_counts": ["term", "file_name"],
    "tf_max_norm": ["file_name", "term"],
    "doc_frequency": ["term"],
    "idf_table": ["term"],
    "idf_exact_division": ["term"],
    "idf_table_base_e": ["term"],
    "tfidf_postings": ["term", "file_name"],
    "doc_lengths": ["file_name"],
    "build_weighted_index": ["file_name", "term"],
    "build_index_trimmed_stops": ["file_name", "term"],
    "index_as_of_landing_time": ["file_name", "term"],
    "inverted_index": ["term"],
    "build_count_index": ["term"],
    "doc_term_vectors": ["file_name"],
    "termless_files": ["file_name"],
    "corpus_summary": [],
    "analyze_files": None,
    "validate_doc_files": ["file_name", "written_at", "problem"],
    "query_terms": ["query_id", "term"],
    "query_unknown_terms": ["query_id", "term"],
    "query_weights": ["query_id", "term"],
    "postings_lookup": ["query_id", "term", "file_name"],
    "candidate_docs": ["query_id", "file_name"],
    "cosine_scores": ["query_id", "file_name"],
    "answer_search_log": ["query_id", "rank"],
    "answer_search_log_exact_tf": ["query_id", "rank"],
    "search_keeping_query_stopwords": ["query_id", "rank"],
    "explain_search_hits": ["query_id", "rank", "term"],
    "search_one_query": ["rank"],
    "index_shared_documents": ["doc_id", "term"],
    "search_shared_documents": ["rank"],
    "search_benchmark_batch": ["item_id", "rank"],
    "similar_files_top_k": ["file_name", "rank"],
    "explain_benchmark_hits": ["item_id", "rank", "term"],
    "collection_profile": ["collection"],
}
# The odd tables (nulls, repeated rows and keys) are checked for the jobs
# whose inputs they stress; every job is checked on sf0.001.
ODD_TABLE_JOBS = {"ingest_doc_files", "superseded_deliveries", "extract_sections", "validate_doc_files",
                  "termless_files", "corpus_summary", "query_terms", "answer_search_log", "build_weighted_index",
                  "search_benchmark_batch"}
CASES = [("sf0.001", name) for name in sorted(KEYS)] + [("odd", name) for name in sorted(ODD_TABLE_JOBS)]


def _norm(v):
    """Comparable form: structs and maps as (name, value) pairs in their order."""
    if isinstance(v, float):
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


MAP_COLUMNS = {"matches"}


def _unordered(column, value):
    """Map entries have no order."""
    return tuple(sorted(value)) if column in MAP_COLUMNS and value is not None else value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


_CONNECTIONS = {}


def _duck(scale):
    if scale not in _CONNECTIONS:
        folder = data_dir(scale)
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        _CONNECTIONS[scale] = (folder, con)
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale,name", CASES)
def test_job_matches_statement(spark, scale, name):
    folder, con = _duck(scale)
    sql = getattr(statements, f"{name.upper()}_SQL")
    rel = con.sql(sql)
    cols = rel.columns
    want = [{c: _unordered(c, _norm(v)) for c, v in zip(cols, row)} for row in rel.fetchall()]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [{c: _unordered(c, _norm(r[c])) for c in cols} for r in df.collect()]
    keys = KEYS[name]
    if keys is None:
        # Rows without identity: equal as multisets.
        assert sorted(tuple(g.values()) for g in got) == sorted(tuple(w.values()) for w in want)
        return
    if not keys:
        assert [tuple(g.values()) for g in got] == [tuple(w.values()) for w in want]
        return
    index = {tuple(w[k] for k in keys): w for w in want}
    assert len(index) == len(want)
    assert len(got) == len(want)
    for g in got:
        w = index.get(tuple(g[k] for k in keys))
        assert w is not None, g
        for c in cols:
            assert _close(g[c], w[c]), (c, g, w)
