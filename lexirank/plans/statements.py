"""The jobs of :mod:`lexirank.plans.jobs` stated as DuckDB SQL.

Each ``<JOB>_SQL`` constant is one statement over the input tables
registered as views under their own names (``doc_files``, ``stop_lines``,
``search_requests``, ``documents``, ``benchmark``). Tests run them on the
same tables and compare with the Spark jobs. They are written for clarity,
not speed: whole-table windows and self-joins are fine on test tables.
"""

from __future__ import annotations

from lexirank.functions.porter import PORTER_SQL_CTES

# Token delimiters (space, tab, line feed, carriage return, form feed) and
# Unicode punctuation, as RE2 patterns.
_TOKEN = "[^ \\t\\n\\r\\f]+"
_FIRST_TOKEN = "^[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)"
_PUNCT = "\\p{P}"
_BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"

_CURRENT = """
current_files AS (
  SELECT d.file_name, d.collection, d.written_at, d.landed_at, d.body, c.deliveries, c.versions
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC) AS rn
        FROM {deliveries}) d
  JOIN (SELECT file_name, count(*) AS deliveries, count(DISTINCT written_at) AS versions
        FROM {deliveries} GROUP BY file_name) c USING (file_name)
  WHERE d.rn = 1)"""

_SECTIONS = f"""
body_lines AS (
  SELECT file_name,
         unnest(string_split(coalesce(body, ''), chr(10))) AS line,
         unnest(range(1, len(string_split(coalesce(body, ''), chr(10))) + 1)) AS line_no
  FROM current_files),
classified AS (
  SELECT file_name, line_no, line,
         CASE WHEN head IN ('<TITLE>', '<TEXT>') THEN 1 WHEN head IN ('</TITLE>', '</TEXT>') THEN -1 END AS tag
  FROM (SELECT *, regexp_extract(line, '{_FIRST_TOKEN}', 1) AS head FROM body_lines)),
kept_lines AS (
  SELECT file_name, line_no::INTEGER AS line_no, line
  FROM (SELECT *, last_value(tag IGNORE NULLS) OVER (
                    PARTITION BY file_name ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM classified)
  WHERE coalesce(prev, -1) = 1 AND coalesce(tag, 0) <> -1)"""


def _tokens(source: str, id_col: str, text: str, replacement: str) -> str:
    return (f"SELECT {id_col}, unnest(regexp_extract_all(regexp_replace(coalesce({text}, ''), "
            f"'{_PUNCT}', '{replacement}', 'g'), '{_TOKEN}')) AS token FROM {source}")


def _stop_test(trim: bool) -> str:
    if not trim:
        return "token NOT IN (SELECT entry FROM stop_lines)"
    return ("lower(token) NOT IN (SELECT lower(trim(entry, ' ' || chr(9) || chr(13))) FROM stop_lines "
            "WHERE trim(entry, ' ' || chr(9) || chr(13)) <> '')")


def _index(joined: bool = False, trim: bool = False, base: str = "2", exact_idf: bool = False,
           as_of: str | None = None, shared: bool = False, query_vocab: str | None = None) -> str:
    """CTEs down to postings(id, term, cnt, tf, idf, weight) and lengths(id, length)."""
    if shared:
        docs = "docs AS (SELECT doc_id AS id, text FROM documents)"
        toks = _tokens("docs", "id", "text", " ")
    else:
        deliveries = "doc_files"
        if as_of is not None:
            deliveries = f"(SELECT * FROM doc_files WHERE landed_at <= TIMESTAMPTZ '{as_of}+00')"
        docs = _CURRENT.format(deliveries=deliveries).strip() + "," + _SECTIONS + \
            ",\ndocs AS (SELECT file_name AS id FROM current_files)"
        toks = _tokens("kept_lines", "file_name AS id", "line", "" if joined else " ")
    union = f" UNION SELECT DISTINCT lower(token) FROM {query_vocab}" if query_vocab else ""
    n = "(SELECT n FROM n_docs)"
    ratio = f"({n}::DOUBLE / df)" if exact_idf else f"({n} // df)::DOUBLE"
    log = "ln({})" if base == "e" else "ln({}) / ln(2)"
    return f"""
{docs},
doc_tokens AS ({toks}),
stopped AS (SELECT id, token FROM doc_tokens WHERE {_stop_test(trim)}),
vocab AS (SELECT DISTINCT lower(token) AS token FROM stopped{union}),
{PORTER_SQL_CTES},
analyzed AS (SELECT s.id, st.term FROM stopped s JOIN stems st ON lower(s.token) = st.token),
term_counts AS (SELECT id, term, count(*) AS cnt FROM analyzed GROUP BY id, term),
n_docs AS (SELECT count(*) AS n FROM docs),
doc_frequency AS (SELECT term, count(*) AS df FROM term_counts GROUP BY term),
idf AS (SELECT term, df, {log.format(ratio)} AS idf FROM doc_frequency),
postings AS (
  SELECT t.id, t.term, t.cnt, t.cnt / max(t.cnt) OVER (PARTITION BY t.id) AS tf, i.idf,
         t.cnt / max(t.cnt) OVER (PARTITION BY t.id) * i.idf AS weight
  FROM term_counts t JOIN idf i USING (term)),
lengths AS (SELECT id, sqrt(sum(weight * weight)) AS length FROM postings GROUP BY id)"""


def _with(body: str, select: str) -> str:
    return "WITH " + body.strip() + "\n" + select


def _search(queries: str, qid: str, shared: bool = False, exact_tf: bool = False, keep_stops: bool = False,
            k: int = 10) -> str:
    """CTEs answering ``queries(qid, text)`` against the file or shared-documents index."""
    index = _index(shared=shared, query_vocab="query_stopped")
    stop = "true" if keep_stops else _stop_test(False)
    qtf = "qcnt::DOUBLE / maxq" if exact_tf else "(qcnt // maxq)::DOUBLE"
    prefix = f"""
queries AS (SELECT {qid} AS qid, any_value(text) AS text FROM {queries} GROUP BY {qid}),
query_tokens AS ({_tokens("queries", "qid", "text", " ")}),
query_stopped AS (SELECT qid, token FROM query_tokens WHERE {stop}),"""
    return prefix + index + f""",
query_terms AS (
  SELECT q.qid, st.term, count(*) AS qcnt
  FROM query_stopped q JOIN stems st ON lower(q.token) = st.token GROUP BY q.qid, st.term),
query_max AS (SELECT qid, max(qcnt) AS maxq FROM query_terms GROUP BY qid),
query_weights AS (
  SELECT qt.qid, qt.term, {qtf} * i.idf AS qweight
  FROM query_terms qt JOIN query_max USING (qid) JOIN idf i USING (term)),
query_norms AS (SELECT qid, sqrt(sum(qweight * qweight)) AS qnorm FROM query_weights GROUP BY qid),
candidates AS (
  SELECT w.qid, p.id, sum(w.qweight * p.weight) AS dot
  FROM query_weights w JOIN postings p USING (term) GROUP BY w.qid, p.id),
scores AS (
  SELECT c.qid, c.id,
         CASE WHEN n.qnorm * l.length > 0 THEN c.dot / (n.qnorm * l.length) ELSE 0.0 END AS score
  FROM candidates c JOIN query_norms n USING (qid) JOIN lengths l USING (id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(score, 9) DESC, id) AS rank
  FROM scores),
hits AS (SELECT qid, rank::INTEGER AS rank, id, score FROM ranked WHERE rank <= {k})"""


_FILE_INDEX = _index()
_LOG_SEARCH = _search("search_requests", "query_id")

INGEST_DOC_FILES_SQL = _with(_CURRENT.format(deliveries="doc_files"), "SELECT * FROM current_files")

LOAD_STOP_LIST_SQL = "SELECT DISTINCT entry AS word FROM stop_lines"

SUPERSEDED_DELIVERIES_SQL = """
WITH versions AS (SELECT DISTINCT file_name, written_at, landed_at FROM doc_files),
latest AS (SELECT file_name, max(written_at) AS current_written_at FROM versions GROUP BY file_name),
current_landing AS (
  SELECT v.file_name, v.landed_at AS current_landed_at
  FROM versions v JOIN latest l ON v.file_name = l.file_name AND v.written_at = l.current_written_at)
SELECT v.file_name, v.written_at, v.landed_at, l.current_written_at,
       v.landed_at > c.current_landed_at AS landed_late
FROM versions v JOIN latest l USING (file_name) JOIN current_landing c USING (file_name)
WHERE v.written_at < l.current_written_at"""

EXTRACT_SECTIONS_SQL = _with(_CURRENT.format(deliveries="doc_files").strip() + "," + _SECTIONS,
                             "SELECT file_name, line_no, line FROM kept_lines")


def _token_table(replacement: str, stop: bool) -> str:
    where = f"WHERE {_stop_test(False)}" if stop else ""
    return _with(_CURRENT.format(deliveries="doc_files").strip() + "," + _SECTIONS
                 + f",\ntoks AS ({_tokens('kept_lines', 'file_name', 'line', replacement)})",
                 f"SELECT file_name, token, count(*) AS occurrences FROM toks {where} GROUP BY file_name, token")


TOKENIZE_SPLIT_SQL = _token_table(" ", False)
TOKENIZE_JOINED_SQL = _token_table("", False)
FILTER_STOP_WORDS_SQL = _token_table(" ", True)

STEM_VOCABULARY_SQL = _with(_FILE_INDEX, "SELECT token, term FROM stems")
ANALYZE_FILES_SQL = _with(_FILE_INDEX, "SELECT id AS file_name, term FROM analyzed")
TERM_COUNTS_SQL = _with(_FILE_INDEX, "SELECT id AS file_name, term, cnt FROM term_counts")
TERM_DOC_COUNTS_SQL = _with(_index(joined=True), "SELECT term, id AS file_name, cnt FROM term_counts")
TF_MAX_NORM_SQL = _with(_FILE_INDEX, "SELECT id AS file_name, term, tf FROM postings")
DOC_FREQUENCY_SQL = _with(_FILE_INDEX, "SELECT term, df FROM doc_frequency")
IDF_TABLE_SQL = _with(_FILE_INDEX, "SELECT term, df, idf FROM idf")
IDF_EXACT_DIVISION_SQL = _with(_index(exact_idf=True), "SELECT term, df, idf FROM idf")
IDF_TABLE_BASE_E_SQL = _with(_index(base="e"), "SELECT term, df, idf FROM idf")
TFIDF_POSTINGS_SQL = _with(_FILE_INDEX, "SELECT term, id AS file_name, weight FROM postings")
DOC_LENGTHS_SQL = _with(_FILE_INDEX, "SELECT id AS file_name, length FROM lengths")
BUILD_WEIGHTED_INDEX_SQL = _with(_FILE_INDEX, "SELECT id AS file_name, term, cnt, tf, idf, weight FROM postings")
BUILD_INDEX_TRIMMED_STOPS_SQL = _with(_index(trim=True),
                                      "SELECT id AS file_name, term, cnt, tf, idf, weight FROM postings")
INDEX_AS_OF_LANDING_TIME_SQL = _with(_index(as_of="2026-04-01 00:00:00"),
                                     "SELECT id AS file_name, term, cnt, tf, idf, weight FROM postings")
INVERTED_INDEX_SQL = _with(_FILE_INDEX, """
SELECT term, list({'file_name': id, 'weight': weight} ORDER BY id) AS postings
FROM postings GROUP BY term""")
BUILD_COUNT_INDEX_SQL = _with(_index(joined=True), """
SELECT term, list({'file_name': id, 'cnt': cnt} ORDER BY id) AS postings
FROM term_counts GROUP BY term""")
DOC_TERM_VECTORS_SQL = _with(_FILE_INDEX, """
SELECT p.id AS file_name, list({'term': p.term, 'weight': p.weight} ORDER BY p.term) AS terms,
       any_value(l.length) AS length
FROM postings p JOIN lengths l USING (id) GROUP BY p.id""")
TERMLESS_FILES_SQL = _with(_FILE_INDEX, f"""
SELECT c.file_name, c.collection, (c.body IS NULL OR regexp_full_match(c.body, '{_BLANK}')) AS body_missing
FROM current_files c WHERE c.file_name NOT IN (SELECT id FROM term_counts)""")
CORPUS_SUMMARY_SQL = _with(_FILE_INDEX, """
SELECT (SELECT count(*) FROM doc_files) AS deliveries,
       (SELECT n FROM n_docs) AS n_files,
       (SELECT count(DISTINCT term) FROM term_counts) AS n_terms,
       (SELECT count(*) FROM term_counts) AS n_postings,
       (SELECT coalesce(sum(cnt), 0) FROM term_counts)::BIGINT AS n_occurrences,
       (SELECT n FROM n_docs) - (SELECT count(DISTINCT id) FROM term_counts) AS termless_files""")
VALIDATE_DOC_FILES_SQL = f"""
WITH deliveries AS (SELECT DISTINCT file_name, written_at, body FROM doc_files),
body_lines AS (
  SELECT file_name, written_at,
         unnest(string_split(coalesce(body, ''), chr(10))) AS line,
         unnest(range(1, len(string_split(coalesce(body, ''), chr(10))) + 1)) AS line_no
  FROM deliveries),
classified AS (
  SELECT file_name, written_at, line_no,
         CASE WHEN head IN ('<TITLE>', '<TEXT>') THEN 1 WHEN head IN ('</TITLE>', '</TEXT>') THEN -1 END AS tag
  FROM (SELECT *, regexp_extract(line, '{_FIRST_TOKEN}', 1) AS head FROM body_lines)),
walked AS (
  SELECT *, last_value(tag IGNORE NULLS) OVER (
              PARTITION BY file_name, written_at ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM classified),
state AS (
  SELECT file_name, written_at,
         max(CASE WHEN coalesce(prev, -1) = 1 AND coalesce(tag, 0) <> -1 THEN 1 ELSE 0 END) AS any_kept,
         arg_max(CASE WHEN tag IS NOT NULL THEN tag WHEN coalesce(prev, -1) = 1 THEN 1 ELSE -1 END,
                 line_no) AS final_state
  FROM walked GROUP BY file_name, written_at),
checks AS (
  SELECT s.*, (d.body IS NULL OR regexp_full_match(d.body, '{_BLANK}')) AS missing
  FROM state s JOIN deliveries d USING (file_name, written_at))
SELECT file_name, written_at, 'missing_body' AS problem FROM checks WHERE missing
UNION ALL SELECT file_name, written_at, 'no_indexed_lines' FROM checks WHERE NOT missing AND any_kept = 0
UNION ALL SELECT file_name, written_at, 'unclosed_section' FROM checks WHERE final_state = 1"""

QUERY_TERMS_SQL = _with(_LOG_SEARCH, "SELECT qid AS query_id, term, qcnt FROM query_terms")
QUERY_UNKNOWN_TERMS_SQL = _with(_LOG_SEARCH, """
SELECT qid AS query_id, term, qcnt FROM query_terms WHERE term NOT IN (SELECT term FROM doc_frequency)""")
QUERY_WEIGHTS_SQL = _with(_LOG_SEARCH, """
SELECT w.qid AS query_id, w.term, w.qweight, n.qnorm FROM query_weights w JOIN query_norms n USING (qid)""")
POSTINGS_LOOKUP_SQL = _with(_LOG_SEARCH, """
SELECT q.qid AS query_id, q.term, p.id AS file_name, p.weight
FROM query_terms q JOIN postings p USING (term)""")
CANDIDATE_DOCS_SQL = _with(_LOG_SEARCH, """
SELECT q.qid AS query_id, p.id AS file_name, map(list(q.term ORDER BY q.term), list(p.weight ORDER BY q.term)) AS matches
FROM query_terms q JOIN postings p USING (term) GROUP BY q.qid, p.id""")
COSINE_SCORES_SQL = _with(_LOG_SEARCH, "SELECT qid AS query_id, id AS file_name, score FROM scores")
ANSWER_SEARCH_LOG_SQL = _with(_LOG_SEARCH, "SELECT qid AS query_id, rank, id AS file_name, score FROM hits")
ANSWER_SEARCH_LOG_EXACT_TF_SQL = _with(_search("search_requests", "query_id", exact_tf=True),
                                       "SELECT qid AS query_id, rank, id AS file_name, score FROM hits")
SEARCH_KEEPING_QUERY_STOPWORDS_SQL = _with(_search("search_requests", "query_id", keep_stops=True),
                                           "SELECT qid AS query_id, rank, id AS file_name, score FROM hits")
EXPLAIN_SEARCH_HITS_SQL = _with(_LOG_SEARCH, """
SELECT h.qid AS query_id, h.rank, h.id AS file_name, q.term, p.weight
FROM hits h JOIN query_terms q USING (qid) JOIN postings p ON p.id = h.id AND p.term = q.term""")
SEARCH_ONE_QUERY_SQL = _with(
    _search("(SELECT 0 AS query_id, 'flutter onset of swept vanes at transonic speed' AS text)", "query_id"),
    "SELECT rank, id AS file_name, score FROM hits")

_SHARED_INDEX = _index(shared=True)
INDEX_SHARED_DOCUMENTS_SQL = _with(_SHARED_INDEX, "SELECT id AS doc_id, term, cnt, tf, idf, weight FROM postings")
SEARCH_SHARED_DOCUMENTS_SQL = _with(
    _search("(SELECT 0 AS query_id, 'reon anhe antion' AS text)", "query_id", shared=True),
    "SELECT rank, id AS doc_id, score FROM hits")
SEARCH_BENCHMARK_BATCH_SQL = _with(_search("benchmark", "item_id", shared=True, exact_tf=True),
                                   "SELECT qid AS item_id, rank, id AS doc_id, score FROM hits")

SIMILAR_FILES_TOP_K_SQL = _with(_FILE_INDEX + """,
pairs AS (
  SELECT a.id AS file_name, b.id AS similar_file, sum(a.weight * b.weight) AS dot
  FROM postings a JOIN postings b ON a.term = b.term AND a.id <> b.id
  GROUP BY a.id, b.id),
sims AS (
  SELECT p.file_name, p.similar_file,
         CASE WHEN la.length * lb.length > 0 THEN p.dot / (la.length * lb.length) ELSE 0.0 END AS similarity
  FROM pairs p JOIN lengths la ON la.id = p.file_name JOIN lengths lb ON lb.id = p.similar_file),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(similarity, 9) DESC, similar_file) AS rank
  FROM sims)""", "SELECT file_name, rank::INTEGER AS rank, similar_file, similarity FROM ranked WHERE rank <= 10")

EXPLAIN_BENCHMARK_HITS_SQL = _with(_search("benchmark", "item_id", shared=True, exact_tf=True), """
SELECT h.qid AS item_id, h.rank, h.id AS doc_id, q.term, p.weight
FROM hits h JOIN query_terms q USING (qid) JOIN postings p ON p.id = h.id AND p.term = q.term""")

COLLECTION_PROFILE_SQL = _with(_FILE_INDEX + """,
per_term AS (
  SELECT c.collection, p.term, sum(p.weight) AS w, sum(p.cnt) AS occ, count(*) AS n
  FROM postings p JOIN current_files c ON c.file_name = p.id GROUP BY c.collection, p.term),
top AS (
  SELECT collection, term AS top_term, w AS top_term_weight
  FROM (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY round(w, 9) DESC, term) AS r FROM per_term)
  WHERE r = 1),
totals AS (SELECT collection, sum(n)::BIGINT AS n_postings, sum(occ)::BIGINT AS n_occurrences
           FROM per_term GROUP BY collection),
per_file AS (
  SELECT collection, count(*) AS n_files,
         count(*) FILTER (WHERE file_name NOT IN (SELECT id FROM term_counts)) AS termless_files
  FROM current_files GROUP BY collection)""", """
SELECT f.collection, f.n_files, f.termless_files, coalesce(t.n_postings, 0) AS n_postings,
       coalesce(t.n_occurrences, 0) AS n_occurrences, top.top_term, top.top_term_weight
FROM per_file f LEFT JOIN totals t USING (collection) LEFT JOIN top USING (collection)""")
