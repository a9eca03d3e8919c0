"""Published, resumed and incrementally merged indexes equal a plain build."""

import glob
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lexirank.operators import search
from lexirank.plans import jobs, storage
from lexirank.plans.index import build_index
from lexirank.sources import sinks, tables


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


COLS = ["file_name", "term", "cnt", "tf", "idf", "weight"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def full(spark, folder):
    return _rows(jobs.build_weighted_index(spark, folder), COLS)


def test_publish_and_reopen(spark, folder, full):
    index = jobs.file_index(spark, folder)
    stored = storage.publish_index(index, tempfile.mkdtemp(prefix="published-"))
    assert _rows(stored.postings, COLS) == full
    assert stored.n_docs == index.n_docs and stored.options == index.options
    assert _rows(stored.lengths, ["file_name", "length"]) == _rows(index.lengths, ["file_name", "length"])
    requests = tables.read_search_requests(spark, folder)
    reopened = search.search(requests, stored.stops, stored.idf, stored.postings, stored.lengths)
    assert _rows(reopened, ["query_id", "rank", "file_name", "score"]) == \
        _rows(jobs.answer_search_log(spark, folder), ["query_id", "rank", "file_name", "score"])


def test_resume_after_stop(spark, folder, full):
    assert jobs.resume_index_build(spark, folder, stop_after="tf") is None
    notes = f"{jobs.index_folder(spark, folder, 'staged-build')}/finished"
    before = {note["stage"]: note["folder"] for note in sinks.read_notes(spark, notes)}
    assert set(before) == {"n_docs", "term_counts", "tf"}
    for _ in range(2):
        assert _rows(jobs.resume_index_build(spark, folder), COLS) == full
        after = sinks.read_notes(spark, notes)
        assert len(after) == 4 and before.items() <= {note["stage"]: note["folder"] for note in after}.items()


def test_changed_input_has_its_own_folder(spark, folder):
    changed = tempfile.mkdtemp(prefix="changed-")
    for name in ("doc_files", "stop_lines"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(5).write.parquet(f"{changed}/{name}.parquet")
    assert jobs.index_folder(spark, changed, "index") != jobs.index_folder(spark, folder, "index")
    assert jobs.index_folder(spark, folder, "index") == jobs.index_folder(spark, folder, "index")


def test_build_stores_every_table(spark, folder, full):
    path = tempfile.mkdtemp(prefix="built-")
    assert _rows(jobs.build_weighted_index(spark, folder, path), COLS) == full
    stored = storage.open_index(spark, path)
    assert _rows(stored.postings, COLS) == full
    assert _rows(stored.idf, ["term", "idf"]) == sorted({(row[1], row[4]) for row in full})
    assert stored.n_docs == jobs.current_corpus(spark, folder).count()
    assert stored.stops.words == jobs.stop_list(spark, folder).words
    nested = stored.inverted
    assert sorted((p.file_name, r.term, round(p.weight, 9)) for r in nested.collect() for p in r.postings) == [(r[0], r[1], r[5]) for r in full]
    counts = tempfile.mkdtemp(prefix="counts-")
    index = {r.term: [tuple(p) for p in r.postings] for r in jobs.build_count_index(spark, folder, counts).collect()}
    rows = spark.read.parquet(f"{counts}/counts").collect()
    assert sorted((r.term, r.file_name, r.cnt) for r in rows) == sorted((t, *p) for t, postings in index.items() for p in postings)


def test_one_query_reads_some_buckets_of_the_stored_index(spark, folder, full):
    log = jobs.answer_search_log(spark, folder).join(
        tables.read_search_requests(spark, folder).filter(F.col("text") == jobs.DEFAULT_QUERY).select("query_id").distinct().limit(1), "query_id")
    cols = ["rank", "file_name", "score"]
    assert _rows(jobs.search_one_query(spark, folder), cols) == _rows(log, cols)
    found = jobs.look_up_words(spark, folder, "Flutter flutter")
    terms = {r.term for r in found.collect()}
    assert len(terms) == 1
    assert _rows(found, ["file_name", "term", "cnt", "weight"]) == [(r[0], r[1], r[2], r[5]) for r in full if r[1] in terms]
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan then names the buckets it reads
    plan = jobs.look_up_words(spark, folder, "flutter")._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert jobs.look_up_words(spark, folder, None).count() == 0


def test_signatures_cover_the_log(spark, folder):
    rows = jobs.search_log_by_signature(spark, folder).collect()
    requests = {r.query_id for r in tables.read_search_requests(spark, folder).collect()}
    assert sum(r.asked for r in rows) == len(requests) and len({r.signature for r in rows}) == len(rows)
    log = {(r.rank, r.file_name, round(r.score, 9)) for r in jobs.answer_search_log(spark, folder).collect()}
    assert {(h.rank, h.file_name, round(h.score, 9)) for r in rows for h in r.hits} == log
    assert all(r.hits == [] for r in rows if r.signature == "")


def test_withdrawn_collection_equals_index_of_the_rest(spark, folder):
    corpus = jobs.current_corpus(spark, folder)
    name = corpus.groupBy("collection").count().orderBy(F.desc("count")).first().collection
    rest = build_index(corpus.filter(F.col("collection") != name), jobs.stop_list(spark, folder))
    assert _rows(jobs.withdraw_collection(spark, folder, name), COLS) == _rows(rest.postings, COLS)


def test_incremental_merge_equals_full_build(spark, folder, full):
    path = tempfile.mkdtemp(prefix="merged-")
    assert _rows(jobs.incremental_index_merge(spark, folder, path=path), COLS) == full
    versions = sorted(sinks.read_notes(spark, f"{path}/manifest"), key=lambda note: note["published"])
    assert len(versions) == 2 and versions[0]["n_docs"] < versions[1]["n_docs"]
    assert _rows(storage.open_index(spark, path).lengths, ["file_name", "length"]) == _rows(jobs.doc_lengths(spark, folder), ["file_name", "length"])


def test_as_of_after_last_landing_is_full(spark, folder, full):
    assert _rows(jobs.index_as_of_landing_time(spark, folder, "2027-01-01 00:00:00"), COLS) == full


def _exported(path):
    """The lines of all part files, one after another in the order of their names."""
    return [line for part in sorted(glob.glob(f"{path}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]


def test_exports_hold_all_values_in_order(spark, folder, full):
    path = tempfile.mkdtemp(prefix="exports-")
    lines = [r.line for r in jobs.export_doc_lengths(spark, folder, f"{path}/lengths").collect()]
    lengths = sorted((r.file_name, r.length) for r in jobs.doc_lengths(spark, folder).collect())
    assert [(name, float(value)) for name, value in (line.split("\t") for line in lines)] == lengths
    assert _exported(f"{path}/lengths") == lines

    lines = [r.line for r in jobs.export_inverted_index(spark, folder, f"{path}/index").collect()]
    assert _exported(f"{path}/index") == lines
    postings = {}
    for name, term, *_, weight in full:
        postings.setdefault(term, []).append((name, weight))
    found = [line.split("\t") for line in lines]
    assert [term for term, _ in found] == sorted(postings)
    for term, listed in found:
        assert [(name, round(float(weight), 9)) for name, weight in re.findall(r"\(([^,]+), ([^)]+)\)", listed)] == postings[term]
        assert listed[0] == "[" and listed[-1] == "]"


def test_java_rendering(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (1e-4,), (2.321928094887362,), (1.0e7,), (0.001,)], "v double")
    got = [r.s for r in df.select(sinks.render_double(F.col("v")).alias("s")).collect()]
    assert got == ["1.0", "0.0", "1.0E-4", "2.321928094887362", "1.0E7", "0.001"]
