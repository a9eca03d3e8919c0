"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder (``doc_files``, ``stop_lines``, ``search_requests``,
``documents``, ``benchmark``) and returns a DataFrame. Jobs that store
tables write below the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexirank.operators import approx, blocks, excerpts, feedback, indexes, quality, search, similarity, topics, weighting
from lexirank.operators.analysis import document_tokens, term_counts as count_terms, term_occurrences
from lexirank.operators.sections import extract_sections as section_lines
from lexirank.operators.stemming import stem_text_rewrite as rewrite_stemmed, stem_vocabulary as vocabulary
from lexirank.operators.stopwords import StopList
from lexirank.operators.tokens import token_occurrences, tokenize
from lexirank.operators.versions import current_files, landed_by, superseded_deliveries as superseded
from lexirank.options import DEFAULT, NATURAL_LOG, IndexOptions
from lexirank.plans import asof, segments, storage
from lexirank.plans.index import WeightedIndex, build_index, materialize
from lexirank.session import ensure_storage, materialize_by, partition_by, scratch_path
from lexirank.sources import sinks, tables
from lexirank.sources.files import corpus_scan

DEFAULT_QUERY = "flutter onset of swept vanes at transonic speed"
DEFAULT_SHARED_QUERY = "reon anhe antion"
TOP_K = 10
LOG = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs

def current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current files, stored as a table bucketed by file_name."""
    return materialize_by(current_files(tables.read_doc_files(spark, tables_dir)), "file_name")


def stop_list(spark: SparkSession, tables_dir: str, trim: bool = False) -> StopList:
    return StopList.from_lines(tables.read_stop_lines(spark, tables_dir), trim)


def file_index(spark: SparkSession, tables_dir: str, options: IndexOptions = DEFAULT) -> WeightedIndex:
    corpus = current_corpus(spark, tables_dir)
    return build_index(corpus, stop_list(spark, tables_dir, options.trim_stops), options)


def index_folder(spark: SparkSession, tables_dir: str, kind: str, options: IndexOptions = DEFAULT) -> str:
    """The shared folder that belongs to the present files, stop list and options."""
    name = tables.table_version(spark, tables_dir, "doc_files", "stop_lines") + options.to_json()
    return os.path.join(ensure_storage(spark), f"{kind}-{hashlib.sha256(name.encode()).hexdigest()[:16]}")


def stored_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> storage.StoredIndex:
    """The published index of the current files; it is built only if there is none yet."""
    path = path or index_folder(spark, tables_dir, "index")
    if storage.is_published(spark, path):
        return storage.open_index(spark, path)
    return storage.publish_index(file_index(spark, tables_dir), path)


def shared_index(spark: SparkSession, tables_dir: str, options: IndexOptions = DEFAULT) -> WeightedIndex:
    docs = partition_by(tables.read_documents(spark, tables_dir), "doc_id")
    return build_index(docs, stop_list(spark, tables_dir, options.trim_stops),
                       options.with_(tagged=False), id_col="doc_id", text_col="text")


# ---------------------------------------------------------------- ingest

def ingest_doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every file, with delivery and version counts."""
    return current_corpus(spark, tables_dir)


def load_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stop entries exactly as stored, read from the index that was built with them."""
    return stored_index(spark, tables_dir).stops.to_frame(spark)


def superseded_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return superseded(tables.read_doc_files(spark, tables_dir))


# ---------------------------------------------------------------- text analysis

def extract_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_lines(current_corpus(spark, tables_dir))


def tokenize_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = section_lines(current_corpus(spark, tables_dir))
    return token_occurrences(tokenize(lines, "file_name", "line", "split"), "file_name")


def tokenize_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = section_lines(current_corpus(spark, tables_dir))
    return token_occurrences(tokenize(lines, "file_name", "line", "joined"), "file_name")


def filter_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = document_tokens(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return token_occurrences(toks, "file_name")


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary(document_tokens(current_corpus(spark, tables_dir), stop_list(spark, tables_dir)))


def analyze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return term_occurrences(counts)


def stem_text_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_stemmed(current_corpus(spark, tables_dir))


# ---------------------------------------------------------------- counting and weighting

def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))


def term_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir),
                         options=DEFAULT.with_(tokenizer="joined"))
    return counts.select("term", "file_name", "cnt")


def tf_max_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return weighting.tf_max_norm(counts).select("file_name", "term", "tf")


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return weighting.doc_frequency(counts)


def _idf_with(spark: SparkSession, tables_dir: str, options: IndexOptions) -> DataFrame:
    corpus = current_corpus(spark, tables_dir)
    counts = count_terms(corpus, stop_list(spark, tables_dir))
    return weighting.idf_table(weighting.doc_frequency(counts), corpus.count(), options)


def idf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _idf_with(spark, tables_dir, DEFAULT)


def idf_exact_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _idf_with(spark, tables_dir, DEFAULT.with_(idf_division="exact"))


def idf_table_base_e(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _idf_with(spark, tables_dir, DEFAULT.with_(log_base=NATURAL_LOG))


def tfidf_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_index(spark, tables_dir).postings.select("term", "file_name", "weight")


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_index(spark, tables_dir).lengths


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.inverted_index(file_index(spark, tables_dir).postings)


def doc_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    return indexes.doc_term_vectors(index.postings, index.lengths)


def build_weighted_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stores postings, IDF table, lengths, inverted index, N and stop list at ``path``; returns the postings."""
    stored = storage.publish_index(file_index(spark, tables_dir), path or scratch_path(spark, "weighted-index"), inverted=True)
    return stored.postings


def build_index_trimmed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_index(spark, tables_dir, DEFAULT.with_(trim_stops=True)).postings_columns()


def build_count_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stores the counts by term and the index made of them at ``path``, a new folder; returns the index."""
    path = path or scratch_path(spark, "count-index")
    term_doc_counts(spark, tables_dir).write.parquet(f"{path}/counts")
    indexes.inverted_index(spark.read.parquet(f"{path}/counts"), "cnt").write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


# ---------------------------------------------------------------- search log

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_search_requests(spark, tables_dir)


def _answer(spark: SparkSession, tables_dir: str, options: IndexOptions) -> DataFrame:
    index = file_index(spark, tables_dir)
    return search.search(_requests(spark, tables_dir), index.stops, index.idf, index.postings,
                         index.lengths, TOP_K, options)


def answer_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _answer(spark, tables_dir, DEFAULT)


def answer_search_log_exact_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _answer(spark, tables_dir, DEFAULT.with_(query_tf="exact"))


def search_keeping_query_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _answer(spark, tables_dir, DEFAULT.with_(query_stopwords=False))


def explain_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    hits = search.search(requests, index.stops, index.idf, index.postings, index.lengths, TOP_K)
    qterms = search.query_terms(requests, index.stops)
    return search.explain_hits(hits, qterms, index.postings)


def show_hit_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of the search log with the line of the file that matches the search best, as a results page shows it."""
    corpus = current_corpus(spark, tables_dir)
    index = build_index(corpus, stop_list(spark, tables_dir))
    requests = _requests(spark, tables_dir)
    hits = materialize(search.search(requests, index.stops, index.idf, index.postings, index.lengths, TOP_K))
    return excerpts.best_lines(hits, search.query_terms(requests, index.stops), section_lines(corpus), index.stops)


def refine_judged_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further files for every judged search, like those that its readers found relevant."""
    index = file_index(spark, tables_dir)
    weights = search.query_weights(search.query_terms(_requests(spark, tables_dir), index.stops), index.idf)
    return feedback.search_again(weights, tables.read_relevance_judgments(spark, tables_dir), index.postings, index.lengths, TOP_K)


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.query_terms(_requests(spark, tables_dir), stop_list(spark, tables_dir))


def query_unknown_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stop_list(spark, tables_dir)
    counts = count_terms(current_corpus(spark, tables_dir), stops)
    known = weighting.doc_frequency(counts).select("term")
    return (search.query_terms(_requests(spark, tables_dir), stops)
            .join(known, "term", "left_anti")
            .select("query_id", "term", "qcnt"))


def postings_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    qterms = search.query_terms(_requests(spark, tables_dir), index.stops)
    return search.postings_lookup(qterms, index.postings).rows()


def query_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stop_list(spark, tables_dir)
    corpus = current_corpus(spark, tables_dir)
    counts = count_terms(corpus, stops)
    idf = weighting.idf_table(weighting.doc_frequency(counts), corpus.count())
    return search.query_weights(search.query_terms(_requests(spark, tables_dir), stops), idf)


def candidate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    qterms = search.query_terms(_requests(spark, tables_dir), index.stops)
    return search.candidate_docs(search.postings_lookup(qterms, index.postings))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    qterms = search.query_terms(_requests(spark, tables_dir), index.stops)
    lookup = search.postings_lookup(qterms, index.postings)
    return search.cosine_scores(lookup, search.query_weights(qterms, index.idf), index.lengths)


def _text_terms(spark: SparkSession, text: str | None, stops: StopList | None) -> list[str]:
    one = spark.createDataFrame([(0, text)], "query_id bigint, text string")
    return [row.term for row in search.query_terms(one, stops).collect()]


def search_one_query(spark: SparkSession, tables_dir: str, text: str = DEFAULT_QUERY) -> DataFrame:
    """The ten best files for one text. Only the stored index's buckets that hold its terms are read."""
    index = stored_index(spark, tables_dir)
    asked = F.col("term").isin(_text_terms(spark, text, index.stops))
    one = spark.createDataFrame([(0, text)], "query_id bigint, text string")
    hits = search.search(one, index.stops, index.idf.filter(asked), index.postings.filter(asked), index.lengths, TOP_K)
    return hits.select("rank", "file_name", "score").orderBy("rank")


def look_up_words(spark: SparkSession, tables_dir: str, text: str | None = DEFAULT_QUERY) -> DataFrame:
    """All stored postings of a text's words, stop words included."""
    found = stored_index(spark, tables_dir).postings.filter(F.col("term").isin(_text_terms(spark, text, None)))
    return found.select("term", "file_name", "cnt", "weight")


def search_log_by_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct analyzed queries with how often each was asked and its best files.

    The signature has a query's terms in order, each as often as the query has it.
    """
    index = stored_index(spark, tables_dir)
    requests = _requests(spark, tables_dir).dropDuplicates(["query_id"])
    repeated = F.flatten(F.array_sort(F.collect_list(F.array_repeat("term", F.col("qcnt").cast("int")))))
    written = search.query_terms(requests, index.stops).groupBy("query_id").agg(F.array_join(repeated, " ").alias("signature"))
    asked = materialize(requests.select("query_id").join(written, "query_id", "left")
                        .groupBy(F.coalesce("signature", F.lit("")).alias("signature"))
                        .agg(F.count("*").alias("asked"), F.min("query_id").alias("query_id")))
    hits = search.search(requests.join(asked.select("query_id"), "query_id", "left_semi"), index.stops, index.idf, index.postings, index.lengths, TOP_K)
    lists = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "file_name", "score"))).alias("hits"))
    none = F.array().cast("array<struct<rank:int,file_name:string,score:double>>")
    return asked.join(lists, "query_id", "left").select("signature", "asked", F.coalesce("hits", none).alias("hits"))


def search_log_by_blocks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The hits of ``answer_search_log``, from the stored posting lists; blocks that can't hold one of them are skipped."""
    path = path or index_folder(spark, tables_dir, "block-index")
    if not storage.is_published(spark, path):
        storage.publish_index(file_index(spark, tables_dir), path, inverted=True)
    index = storage.open_index(spark, path)
    sigs, weights = search.analyze_queries(_requests(spark, tables_dir), index.stops, index.idf)
    hits = blocks.top_k_from_blocks(weights, index.inverted, index.postings, index.lengths, TOP_K)
    return sigs.join(hits, "sig").select("query_id", "rank", "file_name", "score")


def alert_new_hits(spark: SparkSession, tables_dir: str, as_of: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Today's hits of the search log that were not among the same search's hits at ``as_of``."""
    landed = landed_by(tables.read_doc_files(spark, tables_dir), as_of)
    then = build_index(materialize_by(current_files(landed), "file_name"), stop_list(spark, tables_dir))
    before = search.search(_requests(spark, tables_dir), then.stops, then.idf, then.postings, then.lengths, TOP_K)
    return answer_search_log(spark, tables_dir).join(before.select("query_id", "file_name"), ["query_id", "file_name"], "left_anti").select(
        "query_id", "rank", "file_name", "score")


# ---------------------------------------------------------------- search quality

def _judged(spark: SparkSession, tables_dir: str, hits: DataFrame) -> DataFrame:
    return quality.search_quality(hits, tables.read_relevance_judgments(spark, tables_dir), TOP_K)


def evaluate_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and average precision of every judged search; their means go to the log."""
    measured = materialize(_judged(spark, tables_dir, answer_search_log(spark, tables_dir)))
    means = measured.agg(*(F.avg(name).alias(name) for name in ("precision", "recall", "average_precision"))).first()
    LOG.warning("means over all judged searches: %s", means.asDict())
    return measured


def pruned_search_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the judged searches, and the mean recall of the exact and of the pruned search."""
    exact = _judged(spark, tables_dir, answer_search_log(spark, tables_dir)).agg(
        F.count("*").alias("judged_queries"), F.avg("recall").alias("exact_recall"))
    pruned = _judged(spark, tables_dir, approx_top_k_search(spark, tables_dir)).agg(F.avg("recall").alias("pruned_recall"))
    both = exact.unionByName(pruned, allowMissingColumns=True)
    return both.agg(*(F.max(name).alias(name) for name in ("judged_queries", "exact_recall", "pruned_recall")))


# ---------------------------------------------------------------- shared documents

def index_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_index(spark, tables_dir).postings_columns()


def search_shared_documents(spark: SparkSession, tables_dir: str,
                            text: str = DEFAULT_SHARED_QUERY) -> DataFrame:
    index = shared_index(spark, tables_dir)
    one = spark.createDataFrame([(0, text)], "query_id bigint, text string")
    hits = search.search(one, index.stops, index.idf, index.postings, index.lengths, TOP_K,
                         id_col="doc_id")
    return hits.select("rank", "doc_id", "score").orderBy("rank")


def search_benchmark_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    options = DEFAULT.with_(query_tf="exact")
    index = shared_index(spark, tables_dir)
    items = tables.read_benchmark(spark, tables_dir)
    return search.search(items, index.stops, index.idf, index.postings, index.lengths, TOP_K,
                         options, id_col="doc_id", qid="item_id")


# ---------------------------------------------------------------- corpus reports

def termless_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = current_corpus(spark, tables_dir)
    counts = count_terms(corpus, stop_list(spark, tables_dir))
    return (corpus.join(counts.select("file_name").distinct(), "file_name", "left_anti")
            .select("file_name", "collection", quality.blank("body").alias("body_missing")))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of corpus totals; each total is one aggregation job."""
    deliveries = tables.read_doc_files(spark, tables_dir).count()
    corpus = current_corpus(spark, tables_dir)
    n_files = corpus.count()
    counts = materialize(count_terms(corpus, stop_list(spark, tables_dir)))
    totals = counts.agg(F.count(F.lit(1)).alias("n_postings"),
                        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_occurrences"),
                        F.count_distinct("file_name").alias("files_with_terms")).first()
    n_terms = counts.select("term").distinct().count()
    row = (deliveries, n_files, n_terms, totals.n_postings, totals.n_occurrences,
           n_files - totals.files_with_terms)
    return spark.createDataFrame([row], "deliveries bigint, n_files bigint, n_terms bigint, "
                                        "n_postings bigint, n_occurrences bigint, termless_files bigint")


# ---------------------------------------------------------------- exports and storage

def export_doc_lengths(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """'file<TAB>length' lines in file-name order, also written as text files at ``path``, a new folder."""
    return sinks.export_lines(sinks.doc_length_lines(file_index(spark, tables_dir).lengths), path or scratch_path(spark, "doc-lengths-export"))


def export_inverted_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """'term<TAB>[(file, weight), ...]' lines in term order, also written as text files at ``path``, a new folder."""
    lines = sinks.index_lines(indexes.inverted_index(file_index(spark, tables_dir).postings))
    return sinks.export_lines(lines, path or scratch_path(spark, "inverted-index-export"))


def publish_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the index as bucketed tables with N, stop list and options; returns the reopened IDF table."""
    stored = storage.publish_index(file_index(spark, tables_dir), scratch_path(spark, "published-index"))
    return stored.idf


def resume_index_build(spark: SparkSession, tables_dir: str, path: str | None = None, stop_after: str | None = None) -> DataFrame | None:
    """The weighted index built in stages that a restarted build picks up.

    The stages' folder belongs to the present input, so changed files or stop
    entries start a new build.
    """
    corpus = current_files(tables.read_doc_files(spark, tables_dir))
    return storage.resumable_build(corpus, stop_list(spark, tables_dir), path or index_folder(spark, tables_dir, "staged-build"),
                                   DEFAULT, stop_after=stop_after)


# An instant in UTC, whatever the session time zone.
DEFAULT_CUTOFF = "2026-04-01T00:00:00Z"


def index_files(spark: SparkSession, files_path: str, stop_lines: DataFrame, path: str | None = None, encoded: bool = False) -> DataFrame:
    """Stores the weighted index of a folder of tagged files, one document per file, at ``path``; returns its postings.

    Empty files count as documents. ``encoded``: see ``corpus_scan``.
    """
    docs = materialize_by(corpus_scan(spark, files_path, encoded), "file_name")
    index = build_index(docs, StopList.from_lines(stop_lines))
    return storage.publish_index(index, path or scratch_path(spark, "folder-index"), inverted=True).postings


def _segments(spark: SparkSession, tables_dir: str, deliveries: DataFrame, path: str) -> segments.SegmentedIndex:
    """An index of some deliveries that takes changes, below ``path``, where it is published as well."""
    index = segments.merge_deliveries(segments.create_segments(spark, f"{path}/segments", stop_list(spark, tables_dir)), deliveries)
    storage.publish_index(index.weigh(), path)
    return segments.open_segments(spark, f"{path}/segments")


def withdraw_collection(spark: SparkSession, tables_dir: str, collection: str = "wind-tunnel-notes", path: str | None = None) -> DataFrame:
    """Stores the index of all current files, then the one without a collection's files; returns its postings."""
    path = path or scratch_path(spark, "reduced-index")
    corpus = current_corpus(spark, tables_dir)
    index = _segments(spark, tables_dir, corpus, path)
    left = segments.change_files(index, corpus.filter(F.col("collection") == collection).select("file_name"))
    return storage.publish_index(left.weigh(), path).postings


def incremental_index_merge(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, path: str | None = None) -> DataFrame:
    """Stores the index of deliveries before the cutoff, then the one with later deliveries merged in; returns its postings."""
    path = path or scratch_path(spark, "incremental-index")
    deliveries, bound = tables.read_doc_files(spark, tables_dir), F.lit(cutoff).cast("timestamp")
    index = _segments(spark, tables_dir, deliveries.filter(F.col("landed_at") < bound), path)
    merged = segments.merge_deliveries(index, deliveries.filter(F.col("landed_at") >= bound))
    return storage.publish_index(merged.weigh(), path).postings


def undo_delivery_batch(spark: SparkSession, tables_dir: str, start: str = DEFAULT_CUTOFF, end: str = "2026-05-01T00:00:00Z",
                        path: str | None = None) -> DataFrame:
    """Stores the index of all deliveries, then the one as if those landed from start to before end had never come; returns its postings."""
    path = path or scratch_path(spark, "corrected-index")
    deliveries = tables.read_doc_files(spark, tables_dir)
    faulty = (F.col("landed_at") >= F.lit(start).cast("timestamp")) & (F.col("landed_at") < F.lit(end).cast("timestamp"))
    index = _segments(spark, tables_dir, deliveries, path)
    return storage.publish_index(segments.take_back(index, deliveries.filter(faulty), deliveries.filter(~faulty)).weigh(), path).postings


def index_as_of_landing_time(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """The weighted index of what had landed at ``as_of``."""
    landed = landed_by(tables.read_doc_files(spark, tables_dir), as_of)
    corpus = materialize_by(current_files(landed), "file_name")
    return build_index(corpus, stop_list(spark, tables_dir)).postings_columns()


def validate_doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged deliveries, also written as a quarantine table."""
    flagged = quality.delivery_problems(tables.read_doc_files(spark, tables_dir))
    target = scratch_path(spark, "quarantine")
    flagged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- approximate statistics

PRUNED_POSTINGS_PER_TERM = 100


def approx_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return approx.approx_doc_frequency(counts)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_terms(current_corpus(spark, tables_dir), stop_list(spark, tables_dir))
    return approx.approx_vocabulary_size(counts)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(file_index(spark, tables_dir).lengths)


def approx_top_k_search(spark: SparkSession, tables_dir: str,
                        per_term: int = PRUNED_POSTINGS_PER_TERM) -> DataFrame:
    """The search log answered from each term's highest-weight postings only."""
    index = file_index(spark, tables_dir)
    pruned = approx.champion_postings(index.postings, per_term)
    return search.search(_requests(spark, tables_dir), index.stops, index.idf, pruned, index.lengths, TOP_K)


# ---------------------------------------------------------------- similar files

def similar_files_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = file_index(spark, tables_dir)
    return similarity.similar_documents(index.postings, index.lengths, TOP_K)


def group_files_by_topic(spark: SparkSession, tables_dir: str, k: int = 20, path: str | None = None) -> DataFrame:
    """The topic of every current file with terms that count. Topics' sizes and heaviest terms are stored at ``path``/labels."""
    index = file_index(spark, tables_dir)
    found, labels = topics.group_by_topic(index.postings, index.lengths, k)
    labels.write.parquet(f"{path or scratch_path(spark, 'topics')}/labels")
    return found


def search_as_of_asked_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged search answered against the corpus as it stood when it was asked."""
    return asof.search_as_of(tables.read_doc_files(spark, tables_dir), _requests(spark, tables_dir),
                             stop_list(spark, tables_dir), TOP_K)


# ---------------------------------------------------------------- reports of this library

def explain_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark hit, the item's terms that the document holds and their weights."""
    options = DEFAULT.with_(query_tf="exact")
    index = shared_index(spark, tables_dir)
    items = tables.read_benchmark(spark, tables_dir)
    hits = search.search(items, index.stops, index.idf, index.postings, index.lengths, TOP_K,
                         options, id_col="doc_id", qid="item_id")
    qterms = search.query_terms(items, index.stops, options, qid="item_id")
    return search.explain_hits(hits, qterms, index.postings, "doc_id", "item_id").select(
        "item_id", "rank", "doc_id", "term", "weight")


def collection_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: current files, files without terms, postings, occurrences, and its heaviest term.

    The heaviest term has the largest summed TF-IDF weight over the
    collection's files (ties to the smaller term).
    """
    corpus = current_corpus(spark, tables_dir)
    index = build_index(corpus, stop_list(spark, tables_dir))
    files = corpus.select("file_name", "collection")
    per_term = (index.postings.join(files, "file_name")
                .groupBy("collection", "term")
                .agg(F.sum("weight").alias("w"), F.sum("cnt").alias("occ"), F.count(F.lit(1)).alias("n")))
    ranked = (per_term.withColumn("_r", F.row_number().over(
        Window.partitionBy("collection").orderBy(F.round("w", 9).desc(), F.col("term").asc())))
        .filter("_r = 1").select("collection", F.col("term").alias("top_term"), F.col("w").alias("top_term_weight")))
    totals = per_term.groupBy("collection").agg(F.sum("n").alias("n_postings"),
                                                F.sum("occ").cast("bigint").alias("n_occurrences"))
    with_terms = index.counts.select("file_name").distinct().withColumn("has_terms", F.lit(True))
    per_file = (files.join(with_terms, "file_name", "left")
                .groupBy("collection")
                .agg(F.count(F.lit(1)).alias("n_files"),
                     F.count(F.when(F.col("has_terms").isNull(), 1)).alias("termless_files")))
    return (per_file.join(totals, "collection", "left").join(ranked, "collection", "left")
            .select("collection", "n_files", "termless_files",
                    F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings"),
                    F.coalesce("n_occurrences", F.lit(0)).cast("bigint").alias("n_occurrences"),
                    "top_term", "top_term_weight"))
