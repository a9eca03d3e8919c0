"""Durable indexes: publishing, reopening and resumable builds.

Each publication to a folder adds a version, so searches go on reading the one
they opened. A version holds

* ``postings``  bucketed and sorted by term (searches read by term),
* ``idf``       bucketed by term with the same bucket count, so the two join
                without a shuffle,
* ``lengths``   bucketed by document id,
* ``current``   term counts per document, bucketed by id,
* ``inverted``  posting lists by term, in blocks of bounded size that searches
                can skip, if asked for,
* ``stops``     the stop list the documents were analyzed with.

The folder's ``manifest`` gets a line once a version is complete: N, the id
column, the analysis options and the version's name. All writes go through
Spark, so the folder can be on any shared file system.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import weighting
from lexirank.operators.analysis import term_counts
from lexirank.operators.blocks import posting_blocks
from lexirank.operators.stopwords import StopList
from lexirank.options import IndexOptions
from lexirank.plans.index import WeightedIndex, materialize
from lexirank.sources.sinks import add_note, read_notes, store_bucketed

LEAST_BUCKETS = 8
POSTINGS_PER_BUCKET = 5_000_000


def _table_name(path: str, part: str) -> str:
    slug = re.sub(r"[^0-9A-Za-z]+", "_", path)[-40:]
    return f"lexirank_{slug}_{part}_{uuid.uuid4().hex[:8]}"


@dataclass
class StoredIndex:
    """A reopened index: tables plus the settings it was built with."""

    path: str
    id_col: str
    n_docs: int
    options: IndexOptions
    stops: StopList
    postings: DataFrame
    idf: DataFrame
    lengths: DataFrame
    counts: DataFrame
    inverted: DataFrame | None = None


def publish_index(index: WeightedIndex, path: str, buckets: int | None = None, inverted: bool = False) -> StoredIndex:
    """Adds a version with all tables of the index at ``path`` and returns it reopened.

    By default the number of buckets grows with that of the postings.
    """
    spark = index.postings.sparkSession
    idc = index.id_col
    buckets = buckets or max(LEAST_BUCKETS, -(-index.postings.count() // POSTINGS_PER_BUCKET))
    version = f"version-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/{version}"
    parts = {"postings": (index.postings_columns(), "term"), "idf": (index.idf, "term"), "lengths": (index.lengths, idc), "current": (index.counts, idc)}
    stored = {part: store_bucketed(df, _table_name(path, part), f"{folder}/{part}", key, buckets) for part, (df, key) in parts.items()}
    if inverted:
        lists = posting_blocks(stored["postings"], stored["lengths"], idc)
        stored["inverted"] = store_bucketed(lists, _table_name(path, "inverted"), f"{folder}/inverted", "term", buckets)
    index.stops.to_frame(spark).write.parquet(f"{folder}/stops")
    add_note(spark, {"version": version, "published": time.time_ns(), "n_docs": index.n_docs, "id_col": idc, "buckets": buckets,
                     "columns": {part: ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in df.schema) for part, df in stored.items()}, "options": asdict(index.options), "trim": index.stops.trim}, f"{path}/manifest")
    return open_index(spark, path)


def _open_bucketed(spark: SparkSession, path: str, part: str, columns: str, key: str, buckets: int) -> DataFrame:
    """Registers a stored bucketed folder as a table (its layout declared, not inferred)."""
    name = _table_name(path, part)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS "
              f"LOCATION '{path}/{part}'")
    return spark.table(name)


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(read_notes(spark, f"{path}/manifest"))


def open_index(spark: SparkSession, path: str) -> StoredIndex:
    """The latest complete version at ``path``."""
    manifest = max(read_notes(spark, f"{path}/manifest"), key=lambda note: note["published"])
    idc, buckets, folder = manifest["id_col"], manifest["buckets"], f"{path}/{manifest['version']}"
    stops = StopList.from_table(spark.read.schema("word string").parquet(f"{folder}/stops"), manifest["trim"])
    return StoredIndex(folder, idc, manifest["n_docs"], IndexOptions(**manifest["options"]), stops,
                       *(_open_bucketed(spark, folder, part, manifest["columns"][part], key, buckets)
                         for part, key in (("postings", "term"), ("idf", "term"), ("lengths", idc), ("current", idc), ("inverted", "term"))
                         if part in manifest["columns"]))


# ---------------------------------------------------------------- resumable build

def resumable_build(docs: DataFrame, stops: StopList, path: str, options: IndexOptions,
                    id_col: str = "file_name", text_col: str = "body",
                    stop_after: str | None = None) -> DataFrame | None:
    """Builds the postings in stages saved under ``path``.

    Each stage is written to a new folder, which ``finished`` names once it is
    complete; a later run reads it back instead of computing it again. Use one
    path for one input, stop list and set of options. ``stop_after`` ends the
    run after that stage (an interrupted build). Returns the postings.
    """
    spark = docs.sparkSession
    finished = {note["stage"]: note["folder"] for note in read_notes(spark, f"{path}/finished")}

    def stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name not in finished:
            finished[name] = f"{name}-{uuid.uuid4().hex[:12]}"
            compute().write.parquet(f"{path}/{finished[name]}")
            add_note(spark, {"stage": name, "folder": finished[name]}, f"{path}/finished")
        return spark.read.parquet(f"{path}/{finished[name]}")

    n_docs = stage("n_docs", lambda: docs.agg(F.count("*").alias("n"))).first().n
    counts = stage("term_counts", lambda: term_counts(docs, stops, id_col, text_col, options))
    if stop_after == "term_counts":
        return None
    tf = stage("tf", lambda: weighting.tf_max_norm(counts.repartition(id_col), id_col))
    if stop_after == "tf":
        return None
    return stage("postings", lambda: weighting.tfidf(
        tf, materialize(weighting.idf_table(weighting.doc_frequency(counts), n_docs, options)))
        .select(id_col, "term", "cnt", "tf", "idf", "weight"))
