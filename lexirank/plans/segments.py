"""An index of files that takes changes without being rewritten.

Term counts lie in immutable *segments*, each with the versions of the files
it was made from. A change adds a segment for new and replaced files, and a
deletion list that names the files which older segments no longer stand for.
Segments and deletion lists also store how they change the number of files of
each term, so document frequencies are sums of changes and never counted anew.

A line in the folder's ``commits`` names the segments and deletion lists that
hold together, and so makes a change visible. Readers keep the commit that they
opened. Only one writer may change an index at a time. Beyond ``MOST_SEGMENTS``
the smallest segments are merged; the files of old commits stay on disk.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import weighting
from lexirank.operators.analysis import term_counts
from lexirank.operators.stopwords import StopList
from lexirank.operators.versions import current_files
from lexirank.options import DEFAULT, IndexOptions
from lexirank.plans.index import WeightedIndex, materialize
from lexirank.session import materialize_by
from lexirank.sources.sinks import add_note, read_notes

MOST_SEGMENTS = 8
ID = ["segment", "file_name"]
TABLES = {
    "files": "segment string, file_name string, written_at timestamp",
    "counts": "segment string, file_name string, term string, cnt long, tf double",
    "frequencies": "segment string, term string, df long",
    "deleted": "segment string, file_name string",
}


@dataclass(frozen=True)
class SegmentedIndex:
    """One commit of an index."""

    spark: SparkSession
    path: str
    stops: StopList
    stops_folder: str
    options: IndexOptions
    n_docs: int
    segments: dict[str, int]          # name -> files when written
    deletions: dict[str, list[str]]   # name -> segments that it names

    def _stored(self, table: str, *folders: str) -> DataFrame:
        schema = TABLES[table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{name}/{table}" for name in folders))

    def _live(self, table: str, *segments: str) -> DataFrame:
        rows = self._stored(table, *segments)
        lists = [name for name, named in self.deletions.items() if {*named} & {*segments}]
        return rows.join(self._stored("deleted", *lists), ID, "left_anti") if lists else rows

    @property
    def files(self) -> DataFrame:
        """(segment, file_name, written_at): the indexed version of every file, files without terms included."""
        return self._live("files", *self.segments)

    @property
    def counts(self) -> DataFrame:
        """(segment, file_name, term, cnt, tf) of the indexed versions."""
        return self._live("counts", *self.segments)

    @property
    def frequencies(self) -> DataFrame:
        """(term, df), summed from what segments and deletion lists add and take away."""
        changes = self._stored("frequencies", *self.segments, *self.deletions).filter(F.col("segment").isin(list(self.segments)))
        return changes.groupBy("term").agg(F.sum("df").alias("df")).filter("df > 0")

    def weigh(self) -> WeightedIndex:
        """The weighted index of this commit, ready for searches or for publishing."""
        idf = materialize(weighting.idf_table(self.frequencies, self.n_docs, self.options))
        postings = materialize_by(weighting.tfidf(self.counts.drop("segment"), idf), "file_name")
        return WeightedIndex("file_name", self.n_docs, postings.select("file_name", "term", "cnt"), idf, postings, self.stops, self.options)


def _commit(index: SegmentedIndex) -> SegmentedIndex:
    add_note(index.spark, {"at": time.time_ns(), "stops": index.stops_folder, "trim": index.stops.trim, "options": asdict(index.options),
                           "n_docs": index.n_docs, "segments": index.segments, "deletions": index.deletions}, f"{index.path}/commits")
    return index


def create_segments(spark: SparkSession, path: str, stops: StopList, options: IndexOptions = DEFAULT) -> SegmentedIndex:
    """An index without files at ``path``, a new folder."""
    folder = _new("stops")
    stops.to_frame(spark).write.parquet(f"{path}/{folder}")
    return _commit(SegmentedIndex(spark, path, stops, folder, options, 0, {}, {}))


def open_segments(spark: SparkSession, path: str) -> SegmentedIndex:
    """The latest commit at ``path``."""
    note = max(read_notes(spark, f"{path}/commits"), key=lambda x: x["at"])
    stops = StopList.from_table(spark.read.schema("word string").parquet(f"{path}/{note['stops']}"), note["trim"])
    return SegmentedIndex(spark, path, stops, note["stops"], IndexOptions(**note["options"]), note["n_docs"], note["segments"], note["deletions"])


def _new(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def _write_segment(index: SegmentedIndex, files: DataFrame, counts: DataFrame) -> tuple[str, int]:
    """Stores files (file_name, written_at) and counts (file_name, term, cnt, tf) as a segment; returns its name and size."""
    name = _new("segment")

    def store(df: DataFrame, table: str) -> DataFrame:
        df.withColumn("segment", F.lit(name)).select([x.split()[0] for x in TABLES[table].split(", ")]).write.parquet(f"{index.path}/{name}/{table}")
        return index._stored(table, name)

    written = store(counts, "counts")
    store(weighting.doc_frequency(written), "frequencies")
    return name, store(files, "files").count()


def _delete(index: SegmentedIndex, names: DataFrame) -> SegmentedIndex:
    """The index without the files in ``names`` (file_name, each once), not yet committed."""
    gone = materialize(index.files.join(names.select("file_name"), "file_name", "left_semi").select(ID))
    sizes = {row.segment: row["count"] for row in gone.groupBy("segment").count().collect()}
    if not sizes:
        return index
    name = _new("deletions")
    gone.write.parquet(f"{index.path}/{name}/deleted")
    lost = index._stored("counts", *sizes).join(gone, ID, "left_semi").groupBy("segment", "term").agg((-F.count("*")).alias("df"))
    lost.write.parquet(f"{index.path}/{name}/frequencies")
    return replace(index, n_docs=index.n_docs - sum(sizes.values()), deletions=index.deletions | {name: sorted(sizes)})


def _merge_small(index: SegmentedIndex) -> SegmentedIndex:
    """The index with its smallest segments in one, so that half of ``MOST_SEGMENTS`` are left."""
    small = sorted(index.segments, key=index.segments.get)[:len(index.segments) - MOST_SEGMENTS // 2 + 1]
    name, size = _write_segment(index, index._live("files", *small), index._live("counts", *small))
    kept = {segment: files for segment, files in index.segments.items() if segment not in small}
    lists = {key: [x for x in named if x in kept] for key, named in index.deletions.items()}
    return replace(index, segments=kept | {name: size}, deletions={key: named for key, named in lists.items() if named})


def change_files(index: SegmentedIndex, removed: DataFrame, added: DataFrame | None = None) -> SegmentedIndex:
    """Commits the index without the files in ``removed`` and with those in ``added`` (file_name, written_at, body).

    A file that is replaced stands in both. Only added files are analyzed.
    """
    changed = _delete(index, removed)
    if added is not None:
        docs = materialize_by(added.select("file_name", "written_at", "body"), "file_name")
        if not docs.isEmpty():
            counts = weighting.tf_max_norm(term_counts(docs, index.stops, "file_name", "body", index.options))
            name, size = _write_segment(index, docs, counts)
            changed = replace(changed, n_docs=changed.n_docs + size, segments=changed.segments | {name: size})
    if changed is index:
        return index
    return _commit(_merge_small(changed) if len(changed.segments) > MOST_SEGMENTS else changed)


def merge_deliveries(index: SegmentedIndex, deliveries: DataFrame) -> SegmentedIndex:
    """Adds new files and replaces those of which a newer version was delivered; older and repeated versions change nothing."""
    incoming = current_files(deliveries).select("file_name", "written_at", "body")
    stored = index.files.select("file_name", F.col("written_at").alias("stored_at"))
    newer = materialize(incoming.join(stored, "file_name", "left")
                        .filter(F.col("stored_at").isNull() | (F.col("written_at") > F.col("stored_at"))).drop("stored_at"))
    return change_files(index, newer, newer)


def take_back(index: SegmentedIndex, batch: DataFrame, others: DataFrame) -> SegmentedIndex:
    """Undoes a batch of deliveries, given all ``others``.

    Each file of the batch goes back to the latest version among the others, or
    leaves the index if there is none. A file whose indexed version was also
    delivered by others stays as it is.
    """
    names = materialize(batch.select("file_name").distinct())
    left = materialize(current_files(others.join(names, "file_name", "left_semi")).select("file_name", "written_at", "body"))
    version = ["file_name", "written_at"]
    same = materialize(index.files.select(version).join(left.select(version), version, "left_semi"))
    return change_files(index, names.join(same, "file_name", "left_anti"), left.join(same, "file_name", "left_anti"))
