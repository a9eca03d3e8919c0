"""Changes to an index in segments equal a build of the files that are left."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lexirank.operators.stopwords import StopList
from lexirank.operators.versions import current_files
from lexirank.plans import jobs, segments
from lexirank.plans.index import build_index
from lexirank.sources import tables

COLS = ["file_name", "term", "cnt", "tf", "idf", "weight"]
SCHEMA = "file_name string, collection string, written_at timestamp, landed_at timestamp, body string"


def _rows(df, cols=COLS):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def _delivered(spark, *rows):
    """Deliveries of (name, day written, words), landed on the day they were written."""
    days = [(name, "c", f"2026-01-{day:02}", f"2026-01-{day:02}", words and f"<TEXT>\n{words}\n</TEXT>") for name, day, words in rows]
    return (spark.createDataFrame(days, "file_name string, collection string, written string, landed string, body string")
            .select("file_name", "collection", F.col("written").cast("timestamp").alias("written_at"), F.col("landed").cast("timestamp").alias("landed_at"), "body"))


def _equals_build(index, deliveries):
    whole = build_index(current_files(deliveries), index.stops)
    weighted = index.weigh()
    assert _rows(weighted.postings) == _rows(whole.postings)
    assert _rows(weighted.idf, ["term", "df", "idf"]) == _rows(whole.idf, ["term", "df", "idf"])
    assert _rows(weighted.lengths, ["file_name", "length"]) == _rows(whole.lengths, ["file_name", "length"])
    assert index.n_docs == whole.n_docs


def _stored(path):
    """The data files of an index and when they were written; a commit adds a line to its folder."""
    return {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(path) for name in names if "_SUCCESS" not in name}


def test_later_sessions_merge_replace_and_withdraw(spark):
    path = tempfile.mkdtemp(prefix="segments-") + "/index"
    first = _delivered(spark, ("a", 1, "wing flow wing"), ("b", 2, "flow"), ("c", 3, None), ("d", 1, "shock"), ("e", 1, "shock heat"))
    segments.merge_deliveries(segments.create_segments(spark, path, StopList.from_words(["of"])), first)
    before = _stored(path)

    second = _delivered(spark, ("b", 5, "heat flow flow"), ("f", 5, "panel flutter"), ("a", 1, "wing flow wing"))
    merged = segments.merge_deliveries(segments.open_segments(spark, path), second)
    _equals_build(merged, first.unionByName(second))
    assert _stored(path).items() >= before.items()
    # Only the new file and the newer version were analyzed.
    assert {(r.file_name, r.segment in segments.open_segments(spark, path).segments) for r in merged._stored("files", list(merged.segments)[1]).collect()} == {("b", True), ("f", True)}

    # Older and repeated versions change nothing, not even the commit.
    again = segments.merge_deliveries(segments.open_segments(spark, path), _delivered(spark, ("b", 4, "old"), ("f", 5, "panel flutter")))
    assert again.segments == merged.segments and again.deletions == merged.deletions

    left = segments.change_files(segments.open_segments(spark, path), spark.createDataFrame([("a",), ("b",), ("none",)], "file_name string"))
    _equals_build(left, first.unionByName(second).filter("file_name not in ('a', 'b')"))
    assert _stored(path).items() >= before.items()


def test_small_segments_are_merged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MOST_SEGMENTS", 2)
    path = tempfile.mkdtemp(prefix="segments-") + "/index"
    index, all_ = segments.create_segments(spark, path, StopList.from_words([])), None
    for day, rows in enumerate([[("a", "wing"), ("b", "flow wing")], [("a", "heat"), ("c", "flow")], [("b", "shock"), ("d", None)], [("c", "wing wing"), ("a", "flow")]], 1):
        batch = _delivered(spark, *((name, day, words) for name, words in rows))
        all_ = batch if all_ is None else all_.unionByName(batch)
        index = segments.merge_deliveries(index, batch)
        assert len(index.segments) <= 2
    _equals_build(segments.open_segments(spark, path), all_)


@pytest.mark.parametrize("period", [("2026-04-01", "2026-05-01"), ("2026-01-01", "2027-01-01"), ("2027-01-01", "2027-02-01")])
def test_undone_batch_equals_index_of_the_other_deliveries(spark, period):
    folder = data_dir("sf0.001")
    others = tables.read_doc_files(spark, folder).filter(~F.col("landed_at").between(*(F.lit(x).cast("timestamp") for x in period)) | (F.col("landed_at") == F.lit(period[1]).cast("timestamp")))
    expected = build_index(current_files(others), jobs.stop_list(spark, folder)).postings
    assert _rows(jobs.undo_delivery_batch(spark, folder, *period)) == _rows(expected)
