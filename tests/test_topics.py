"""Topics have settled: nearly all files are nearest to the centre of their own."""

import tempfile

import numpy as np
import pytest

from conftest import data_dir
from lexirank.operators.topics import group_by_topic
from lexirank.plans import jobs


def _check(postings, lengths, found, k):
    """Every rule of a settled grouping, from (name, term, weight) rows."""
    names = sorted(name for name, length in lengths.items() if length > 0)
    terms = {term: i for i, term in enumerate(sorted({term for _, term, _ in postings}))}
    units = np.zeros((len(names), len(terms)))
    for name, term, weight in postings:
        if lengths[name] > 0:
            units[names.index(name), terms[term]] = weight / lengths[name]
    assert sorted(found) == names
    topic = np.array([found[name] for name in names])
    distinct = len(np.unique(np.round(units, 12), axis=0))
    assert sorted(set(topic)) == list(range(1, min(k, distinct) + 1))
    centres = np.array([units[topic == i + 1].mean(axis=0) for i in range(topic.max())])
    cosines = units @ (centres / np.linalg.norm(centres, axis=1)[:, None]).T
    own = cosines[np.arange(len(names)), topic - 1]
    assert np.mean(cosines.max(axis=1) - own <= 1e-6) >= 0.99
    together = {}
    for unit, number in zip(np.round(units, 12), topic):
        assert together.setdefault(unit.tobytes(), number) == number


@pytest.mark.parametrize("scale,k", [("sf0.001", 20), ("odd", 5)])
def test_current_files(spark, scale, k):
    path = tempfile.mkdtemp(prefix="topics-")
    found = {r.file_name: r.topic for r in jobs.group_files_by_topic(spark, data_dir(scale), k, path).collect()}
    index = jobs.file_index(spark, data_dir(scale))
    postings = [(r.file_name, r.term, r.weight) for r in index.postings.collect()]
    _check(postings, {r.file_name: r.length for r in index.lengths.collect()}, found, k)
    labels = {r.topic: r for r in spark.read.parquet(f"{path}/labels").collect()}
    assert {topic: r.documents for topic, r in labels.items()} == {topic: list(found.values()).count(topic) for topic in set(found.values())}
    assert all(0 < len(r.terms) <= 10 for r in labels.values())


@pytest.mark.parametrize("vectors", [0, 1, 3, 4, 6])
def test_few_vectors(spark, vectors):
    rows = [(f"{name}{i}", f"t{i}", 2.0) for i in range(vectors) for name in "ab"] + [("zero", "t0", 0.0)]
    postings = spark.createDataFrame(rows, "file_name string, term string, weight double")
    lengths = {name: weight for name, _, weight in rows}
    found, labels = group_by_topic(postings, spark.createDataFrame(list(lengths.items()), "file_name string, length double"), 4)
    if vectors:
        _check(rows, lengths, {r.file_name: r.topic for r in found.collect()}, 4)
        assert sum(r.documents for r in labels.collect()) == 2 * vectors
    else:
        assert found.isEmpty() and labels.isEmpty()
