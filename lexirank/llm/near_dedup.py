"""Near-duplicate documents by DartMinHash signatures and banded joining.

A signature is drawn by throwing darts: each element of a document owns a
region as wide as its weight, hashing scatters darts over the region, and each
dart falls on one of the signature's coordinates. A coordinate keeps the dart
of lowest rank. Two documents agree on a coordinate with a probability equal to
their weighted Jaccard similarity. Only as many darts are thrown as coordinates
need, so the cost is that of reading the elements, not elements x coordinates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm import words
from lexirank.llm.components import components
from lexirank.llm.storage import stage

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_UNIT = 2.0 ** -53


def _throw(elements, weights, owner, height, best) -> None:
    """Throws each element's darts of rank below its document's height and keeps the lowest ranks.

    The plane of weight and rank is cut into unit cells. A cell's darts depend
    on the element and the cell alone, so documents share them.
    """
    wide = np.ceil(weights).astype(np.int64)
    cells = wide * np.ceil(height[owner]).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), cells)
    row = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed, column = elements[of], 0
    if (wide > 1).any():
        row, column = np.divmod(row, wide[of])
        seed = seed ^ words.mix(column.astype(np.uint64))
    whole = (weights == wide).all()
    seed = words.mix(seed + row.astype(np.uint64) * _GOLDEN)
    rank, top, size = row.astype(float), np.minimum(row + 1, height[owner][of]), best.shape[1]
    target = owner[of] * size
    while len(seed):
        seed = words.mix(seed + _GOLDEN)
        rank = rank - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * _UNIT)
        alive = np.flatnonzero(rank < top)
        seed, rank, top, target = seed[alive], rank[alive], top[alive], target[alive]
        coordinate = ((seed & _LOW) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        if whole:
            np.minimum.at(best.reshape(-1), target + coordinate, rank)
            continue
        of, column = of[alive], column[alive] if np.ndim(column) else column
        hit = column + (words.mix(seed ^ _GOLDEN) >> np.uint64(11)) * _UNIT < weights[of]
        np.minimum.at(best.reshape(-1), (target + coordinate)[hit], rank[hit])


def dart_signatures(elements: np.ndarray, weights: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` ranks per document; equal ranks are the same dart.

    ``begins`` has the first element of each document and the number of all.
    A document without elements gets infinite ranks.
    """
    count = len(begins) - 1
    owner = np.repeat(np.arange(count), np.diff(begins))
    total = np.bincount(owner, weights, minlength=count)
    best = np.full((count, size), np.inf)
    height = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    open_ = total > 0
    while open_.any():
        chosen = open_[owner]
        _throw(elements[chosen], weights[chosen], owner[chosen], height, best)
        open_ &= np.isinf(best).any(axis=1)
        height = height * 2
    return best


def _sketch(size: int, bands: int, rows: int):
    ends_word = words.separators(spaces_only=False)
    spread = words.mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def prints(runs, begins, salt):
        place = np.arange(len(runs)) - np.repeat(begins[:-1], np.diff(begins))
        sums = np.zeros(len(runs) + 1, np.uint64)
        np.cumsum(words.mix(runs + words.mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))), out=sums[1:])
        return pa.array((sums[begins[1:]] - sums[begins[:-1]]).view(np.int64), mask=np.diff(begins) == 0)

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in words.slices(batch.column(1), 1 << 19, 128):
                runs, begins = words.shingles(*words.word_hashes(data, offsets, ends_word), size)
                best = dart_signatures(runs, np.ones(len(runs)), begins, bands * rows)
                keys = (best.view(np.uint64).reshape(-1, bands, rows) * spread).sum(axis=2, dtype=np.uint64)
                keys = words.mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(begins)), prints(runs, begins, 0), prints(runs, begins, 1),
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1))],
                    ["id", "runs", "print_a", "print_b", "bands"])

    return run


def _run_sets(size: int):
    """Each text's distinct shingles as sorted 64-bit numbers."""
    ends_word = words.separators(spaces_only=False)

    def run(batches):
        for batch in batches:
            sets = []
            for _, _, data, offsets in words.slices(batch.column("text")):
                runs, begins = words.shingles(*words.word_hashes(data, offsets, ends_word), size)
                sets += [np.unique(runs[begin:end]).tobytes() for begin, end in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("id", "family", "parts")), pa.array(sets, pa.binary())], ["id", "family", "parts", "runs"])

    return run


def _similar_within(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all rows which pairs of at least that similarity connect.

    Rows are bit sets over the shingles that two or more rows have. A pair that
    earlier links connect already isn't compared.
    """
    sizes = np.array([len(x) for x in sets])
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    bits = np.zeros((len(sets), len(values) // 64 + 1), np.uint64)
    for row, runs in zip(bits, sets):
        at = np.searchsorted(values, runs)
        at = at[(at < len(values)) & (np.append(values, 0)[at] == runs)]
        np.bitwise_or.at(row, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    group, links = np.arange(len(sets)), []
    for row in np.argsort(ids, kind="stable"):
        others = np.flatnonzero(group != group[row])
        others = others[np.minimum(sizes[others], sizes[row]) >= similarity * np.maximum(sizes[others], sizes[row])]
        step = max(1, (1 << 22) // bits.shape[1])
        for part in (others[at:at + step] for at in range(0, len(others), step)):
            common = np.bitwise_count(bits[part] & bits[row]).sum(axis=1, dtype=np.int64)
            for other in part[common >= similarity * (sizes[part] + sizes[row] - common) - 1e-9]:
                if group[other] != group[row]:
                    links.append((int(ids[row]), int(ids[other])))
                    group[group == group[other]] = group[row]
    return links


def _linked(similarity: float):
    """Links within each (family, part, other part), whose rows arrive one after another."""
    def emit(key, ids, sets):
        if len(ids) > 1:
            yield from _similar_within(np.array(ids), sets, similarity)

    def run(batches):
        key, ids, sets = None, [], []
        for batch in batches:
            links = []
            for *new, id_, runs in zip(*(batch.column(x).to_pylist() for x in ("family", "low", "high", "id", "runs"))):
                if new != key:
                    links += emit(key, ids, sets)
                    key, ids, sets = new, [], []
                ids.append(id_)
                sets.append(np.frombuffer(runs, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])
        links = list(emit(key, ids, sets))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: float = 0.8,
                    bands: int = 24, rows: int = 5, part_runs: int = 1 << 20, part_docs: int = 2048) -> DataFrame:
    """One row per document: its id, class_id, class_size and kept.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word runs is at least ``similarity``; words are runs of letters,
    digits and non-ASCII characters, in lower case. A class holds what links
    connect; its id is the smallest document id in it, and that document is
    kept. A text with fewer words than ``size`` has one run of them all. A null
    text, or one without words, is a class of its own. Rows that repeat an id
    are returned as often as they came and share its class.

    Documents that share one of ``bands`` signature bands of ``rows`` darts form
    families; links are confirmed on the full sets of runs, each family being
    dealt to tasks in parts of bounded size. A pair at 0.8 shares no band with
    a probability of 7e-5.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketch = stage(plain.mapInArrow(_sketch(size, bands, rows), "id long, runs long, print_a long, print_b long, bands array<long>"), "sketches")
    distinct = stage(sketch.filter("runs > 0").groupBy("print_a", "print_b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("runs").alias("runs")), "texts")

    keys = sketch.join(distinct.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a != last").drop("last")
    families = components(keys.join(heads, "band").filter("a != id").select("a", F.col("id").alias("b")))

    members = families.join(distinct, "id").select("id", F.col("root").alias("family"), "runs")
    parts = members.groupBy("family").agg(F.greatest(F.ceil(F.sum("runs") / part_runs), F.ceil(F.count("*") / part_docs)).cast("int").alias("parts"))
    wanted = members.select("id", "family").join(parts, "family")
    sets = plain.join(wanted, "id").mapInArrow(_run_sets(size), "id long, family long, parts int, runs binary")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "runs"))
    links = (dealt.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .mapInArrow(_linked(similarity), "a long, b long"))
    classes = components(links)

    texts = distinct.join(classes, "id", "left").select("print_a", "print_b", "copies", F.coalesce("root", "id").alias("class_id"))
    sizes = texts.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    found = sketch.select("id", "print_a", "print_b").join(texts.drop("copies").join(sizes, "class_id"), ["print_a", "print_b"], "left")
    class_id = F.coalesce("class_id", "id")
    return found.select(F.col("id").alias(id_col), class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"), (class_id == F.col("id")).alias("kept"))
