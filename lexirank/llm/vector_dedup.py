"""Near-duplicate vectors by int8 tile products with error bounds.

Unit vectors are rounded to one byte a component, and the length of what
rounding took off is kept for each. Tiles of rounded vectors are multiplied as
matrices; the two lengths bound how far such a product is from the true cosine.
Only pairs that the bound leaves open are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.components import components
from lexirank.llm.storage import stage

#: Products of so many bytes are whole numbers that a 32-bit float holds exactly.
EXACT_SLICE = 1024
#: More than double precision can be off by in a cosine.
ROUNDING = 1e-9


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of -127 to 127, the scale of each row, and a bound on the length of each row's rounding error."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None])
    return codes.astype(np.int8), scales, np.linalg.norm(units - codes * scales[:, None], axis=1) + ROUNDING


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, rows: int = 256, pairs: int = 1 << 16):
    """Yields, for each block of left rows, its first row and a table of which right rows have at least that cosine.

    Both hold unit vectors in double precision.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(left), quantised(right)
    cuts = range(0, left.shape[1], EXACT_SLICE)
    turned = [b[:, at:at + EXACT_SLICE].T.astype(np.float32) for at in cuts]
    for first in range(0, len(left), rows):
        block = slice(first, first + rows)
        near = sum((a[block, at:at + EXACT_SLICE].astype(np.float32) @ part).astype(float) for at, part in zip(cuts, turned))
        near *= a_scale[block, None] * b_scale
        error = a_error[block, None] + (1 + a_error[block, None]) * b_error + ROUNDING
        linked = near - error >= threshold
        at, other = np.nonzero((near + error >= threshold) & ~linked)
        for part in range(0, len(at), pairs):
            i, j = at[part:part + pairs], other[part:part + pairs]
            linked[i, j] = np.einsum("ij,ij->i", left[first + i], right[j]) >= threshold
        yield first, linked


def _tile(threshold: float):
    """Links between the vectors of two parts, or within one: a count for every vector, and pairs that connect them."""
    def run(table: pa.Table) -> pa.Table:
        columns = {name: table[name].combine_chunks() for name in ("key", "copies", "own", "low", "vector")}
        keys, copies, own = (columns[name].to_numpy(zero_copy_only=False) for name in ("key", "copies", "own"))
        vectors = columns["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(keys), -1)
        vectors /= np.abs(vectors).max(axis=1)[:, None]
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        copies = copies.astype(float)  # sums of whole numbers, as fast matrix products
        first, within = own == columns["low"].to_numpy(), (own == own[0]).all()
        left, right = (np.flatnonzero(first), np.flatnonzero(first if within else ~first))
        counts, group, links = np.zeros(len(keys)), np.arange(len(keys)), []
        for start, linked in close_pairs(vectors[left], vectors[right], threshold) if len(left) and len(right) else ():
            rows = left[start:start + len(linked)]
            if within:
                linked[np.arange(len(rows)), start + np.arange(len(rows))] = False
            else:
                counts[right] += copies[rows] @ linked
            counts[rows] += linked @ copies[right]
            for row, near in zip(rows, linked):
                others = right[near]
                groups, at = np.unique(group[others], return_index=True)
                for old, other in zip(groups, others[at]):
                    if old != group[row]:
                        links.append((keys[row], keys[other]))
                        group[group == old] = group[row]
        some = np.flatnonzero(counts)
        return pa.table({"a": np.concatenate([keys[some], [a for a, _ in links]]).astype(np.int64),
                         "b": pa.array([None] * len(some) + [int(b) for _, b in links], pa.int64()),
                         "n": np.concatenate([counts[some], np.zeros(len(links))]).astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = 0.98, part: int = 2048) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Two vectors of one label are linked if their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors linked to one,
    ``component_id`` is the smallest id that links lead to, and the vector with
    that id is kept. A vector links with nothing if it or its label is null, if
    it is empty or zero, if a component is null or not finite, or if the others
    have another number of components. Rows that repeat an id are vectors of
    their own, which share the id's result only if they are linked.

    Equal vectors are compared once. The distinct ones of a label are dealt to
    parts of about ``part`` vectors, and each task multiplies two parts. The
    work thus grows with the square of a label's distinct vectors, while tasks
    keep their size and only counts and connecting pairs leave them.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stage(rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("key", F.monotonically_increasing_id()), "vectors")

    kind = ["label", "size"]
    sized = distinct.withColumn("size", F.size("vector"))
    parts = sized.groupBy(*kind).agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    dealt = (sized.join(parts, kind).withColumn("own", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(*kind, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "copies", "vector"))
    # Dealt anew, as Spark would leave all tiles of a label in the task that holds the label.
    found = stage(dealt.repartition(*kind, "low", "high").groupBy(*kind, "low", "high").applyInArrow(_tile(threshold), "a long, b long, n long"), "links")

    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    roots = components(found.filter("b is not null")).withColumnRenamed("id", "key")
    linked = stage(distinct.join(counts, "key", "left").join(roots, "key", "left").select(
        "label", "vector", "id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root")), "linked")
    smallest = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = linked.drop("id").join(smallest, "root").drop("root")
    own = F.when(usable, F.col("label"))
    component = F.coalesce("component_id", "id")
    return (rows.select("id", own.alias("label"), F.when(usable, F.col("vector")).alias("vector")).join(classes, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))
