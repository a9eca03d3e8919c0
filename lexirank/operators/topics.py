"""Grouping documents into topics by the direction of their weight vectors.

A topic's centre is the mean of its documents' unit vectors, and a document
belongs where its cosine with the centre is highest. Centres and memberships
are computed in turn until they agree. Each round is two Spark jobs over the
nonzero postings; a centre value is kept per term and topic, so one pass over a
document's terms compares it with all topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.session import materialize, materialize_by

#: A document may have a better topic by this much, and this share of the documents by more.
CLOSE, UNSETTLED = 1e-6, 0.005
LABEL_TERMS = 10


def distinct_vectors(postings: DataFrame, lengths: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Members (id, doc) and units (doc, copies, term, unit): documents with equal vectors share ``doc``, the first of them."""
    weighted = postings.filter("weight != 0").select(id_col, "term", "weight")
    terms = F.array_sort(F.collect_list(F.struct("term", "weight")))
    prints = weighted.groupBy(id_col).agg(F.xxhash64(terms).alias("print"))
    groups = materialize(prints.groupBy("print").agg(F.min(id_col).alias("doc"), F.count("*").alias("copies")).join(prints, "print").drop("print"))
    units = (weighted.join(lengths, id_col).join(groups.filter(F.col(id_col) == F.col("doc")).select(id_col, "copies"), id_col)
             .select(F.col(id_col).alias("doc"), "copies", "term", (F.col("weight") / F.col("length")).alias("unit")))
    return groups.select(id_col, "doc"), materialize_by(units, "doc")


def centres(units: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    """(term, centre): for each term, its value in the centre of every topic; centres have length 1."""
    sums = (F.sum(F.when(F.col("topic") == i + 1, F.col("unit") * F.col("copies")).otherwise(0.0)) for i in range(k))
    raw = materialize(units.join(topics.select("doc", "topic"), "doc").groupBy("term").agg(F.array(*sums).alias("centre")))
    norms = raw.agg(*(F.sqrt(F.sum(F.col("centre")[i] * F.col("centre")[i])) for i in range(k))).first()
    return raw.select("term", F.array(*(F.col("centre")[i] / (norms[i] or 1.0) for i in range(k))).alias("centre"))


def _filled(nearest: DataFrame, k: int) -> tuple[DataFrame, bool]:
    """Gives each empty topic the document that fits its own topic worst, taking at most one from a topic; and whether any was empty."""
    sizes = {row.topic: row["count"] for row in nearest.groupBy("topic").count().collect()}
    empty = [i + 1 for i in range(k) if i + 1 not in sizes]
    if not empty:
        return nearest, False
    worst = nearest.filter(F.col("topic").isin([topic for topic, size in sizes.items() if size > 1])).groupBy("topic").agg(F.min(F.struct("best", "doc")).alias("worst"))
    moved = {row.worst.doc: topic for topic, row in zip(empty, worst.orderBy("worst").limit(len(empty)).collect())}
    topic = F.col("topic")
    for doc, new in moved.items():
        topic = F.when(F.col("doc") == doc, new).otherwise(topic)
    return materialize(nearest.withColumn("topic", topic)), True


def group_by_topic(postings: DataFrame, lengths: DataFrame, k: int = 20, id_col: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """Topics (id, topic) of all documents with nonzero weights, and labels (topic, documents, terms).

    Topics are numbered from 1 to ``k``; each holds at least one document, and
    equal vectors share one. With no more different vectors than ``k``, each is
    a topic. The grouping has settled: all but a few in a thousand documents
    are nearest to their own topic's centre. Labels have each topic's heaviest
    terms, heaviest first.
    """
    members, units = distinct_vectors(postings, lengths, id_col)
    docs = materialize(units.select("doc", "copies").distinct())
    seeds = docs.orderBy(F.xxhash64("doc"), "doc").limit(k + 1).collect()
    k, few = max(1, min(k, len(seeds))), len(seeds) <= k
    first = docs.sparkSession.createDataFrame([(row.doc, i + 1) for i, row in enumerate(seeds[:k])], docs.select("doc", F.lit(1).alias("topic")).schema)
    topics = materialize(docs.join(first, "doc"))
    middle, settled = materialize(centres(units, topics, k)), few
    topics, complete = (topics if few else None), False
    while not settled:
        scores = F.array(*(F.coalesce(F.sum(F.col("unit") * F.col("centre")[i]), F.lit(0.0)) for i in range(k)))
        scored = units.join(middle, "term", "left").groupBy("doc", "copies").agg(scores.alias("scores"))
        own = F.lit(-1.0)
        if topics is not None:
            scored, own = scored.join(topics.select("doc", F.col("topic").alias("own")), "doc"), F.element_at("scores", F.col("own"))
        best = F.array_max("scores")
        nearest = materialize(scored.select("doc", "copies", F.array_position("scores", best).cast("int").alias("topic"), best.alias("best"), (best - own).alias("gain")))
        better = nearest.agg(F.sum(F.when(F.col("gain") > CLOSE, F.col("copies")).otherwise(0)) / F.sum("copies")).first()[0]
        settled = topics is not None and complete and better <= UNSETTLED
        if not settled:
            topics, lacking = _filled(nearest, k)
            complete = not lacking or topics.select("topic").distinct().count() == k
            middle = materialize(centres(units, topics, k))
    found = members.join(topics.select("doc", "topic"), "doc").select(id_col, F.col("topic").cast("int").alias("topic"))
    values = middle.select("term", F.posexplode("centre").alias("at", "value")).filter("value > 0").select("term", (F.col("at") + 1).alias("topic"), "value")
    heaviest = values.withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("value"), "term"))).filter(F.col("place") <= LABEL_TERMS)
    labels = heaviest.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda x: x["term"]).alias("terms"))
    return found, found.groupBy("topic").agg(F.count("*").alias("documents")).join(labels, "topic")
