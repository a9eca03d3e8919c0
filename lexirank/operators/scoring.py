"""The best documents for very many queries, scored in blocks.

Every posting of every query's terms adds to a score. The number of these
products grows with queries times documents, so they are never shuffled:
documents and queries are dealt into parts of bounded size, and a task gets one
part of each. It adds the products up in arrays and returns each query's best k
documents of the part. What is shuffled is each document once for every part of
the queries, and each query once for every part of the documents, with its best
k there. Terms are numbered for it, and the parts are chosen to keep the sum small.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from lexirank.session import materialize

#: Scores are ranked by their value at so many decimals.
SCORE_DECIMALS = 9
#: Most terms of the documents and of the queries that a task gets.
DOCUMENT_TERMS, QUERY_TERMS = 4_000_000, 1_000_000
#: So many scores are held at once, and so many products added to them.
CELLS = 1 << 21
#: A term is common if one document in so many has it.
DENSE = 8
_GROUPS = 512


def rounded(scores: np.ndarray) -> np.ndarray:
    """Scores in units of the last decimal; halves are rounded up as Spark's ``round`` does, by the number as it is written."""
    scaled = scores * 10.0 ** SCORE_DECIMALS
    units = np.floor(scaled + 0.5).astype(np.int64)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5):
        units[i] = int(Decimal(repr(float(scores[i]))).scaleb(SCORE_DECIMALS).quantize(Decimal(1), ROUND_HALF_UP))
    return units


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's best k positive scores, as rounded; of equal ones, the first columns."""
    unit = 10.0 ** -SCORE_DECIMALS
    least = np.full(len(scores), unit / 4)
    size = scores.shape[1] // _GROUPS
    if size > 1 and k <= _GROUPS:
        # k groups have a score as high as the k-th highest of all groups' maxima, so lower scores are not among the best.
        tops = scores[:, :size * _GROUPS].reshape(len(scores), size, _GROUPS).max(axis=1)
        least = np.maximum(least, np.partition(tops, _GROUPS - k, axis=1)[:, _GROUPS - k] - 2 * unit)
    row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
    units = rounded(scores[row, column])
    order = np.lexsort((column, -units, row))
    row, column, units = row[order], column[order], units[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = (place < k) & (units > 0)
    return row[best], column[best]


def list_entries(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, term and weight of all entries of a table, in the order of its rows."""
    terms, weights = table["terms"].combine_chunks(), table["weights"].combine_chunks()
    return pc.list_parent_indices(terms).to_numpy(), pc.list_flatten(terms), pc.list_flatten(weights).to_numpy()


def _score_part(k: int, id_col: str, schema: pa.Schema):
    def run(queries: pa.Table, documents: pa.Table) -> pa.Table:
        if not len(queries) or not len(documents):
            return schema.empty_table()
        documents = documents.take(pc.sort_indices(documents[id_col]))
        ids = documents[id_col].combine_chunks()
        width = len(documents)
        document, terms, weights = list_entries(documents)
        terms = pc.dictionary_encode(terms)
        codes = terms.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        document, weights = document[order], weights[order]
        sizes = np.bincount(codes, minlength=len(terms.dictionary))
        firsts = np.cumsum(sizes) - sizes

        query, asked, qweights = list_entries(queries)
        codes = pc.index_in(asked, value_set=terms.dictionary)
        known = pc.is_valid(codes).to_numpy(zero_copy_only=False)
        query, qweights, codes = query[known], qweights[known], codes.drop_null().to_numpy()

        # Terms that many queries share with many documents are multiplied as matrices.
        shared = np.bincount(codes, minlength=len(sizes)) * sizes * DENSE ** 2 > len(queries) * width
        common = np.flatnonzero(shared & (sizes * DENSE > width))
        matrix = np.zeros((len(common), width))
        for i, code in enumerate(common):
            own = slice(firsts[code], firsts[code] + sizes[code])
            matrix[i, document[own]] = weights[own]
        slot = np.full(len(sizes), -1)
        slot[common] = np.arange(len(common))
        dense = slot[codes] >= 0
        dense_query, dense_slot, dense_weights = query[dense], slot[codes[dense]], qweights[dense]
        query, qweights, codes = query[~dense], qweights[~dense], codes[~dense]
        products = np.concatenate([[0], np.cumsum(sizes[codes])])

        skipped = queries["skipped"].combine_chunks()
        unwanted = pc.index_in(pc.list_flatten(skipped), value_set=ids)
        here = pc.is_valid(unwanted).to_numpy(zero_copy_only=False)
        unwanted_of, unwanted = pc.list_parent_indices(skipped).to_numpy()[here], unwanted.drop_null().to_numpy()

        found = []
        step = max(1, CELLS // width)
        for first in range(0, len(queries), step):
            rows = min(step, len(queries) - first)
            own = slice(*np.searchsorted(dense_query, [first, first + rows]))
            factors = np.zeros((rows, len(common)))
            factors[dense_query[own] - first, dense_slot[own]] = dense_weights[own]
            scores = (factors @ matrix).ravel()
            start, last = np.searchsorted(query, [first, first + rows])
            while start < last:
                stop = min(last, max(start + 1, int(np.searchsorted(products, products[start] + CELLS, "right")) - 1))
                taken = sizes[codes[start:stop]]
                at = np.arange(products[stop] - products[start]) + np.repeat(firsts[codes[start:stop]] - products[start:stop] + products[start], taken)
                cells = document[at] + np.repeat((query[start:stop] - first) * width, taken)
                scores += np.bincount(cells, weights[at] * np.repeat(qweights[start:stop], taken), rows * width)
                start = stop
            scores = scores.reshape(rows, width)
            out = slice(*np.searchsorted(unwanted_of, [first, first + rows]))
            scores[unwanted_of[out] - first, unwanted[out]] = 0
            np.minimum(scores, 1.0, out=scores)
            row, column = best_places(scores, k)
            found.append((row + first, column, scores[row, column]))
        row, column, score = (np.concatenate(x) for x in zip(*found))
        return pa.table([queries["sig"].take(pa.array(row)), ids.take(pa.array(column)), pa.array(score)], schema=schema)

    return run


def _parts(terms: int, most: int) -> int:
    return max(1, -(-terms // most))


def part_numbers(document_terms: int, query_terms: int, hits: int, cores: int) -> tuple[int, int]:
    """Into how many parts to deal documents and queries: enough for memory and to give all cores work, with the fewest copies.

    ``hits`` is how many a part of the documents returns at most. One takes
    about as much room as three terms.
    """
    parts, query_parts = _parts(document_terms, DOCUMENT_TERMS), _parts(query_terms, QUERY_TERMS)
    spread = min(2 * cores, _parts(document_terms, DOCUMENT_TERMS // 50) * _parts(query_terms, QUERY_TERMS // 50))
    choices = ((max(parts, _parts(spread, n)), n) for n in range(query_parts, max(query_parts, spread) + 1))
    return min(choices, key=lambda x: x[1] * document_terms + x[0] * (query_terms + 3 * hits))


def best_in_parts(sig_weights: DataFrame, postings: DataFrame, lengths: DataFrame, k: int, id_col: str = "file_name",
                  skipped: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """(sig, id, score): each query's best k documents of every part of the documents, so all its best k are among them.

    Only positive scores are returned. ``skipped`` has pairs (sig, id) that are
    not wanted. The documents are dealt into ``parts``, or as many as keep a
    part small.
    """
    def packed(rows: DataFrame, key: str, weight) -> DataFrame:
        entries = F.collect_list(F.struct("number", weight.alias("weight")))
        return (rows.filter(F.col(key).isNotNull()).join(numbers, "term").groupBy(key).agg(entries.alias("entries"))
                .select(key, F.col("entries.number").alias("terms"), F.col("entries.weight").alias("weights")))

    asked = sig_weights.filter("qweight != 0")
    numbers = materialize(asked.select("term").distinct().withColumn("number", F.monotonically_increasing_id()))
    live = postings.filter("weight != 0").select(id_col, "term", "weight")
    documents = materialize(packed(live.join(lengths, id_col), id_col, F.col("weight") / F.col("length")))
    queries = packed(asked, "sig", F.col("qweight") / F.col("qnorm"))
    if skipped is None:
        none = F.array().cast(f"array<{documents.schema[id_col].dataType.simpleString()}>")
        queries = queries.withColumn("skipped", none)
    else:
        theirs = skipped.groupBy("sig").agg(F.collect_set(id_col).alias("skipped"))
        queries = queries.join(theirs, "sig", "left").withColumn("skipped", F.coalesce("skipped", F.array()))
    queries = materialize(queries)

    (document_terms, _), (query_terms, n_queries) = (df.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)), F.count("*")).first() for df in (documents, queries))
    chosen, query_parts = part_numbers(document_terms, query_terms, k * n_queries, documents.sparkSession.sparkContext.defaultParallelism)
    parts = parts or chosen

    def dealt(df: DataFrame, key: str, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other), "*")

    left = dealt(queries, "sig", "query_part", query_parts, "part", parts).groupBy("part", "query_part")
    right = dealt(documents, id_col, "part", parts, "query_part", query_parts).groupBy("part", "query_part")
    schema = StructType([queries.schema["sig"], documents.schema[id_col], StructField("score", DoubleType())])
    return left.cogroup(right).applyInArrow(_score_part(k, id_col, to_arrow_schema(schema)), schema)
