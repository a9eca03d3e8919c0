"""Building the weighted index from a corpus.

Stages are written below the session's checkpoint folder: that cuts lineage
(a lost executor recomputes from the last stage, not from the raw files) and
lets several consumers share one computation. Per-document stages (term
counts, postings) are written as tables bucketed by document id, so TF,
lengths and forward vectors read them without an exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lexirank.operators import weighting
from lexirank.operators.analysis import term_counts
from lexirank.operators.stopwords import StopList
from lexirank.options import DEFAULT, IndexOptions
from lexirank.session import materialize, materialize_by


@dataclass
class WeightedIndex:
    """Postings, IDF table and document lengths of one corpus."""

    id_col: str
    n_docs: int
    counts: DataFrame      # (id, term, cnt)
    idf: DataFrame         # (term, df, idf)
    postings: DataFrame    # (id, term, cnt, tf, idf, weight)
    stops: StopList
    options: IndexOptions

    @property
    def lengths(self) -> DataFrame:
        return weighting.doc_lengths(self.postings, self.id_col)

    def postings_columns(self) -> DataFrame:
        return self.postings.select(self.id_col, "term", "cnt", "tf", "idf", "weight")


def weigh_counts(counts: DataFrame, n_docs: int, stops: StopList, options: IndexOptions,
                 id_col: str) -> WeightedIndex:
    """From materialized term counts and N to the weighted index."""
    idf = materialize(weighting.idf_table(weighting.doc_frequency(counts), n_docs, options))
    postings = materialize_by(weighting.weigh(counts, idf, id_col), id_col)
    return WeightedIndex(id_col, n_docs, counts, idf, postings, stops, options)


def build_index(docs: DataFrame, stops: StopList, options: IndexOptions = DEFAULT,
                id_col: str = "file_name", text_col: str = "body",
                n_docs: int | None = None) -> WeightedIndex:
    """Index ``docs`` (one row per document). N defaults to the number of rows."""
    if n_docs is None:
        n_docs = docs.count()
    counts = materialize_by(term_counts(docs, stops, id_col, text_col, options), id_col)
    return weigh_counts(counts, n_docs, stops, options, id_col)
