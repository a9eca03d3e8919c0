"""The line of each hit that shows best why it was found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.operators.search import query_terms
from lexirank.operators.stopwords import StopList
from lexirank.options import DEFAULT, IndexOptions
from lexirank.session import materialize


def best_lines(hits: DataFrame, qterms: DataFrame, lines: DataFrame, stops: StopList, options: IndexOptions = DEFAULT,
               id_col: str = "file_name", qid: str = "query_id") -> DataFrame:
    """Adds to each hit (qid, id, ...) the columns matched, line_no and line.

    That is the line (id, line_no, line) of the document with the most distinct
    terms of the query, and the first of several such lines. Only lines of
    documents that were hit are analyzed. Hits without such a line are left out.
    """
    shown = materialize(lines.join(hits.select(id_col).distinct(), id_col, "left_semi").select(id_col, "line_no", "line"))
    place = F.struct(id_col, "line_no")
    held = (query_terms(shown.select(place.alias("place"), "line"), stops, options.with_(query_stopwords=True), "place", "line")
            .select(f"place.{id_col}", "place.line_no", "term"))
    matched = (hits.select(qid, id_col).join(qterms.select(qid, "term"), qid).join(held, [id_col, "term"])
               .groupBy(qid, id_col, "line_no").agg(F.count(F.lit(1)).cast("int").alias("matched")))
    best = (matched.groupBy(qid, id_col).agg(F.max(F.struct("matched", (-F.col("line_no")).alias("late"))).alias("best"))
            .select(qid, id_col, "best.matched", (-F.col("best.late")).alias("line_no")))
    return hits.join(best, [qid, id_col]).join(shown, [id_col, "line_no"]).select(*hits.columns, "matched", "line_no", "line")
