"""Section extraction for tagged files.

A file is read line by line, starting outside any section. Only a line's
first token is tested, exactly and case-sensitively: outside, ``<TITLE>`` or
``<TEXT>`` opens a section (the tag line itself is dropped); inside,
``</TITLE>`` or ``</TEXT>`` closes it (dropped too) and every other line is
kept, even another opening tag. An unclosed section runs to the end.

The state after a line only depends on the last tag line seen so far (an
opening tag inside and a closing tag outside change nothing). So a tag line
changes the state exactly when its kind differs from the previous tag line's,
and the kept lines are the ranges between these alternating changes. This is
computed per document with linear array functions inside generated code: no
line is exploded into a row and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import first_token

OPEN_TAGS = ("<TITLE>", "<TEXT>")
CLOSE_TAGS = ("</TITLE>", "</TEXT>")


def _ids(id_col) -> list[str]:
    return [id_col] if isinstance(id_col, str) else list(id_col)


def _tag_of(head: Column) -> Column:
    return (F.when(head.isin(*OPEN_TAGS), F.lit(1))
            .when(head.isin(*CLOSE_TAGS), F.lit(-1))
            .otherwise(F.lit(0)))


def with_section_flips(docs: DataFrame, id_col="file_name", text_col: str = "body") -> DataFrame:
    """(ids, _lines, _flips): each document's lines and the line numbers of its state changes.

    The changes alternate open, close, open, ... starting with an open: a tag
    line flips the state exactly when its kind differs from the previous tag
    line's. Each array is its own projection, so lambdas read it as a column
    instead of re-evaluating it per element.
    """
    df = docs.select(*_ids(id_col), F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("_lines"))
    df = df.withColumn("_tags", F.transform(F.transform("_lines", first_token), _tag_of))
    df = df.withColumn("_tagged", F.filter(
        F.arrays_zip(F.sequence(F.lit(1), F.size("_lines")).alias("pos"), F.col("_tags").alias("tag")),
        lambda t: t["tag"] != 0))
    previous = F.concat(F.array(F.lit(-1)),
                        F.slice(F.col("_tagged")["tag"], 1, F.greatest(F.size("_tagged") - 1, F.lit(0))))
    flips = F.filter(F.zip_with("_tagged", previous,
                                lambda t, p: F.struct(t["pos"].alias("pos"), (t["tag"] != p).alias("flip"))),
                     lambda x: x["flip"])
    return df.select(*_ids(id_col), "_lines", F.transform(flips, lambda x: x["pos"]).alias("_flips"))


def with_kept_lines(docs: DataFrame, id_col="file_name", text_col: str = "body") -> DataFrame:
    """(ids, _flips, kept): kept = array<struct<line_no, line>> of the lines inside sections.

    The kept lines lie strictly between each opening change and the next
    closing change (or the end). Linear array functions per document: no line
    becomes a row and nothing is sorted.
    """
    df = with_section_flips(docs, id_col, text_col)
    opens = F.filter("_flips", lambda x, k: k % 2 == 0)
    closes = F.concat(F.filter("_flips", lambda x, k: k % 2 == 1), F.array(F.size("_lines") + 1))
    ranges = F.filter(F.arrays_zip(opens.alias("o"), closes.alias("c")), lambda r: r["o"].isNotNull())
    numbers = F.flatten(F.transform(ranges, lambda r: F.when(r["c"] - r["o"] > 1, F.sequence(r["o"] + 1, r["c"] - 1))
                                    .otherwise(F.array().cast("array<int>"))))
    kept = F.transform(numbers, lambda i: F.struct(i.cast("int").alias("line_no"),
                                                   F.get(F.col("_lines"), i - 1).alias("line")))
    return df.select(*_ids(id_col), "_flips", kept.alias("kept"))


def kept_text_frame(docs: DataFrame, id_col="file_name", text_col: str = "body") -> DataFrame:
    """(ids, line): the kept lines of each document joined by line feeds (tokens never span lines)."""
    return (with_kept_lines(docs, id_col, text_col)
            .select(*_ids(id_col), F.array_join(F.transform("kept", lambda x: x["line"]), "\n").alias("line")))


def extract_sections(docs: DataFrame, id_col="file_name", text_col: str = "body") -> DataFrame:
    """(id, line_no, line) for the lines inside a TITLE or TEXT section.

    A plain ``explode`` makes Spark test first whether any line is kept, in one
    expression that splits the text again for every line of it.
    """
    return (with_kept_lines(docs, id_col, text_col)
            .select(*_ids(id_col), F.explode_outer("kept").alias("k")).filter(F.col("k").isNotNull())
            .select(*_ids(id_col), "k.line_no", "k.line"))


def section_problems(docs: DataFrame, id_col="file_name", text_col: str = "body") -> DataFrame:
    """Per document: any_kept (1 when a line is kept) and final_state (1 when the text ends inside)."""
    return (with_kept_lines(docs, id_col, text_col)
            .select(*_ids(id_col), (F.size("kept") > 0).cast("int").alias("any_kept"),
                    F.when(F.size("_flips") % 2 == 1, F.lit(1)).otherwise(F.lit(-1)).alias("final_state")))
