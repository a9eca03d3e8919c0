"""Tokenization of text lines.

Two variants: punctuation (Unicode category P) as a separator (``split``,
``boundary-layer`` gives ``boundary`` and ``layer``) or deleted (``joined``,
``boundarylayer``). Tokens are maximal runs of characters other than space,
tab, line feed, carriage return and form feed; case is kept and symbols such
as ``=``, ``+`` and ``$`` stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import delete_punctuation, split_tokens, tokens


def token_array(text: Column, mode: str = "split") -> Column:
    if mode == "split":
        return split_tokens(text)
    if mode == "joined":
        return tokens(delete_punctuation(text))
    raise ValueError(f"unknown tokenizer {mode!r}")


def tokenize(lines: DataFrame, id_col: str, text_col: str = "line", mode: str = "split") -> DataFrame:
    """(id, token): one row per token occurrence."""
    return lines.select(id_col, F.explode(token_array(F.coalesce(F.col(text_col), F.lit("")), mode))
                        .alias("token"))


def token_occurrences(tokens_df: DataFrame, id_col: str) -> DataFrame:
    """(id, token, occurrences): one row per distinct token of each document."""
    return tokens_df.groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("occurrences"))
