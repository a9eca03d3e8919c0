"""Column expressions for text analysis.

Everything here is a Spark built-in (JVM side, inside whole-stage codegen)
except :func:`stem`, a vectorized pandas UDF over the Porter helper.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexirank.functions.porter import stem_word

# Token delimiters: space, tab, line feed, carriage return and form feed.
DELIMITER_CLASS = " \\t\\n\\r\\f"
TOKEN_PATTERN = f"[^{DELIMITER_CLASS}]+"
# A token when punctuation separates tokens: a maximal run of characters that
# are neither punctuation nor delimiters (one regular-expression pass, the
# same tokens as replacing punctuation by spaces and splitting).
SPLIT_TOKEN_PATTERN = f"[^\\p{{P}}{DELIMITER_CLASS}]+"
# Unicode general category P (punctuation: connector, dash, open, close,
# initial, final and other), as Java regular expressions define it.
PUNCTUATION_PATTERN = "\\p{P}"
# A maximal run of Unicode letters, and of anything else.
LETTER_RUN_PATTERN = "\\p{L}+"


def delete_punctuation(text: Column) -> Column:
    """Every punctuation character is deleted, joining what it separated."""
    return F.regexp_replace(text, PUNCTUATION_PATTERN, "")


def tokens(text: Column) -> Column:
    """Array of maximal runs of non-delimiter characters."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def split_tokens(text: Column) -> Column:
    """Array of tokens with punctuation as a separator."""
    return F.regexp_extract_all(text, F.lit(SPLIT_TOKEN_PATTERN), 0)


def first_token(line: Column) -> Column:
    """The first delimiter-separated token of a line, or '' for a blank line."""
    return F.regexp_extract(line, f"^[{DELIMITER_CLASS}]*([^{DELIMITER_CLASS}]*)", 1)


@F.pandas_udf(T.StringType())
def stem(words: pd.Series) -> pd.Series:
    """Porter stem of each lowercased word; each distinct word of an Arrow batch is stemmed once."""
    uniques = pd.unique(words)
    mapping = {w: (None if w is None else stem_word(w)) for w in uniques}
    return words.map(mapping)
