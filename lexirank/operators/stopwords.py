"""The stop list and the stop test.

By default an entry is used exactly as stored: a token is a stop word only if
it equals an entry character for character, before any case change. Entries
with trailing white space or the empty entry therefore never match. With
``trim=True`` entries are trimmed of space, tab and carriage return, empty
ones ignored, and lowercase forms compared.

The stop list is a small dimension table. Up to ``MAX_INLINE_STOP_WORDS``
entries it is applied as an ``IN`` set evaluated inside whole-stage codegen,
with no join at all; a larger list falls back to an anti join, which Spark
plans as a broadcast or shuffle join by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_STOP_WORDS = 100_000
TRIM_CHARACTERS = " \t\r"


def load_stop_list(stop_lines: DataFrame) -> DataFrame:
    """(word): one row per distinct entry, exactly as stored."""
    return stop_lines.select(F.col("entry").alias("word")).distinct()


def _trimmed(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(TRIM_CHARACTERS)))


@dataclass(frozen=True)
class StopList:
    """A resolved stop list: inline words when small, else the table."""

    words: tuple[str, ...] | None
    table: DataFrame | None
    trim: bool

    @classmethod
    def from_lines(cls, stop_lines: DataFrame, trim: bool = False) -> "StopList":
        stops = load_stop_list(stop_lines)
        if trim:
            stops = (stops.select(_trimmed(F.col("word")).alias("word"))
                     .filter(F.length("word") > 0).distinct())
        return cls.from_table(stops, trim)

    @classmethod
    def from_table(cls, stops: DataFrame, trim: bool = False) -> "StopList":
        """From distinct entries (word), trimmed already where ``trim`` is set."""
        sample = stops.limit(MAX_INLINE_STOP_WORDS + 1).collect()
        if len(sample) <= MAX_INLINE_STOP_WORDS:
            return cls(tuple(sorted(r.word for r in sample)), None, trim)
        return cls(None, stops, trim)

    @classmethod
    def from_words(cls, words, trim: bool = False) -> "StopList":
        words = [w for w in words]
        if trim:
            words = [w.strip(TRIM_CHARACTERS).lower() for w in words]
            words = [w for w in words if w]
        return cls(tuple(sorted(set(words))), None, trim)

    def key(self, token: Column) -> Column:
        return F.lower(token) if self.trim else token

    def remove(self, df: DataFrame, token_col: str = "token") -> DataFrame:
        """Rows of ``df`` whose token is not a stop word."""
        key = self.key(F.col(token_col))
        if self.words is not None:
            if not self.words:
                return df
            return df.filter(~key.isin(list(self.words)))
        probe = df.withColumn("_stop_key", key)
        return (probe.join(self.table.withColumnRenamed("word", "_stop_key"), "_stop_key", "left_anti")
                .drop("_stop_key"))

    def to_frame(self, spark) -> DataFrame:
        if self.table is not None:
            return self.table
        return spark.createDataFrame([(w,) for w in self.words], "word string")
