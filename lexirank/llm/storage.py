"""Written stages in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexirank.session import scratch_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared folder and reads it back.

    Later steps restart from the files when executors are lost, and read only
    the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
