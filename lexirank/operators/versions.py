"""Current versions of landed files.

A file can be delivered several times: exact repeats of one version, and
newer versions with a later ``written_at``. Landing order is not version
order, so the current version is the greatest ``written_at``, never the last
landed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_FILE_COLUMNS = ["file_name", "collection", "written_at", "landed_at", "body",
                        "deliveries", "versions"]


def current_files(deliveries: DataFrame) -> DataFrame:
    """One row per file_name: its latest version plus delivery and version counts.

    One shuffle, on file_name. The result stays hash-partitioned by file_name,
    so every later per-file aggregation (tokens, counts, TF, lengths) runs
    without another exchange.
    """
    latest = F.max_by(F.struct("written_at", "collection", "landed_at", "body"), "written_at")
    return (deliveries
            .repartition("file_name")
            .groupBy("file_name")
            .agg(latest.alias("v"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("written_at").alias("versions"))
            .select("file_name", "v.collection", "v.written_at", "v.landed_at", "v.body",
                    "deliveries", "versions"))


def landed_by(deliveries: DataFrame, as_of) -> DataFrame:
    """Deliveries that had landed at or before ``as_of`` (a timestamp literal or column)."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return deliveries.filter(F.col("landed_at") <= bound)


def distinct_versions(deliveries: DataFrame) -> DataFrame:
    """One row per (file_name, written_at); repeats of a version are identical."""
    return deliveries.dropDuplicates(["file_name", "written_at"])


def superseded_deliveries(deliveries: DataFrame) -> DataFrame:
    """Versions that a newer version of the same file replaced.

    landed_late is true when the old version landed after the current one.
    The window is over one file's versions, a small group.
    """
    versions = (deliveries.select("file_name", "written_at", "landed_at")
                .repartition("file_name")
                .dropDuplicates(["file_name", "written_at"]))
    latest = F.max_by(F.struct("written_at", "landed_at"), "written_at")
    current = (versions.groupBy("file_name")
               .agg(latest.alias("cur"))
               .select("file_name",
                       F.col("cur.written_at").alias("current_written_at"),
                       F.col("cur.landed_at").alias("current_landed_at")))
    return (versions.join(current, "file_name")
            .filter(F.col("written_at") < F.col("current_written_at"))
            .select("file_name", "written_at", "landed_at", "current_written_at",
                    (F.col("landed_at") > F.col("current_landed_at")).alias("landed_late")))
