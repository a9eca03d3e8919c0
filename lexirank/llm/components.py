"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """For each id that occurs in ``links`` (a, b): id and root, the smallest id it is linked to over any path.

    In each step every id takes the smallest root among its neighbours and then
    that root's own root, so distances shrink by half or more; the steps end
    when no root changes. Nothing but the count of changes reaches the driver.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    roots = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("root")), "roots")
    while True:
        seen = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        nearer = roots.join(seen, "id").select("id", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        stepped = stage(nearer.join(above, "root").select("id", "before", F.least("root", "above").alias("root")), "roots")
        roots = stepped.select("id", "root")
        if stepped.filter("root != before").isEmpty():
            return roots
