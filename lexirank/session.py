"""Session settings and the shared storage folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lexirank",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (mainly for local use)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_storage(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_storage(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written stages.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder; a cluster session must name a
    shared one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lexirank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared storage folder."""
    root = ensure_storage(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Writes ``df`` below the checkpoint folder and continues from the written copy.

    Cuts lineage (a lost executor recomputes from here, not from the raw
    input) and lets several consumers share one computation. Spark knows the
    size of the written files, so it decides which side of a join to broadcast.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_by(df, key):
    """``df`` dealt by ``key`` into as many parts as ``materialize_by`` makes, so that neither it nor groups by ``key`` shuffle again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def materialize_by(df, key, buckets: int | None = None):
    """Writes ``df`` as a table bucketed by ``key`` below the checkpoint folder and reads it back.

    Unlike ``checkpoint()`` under adaptive execution, a bucketed table keeps
    its partitioning across stages: later aggregations, windows and joins on
    ``key`` (with the same bucket count) run without an exchange. Data already
    hash-partitioned by ``key`` is written without another shuffle.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "stage")
    name = f"lexirank_stage_{uuid.uuid4().hex}"
    df.repartition(n, *keys).write.bucketBy(n, *keys).option("compression", "zstd").option("path", path).saveAsTable(name)
    return spark.table(name)
