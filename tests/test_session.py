"""Storage and broadcast helpers."""

from pyspark.sql import functions as F

from lexirank.session import ensure_storage, materialize, materialize_by
from planning import plan_text, shuffle_count


def _tree(df):
    return plan_text(df).split("\n\n")[0]


def test_storage_is_the_session_checkpoint_folder(spark):
    assert ensure_storage(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")


def test_bucketed_stage_keeps_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 37).cast("string").alias("k"), F.col("id").alias("v"))
    stage = materialize_by(df, "k")
    assert stage.count() == 1000
    assert shuffle_count(_tree(stage.groupBy("k").agg(F.sum("v")))) == 0
    assert shuffle_count(_tree(stage.groupBy("k", "v").count())) == 0


def test_size_of_a_written_stage_decides_on_broadcast(spark):
    big = spark.range(100000).withColumnRenamed("id", "k")
    small = materialize(spark.range(1000).withColumnRenamed("id", "k"))
    assert "BroadcastHashJoin" in _tree(big.join(small, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in _tree(big.join(small, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
