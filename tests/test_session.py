"""Session helpers: checkpoint folder set once, and fold work run side by side."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.session import checkpoint_root, cut_lineage, fold_parallelism, run_side_by_side


def test_checkpoint_folder_is_set_once(spark):
    checkpoint_root(spark)
    first = spark.sparkContext.getCheckpointDir()
    checkpoint_root(spark)
    assert first is not None
    assert spark.sparkContext.getCheckpointDir() == first


def test_side_by_side_keeps_order_and_results(spark):
    base = spark.range(0, 1000).withColumn("part", (F.col("id") % 4).cast("int"))

    def part_sum(p: int) -> int:
        return cut_lineage(base.where(F.col("part") == p)).agg(F.sum("id")).first()[0]

    got = run_side_by_side(spark, part_sum, range(4), 3)
    want = [sum(i for i in range(1000) if i % 4 == p) for p in range(4)]
    assert got == want
    assert run_side_by_side(spark, part_sum, range(4), 1) == want


def test_fold_parallelism_follows_the_session_setting(spark):
    assert fold_parallelism(spark) == 3
    spark.conf.set("tessera.fold.parallelism", "1")
    try:
        assert fold_parallelism(spark) == 1
    finally:
        spark.conf.unset("tessera.fold.parallelism")


def test_side_by_side_workers_plan_pandas_steps(spark):
    base = spark.range(0, 400).withColumn("part", (F.col("id") % 4).cast("int"))

    def doubled_sum(p: int) -> int:
        part = base.where(F.col("part") == p)
        doubled = part.mapInPandas(lambda batches: (b.assign(id=b["id"] * 2) for b in batches), part.schema)
        return cut_lineage(doubled).agg(F.sum("id")).first()[0]

    got = run_side_by_side(spark, doubled_sum, range(4), 4)
    assert got == [2 * sum(i for i in range(400) if i % 4 == p) for p in range(4)]
