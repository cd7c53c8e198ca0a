"""The run grid: every run's range is complete and lives in exactly its slice count of partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import duck
from keyfold.plans import grid
from keyfold.sources.ranges import grid_ranges


def test_every_run_has_its_slice_count_of_partitions(spark, small_dir):
    g = grid.grid(spark, small_dir)
    ranges = grid_ranges(g)
    assert ranges.rdd.getNumPartitions() == g.agg(F.sum("slices")).first()[0]
    seen = (ranges.select("run_id", "slice", F.spark_partition_id().alias("p")).distinct()
            .groupBy("run_id", "slice").agg(F.count("*").alias("parts")))
    assert seen.where("parts <> 1").count() == 0
    per_partition = ranges.select(F.spark_partition_id().alias("p"), "run_id", "slice").distinct()
    assert per_partition.groupBy("p").count().where("count > 1").count() == 0


def test_range_rows_complete(spark, small_dir):
    got = sorted(tuple(r) for r in grid.grid_range_rows(spark, small_dir)
                 .groupBy("run_id").agg(F.count("*"), F.min("n"), F.max("n"), F.sum("n")).collect())
    want = sorted(duck(small_dir).execute(
        "SELECT run_id, count(*), min(n), max(n), sum(n) FROM (" + grid.GRID_RANGE_ROWS_SQL + ") GROUP BY run_id"
    ).fetchall())
    assert got == [tuple(int(x) for x in w) for w in want]
