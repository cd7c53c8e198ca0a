"""Integer range sources: 1..N, 0..N-1, and one range per run of a run grid.

A range is generated by Spark's `Range` operator, lazily and in parallel, so
no list of numbers is ever built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.numbers import int_div

# Numbers are generated in chunks of at most this many, so no array grows with N.
CHUNK = 1 << 16


def range_one_based(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Integers 1..N as column `n`."""
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("n"))


def range_zero_based(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Integers 0..N-1 as column `n`."""
    return spark.range(0, n, numPartitions=partitions).select(F.col("id").alias("n"))


def _ceil_div(a: Column, b: Column) -> Column:
    """Ceiling of a / b for a >= 0, b > 0, in exact integer arithmetic."""
    return int_div(a + b - 1, b)


def grid_slices(grid: DataFrame) -> DataFrame:
    """(run_id, n_size, slices, base, slice, lo, hi): the P contiguous slices of
    each run's positions 0..N-1; position i lies in slice ((i+1)*P-1) div N.
    Slices with lo > hi are empty (when P > N)."""
    n, p = F.col("n_size"), F.col("slices").cast("bigint")
    s = F.col("slice")
    return (grid.where(n > 0)
            .select("run_id", "n_size", "slices", "base",
                    F.explode(F.sequence(F.lit(0).cast("bigint"), p - 1)).alias("slice"))
            .withColumn("lo", _ceil_div(s * n + 1, p) - 1)
            .withColumn("hi", _ceil_div((s + 1) * n + 1, p) - 2))


def grid_ranges(grid: DataFrame) -> DataFrame:
    """(run_id, n, n_size, slices, base, slice): every n in base..base+n_size-1
    once per run, with its slice.

    Each run's range lives in exactly `slices` partitions, one slice each: one
    row per (run, slice) is range-partitioned into as many partitions as there
    are slices in the grid, and only then expanded, in chunks of at most
    65,536 numbers, inside the slice's own task. Nothing is listed on the
    driver except the total slice count.
    """
    slices = grid_slices(grid)
    total = grid.where(F.col("n_size") > 0).agg(F.sum("slices")).first()[0] or 0
    if total == 0:
        return grid.sparkSession.createDataFrame(
            [], "run_id bigint, n bigint, n_size bigint, slices int, base int, slice bigint")
    placed = slices.repartitionByRange(int(total), "run_id", "slice")
    length = F.col("hi") - F.col("lo") + 1
    # an empty slice keeps its partition: it explodes to no rows rather than
    # being filtered out, which Spark would push below the repartitioning
    chunk_ids = F.when(length > 0, F.sequence(F.lit(0).cast("bigint"),
                                              int_div(length - 1, CHUNK)))
    chunks = placed.select("*", F.explode(chunk_ids).alias("_c"))
    first = F.col("base") + F.col("lo") + F.col("_c") * CHUNK
    last = F.least(first + CHUNK - 1, F.col("base") + F.col("hi"))
    return chunks.select("run_id", F.explode(F.sequence(first, last)).alias("n"),
                         "n_size", "slices", "base", "slice")
