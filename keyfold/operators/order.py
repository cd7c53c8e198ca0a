"""Global order: dense positions over a sorted table, and top-k.

Numbering rows 1..R in a global order with `row_number()` over an unpartitioned
window would send every row to one task. Instead the table is sorted with
Spark's range-partitioned sort (partitions hold consecutive, sorted runs), the
sorted result is checkpointed to the session's checkpoint folder so its
partitioning is fixed, each partition's row count is taken, and a row's
position is its partition's offset plus its index inside the partition. Only
one count per partition meets in one place, so the work stays spread out.

Give the sort a unique tie-breaker last: the range partitioner can then cut a
run of equal leading values across partitions instead of keeping it in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def require_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(configured)


def with_sorted_positions(df: DataFrame, order: Sequence[Column | str],
                          pos: str = "pos") -> DataFrame:
    """Add `pos`, the 1-based rank of each row in the global order (dense, unique)."""
    require_checkpoint_dir(df)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_p"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _LOCAL_BITS)).alias("_l"),
    )
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # one row per partition: bounded by the partition count, safe to broadcast
    offsets = counts.select(
        "_p",
        F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_o"))
    return (tagged.join(F.broadcast(offsets), "_p")
            .withColumn(pos, F.col("_o") + F.col("_l") + 1)
            .drop("_p", "_l", "_o"))


def value_periods(points: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """From when to when each key had each value: columns key, value, valid_from and valid_to.

    `points` has one row for each key and time. Successive points with equal
    values are one period; a key's last period has no end. Neighbours meet by
    their place in the global order, so a key that holds much of the table is
    spread over many tasks.
    """
    columns = [F.col(key), F.col(value), F.col(time)]
    placed = with_sorted_positions(points.select(*columns), [key, time])
    before = placed.select((F.col("pos") + 1).alias("pos"), F.struct(F.col(key).alias("k"), F.col(value).alias("v")).alias("before"))
    same = F.col("before").isNotNull() & F.col(key).eqNullSafe(F.col("before.k")) & F.col(value).eqNullSafe(F.col("before.v"))
    # a global sort reads its input twice, first to find the ranges: keep it, so that the join runs once
    changed = placed.join(before, "pos", "left").where(~same).select(*columns).persist(StorageLevel.DISK_ONLY)
    starts = with_sorted_positions(changed, [key, time])
    changed.unpersist()
    after = starts.select((F.col("pos") - 1).alias("pos"), F.struct(F.col(key).alias("k"), F.col(time).alias("t")).alias("after"))
    ends = F.when(F.col("after").isNotNull() & F.col(key).eqNullSafe(F.col("after.k")), F.col("after.t"))
    return starts.join(after, "pos", "left").select(key, value, F.col(time).alias("valid_from"), ends.alias("valid_to"))


def consecutive_runs(df: DataFrame, column: str) -> DataFrame:
    """Runs of consecutive integers, as long as possible, and what lies between them.

    Columns first_n, last_n, n_rows (rows with a value in the run) and n_missing
    (integers up to the next run, NULL after the last). Inside a run a value and
    its place in the order rise together, so their difference names the run.
    """
    exact = "decimal(38,0)"
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("n")).agg(F.count("*").alias("n_rows"))
    placed = with_sorted_positions(counts, ["n"])
    runs = placed.groupBy((F.col("n").cast("decimal(20,0)") - F.col("pos")).alias("run")).agg(
        F.min("n").alias("first_n"), F.max("n").alias("last_n"), F.sum("n_rows").alias("n_rows"),
        F.min("pos").alias("start"), F.max("pos").alias("end"))
    after = runs.select((F.col("start") - 1).alias("end"), F.col("first_n").cast("decimal(20,0)").alias("next_n"))
    return runs.join(after, "end", "left").select(
        "first_n", "last_n", "n_rows", (F.col("next_n") - F.col("last_n").cast("decimal(20,0)") - 1).cast(exact).alias("n_missing"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in the stated order, ranked 1..k.

    `limit` after `orderBy` plans as a per-partition top-k followed by a merge
    of k rows per partition; only those k rows are ranked in one task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_by_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of each group in the stated order, ranked 1..k.

    Spark applies the limit within each task before the shuffle, so a group
    sends k rows per task at most, whatever its size.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank, place.cast("int")).where(F.col(rank) <= k)
