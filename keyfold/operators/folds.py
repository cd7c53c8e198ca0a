"""Order-sensitive reductions: subtraction folds, sliced folds and tree folds.

A reducer such as `a - b` answers differently for every order its values meet
in, so these operators always take an explicit order and never depend on the
physical layout. Subtraction is linear, which turns every fold into sums:

* a left fold is ``first - (sum - first) = 2*first - sum``, where `first` is a
  `min_by` over the order; both are partial aggregates, so a hot key costs one
  partial row per task;
* a fold over P ordered slices needs each row's zero-based position `i` among
  its key's `n` rows: row i goes to slice ``((i+1)*P - 1) div n``; each slice
  folds to ``2*first - sum``, and the slice results fold the same way;
* a fold in rounds of fan-in F gives row i the sign ``(-1)**d`` where d is the
  number of non-zero base-F digits of i.

Positions come from `ordered_positions`, which sorts the table once over all
tasks. A key that is larger than a task's share is cut by volume, wherever its
rows lie in the order, so a hot key is numbered by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.numbers import int_div
from keyfold.operators.order import require_checkpoint_dir

EXACT = "decimal(38,0)"
POS, COUNT = "_i", "_n"


def _exact(value: str) -> Column:
    return F.col(value).cast(EXACT)


def first_minus_rest(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                     result: str = "result", count_alias: str | None = None) -> DataFrame:
    """Per key, fold the non-NULL values by subtraction in the stated order.

    The answer is exact (DECIMAL(38,0)); one value is returned as is. Without
    keys the answer is one row, NULL when there are no values.
    """
    v = _exact(value)
    aggs = [(F.lit(2) * F.min_by(v, F.struct(*order)) - F.sum(v)).cast(EXACT).alias(result)]
    if count_alias:
        aggs.insert(0, F.count(value).alias(count_alias))
    src = df.where(F.col(value).isNotNull())
    return src.groupBy(*keys).agg(*aggs) if keys else src.agg(*aggs)


def _key_surrogates(keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-NULL stand-ins for possibly-NULL keys, so joins and windows agree
    on one hash partitioning (NULL keys form one group)."""
    cols, names = [], []
    for i, k in enumerate(keys):
        cols += [F.col(k).isNull().alias(f"_kn{i}"),
                 F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_kv{i}")]
        names += [f"_kn{i}", f"_kv{i}"]
    return cols, names


def _placed_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The table sorted by key and order over all tasks, with `_p`, a row's partition, and `_l`, which grows within it.

    Also returns the names of the columns that stand in for the keys."""
    require_checkpoint_dir(df)
    surrogate_cols, sk = _key_surrogates(keys)
    placed = (df.select("*", *surrogate_cols).orderBy(*sk, *order).checkpoint(eager=True)
              .withColumns({"_p": F.spark_partition_id(), "_l": F.monotonically_increasing_id()}))
    return placed, sk


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `_i`, each row's zero-based position within its key in the stated
    order, and `_n`, its key's row count.

    The table is range-partitioned and sorted by key and order, then
    checkpointed so that its partitions stay as they are. A row's place in its
    partition, moved by what the key has in the partitions before, is its
    position. Only one count per key and partition is brought together by key.
    End the order with a unique column, so that any run of rows can be cut.
    Rows equal in every order column get distinct positions in any order.
    """
    placed, sk = _placed_in_order(df, keys, order)
    runs = placed.groupBy(*sk, "_p").agg(F.min("_l").alias("_start"), F.count(F.lit(1)).alias("_c"))
    by_key = Window.partitionBy(*sk)
    earlier = by_key.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(*sk, "_p",
                         (F.coalesce(F.sum("_c").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"),
                         F.sum("_c").over(by_key).alias(COUNT))
    return (placed.join(shifts, [*sk, "_p"])
            .withColumn(POS, F.col("_l") + F.col("_shift"))
            .drop(*sk, "_p", "_l", "_shift"))


def running_totals(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                   total: str = "running_total") -> DataFrame:
    """Add `total`, the exact sum of the key's values up to and including each row, in the stated order.

    NULL values add nothing; before the key's first value the total is 0. Rows
    are placed as for `ordered_positions`: sums run within a partition, and
    start from what the key has in the partitions before. So a hot key is summed
    up by many tasks, and only one sum per key and partition is brought together.
    """
    placed, sk = _placed_in_order(df, keys, order)
    earlier = Window.partitionBy(*sk).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*sk, "_p").agg(F.sum(_exact(value)).alias("_t")).select(
        *sk, "_p", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*sk, "_p").orderBy("_l").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.join(starts, [*sk, "_p"])
            .withColumn(total, (F.col("_before") + F.coalesce(F.sum(_exact(value)).over(so_far), F.lit(0))).cast(EXACT))
            .drop(*sk, "_p", "_l", "_before"))


def medians(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], median: str = "median") -> DataFrame:
    """The exact median of each key's non-NULL values, as a double: with an even number of values the mean of the middle two.

    The table is sorted over all tasks instead of gathering a key's values, so a
    key may hold any share of the rows. `order` has further columns that make rows distinct.
    """
    placed = ordered_positions(df.where(F.col(value).isNotNull()), keys, [value, *order])
    middle = (F.col(POS) == int_div(F.col(COUNT) - 1, 2)) | (F.col(POS) == int_div(F.col(COUNT), 2))
    return placed.where(middle).groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(median))


def _integer_slice(slices: Column | int) -> Column:
    p = F.lit(slices).cast("bigint") if isinstance(slices, int) else slices.cast("bigint")
    return int_div((F.col(POS) + 1) * p - 1, F.col(COUNT))


def sliced_first_minus_rest(positioned: DataFrame, keys: Sequence[str], value: str,
                            slices: Column | int, result: str = "result") -> DataFrame:
    """Fold by subtraction inside P contiguous slices, then across the slices.

    Input rows carry `_i` and `_n` (see `ordered_positions`); `slices` may be a
    number or a column (one P per row, constant within a key).
    """
    v = _exact(value)
    per_slice = (positioned.where(F.col(value).isNotNull())
                 .withColumn("_s", _integer_slice(slices))
                 .groupBy(*keys, "_s")
                 .agg((F.lit(2) * F.min_by(v, F.col(POS)) - F.sum(v)).alias("_r")))
    return per_slice.groupBy(*keys).agg(
        (F.lit(2) * F.min_by("_r", F.col("_s")) - F.sum("_r")).cast(EXACT).alias(result))


def _base_digits(x: Column, fan_in: int, nonzero_only: bool) -> Column:
    """Count of base-F digits of a non-negative integer (all, or the non-zero ones)."""
    if fan_in <= 36:
        text = F.conv(x.cast("string"), 10, fan_in)
        if nonzero_only:
            return F.length(F.replace(text, F.lit("0"), F.lit("")))
        return F.when(x > 0, F.length(text)).otherwise(0)
    start = F.struct(x.cast("bigint").alias("rest"), F.lit(0).alias("cnt"))

    def step(acc: Column, _: Column) -> Column:
        digit = F.pmod(acc["rest"], F.lit(fan_in))
        counted = (digit != 0) if nonzero_only else (acc["rest"] > 0)
        return F.struct(int_div(acc["rest"], fan_in).alias("rest"),
                        (acc["cnt"] + F.when(counted, 1).otherwise(0)).alias("cnt"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), start, step, lambda acc: acc["cnt"])


def tree_first_minus_rest(positioned: DataFrame, keys: Sequence[str], value: str,
                          fan_in: int = 16, result: str = "result",
                          rounds: str = "rounds") -> DataFrame:
    """Fold by subtraction in rounds: each round replaces consecutive groups of
    `fan_in` values by first-minus-rest, until one value is left.

    Row i's sign is (-1)**(non-zero base-F digits of i), so the whole fold is
    one signed sum; the number of rounds is the digit count of n-1 in base F.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    v = _exact(value)
    sign = F.when(F.pmod(_base_digits(F.col(POS), fan_in, True), F.lit(2)) == 0, 1).otherwise(-1)
    depth = _base_digits(F.col(COUNT) - 1, fan_in, False)
    return (positioned.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.sum(sign * v).cast(EXACT).alias(result),
                 F.max(depth).cast("int").alias(rounds)))


def slice_sensitivity(positioned: DataFrame, keys: Sequence[str], value: str,
                      slice_counts: Sequence[int] = (1, 2, 4, 8, 16)) -> DataFrame:
    """Per key, how many distinct answers the sliced subtraction fold gives over
    the slice counts, and whether that is more than one.

    Rows are aggregated once, into as many slices as the least common multiple
    of the counts. The cuts of every count are among those, so its slices are
    runs of the fine ones. With f the first value and t the total of a slice, a
    slice folds to 2f - t, and all of them to 2(2f - t of the first) - sum(2f - t).
    """
    finest = math.lcm(*slice_counts)
    v = _exact(value)
    fine = (positioned.where(F.col(value).isNotNull())
            .groupBy(*keys, _integer_slice(finest).alias("_s"))
            .agg(F.min_by(v, F.col(POS)).alias("_f"), F.sum(v).alias("_t")))
    in_order = Window.partitionBy(*keys).orderBy("_s")
    fine = fine.withColumns({"_before": F.lag("_s").over(in_order), "_least": F.min("_s").over(in_order)})

    def answer(count: int) -> Column:
        own, before, least = (int_div(F.col(c), finest // count) for c in ("_s", "_before", "_least"))
        leads = F.col("_before").isNull() | (own != before)
        return (F.lit(4) * F.sum(F.when(F.col("_before").isNull(), F.col("_f")))
                - F.lit(2) * F.sum(F.when(own == least, F.col("_t")))
                - F.lit(2) * F.sum(F.when(leads, F.col("_f"))) + F.sum("_t")).cast(EXACT)

    answers = fine.groupBy(*keys).agg(F.array(*map(answer, slice_counts)).alias("_answers"))
    return (answers.select(*keys, F.size(F.array_distinct("_answers")).cast("bigint").alias("n_results"))
            .withColumn("sensitive", F.col("n_results") > 1))
