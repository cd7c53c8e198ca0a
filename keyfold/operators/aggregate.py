"""Reduce-by-key with named reducers, exact sums, means and keyed collections.

All reducers here are declarative Spark aggregates, so Spark combines each
partition's rows map-side before the shuffle; a key holding a third of all
rows costs one partial row per task, not a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

_NAMED = {
    "min": F.min,
    "max": F.max,
    "sum": lambda c: F.sum(c.cast(EXACT)),
    "count": F.count,
    "mean": lambda c: mean_of(c),
}


def exact_sum(c: Column | str) -> Column:
    """Sum of an integer column as DECIMAL(38,0): never overflows at 64 bits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def mean_of(c: Column | str) -> Column:
    """Mean from the mergeable (exact sum, count) pair, as a double; NULL for no values."""
    c = F.col(c) if isinstance(c, str) else c
    total, count = exact_sum(c), F.count(c)
    return F.when(count > 0, total.cast("double") / count)


def row_count(df: DataFrame, alias: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str,
                  reducers: Sequence[str] = ("min", "max", "sum"),
                  prefix: str | None = None) -> DataFrame:
    """Reduce each key's values with named reducers (min, max, sum, count, mean).

    NULL values are skipped, as in SQL; a NULL key is one group.
    """
    prefix = value if prefix is None else prefix
    aggs = [_NAMED[r](F.col(value)).alias(f"{prefix}_{r}") for r in reducers]
    return df.groupBy(*keys).agg(*aggs)


def reduce_with(df: DataFrame, keys: Sequence[str], value: str,
                fn: Callable[[Column, Column], Column], alias: str = "result",
                salt_buckets: int = 0, count: str | None = None) -> DataFrame:
    """Reduce each key's values with a binary Column function, no seed.

    The function must be associative and commutative: values meet in no stated
    order. With `salt_buckets`, every key is first reduced inside salted
    sub-groups, so a hot key is split over many tasks before the final step.
    `count` names a further column with the number of values reduced.
    Each (sub-)group's values are held as one array, so this suits reducers
    that have no built-in aggregate.
    """
    def fold(values: Column) -> Column:
        return F.reduce(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
                        F.element_at(values, 1), fn)

    src = df.where(F.col(value).isNotNull())
    if salt_buckets > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        src = (src.groupBy(*keys, salt.alias("_salt"))
               .agg(fold(F.collect_list(value)).alias(value), F.count(F.lit(1)).alias("_n")))
    else:
        src = src.select(*keys, value, F.lit(1).cast("bigint").alias("_n"))
    counted = [F.sum("_n").alias(count)] if count else []
    return src.groupBy(*keys).agg(*counted, fold(F.collect_list(value)).alias(alias))


def values_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each key's non-NULL values as one ascending list, repeats kept.

    Equal values are counted map-side first, so the shuffle carries one row per
    distinct (key, value) and the list is rebuilt from (value, count) runs.
    """
    runs = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_run")))
    sorted_runs = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"),
                                                       F.col("_run").alias("c"))))
    return (runs.groupBy(*keys)
            .agg(F.sum("_run").alias("n_values"), sorted_runs.alias("_runs"))
            .select(*keys, "n_values",
                    F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["c"].cast("int"))))
                    .alias("vals")))


def mark_collisions(df: DataFrame, keys: Sequence[str], value: str,
                    marker: str = "hello", count_alias: str = "n_rows",
                    value_alias: str = "value") -> DataFrame:
    """A reducer that returns a constant: keys with one row keep their value,
    keys with two or more rows get the marker, even when the values are equal."""
    n = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        n.alias(count_alias),
        F.when(n == 1, F.max(value)).otherwise(F.lit(marker)).alias(value_alias),
    )


def first_by_order(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Keep, per key, the values of the first row in the stated order.

    `min_by` is a partial aggregate: each task keeps one candidate per key.
    """
    picked = F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def concat_in_order(df: DataFrame, keys: Sequence[str], text: str,
                    order: Sequence[str], bucket: Column,
                    joined_alias: str = "joined", count_alias: str = "n_parts") -> DataFrame:
    """Concatenate each key's non-NULL texts in the stated order, no separator.

    `bucket` must be an order-preserving prefix of `order` (say, the hour of the
    first order column). Texts are first joined inside each (key, bucket), then
    the bucket strings are joined in bucket order, so one hot key is spread
    over as many tasks as it has buckets. A key whose texts are all NULL gets ''.
    """
    item = F.when(F.col(text).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(text).alias("_t")))
    parts = (df.select(*keys, *order, text, bucket.alias("_b"))
             .groupBy(*keys, "_b")
             .agg(F.count(text).alias("_n"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_t"]), "")
                  .alias("_part")))
    return (parts.groupBy(*keys)
            .agg(F.sum("_n").alias(count_alias),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_b", "_part"))),
                                          lambda x: x["_part"]), "").alias(joined_alias)))
