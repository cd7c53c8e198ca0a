"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are single-pass, mergeable Spark aggregates: HyperLogLog++ sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, and frequent-item
sketches for heavy hitters, so each task ships a small summary rather than its
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, value: str, by: Sequence[str] = (),
                    rsd: float = 0.01, alias: str = "n_distinct_est",
                    with_total: bool = False) -> DataFrame:
    """Estimated count of distinct non-NULL values, per group.

    `rsd` is the relative standard deviation of the HyperLogLog++ sketch. With
    `with_total`, a rollup adds one row with NULL groups for the whole table.
    """
    est = F.approx_count_distinct(value, rsd).alias(alias)
    if with_total and by:
        everything = (1 << len(by)) - 1
        return (df.rollup(*by).agg(est, F.grouping_id().alias("_g"))
                .where(F.col("_g").isin(0, everything)).drop("_g"))
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_distinct_of_many(df: DataFrame, value: str, by: Sequence[str], log2_size: int = 14,
                            alias: str = "n_distinct_est") -> DataFrame:
    """Estimated count of distinct non-NULL values of each of very many groups.

    These sketches list the values of a small set and only grow to 2^log2_size
    registers (an error of about 0.8 % for 14) with the set.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size))
    return df.groupBy(*by).agg(F.coalesce(sketch, F.lit(0)).alias(alias))


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float],
                     rank_error: float = 0.001) -> DataFrame:
    """(q, value): for each q, a stored value whose rank lies within
    rank_error * N of ceil(q * N). NULL values are left out; no values give NULL.

    Spark's quantile summary keeps values as doubles, which cannot hold every
    64-bit integer, so each approximate answer is snapped to the nearest
    stored value in a second pass (one partial `min_by` per quantile).
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    src = df.where(F.col(value).isNotNull())
    estimates: Column = src.select(F.percentile_approx(value, qs, accuracy)).scalar()
    exact = F.col(value).cast("decimal(38,0)")
    nearest = [F.min_by(F.col(value), F.struct(F.abs(exact - F.get(estimates, i).cast("decimal(38,0)")),
                                               F.col(value))).alias(f"_q{i}")
               for i in range(len(quantiles))]
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(f"_q{i}").alias("value"))
                     for i, q in enumerate(quantiles)])
    return src.agg(*nearest).select(F.inline(rows))


def heavy_hitters(df: DataFrame, token: str = "token", share: float = 0.01,
                  alias: str = "freq_est") -> DataFrame:
    """Tokens that make up more than `share` of all rows, with estimated counts.

    One pass with a sketch of 100 / share items, whose counts are off by less
    than 3 % of `share` of the rows. No token above the share is missed; one a
    few percent below it may be reported too.
    """
    most, tracked = int(1.1 / share) + 1, int(100 / share)
    found = df.where(F.col(token).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(token), F.lit(most), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_all"))
    return (found.select("_all", F.inline("_top"))
            .where(F.col("count") > F.col("_all") * F.lit(0.97 * share))
            .select(F.col("item").alias(token), F.col("count").alias(alias)))
