"""Jobs over the `kv_pairs` feed: keyed map/reduce, folds, collisions, key stats.

Keys are compared exactly as stored; a NULL key is one group. The feed holds
replays (identical copies of a row, same pair_id): jobs over "rows" count
them, jobs over "emissions" first keep one row per pair_id. One key holds
about a tenth of the feed, so every reducer here either combines map-side or
splits the key before it meets in one place.

The `*_SQL` constants state the same answers in DuckDB SQL over a view named
`kv_pairs`; the tests compare both.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.text import fold_word, hour_start, split_white_space
from keyfold.operators import aggregate as A
from keyfold.operators import approx, callbacks, folds
from keyfold.operators.order import with_sorted_positions
from keyfold.operators.pairs import distinct_pairs, filter_pairs, pair_values, repartition_rows
from keyfold.sources.tables import read_table

EXACT = A.EXACT
ORDER = ["emitted_at", "pair_id"]
SLICE_COUNTS = (1, 2, 4, 8, 16)

# Unicode White_Space as an RE2 class, for the DuckDB statements.
WS_CLASS_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_pairs")


def emissions(df: DataFrame) -> DataFrame:
    """One row per pair_id; replays are identical, so any copy serves."""
    return df.dropDuplicates(["pair_id"])


def emission_hour(df: DataFrame) -> F.Column:
    return hour_start("emitted_at")


# --- projections and filters ---------------------------------------------------------

def kv_values_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values of every pair, keys dropped, duplicates and NULLs kept."""
    return pair_values(kv_pairs(spark, data_dir), "v")


KV_VALUES_ONLY_SQL = "SELECT v FROM kv_pairs"


def kv_filter_value_above(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Pairs whose integer value exceeds the threshold; the filter reaches the Parquet scan."""
    return filter_pairs(kv_pairs(spark, data_dir), F.col("v") > F.lit(threshold))


KV_FILTER_VALUE_ABOVE_SQL = "SELECT * FROM kv_pairs WHERE v > 100"


def kv_repartition(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """The same rows spread round-robin over exactly `partitions` partitions."""
    return repartition_rows(kv_pairs(spark, data_dir), partitions)


KV_REPARTITION_SQL = "SELECT * FROM kv_pairs"


def kv_flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (token, pair_id) row per White_Space-separated piece of each text."""
    df = kv_pairs(spark, data_dir)
    return df.select(F.explode(split_white_space("txt")).alias("token"), "pair_id")


KV_FLAT_MAP_TOKENS_SQL = f"""
SELECT token, pair_id FROM (
  SELECT unnest(regexp_split_to_array(txt, '{WS_CLASS_SQL}+')) AS token, pair_id
  FROM kv_pairs WHERE txt IS NOT NULL
) WHERE token <> ''
"""


def kv_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (k, v) once; NULL equals NULL."""
    return distinct_pairs(kv_pairs(spark, data_dir), ["k", "v"])


KV_DISTINCT_PAIRS_SQL = "SELECT DISTINCT k, v FROM kv_pairs"


def kv_sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (k, v) pairs in ascending (k, v) order, NULLs first, numbered 1..R.

    pair_id breaks ties so the range-partitioned sort can cut a hot key."""
    df = kv_pairs(spark, data_dir).select("k", "v", "pair_id")
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("pair_id")]
    return with_sorted_positions(df, order).select("pos", "k", "v")


KV_SORT_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY k NULLS FIRST, v NULLS FIRST) AS pos, k, v FROM kv_pairs
"""


# --- counts and named reducers -----------------------------------------------------------

def kv_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed (replays included) and distinct emissions."""
    return kv_pairs(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count_distinct("pair_id").alias("n_distinct"))


KV_ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(DISTINCT pair_id) AS n_distinct FROM kv_pairs"


def kv_reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: count, minimum, maximum and exact sum of the non-NULL values."""
    df = kv_pairs(spark, data_dir)
    reduced = A.reduce_by_key(df, ["k"], "v", ("count", "min", "max", "sum"))
    return reduced.select("k", F.col("v_count").alias("n_values"), "v_min", "v_max", "v_sum")


KV_REDUCE_BY_KEY_SQL = """
SELECT k, count(v) AS n_values, min(v) AS v_min, max(v) AS v_max,
       CAST(sum(v) AS DECIMAL(38,0)) AS v_sum
FROM kv_pairs GROUP BY k
"""


def kv_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of each key's non-NULL values (NULL when it has none)."""
    return kv_pairs(spark, data_dir).groupBy("k").agg(A.exact_sum("v").alias("v_sum"))


KV_SUM_BY_KEY_SQL = "SELECT k, CAST(sum(v) AS DECIMAL(38,0)) AS v_sum FROM kv_pairs GROUP BY k"


def kv_mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per key from mergeable exact sums and counts."""
    return kv_pairs(spark, data_dir).groupBy("k").agg(F.count("v").alias("n_values"),
                                                      A.mean_of("v").alias("mean"))


KV_MEAN_BY_KEY_SQL = """
SELECT k, count(v) AS n_values,
       CASE WHEN count(v) > 0 THEN CAST(sum(v) AS DOUBLE) / count(v) END AS mean
FROM kv_pairs GROUP BY k
"""


def kv_values_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's values as one ascending list, repeats kept."""
    return A.values_by_key(kv_pairs(spark, data_dir), ["k"], "v").select("k", "n_values", "vals")


KV_VALUES_BY_KEY_SQL = """
SELECT k, count(*) AS n_values, list(v ORDER BY v) AS vals FROM kv_pairs WHERE v IS NOT NULL GROUP BY k
"""


# --- reducers that depend on order or on row counts ---------------------------------------------

def keep_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the pair_id and text of its earliest emitted pair."""
    df = kv_pairs(spark, data_dir)
    return A.first_by_order(df, ["k"], ["pair_id", "txt"], ORDER)


KEEP_FIRST_BY_KEY_SQL = """
SELECT k, first(pair_id ORDER BY emitted_at, pair_id) AS pair_id,
       first(txt ORDER BY emitted_at, pair_id) AS txt
FROM kv_pairs GROUP BY k
"""


def kv_concat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's non-NULL texts joined in emission order, no separator.

    Texts are first joined per (key, hour of emission), then the hourly parts
    per key, so one hot key is joined by many tasks."""
    df = kv_pairs(spark, data_dir)
    return A.concat_in_order(df, ["k"], "txt", ORDER, emission_hour(df)).select("k", "n_parts", "joined")


KV_CONCAT_BY_KEY_SQL = """
SELECT k, count(txt) AS n_parts, coalesce(string_agg(txt, '' ORDER BY emitted_at, pair_id), '') AS joined
FROM kv_pairs GROUP BY k
"""


def kv_mark_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with one row keep their text; keys with more get the marker 'hello'."""
    return A.mark_collisions(kv_pairs(spark, data_dir), ["k"], "txt")


KV_MARK_COLLISIONS_SQL = """
SELECT k, count(*) AS n_rows, CASE WHEN count(*) = 1 THEN max(txt) ELSE 'hello' END AS value
FROM kv_pairs GROUP BY k
"""


def kv_ordered_subtract_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, its first value minus all later ones, in emission order, exact."""
    return folds.first_minus_rest(kv_pairs(spark, data_dir), ["k"], "v", ORDER)


KV_ORDERED_SUBTRACT_FOLD_SQL = """
SELECT k, CAST(2 * CAST(first(v ORDER BY emitted_at, pair_id) AS HUGEINT) - sum(v) AS DECIMAL(38,0)) AS result
FROM kv_pairs WHERE v IS NOT NULL GROUP BY k
"""


def positioned_values(df: DataFrame) -> DataFrame:
    """Rows with a value, numbered per key in emission order."""
    valued = df.where(F.col("v").isNotNull()).select("k", "v", "emitted_at", "pair_id")
    return folds.ordered_positions(valued, ["k"], ORDER)


def kv_partitioned_subtract_fold(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Per key, subtraction folded inside P contiguous ordered slices, then across them."""
    positioned = positioned_values(kv_pairs(spark, data_dir))
    return folds.sliced_first_minus_rest(positioned, ["k"], "v", slices)


_POSITIONS_SQL = """
pos AS (
  SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY emitted_at, pair_id) - 1 AS i,
         count(*) OVER (PARTITION BY k) AS n
  FROM kv_pairs WHERE v IS NOT NULL
)"""

KV_PARTITIONED_SUBTRACT_FOLD_SQL = ("WITH" + _POSITIONS_SQL + """,
sl AS (
  SELECT k, ((i + 1) * 8 - 1) // n AS s, 2 * CAST(first(v ORDER BY i) AS HUGEINT) - sum(v) AS r
  FROM pos GROUP BY k, s
)
SELECT k, CAST(2 * first(r ORDER BY s) - sum(r) AS DECIMAL(38,0)) AS result FROM sl GROUP BY k""")


def kv_partition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: distinct answers of the sliced subtraction fold over P = 1, 2, 4, 8, 16."""
    positioned = positioned_values(kv_pairs(spark, data_dir))
    return folds.slice_sensitivity(positioned, ["k"], "v", SLICE_COUNTS)


KV_PARTITION_SENSITIVITY_SQL = ("WITH" + _POSITIONS_SQL + """,
sl AS (
  SELECT k, p, ((i + 1) * p - 1) // n AS s, 2 * CAST(first(v ORDER BY i) AS HUGEINT) - sum(v) AS r
  FROM pos, (SELECT unnest([1, 2, 4, 8, 16]) AS p) GROUP BY k, p, s
),
res AS (SELECT k, p, 2 * first(r ORDER BY s) - sum(r) AS result FROM sl GROUP BY k, p)
SELECT k, count(DISTINCT result) AS n_results, count(DISTINCT result) > 1 AS sensitive
FROM res GROUP BY k""")


def kv_tree_subtract_fold(spark: SparkSession, data_dir: str, fan_in: int = 16) -> DataFrame:
    """Per key, subtraction folded in rounds of `fan_in` until one value is left."""
    positioned = positioned_values(kv_pairs(spark, data_dir))
    return folds.tree_first_minus_rest(positioned, ["k"], "v", fan_in)


def _tree_rounds_sql(fan_in: int, rounds: int) -> str:
    """DuckDB statement that performs the rounds literally, one CTE per round."""
    parts = ["r0 AS (SELECT k, i, CAST(v AS HUGEINT) AS val FROM pos)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"r{r} AS (SELECT k, i // {fan_in} AS i, 2 * first(val ORDER BY i) - sum(val) AS val "
            f"FROM r{r - 1} GROUP BY k, i // {fan_in})")
    depth = " ".join(f"WHEN n <= {fan_in ** d} THEN {d}" for d in range(1, rounds + 1))
    return ("WITH" + _POSITIONS_SQL + ",\n" + ",\n".join(parts) + f"""
SELECT r.k, CAST(r.val AS DECIMAL(38,0)) AS result,
       CAST(CASE WHEN c.n <= 1 THEN 0 {depth} END AS INTEGER) AS rounds
FROM r{rounds} r JOIN (SELECT DISTINCT k, n FROM pos) c ON r.k IS NOT DISTINCT FROM c.k""")


KV_TREE_SUBTRACT_FOLD_SQL = _tree_rounds_sql(16, 8)


# --- user-written functions ------------------------------------------------------------------------

# The Unicode White_Space characters, as a Python regular expression class.
_WHITE_SPACE_RE = re.compile(
    "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def lowered_tokens(k: Any, txt: str | None) -> list[tuple[str, int]]:
    """User flat-map: one (lower-cased token, 1) pair per White_Space-separated piece."""
    if not txt:
        return []
    return [(piece.lower(), 1) for piece in _WHITE_SPACE_RE.split(txt) if piece]


def kv_custom_flat_map(spark: SparkSession, data_dir: str,
                       fn: Callable[[Any, Any], Any] = lowered_tokens) -> DataFrame:
    """Flat-map (k, txt) with a Python function to (token, 1) pairs, then sum per token."""
    pairs = callbacks.python_flat_map(kv_pairs(spark, data_dir), fn, ["k", "txt"],
                                      "token string, one bigint")
    return pairs.groupBy("token").agg(F.sum("one").alias("count"))


def kv_column_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same computation as `kv_custom_flat_map`, with Column expressions only."""
    df = kv_pairs(spark, data_dir)
    tokens = df.select(F.explode(split_white_space("txt")).alias("piece"))
    return tokens.groupBy(F.lower("piece").alias("token")).agg(F.count(F.lit(1)).alias("count"))


KV_CUSTOM_FLAT_MAP_SQL = f"""
SELECT lower(replace(token, '\u0130', 'i\u0307')) AS token, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(txt, '{WS_CLASS_SQL}+')) AS token FROM kv_pairs WHERE txt IS NOT NULL
) WHERE token <> '' GROUP BY ALL
"""


def xor(a: int, b: int) -> int:
    return a ^ b


def kv_custom_xor_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the bitwise exclusive or of its pair ids, by a Python reducer."""
    df = kv_pairs(spark, data_dir)
    return callbacks.python_reduce(df, ["k"], "pair_id", xor, result="x")


KV_CUSTOM_XOR_BY_KEY_SQL = "SELECT k, bit_xor(pair_id) AS x FROM kv_pairs GROUP BY k"


def kv_custom_reduce_any(spark: SparkSession, data_dir: str,
                         fn: Callable[[int, int], int] = math.gcd,
                         result_type: T.DataType = T.LongType()) -> DataFrame:
    """Per key, reduce the non-NULL values with any binary Python function given
    at run time (by default the greatest common divisor)."""
    df = kv_pairs(spark, data_dir)
    reduced = callbacks.python_reduce(df, ["k"], "v", fn, result="result", result_type=result_type)
    counts = df.where(F.col("v").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n_values"))
    return counts.join(reduced, counts["k"].eqNullSafe(reduced["k"])).select(
        counts["k"], "n_values", "result")


def add_pairs(a: tuple, b: tuple) -> tuple:
    """User reducer on (sum, count) pairs: mergeable, so any order gives one answer."""
    return a[0] + b[0], a[1] + b[1]


def kv_python_mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per key from (sum, count) pairs reduced by a Python function.

    Each non-NULL value becomes the pair (v, 1); pairs are added with `add_pairs`
    (exact, Python integers do not overflow); mean = sum / count. Keys without a
    value give no row.
    """
    df = kv_pairs(spark, data_dir).where(F.col("v").isNotNull())
    pairs_of = df.select("k", F.struct(F.col("v").cast(EXACT).alias("s"),
                                       F.lit(1).cast("bigint").alias("c")).alias("sc"))
    reduced = callbacks.python_reduce(pairs_of, ["k"], "sc", add_pairs, result="sc")
    return reduced.select("k", F.col("sc.c").alias("n_values"),
                          (F.col("sc.s").cast("double") / F.col("sc.c")).alias("mean"))


KV_PYTHON_MEAN_BY_KEY_SQL = """
SELECT k, count(v) AS n_values, CAST(sum(v) AS DOUBLE) / count(v) AS mean
FROM kv_pairs WHERE v IS NOT NULL GROUP BY k
"""


# --- key statistics ---------------------------------------------------------------------------------

def kv_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: rows, emissions, distinct values, exact sum over emissions, time range."""
    df = kv_pairs(spark, data_dir)
    per_emission = df.groupBy("pair_id").agg(
        F.any_value("k").alias("k"), F.any_value("v").alias("v"),
        F.any_value("emitted_at").alias("emitted_at"), F.count(F.lit(1)).alias("copies"))
    return per_emission.groupBy("k").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_emissions"),
        F.count_distinct("v").alias("n_distinct_v"),
        F.coalesce(A.exact_sum("v"), F.lit(0).cast(EXACT)).alias("v_sum"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"))


KV_KEY_STATS_SQL = """
WITH e AS (SELECT DISTINCT pair_id, k, v, emitted_at FROM kv_pairs),
r AS (SELECT k, count(*) AS n_rows, count(DISTINCT v) AS n_distinct_v,
             min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted FROM kv_pairs GROUP BY k),
s AS (SELECT k, count(*) AS n_emissions, CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS v_sum FROM e GROUP BY k)
SELECT r.k, n_rows, n_emissions, n_distinct_v, v_sum, first_emitted, last_emitted
FROM r JOIN s ON r.k IS NOT DISTINCT FROM s.k
"""


def kv_key_normalized_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded key (NFC, trimmed of White_Space, lower case): emissions and exact sum."""
    df = emissions(kv_pairs(spark, data_dir)).select(fold_word("k").alias("key_norm"), "v")
    return (df.where(F.col("key_norm").isNotNull() & (F.col("key_norm") != ""))
            .groupBy("key_norm")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.coalesce(A.exact_sum("v"), F.lit(0).cast(EXACT)).alias("v_sum")))


KV_KEY_NORMALIZED_SUM_SQL = f"""
WITH e AS (SELECT DISTINCT pair_id, k, v FROM kv_pairs),
f AS (SELECT lower(replace(regexp_replace(nfc_normalize(k), '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g'),
                           '\u0130', 'i\u0307')) AS key_norm, v FROM e)
SELECT key_norm, count(*) AS n_pairs, CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS v_sum
FROM f WHERE key_norm IS NOT NULL AND key_norm <> '' GROUP BY key_norm
"""


def kv_collision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with exactly one row and with several, over rows and over emissions."""
    per_key = kv_pairs(spark, data_dir).groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pair_id").alias("emissions"))
    bases = ("rows", "emissions")
    counts = per_key.agg(F.count(F.lit(1)).alias("n_keys"),
                         *[F.count_if(F.col(b) == 1).alias(f"{b}_single") for b in bases],
                         *[F.count_if(F.col(b) >= 2).alias(f"{b}_colliding") for b in bases])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("basis"), "n_keys", F.col(f"{b}_single").alias("n_single"),
                 F.col(f"{b}_colliding").alias("n_colliding")) for b in bases])))


KV_COLLISION_SUMMARY_SQL = """
WITH r AS (SELECT k, count(*) AS c FROM kv_pairs GROUP BY k),
e AS (SELECT k, count(DISTINCT pair_id) AS c FROM kv_pairs GROUP BY k)
SELECT 'rows' AS basis, count(*) AS n_keys, count(*) FILTER (WHERE c = 1) AS n_single,
       count(*) FILTER (WHERE c >= 2) AS n_colliding FROM r
UNION ALL
SELECT 'emissions', count(*), count(*) FILTER (WHERE c = 1), count(*) FILTER (WHERE c >= 2) FROM e
"""


def kv_hourly_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions and exact value sum per key per hour of emission."""
    df = emissions(kv_pairs(spark, data_dir))
    return (df.groupBy("k", emission_hour(df).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.coalesce(A.exact_sum("v"), F.lit(0).cast(EXACT)).alias("v_sum")))


KV_HOURLY_KEY_COUNTS_SQL = """
SELECT k, date_trunc('hour', emitted_at) AS hour_start, count(*) AS n_pairs,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS v_sum
FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY ALL
"""


def kv_producer_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions per (producer, key), and each producer's share of its key."""
    counts = (emissions(kv_pairs(spark, data_dir))
              .groupBy("producer", "k").agg(F.count(F.lit(1)).alias("n_pairs")))
    # after the aggregation a key has at most one row per producer
    total = F.sum("n_pairs").over(Window.partitionBy("k"))
    return counts.withColumn("share", F.col("n_pairs") / total)


KV_PRODUCER_KEY_COUNTS_SQL = """
WITH c AS (SELECT producer, k, count(*) AS n_pairs FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY ALL)
SELECT producer, k, n_pairs, n_pairs / sum(n_pairs) OVER (PARTITION BY k) AS share FROM c
"""


# --- approximations ------------------------------------------------------------------------------------

def kv_approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL keys per producer, plus one row for the whole feed."""
    df = kv_pairs(spark, data_dir).select("producer", "k")
    return approx.approx_distinct(df, "k", ["producer"], rsd=0.01, alias="n_keys_est",
                                  with_total=True).select("producer", "n_keys_est")


def kv_approx_distinct_values_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per key."""
    df = kv_pairs(spark, data_dir).select("k", "v")
    return approx.approx_distinct_of_many(df, "v", ["k"])


# --- a reducer written as an expression ------------------------------------------------------------------

# Values that one task folds together; a hot key is dealt out to as many groups as it takes.
FOLDED_ROWS = 100_000


def farther_from_zero(a: Column, b: Column) -> Column:
    """The value farther from zero; the positive one of two equally far."""
    size_a, size_b = (F.abs(x.cast("decimal(20,0)")) for x in (a, b))
    return F.when(size_a > size_b, a).when(size_a < size_b, b).otherwise(F.greatest(a, b))


def kv_reduce_by_expression(spark: SparkSession, data_dir: str,
                            rule: Callable[[Column, Column], Column] = farther_from_zero) -> DataFrame:
    """Merge each key's values two at a time by a rule written as a Column expression.

    The rule must not depend on the order or grouping of values."""
    df = kv_pairs(spark, data_dir).select("pair_id", "k", "v")
    buckets = max(16, df.count() // FOLDED_ROWS)
    return A.reduce_with(df, ["k"], "v", rule, "result", salt_buckets=buckets, count="n_values")


KV_REDUCE_BY_EXPRESSION_SQL = """
SELECT k, count(*) AS n_values,
       arg_max(v, CAST(abs(CAST(v AS HUGEINT)) AS HUGEINT) * 2 + CASE WHEN v > 0 THEN 1 ELSE 0 END) AS result
FROM kv_pairs WHERE v IS NOT NULL GROUP BY k
"""
