"""Jobs over the run grid: generated integer ranges, sliced folds and the sweep.

Each grid run names a range base..base+n_size-1 and a slice count P. Ranges
are generated by Spark (never listed on the driver), one partition per slice,
each row tagged with its slice: position i = n - base lies in slice
((i+1)*P-1) div N, so slicing needs no window.
The sweep computes every answer of the suite per run from two aggregates over
the generated rows: one grouped by (run, slice) for count, sum, digits and
the fold, and one grouped by (run, name piece) for the spelled letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import storage
from keyfold.functions import numbers as N
from keyfold.operators import frequency as Q
from keyfold.operators.pairs import empty_pairs, flat_map_pairs
from keyfold.plans.numbers import BLOCK_NAMES_CTE
from keyfold.plans.answers import (EXACT, answer_rows, extreme_answers, extremes_of_counts,
                                   int_text, mean_text)
from keyfold.sinks.results import replace_result
from keyfold.sources.ranges import grid_ranges
from keyfold.sources.tables import read_table


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_grid")


def grid_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every integer of every run's range, tagged with the run, each run's
    range generated with the run's slice count as its partition count."""
    return grid_ranges(grid(spark, data_dir)).select("run_id", "n")


GRID_RANGE_ROWS_SQL = """
SELECT run_id, unnest(range(CAST(base AS BIGINT), base + n_size)) AS n FROM sweep_grid
"""


def _per_slice(ranges: DataFrame, with_digits: bool) -> DataFrame:
    v = F.col("n").cast(EXACT)
    aggs = [F.count(F.lit(1)).alias("cnt"), F.sum(v).alias("total"),
            (F.lit(2) * F.min(v) - F.sum(v)).alias("slice_fold")]
    if with_digits:
        aggs += [F.sum(c).alias(f"d{d}") for d, c in zip(N.DIGITS, N.digit_counts("n"))]
    return ranges.groupBy("run_id", "slice").agg(*aggs)


def _fold_of_slices() -> Column:
    return (F.lit(2) * F.min_by("slice_fold", F.col("slice")) - F.sum("slice_fold")).cast(EXACT)


def grid_sliced_subtract_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: fold its range by subtraction inside P contiguous slices, then
    fold the slice results in slice order."""
    per_slice = _per_slice(grid_ranges(grid(spark, data_dir)), with_digits=False)
    return per_slice.groupBy("run_id").agg(_fold_of_slices().cast("bigint").alias("result"))


_SLICED_FOLD_CTE = """
rows_ AS (
  SELECT run_id, n_size, slices, base, unnest(range(CAST(base AS BIGINT), base + n_size)) AS n FROM sweep_grid
),
sl AS (
  SELECT run_id, ((n - base + 1) * slices - 1) // n_size AS s,
         2 * min(n) - sum(n) AS r
  FROM rows_ GROUP BY run_id, s, n_size, slices, base
),
folded AS (
  SELECT run_id, CAST(2 * arg_min(r, s) - sum(r) AS BIGINT) AS result FROM sl GROUP BY run_id
)"""

GRID_SLICED_SUBTRACT_FOLD_SQL = "WITH" + _SLICED_FOLD_CTE + "\nSELECT run_id, result FROM folded"


def grid_partition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (size, base): whether the sliced fold differs across the grid's slice counts."""
    runs = grid(spark, data_dir).select("run_id", "n_size", "base")
    results = grid_sliced_subtract_fold(spark, data_dir)
    return (runs.join(results, "run_id", "left")
            .groupBy("n_size", "base")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_distinct("result").alias("n_results"))
            .withColumn("sensitive", F.col("n_results") > 1))


GRID_PARTITION_SENSITIVITY_SQL = ("WITH" + _SLICED_FOLD_CTE + """
SELECT g.n_size, g.base, count(*) AS n_runs, count(DISTINCT f.result) AS n_results,
       count(DISTINCT f.result) > 1 AS sensitive
FROM sweep_grid g LEFT JOIN folded f ON g.run_id = f.run_id GROUP BY g.n_size, g.base""")


def sweep_answers(ranges: DataFrame) -> DataFrame:
    """(run_id, name, metric, value) suite answers for every run's range."""
    per_slice = _per_slice(ranges, with_digits=True)
    per_run = per_slice.groupBy("run_id").agg(
        F.sum("cnt").alias("rows"), F.sum("total").alias("total"),
        _fold_of_slices().alias("fold"),
        *[F.sum(f"d{d}").alias(f"d{d}") for d in N.DIGITS])
    per_run = per_run.select("*", *extremes_of_counts(N.DIGITS, [F.col(f"d{d}") for d in N.DIGITS], "digit_"))
    empty = (flat_map_pairs(ranges.select("run_id", F.col("n").alias("key"), F.col("n").alias("value")),
                            empty_pairs("bigint", "bigint"), keep=["run_id"])
             .groupBy("run_id", "key").agg(F.sum("value").alias("value"))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("empty_rows")))
    per_run = per_run.join(empty, "run_id", "left").withColumn(
        "empty_rows", F.coalesce(F.col("empty_rows"), F.lit(0)))
    main_answers = answer_rows(per_run, ["run_id"], [
        ("count", "value", int_text(F.col("rows"))),
        ("mean", "value", mean_text(F.col("total"), F.col("rows"))),
        *extreme_answers("digits", "digit_"),
        ("empty", "rows", int_text(F.col("empty_rows"))),
        ("fold", "value", int_text(F.col("fold"))),
    ])
    letters = Q.frequency_extremes(Q.spelled_letter_frequency(ranges, "n", by=["run_id"]),
                                   "letter", "freq", by=["run_id"])
    letter_answers = answer_rows(letters, ["run_id"], extreme_answers("letters"))
    return main_answers.unionByName(letter_answers)


def range_answers(spark: SparkSession, n_size: int, slices: int, base: int = 0) -> DataFrame:
    """(name, metric, value) suite answers for the integers base..base+n_size-1 in `slices` slices."""
    run = spark.range(1).select(F.col("id").alias("run_id"), F.lit(n_size).cast("bigint").alias("n_size"),
                                F.lit(slices).alias("slices"), F.lit(base).alias("base"))
    return sweep_answers(grid_ranges(run)).drop("run_id")


def sweep_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every grid run, generate its range with the run's slice count, compute
    the suite's answers on it, replace the stored sweep answers and return them."""
    return replace_result(sweep_answers(grid_ranges(grid(spark, data_dir))), out_dir or storage.join(storage.output_root(spark), "sweep_report"))


SWEEP_REPORT_SQL = ("WITH" + _SLICED_FOLD_CTE + "," + BLOCK_NAMES_CTE + """,
spelled AS (
  SELECT run_id, n, CASE WHEN n = 0 THEN 'zero' ELSE concat_ws(' ',
           m.name || ' million', th.name || ' thousand', u.name) END AS words
  FROM rows_
  LEFT JOIN block_names m ON m.b = n // 1000000
  LEFT JOIN block_names th ON th.b = (n // 1000) % 1000
  LEFT JOIN block_names u ON u.b = n % 1000
),
digit_freq AS (
  SELECT run_id, digit, count(*) AS freq FROM (
    SELECT run_id, unnest(string_split(CAST(n AS VARCHAR), '')) AS digit FROM rows_
  ) GROUP BY ALL
),
letter_freq AS (
  SELECT run_id, letter, count(*) AS freq FROM (
    SELECT run_id, unnest(string_split(replace(words, ' ', ''), '')) AS letter FROM spelled
  ) GROUP BY ALL
),
ext AS (
  SELECT run_id, 'digits' AS name, first(digit ORDER BY freq DESC, digit) AS most, max(freq) AS most_freq,
         first(digit ORDER BY freq, digit) AS least, min(freq) AS least_freq FROM digit_freq GROUP BY run_id
  UNION ALL
  SELECT run_id, 'letters', first(letter ORDER BY freq DESC, letter), max(freq),
         first(letter ORDER BY freq, letter), min(freq) FROM letter_freq GROUP BY run_id
),
agg AS (
  SELECT run_id, count(*) AS c, CAST(sum(n) AS HUGEINT) AS s FROM rows_ GROUP BY run_id
),
mean_parts AS (SELECT run_id, s, (abs(s) * 2000000 + c) // (2 * c) AS q FROM agg)
SELECT run_id, 'count' AS name, 'value' AS metric, CAST(c AS VARCHAR) AS value FROM agg
UNION ALL
SELECT run_id, 'mean', 'value', CASE WHEN s < 0 AND q > 0 THEN '-' ELSE '' END
       || CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') FROM mean_parts
UNION ALL SELECT run_id, name, 'most', most FROM ext
UNION ALL SELECT run_id, name, 'most_freq', CAST(most_freq AS VARCHAR) FROM ext
UNION ALL SELECT run_id, name, 'least', least FROM ext
UNION ALL SELECT run_id, name, 'least_freq', CAST(least_freq AS VARCHAR) FROM ext
UNION ALL SELECT run_id, 'empty', 'rows', '0' FROM agg
UNION ALL SELECT run_id, 'fold', 'value', CAST(result AS VARCHAR) FROM folded
""")
