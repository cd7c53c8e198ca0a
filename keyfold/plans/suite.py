"""The answer suite over the numbers table, stored as one long table of answers.

Answers: count, mean, digit extremes, spelled-letter extremes, the row count
of an empty map/reduce, and the ordered subtraction fold. Count, mean, fold
and all ten digit counts come from a single aggregate over one scan; letters
come from a second aggregate over the (position, block) pieces of the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import storage
from keyfold.functions import numbers as N
from keyfold.operators import frequency as Q
from keyfold.plans.answers import (EXACT, answer_rows, extreme_answers, extremes_of_counts,
                                   int_text, mean_text)
from keyfold.plans.numbers import SPELLED_CTE, empty_map_reduce_of, numbers
from keyfold.sinks.results import replace_result


def suite_answers(df: DataFrame) -> DataFrame:
    """(name, metric, value) answers for a table with columns num_id and n."""
    v = F.col("n").cast(EXACT)
    digit_sums = [F.sum(c).alias(f"d{d}") for d, c in zip(N.DIGITS, N.digit_counts("n"))]
    main = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("n").alias("values"),
        F.sum(v).alias("total"),
        (F.lit(2) * F.min_by(v, F.col("num_id")) - F.sum(v)).cast(EXACT).alias("fold"),
        *digit_sums,
    )
    main = main.select("*", *extremes_of_counts(N.DIGITS, [F.col(f"d{d}") for d in N.DIGITS], "digit_"))
    main_answers = answer_rows(main, [], [
        ("count", "value", int_text(F.col("rows"))),
        ("mean", "value", mean_text(F.col("total"), F.col("values"))),
        *extreme_answers("digits", "digit_"),
        ("fold", "value", int_text(F.col("fold"))),
    ])
    letters = Q.frequency_extremes(Q.spelled_letter_frequency(df, "n"), "letter", "freq")
    letter_answers = answer_rows(letters, [], extreme_answers("letters"))
    empty = empty_map_reduce_of(df).agg(F.count(F.lit(1)).alias("rows"))
    empty_answers = answer_rows(empty, [], [("empty", "rows", int_text(F.col("rows")))])
    return main_answers.unionByName(letter_answers).unionByName(empty_answers)


def suite_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the suite over the numbers table, replace the stored answer table
    with one row per answer, and return the stored answers."""
    return replace_result(suite_answers(numbers(spark, data_dir)), out_dir or storage.join(storage.output_root(spark), "suite_report"))


_DIGIT_ANSWERS_SQL = """
digit_freq AS (
  SELECT digit, count(*) AS freq FROM (
    SELECT unnest(string_split(CAST(n AS VARCHAR), '')) AS digit FROM numbers WHERE n IS NOT NULL
  ) WHERE digit BETWEEN '0' AND '9' GROUP BY digit
),
letter_freq AS (
  SELECT letter, count(*) AS freq FROM (
    SELECT unnest(string_split(replace(words, ' ', ''), '')) AS letter FROM spelled WHERE words IS NOT NULL
  ) GROUP BY letter
),
ext AS (
  SELECT 'digits' AS name, first(digit ORDER BY freq DESC, digit) AS most, max(freq) AS most_freq,
         first(digit ORDER BY freq, digit) AS least, min(freq) AS least_freq FROM digit_freq
  UNION ALL
  SELECT 'letters', first(letter ORDER BY freq DESC, letter), max(freq),
         first(letter ORDER BY freq, letter), min(freq) FROM letter_freq
),
agg AS (
  SELECT count(*) AS rows, count(n) AS c, CAST(sum(n) AS HUGEINT) AS s,
         2 * CAST(arg_min(n, num_id) FILTER (WHERE n IS NOT NULL) AS HUGEINT) - sum(n) AS fold
  FROM numbers
),
mean_parts AS (
  SELECT c, s, (abs(s) * 2000000 + c) // (2 * c) AS q FROM agg WHERE c > 0
)"""

SUITE_REPORT_SQL = ("WITH" + SPELLED_CTE + "," + _DIGIT_ANSWERS_SQL + """
SELECT 'count' AS name, 'value' AS metric, CAST(rows AS VARCHAR) AS value FROM agg
UNION ALL
SELECT 'mean', 'value', (SELECT CASE WHEN s < 0 AND q > 0 THEN '-' ELSE '' END
       || CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0')
       FROM mean_parts)
UNION ALL SELECT name, 'most', most FROM ext
UNION ALL SELECT name, 'most_freq', CAST(most_freq AS VARCHAR) FROM ext
UNION ALL SELECT name, 'least', least FROM ext
UNION ALL SELECT name, 'least_freq', CAST(least_freq AS VARCHAR) FROM ext
UNION ALL SELECT 'empty', 'rows', '0'
UNION ALL SELECT 'fold', 'value', CAST(fold AS VARCHAR) FROM agg
""")
