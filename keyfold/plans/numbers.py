"""Jobs over the `numbers` table: counts, means, digits, English names, folds.

Each job is a function of (spark, data_dir, ...) returning a lazy DataFrame.
The `*_SQL` constants state the same answers in DuckDB SQL over a view named
`numbers`; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import storage
from keyfold.functions import numbers as N
from keyfold.operators import aggregate as A
from keyfold.operators import approx, folds, frequency as Q
from keyfold.operators.order import consecutive_runs
from keyfold.operators.pairs import empty_pairs, flat_map_pairs, key_by, repartition_rows
from keyfold.sinks.results import write_result
from keyfold.sources import ranges
from keyfold.sources.tables import read_table

EXACT = A.EXACT
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numbers")


# --- counts and means -------------------------------------------------------------

def number_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the numbers table, NULL and repeated values included."""
    return A.row_count(numbers(spark, data_dir), "n_rows")


NUMBER_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM numbers"


def number_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum, count and mean of the non-NULL numbers, in one pass."""
    return numbers(spark, data_dir).agg(
        F.count("n").alias("n_count"),
        F.coalesce(A.exact_sum("n"), F.lit(0).cast(EXACT)).alias("n_sum"),
        A.mean_of("n").alias("mean"),
    )


NUMBER_MEAN_SQL = """
SELECT count(n) AS n_count,
       CAST(coalesce(sum(n), 0) AS DECIMAL(38,0)) AS n_sum,
       CASE WHEN count(n) > 0 THEN CAST(sum(n) AS DOUBLE) / count(n) END AS mean
FROM numbers
"""


def number_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass summary: counts, distinct values, extremes, exact sum and mean."""
    return numbers(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("n").alias("n_nonnull"),
        F.count_distinct("n").alias("n_distinct"),
        F.min("n").alias("n_min"),
        F.max("n").alias("n_max"),
        F.coalesce(A.exact_sum("n"), F.lit(0).cast(EXACT)).alias("n_sum"),
        A.mean_of("n").alias("mean"),
    )


NUMBER_STATS_SQL = """
SELECT count(*) AS n_rows, count(n) AS n_nonnull, count(DISTINCT n) AS n_distinct,
       min(n) AS n_min, max(n) AS n_max,
       CAST(coalesce(sum(n), 0) AS DECIMAL(38,0)) AS n_sum,
       CASE WHEN count(n) > 0 THEN CAST(sum(n) AS DOUBLE) / count(n) END AS mean
FROM numbers
"""


def number_magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (sign, count of decimal digits) of the non-NULL numbers."""
    df = numbers(spark, data_dir).where(F.col("n").isNotNull())
    return (df.groupBy((F.col("n") < 0).alias("negative"),
                       N.digit_length("n").cast("int").alias("n_digits"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


NUMBER_MAGNITUDE_HISTOGRAM_SQL = """
SELECT n < 0 AS negative, CAST(length(replace(CAST(n AS VARCHAR), '-', '')) AS INTEGER) AS n_digits,
       count(*) AS n_rows
FROM numbers WHERE n IS NOT NULL GROUP BY ALL
"""


# --- digits --------------------------------------------------------------------------

def number_digit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each decimal digit over all non-NULL numbers (sign ignored)."""
    return Q.digit_frequency(numbers(spark, data_dir), "n")


_DIGITS_CTE = """
digit_chars AS (
  SELECT {by} unnest(string_split(CAST(n AS VARCHAR), '')) AS digit
  FROM numbers WHERE n IS NOT NULL
),
digit_freq AS (
  SELECT {by} digit, count(*) AS freq FROM digit_chars
  WHERE digit BETWEEN '0' AND '9' GROUP BY ALL
)"""

NUMBER_DIGIT_FREQUENCY_SQL = ("WITH" + _DIGITS_CTE.format(by="")
                              + "\nSELECT digit, freq FROM digit_freq")


def number_digit_frequency_by_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit frequencies per source feed."""
    return Q.digit_frequency(numbers(spark, data_dir), "n", by=["src"])


NUMBER_DIGIT_FREQUENCY_BY_SRC_SQL = ("WITH" + _DIGITS_CTE.format(by="src,")
                                     + "\nSELECT src, digit, freq FROM digit_freq")


def number_digit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least common digit with counts; ties go to the smaller digit."""
    return Q.frequency_extremes(number_digit_frequency(spark, data_dir), "digit", "freq")


EXTREMES_SELECT = """
SELECT {by} first({tok} ORDER BY freq DESC, {tok}) AS most, max(freq) AS most_freq,
       first({tok} ORDER BY freq, {tok}) AS least, min(freq) AS least_freq
FROM {table} {group}"""

NUMBER_DIGIT_EXTREMES_SQL = ("WITH" + _DIGITS_CTE.format(by="")
                             + EXTREMES_SELECT.format(by="", tok="digit", table="digit_freq", group=""))


# --- English names ---------------------------------------------------------------------

def number_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the English name of its number (NULL outside 0..999,999,999)."""
    return numbers(spark, data_dir).select("num_id", "n", N.spell("n").alias("words"))


# DuckDB statement of the naming rules: block names 1..999, then three joins.
BLOCK_NAMES_CTE = """
words_lists AS (
  SELECT ['zero','one','two','three','four','five','six','seven','eight','nine','ten','eleven',
          'twelve','thirteen','fourteen','fifteen','sixteen','seventeen','eighteen','nineteen'] AS o,
         ['','','twenty','thirty','forty','fifty','sixty','seventy','eighty','ninety'] AS t
),
block_names AS (
  SELECT b, concat_ws(' ',
      CASE WHEN b // 100 > 0 THEN o[b // 100 + 1] || ' hundred' END,
      CASE WHEN b // 100 > 0 AND b % 100 > 0 THEN 'and' END,
      CASE WHEN b % 100 = 0 THEN NULL
           WHEN b % 100 < 20 THEN o[b % 100 + 1]
           ELSE concat_ws(' ', t[(b % 100) // 10 + 1], CASE WHEN b % 10 > 0 THEN o[b % 10 + 1] END) END
    ) AS name
  FROM range(1, 1000) r(b), words_lists
)"""

SPELLED_CTE = BLOCK_NAMES_CTE + """,
spelled AS (
  SELECT num_id, n, src,
    CASE WHEN n = 0 THEN 'zero'
         WHEN n > 0 AND n <= 999999999 THEN concat_ws(' ',
              m.name || ' million', th.name || ' thousand', u.name)
    END AS words
  FROM numbers
  LEFT JOIN block_names m ON m.b = n // 1000000
  LEFT JOIN block_names th ON th.b = (n // 1000) % 1000
  LEFT JOIN block_names u ON u.b = n % 1000
)"""

NUMBER_SPELLING_SQL = "WITH" + SPELLED_CTE + "\nSELECT num_id, n, words FROM spelled"


def number_spelled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in the English names of all numbers."""
    return Q.spelled_word_frequency(numbers(spark, data_dir), "n")


NUMBER_SPELLED_WORD_COUNT_SQL = ("WITH" + SPELLED_CTE + """
SELECT word, count(*) AS freq FROM (
  SELECT unnest(string_split(words, ' ')) AS word FROM spelled WHERE words IS NOT NULL
) GROUP BY word""")


def number_spelled_letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter frequencies of the English names of all numbers, spaces removed."""
    return Q.spelled_letter_frequency(numbers(spark, data_dir), "n")


_LETTERS_CTE = """,
letter_freq AS (
  SELECT letter, count(*) AS freq FROM (
    SELECT unnest(string_split(replace(words, ' ', ''), '')) AS letter FROM spelled
    WHERE words IS NOT NULL
  ) GROUP BY letter
)"""

NUMBER_SPELLED_LETTER_FREQUENCY_SQL = ("WITH" + SPELLED_CTE + _LETTERS_CTE
                                       + "\nSELECT letter, freq FROM letter_freq")


def number_spelled_letter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least common letter of the English names; ties to the smaller letter."""
    letters = number_spelled_letter_frequency(spark, data_dir)
    return Q.frequency_extremes(letters, "letter", "freq")


NUMBER_SPELLED_LETTER_EXTREMES_SQL = ("WITH" + SPELLED_CTE + _LETTERS_CTE
                                      + EXTREMES_SELECT.format(by="", tok="letter",
                                                               table="letter_freq", group=""))


def number_spelled_letter_extremes_by_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source feed, the most and least common letter of the English names of its numbers."""
    letters = Q.spelled_letter_frequency(numbers(spark, data_dir), "n", by=["src"])
    return Q.frequency_extremes(letters, "letter", "freq", by=["src"])


NUMBER_SPELLED_LETTER_EXTREMES_BY_SRC_SQL = ("WITH" + SPELLED_CTE + """,
letter_freq AS (
  SELECT src, letter, count(*) AS freq FROM (
    SELECT src, unnest(string_split(replace(words, ' ', ''), '')) AS letter FROM spelled
    WHERE words IS NOT NULL
  ) GROUP BY ALL
)""" + EXTREMES_SELECT.format(by="src,", tok="letter", table="letter_freq", group="GROUP BY src"))


# --- map/reduce demonstrations ------------------------------------------------------------

def empty_map_reduce_of(df: DataFrame) -> DataFrame:
    """Map every row to no pairs, then reduce by key: no rows, schema kept."""
    pairs = key_by(df, F.col("n"), F.col("n"))
    mapped = flat_map_pairs(pairs, empty_pairs("bigint", "bigint"))
    return mapped.groupBy("key").agg(F.sum("value").alias("value"))


def empty_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number mapped to no pairs, then reduced by key: no rows, schema (key, value) kept."""
    return empty_map_reduce_of(numbers(spark, data_dir))


EMPTY_MAP_REDUCE_SQL = """
SELECT CAST(n AS BIGINT) AS key, CAST(n AS BIGINT) AS value FROM numbers WHERE false
"""


def ordered_subtract_fold(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """First value minus all later ones, in num_id order, exact.

    The input is spread over `partitions` partitions first; the order is
    stated, so the answer does not depend on it.
    """
    df = repartition_rows(numbers(spark, data_dir).select("num_id", "n"), partitions)
    return folds.first_minus_rest(df, [], "n", ["num_id"], count_alias="n_values")


ORDERED_SUBTRACT_FOLD_SQL = """
SELECT count(n) AS n_values,
       CAST(2 * CAST(arg_min(n, num_id) AS HUGEINT) - sum(n) AS DECIMAL(38,0)) AS result
FROM numbers WHERE n IS NOT NULL
"""


# --- validation and approximations -----------------------------------------------------------

def validity(df: DataFrame) -> DataFrame:
    n = F.col("n")
    reason = (F.when(n.isNull(), F.lit("null"))
              .when(n < 0, F.lit("negative"))
              .when(n > N.SPELLABLE_MAX, F.lit("too_large")))
    return df.select("num_id", "n", reason.isNull().alias("valid"), reason.alias("reason"))


def numbers_ingest_validate(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Flag which numbers the spelling and digit jobs accept, and write the
    rejected rows, with their reason, to a quarantine table (replaced per run)."""
    flagged = validity(numbers(spark, data_dir))
    target = out_dir or storage.fresh_folder(spark, "numbers_ingest")
    write_result(flagged.where(~F.col("valid")), storage.join(target, "quarantine"), "overwrite")
    return flagged


NUMBERS_INGEST_VALIDATE_SQL = """
SELECT num_id, n, coalesce(n BETWEEN 0 AND 999999999, false) AS valid,
       CASE WHEN n IS NULL THEN 'null' WHEN n < 0 THEN 'negative'
            WHEN n >= 1000000000 THEN 'too_large' END AS reason
FROM numbers
"""


def number_approx_quantiles(spark: SparkSession, data_dir: str,
                            rank_error: float = 0.001) -> DataFrame:
    """Approximate percentiles (0.01, 0.25, 0.5, 0.75, 0.99) of the non-NULL numbers."""
    return approx.approx_quantiles(numbers(spark, data_dir), "n", QUANTILES, rank_error)


# --- per-source report ---------------------------------------------------------------------------

def number_report_by_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and digit extremes per source feed."""
    df = numbers(spark, data_dir)
    stats = df.groupBy("src").agg(F.count(F.lit(1)).alias("n_rows"), F.count("n").alias("n_nonnull"),
                                  A.mean_of("n").alias("mean"))
    extremes = Q.frequency_extremes(Q.digit_frequency(df, "n", by=["src"]), "digit", "freq", by=["src"])
    return stats.join(extremes, "src", "left").select(
        "src", "n_rows", "n_nonnull", "mean", "most", "most_freq", "least", "least_freq")


NUMBER_REPORT_BY_SRC_SQL = ("WITH" + _DIGITS_CTE.format(by="src,") + """,
ext AS (""" + EXTREMES_SELECT.format(by="src,", tok="digit", table="digit_freq", group="GROUP BY src") + """),
stats AS (
  SELECT src, count(*) AS n_rows, count(n) AS n_nonnull,
         CASE WHEN count(n) > 0 THEN CAST(sum(n) AS DOUBLE) / count(n) END AS mean
  FROM numbers GROUP BY src
)
SELECT s.src, n_rows, n_nonnull, mean, most, most_freq, least, least_freq
FROM stats s LEFT JOIN ext e ON s.src = e.src""")


# --- range sources sized by the table ----------------------------------------------------------------

def _row_count(spark: SparkSession, data_dir: str) -> int:
    return numbers(spark, data_dir).count()


def range_one_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1..N, N being the row count of the numbers table, generated by Spark."""
    return ranges.range_one_based(spark, _row_count(spark, data_dir))


RANGE_ONE_BASED_SQL = "SELECT range AS n FROM range(1, (SELECT count(*) FROM numbers) + 1)"


def range_zero_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 0..N-1, N being the row count of the numbers table, generated by Spark."""
    return ranges.range_zero_based(spark, _row_count(spark, data_dir))


RANGE_ZERO_BASED_SQL = "SELECT range AS n FROM range(0, (SELECT count(*) FROM numbers))"


def number_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of integers that the numbers cover, and how many are missing after each."""
    return consecutive_runs(read_table(spark, data_dir, "numbers").select("n"), "n")


NUMBER_RANGE_COVERAGE_SQL = """
WITH c AS (SELECT n, count(*) AS r, CAST(n AS HUGEINT) - row_number() OVER (ORDER BY n) AS run FROM numbers WHERE n IS NOT NULL GROUP BY n),
s AS (SELECT min(n) AS first_n, max(n) AS last_n, sum(r) AS n_rows FROM c GROUP BY run)
SELECT first_n, last_n, n_rows, CAST(lead(first_n) OVER (ORDER BY first_n) AS HUGEINT) - last_n - 1 AS n_missing FROM s
"""
