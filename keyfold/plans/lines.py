"""Jobs over `text_lines`: word counts, characters, digits, an inverted index.

Word tokens: text normalized to NFC, lower-cased by full Unicode rules, then
maximal runs of letters, decimal digits and combining marks; everything else
separates. Character jobs work on code points as stored, ASCII spaces removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import word_tokens
from keyfold.operators import approx
from keyfold.operators import frequency as Q
from keyfold.operators.order import top_k, top_k_by_group
from keyfold.sources.tables import read_table

# Lines are grouped in runs of 2**16 consecutive ids while their index lists
# are built, so a token found on most lines is assembled by many tasks.
LINE_ID_RUN_BITS = 16


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokens_of(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, with the kept columns."""
    return df.select(*(keep or []), F.explode(word_tokens("text")).alias("token"))


def word_count_of(df: DataFrame) -> DataFrame:
    return Q.frequency(tokens_of(df), "token")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token across all lines."""
    return word_count_of(text_lines(spark, data_dir))


# NFC, full lower case (U+0130 lower-cases to i + combining dot), then runs of L, Nd, M.
TOKENS_CTE = r"""
toks AS (
  SELECT line_id, doc_name,
         unnest(regexp_extract_all(lower(replace(nfc_normalize(text), 'İ', 'i̇')),
                                   '[\p{L}\p{Nd}\p{M}]+')) AS token
  FROM text_lines WHERE text IS NOT NULL
)"""

WORD_COUNT_SQL = "WITH" + TOKENS_CTE + "\nSELECT token, count(*) AS freq FROM toks GROUP BY token"


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ties by token, ranked 1..k."""
    counts = word_count(spark, data_dir)
    return top_k(counts, [F.col("freq").desc(), F.col("token").asc()], k).select("rank", "token", "freq")


WORD_COUNT_TOP_K_SQL = ("WITH" + TOKENS_CTE + """,
c AS (SELECT token, count(*) AS freq FROM toks GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, token) AS INTEGER) AS rank, token, freq
FROM c ORDER BY freq DESC, token LIMIT 100""")


def word_count_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per document."""
    toks = tokens_of(text_lines(spark, data_dir), ["doc_name"])
    return Q.frequency(toks, "token", by=["doc_name"])


WORD_COUNT_BY_DOC_SQL = ("WITH" + TOKENS_CTE
                         + "\nSELECT doc_name, token, count(*) AS freq FROM toks GROUP BY ALL")


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token, the ascending list of the lines that contain it.

    Lists are built per (token, run of line ids) and then joined in run
    order, so a common token's list is sorted by many tasks."""
    df = text_lines(spark, data_dir)
    pairs = df.select("line_id", F.explode(F.array_distinct(word_tokens("text"))).alias("token"))
    runs = (pairs.groupBy("token", F.shiftright("line_id", LINE_ID_RUN_BITS).alias("_run"))
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("line_id")).alias("_ids")))
    return (runs.groupBy("token")
            .agg(F.sum("_n").alias("n_lines"),
                 F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_run", "_ids"))),
                                       lambda r: r["_ids"])).alias("line_ids")))


INVERTED_INDEX_SQL = ("WITH" + TOKENS_CTE + """
SELECT token, count(DISTINCT line_id) AS n_lines, list(DISTINCT line_id ORDER BY line_id) AS line_ids
FROM toks GROUP BY token""")


def line_char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point frequencies of all lines, ASCII spaces removed."""
    return Q.char_frequency(text_lines(spark, data_dir), "text")


CHARS_CTE = """
chars AS (
  SELECT doc_name, unnest(string_split(replace(text, ' ', ''), '')) AS token
  FROM text_lines WHERE text IS NOT NULL
)"""

LINE_CHAR_FREQUENCY_SQL = ("WITH" + CHARS_CTE
                           + "\nSELECT token, count(*) AS freq FROM chars WHERE token <> '' GROUP BY token")


def doc_letter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the most and least common character (ASCII spaces removed)."""
    freqs = Q.char_frequency(text_lines(spark, data_dir), "text", by=["doc_name"])
    return Q.frequency_extremes(freqs, "token", "freq", by=["doc_name"])


DOC_LETTER_EXTREMES_SQL = ("WITH" + CHARS_CTE + """,
f AS (SELECT doc_name, token, count(*) AS freq FROM chars WHERE token <> '' GROUP BY ALL)
SELECT doc_name, first(token ORDER BY freq DESC, token) AS most, max(freq) AS most_freq,
       first(token ORDER BY freq, token) AS least, min(freq) AS least_freq
FROM f GROUP BY doc_name""")


def line_digit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least common ASCII digit across all lines."""
    freqs = Q.digit_char_frequency(text_lines(spark, data_dir), "text")
    return Q.frequency_extremes(freqs, "token", "freq")


LINE_DIGIT_EXTREMES_SQL = ("WITH" + CHARS_CTE + """,
f AS (SELECT token, count(*) AS freq FROM chars WHERE token BETWEEN '0' AND '9' AND length(token) = 1 GROUP BY ALL)
SELECT first(token ORDER BY freq DESC, token) AS most, max(freq) AS most_freq,
       first(token ORDER BY freq, token) AS least, min(freq) AS least_freq FROM f""")


def word_approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens making up more than `share` of all token occurrences, with estimated counts."""
    return approx.heavy_hitters(tokens_of(text_lines(spark, data_dir)), "token", share)


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token, which tokens follow it on a line, how often, and at what share.

    Pairs are counted map-side before they meet, and a token's total is taken from the counted pairs."""
    tokens = text_lines(spark, data_dir).select(word_tokens("text").alias("t"))
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("t", 1, rest).alias("token"), F.slice("t", 2, rest).alias("next_token"))
    counts = tokens.select(F.inline(pairs)).groupBy("token", "next_token").agg(F.count(F.lit(1)).alias("freq"))
    totals = counts.groupBy("token").agg(F.sum("freq").alias("total"))
    return counts.join(totals, "token").select("token", "next_token", "freq", (F.col("freq") / F.col("total")).alias("share"))


NEXT_WORD_TABLE_SQL = r"""
WITH lists AS (
  SELECT regexp_extract_all(lower(replace(nfc_normalize(text), 'İ', 'i̇')), '[\p{L}\p{Nd}\p{M}]+') AS t
  FROM text_lines WHERE text IS NOT NULL
),
p AS (SELECT unnest(t[:-2]) AS token, unnest(t[2:]) AS next_token FROM lists WHERE len(t) > 1),
c AS (SELECT token, next_token, count(*) AS freq FROM p GROUP BY ALL)
SELECT token, next_token, freq, freq / sum(freq) OVER (PARTITION BY token) AS share FROM c
"""


def doc_keywords(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The tokens that set each document apart: frequent in it, and in few others (tf * ln(D / df))."""
    tf = word_count_by_doc(spark, data_dir).withColumnRenamed("freq", "tf")
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    documents = tf.agg(F.count_distinct("doc_name")).scalar()
    scored = tf.join(df, "token").withColumn("score", F.col("tf") * F.log(documents / F.col("df")))
    best = top_k_by_group(scored, ["doc_name"], [F.round("score", 6).desc(), F.col("token")], top)
    return best.select("doc_name", "rank", "token", "tf", "df", "score")


DOC_KEYWORDS_SQL = ("WITH" + TOKENS_CTE + """,
tf AS (SELECT doc_name, token, count(*) AS tf FROM toks GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER (PARTITION BY token) AS df,
         tf * ln((SELECT count(DISTINCT doc_name) FROM tf) / count(*) OVER (PARTITION BY token)) AS score
  FROM tf
)
SELECT doc_name, CAST(row_number() OVER (PARTITION BY doc_name ORDER BY round(score, 6) DESC, token) AS INTEGER) AS rank,
       token, tf, df, score
FROM s QUALIFY rank <= 10""")
