"""Jobs over the `words` table: first-character keys, collisions, extremes.

Words are taken exactly as stored (case, spaces and Unicode form matter)
unless a job says it folds them. Characters are Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import code_point_length, first_char, fold_word, last_char
from keyfold.operators import aggregate as A
from keyfold.operators import frequency as Q
from keyfold.operators.order import top_k_by_group, with_sorted_positions
from keyfold.operators.pairs import distinct_pairs, key_by, rekey
from keyfold.plans.feed import folded_emissions
from keyfold.plans.lines import TOKENS_CTE, word_count
from keyfold.plans.pairs import kv_pairs
from keyfold.sources.tables import read_table

# Unicode White_Space as an RE2 class, for the DuckDB statements.
WS_CLASS_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "words")


def present(df: DataFrame) -> DataFrame:
    return df.where(F.col("word").isNotNull())


def nonempty(df: DataFrame) -> DataFrame:
    return df.where(F.col("word").isNotNull() & (F.col("word") != ""))


def word_key_by_first_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL word keyed by its first code point ('' for the empty word)."""
    return key_by(present(words(spark, data_dir)), first_char("word"), F.col("word"), keep=["word_id"])


WORD_KEY_BY_FIRST_CHAR_SQL = """
SELECT word_id, left(word, 1) AS key, word AS value FROM words WHERE word IS NOT NULL
"""


def word_length_by_first_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed word mapped to its length in code points, key kept."""
    df = present(words(spark, data_dir))
    return df.select("word_id", first_char("word").alias("key"),
                     code_point_length("word").cast("int").alias("len"))


WORD_LENGTH_BY_FIRST_CHAR_SQL = """
SELECT word_id, left(word, 1) AS key, CAST(length(word) AS INTEGER) AS len FROM words WHERE word IS NOT NULL
"""


def word_rekey_by_length_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (length parity, last character) pairs of the non-empty words."""
    df = nonempty(words(spark, data_dir))
    pairs = rekey(df, (code_point_length("word") % 2).cast("int"), last_char("word"),
                  key_name="parity", value_name="last_char")
    return distinct_pairs(pairs, ["parity", "last_char"])


WORD_REKEY_BY_LENGTH_PARITY_SQL = """
SELECT DISTINCT CAST(length(word) % 2 AS INTEGER) AS parity, right(word, 1) AS last_char
FROM words WHERE word IS NOT NULL AND word <> ''
"""


def first_char_last_char_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty word re-keyed to (1, last character), sorted and numbered.

    word_id breaks ties, so the range-partitioned sort can cut a run of one
    character across partitions."""
    df = nonempty(words(spark, data_dir))
    pairs = df.select(F.lit(1).alias("key"), last_char("word").alias("value"), "word_id")
    return (with_sorted_positions(pairs, [F.col("key"), F.col("value"), F.col("word_id")])
            .select("pos", "key", "value"))


FIRST_CHAR_LAST_CHAR_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY right(word, 1)) AS pos, 1 AS key, right(word, 1) AS value
FROM words WHERE word IS NOT NULL AND word <> ''
"""


def first_char_collision_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words keyed by first character: a key with one word keeps it, others get 'hello'."""
    df = nonempty(words(spark, data_dir)).select(first_char("word").alias("key"), "word")
    return A.mark_collisions(df, ["key"], "word").select("key", "value")


FIRST_CHAR_COLLISION_MARKER_SQL = """
SELECT left(word, 1) AS key, CASE WHEN count(*) = 1 THEN max(word) ELSE 'hello' END AS value
FROM words WHERE word IS NOT NULL AND word <> '' GROUP BY ALL
"""


def word_frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least common word as stored; ties go to the smaller word."""
    counts = Q.frequency(present(words(spark, data_dir)), "word")
    return Q.frequency_extremes(counts, "token", "freq")


_EXTREMES = """
SELECT first(t ORDER BY freq DESC, t) AS most, max(freq) AS most_freq,
       first(t ORDER BY freq, t) AS least, min(freq) AS least_freq FROM f"""

WORD_FREQUENCY_EXTREMES_SQL = ("WITH f AS (SELECT word AS t, count(*) AS freq FROM words "
                               "WHERE word IS NOT NULL GROUP BY word)" + _EXTREMES)


def word_letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point frequencies over all words as stored, ASCII spaces removed."""
    return Q.char_frequency(present(words(spark, data_dir)), "word")


WORD_LETTER_FREQUENCY_SQL = """
SELECT token, count(*) AS freq FROM (
  SELECT unnest(string_split(replace(word, ' ', ''), '')) AS token FROM words WHERE word IS NOT NULL
) WHERE token <> '' GROUP BY token
"""


def word_first_char_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least common first character after trimming and lower-casing."""
    folded = present(words(spark, data_dir)).select(fold_word("word", normalize=False).alias("w"))
    keys = folded.where(F.col("w") != "").select(first_char("w").alias("key"))
    return Q.frequency_extremes(Q.frequency(keys, "key"), "token", "freq")


WORD_FIRST_CHAR_EXTREMES_SQL = f"""
WITH w AS (
  SELECT lower(replace(regexp_replace(word, '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g'),
                       '\\u0130', 'i\\u0307')) AS w
  FROM words WHERE word IS NOT NULL
),
f AS (SELECT left(w, 1) AS t, count(*) AS freq FROM w WHERE w <> '' GROUP BY ALL)""" + _EXTREMES


def word_length_sum_by_first_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (list, first character): word count and total code-point length."""
    df = nonempty(words(spark, data_dir))
    return (df.groupBy("list_name", first_char("word").alias("key"))
            .agg(F.count(F.lit(1)).alias("n_words"),
                 F.sum(code_point_length("word")).cast("bigint").alias("len_sum")))


WORD_LENGTH_SUM_BY_FIRST_CHAR_SQL = """
SELECT list_name, left(word, 1) AS key, count(*) AS n_words, CAST(sum(length(word)) AS BIGINT) AS len_sum
FROM words WHERE word IS NOT NULL AND word <> '' GROUP BY ALL
"""


def word_distinct_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list: words, distinct words as stored, distinct folded words."""
    df = present(words(spark, data_dir)).select("list_name", "word",
                                                fold_word("word").alias("folded"))
    return df.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_distinct("word").alias("n_distinct_raw"),
        F.count_distinct(F.when(F.col("folded") != "", F.col("folded"))).alias("n_distinct_folded"))


WORD_DISTINCT_BY_LIST_SQL = f"""
WITH w AS (
  SELECT list_name, word,
         lower(replace(regexp_replace(nfc_normalize(word), '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g'),
                       '\\u0130', 'i\\u0307')) AS folded
  FROM words WHERE word IS NOT NULL
)
SELECT list_name, count(*) AS n_words, count(DISTINCT word) AS n_distinct_raw,
       count(DISTINCT CASE WHEN folded <> '' THEN folded END) AS n_distinct_folded
FROM w GROUP BY list_name
"""


def word_count_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word is on each list, as stored and folded; words that fold to nothing count as stored only."""
    df = present(words(spark, data_dir))
    forms = F.array(F.struct(F.lit("stored").alias("form"), F.col("word")),
                    F.struct(F.lit("folded").alias("form"), fold_word("word").alias("word")))
    return (df.select("list_name", F.inline(forms)).where("form = 'stored' or word <> ''")
            .groupBy("list_name", "form", "word").agg(F.count(F.lit(1)).alias("freq")))


_FOLDED_SQL = f"""lower(replace(regexp_replace(nfc_normalize(word), '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g'),
                    '\u0130', 'i\u0307'))"""

WORD_COUNT_BY_LIST_SQL = f"""
SELECT list_name, 'stored' AS form, word, count(*) AS freq FROM words WHERE word IS NOT NULL GROUP BY ALL
UNION ALL
SELECT list_name, 'folded', folded, count(*) FROM (SELECT list_name, {_FOLDED_SQL} AS folded FROM words)
WHERE folded <> '' GROUP BY ALL
"""


def word_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every folded word on every list, how often the text lines use it and how many emissions have it as key.

    Each table is counted by word before they meet, so a common word is one row on each side."""
    listed = word_count_by_list(spark, data_dir).where("form = 'folded'").select("list_name", "word", F.col("freq").alias("n_on_list"))
    used = word_count(spark, data_dir).select(F.col("token").alias("word"), F.col("freq").alias("n_in_text"))
    keyed = (folded_emissions(kv_pairs(spark, data_dir)).groupBy(F.col("key_norm").alias("word"))
             .agg(F.count(F.lit(1)).alias("n_pairs")))
    return (listed.join(used, "word", "left").join(keyed, "word", "left").na.fill(0, ["n_in_text", "n_pairs"])
            .select("list_name", "word", "n_on_list", "n_in_text", "n_pairs"))


WORD_LIST_USAGE_SQL = ("WITH" + TOKENS_CTE + f""",
folded AS (SELECT list_name, {_FOLDED_SQL} AS word FROM words),
listed AS (SELECT list_name, word, count(*) AS n_on_list FROM folded WHERE word <> '' GROUP BY ALL),
used AS (SELECT token, count(*) AS n FROM toks GROUP BY ALL),
keys AS (SELECT {_FOLDED_SQL} AS key_norm, pair_id FROM (SELECT k AS word, pair_id FROM kv_pairs)),
keyed AS (SELECT key_norm AS word, count(DISTINCT pair_id) AS n FROM keys GROUP BY ALL)
SELECT l.list_name, l.word, l.n_on_list, coalesce(u.n, 0) AS n_in_text, coalesce(p.n, 0) AS n_pairs
FROM listed l LEFT JOIN used u ON u.token = l.word LEFT JOIN keyed p ON p.word = l.word
""")


def known_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folded words of all lists, and how many rows each has."""
    return words(spark, data_dir).select(fold_word("word").alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("freq"))


def word_completions(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For every beginning of a word, the most frequent words that complete it.

    Beginnings that only one word has are listed once, at their shortest."""
    beginnings = known_words(spark, data_dir).select(
        "word", "freq", F.explode(F.expr("transform(sequence(1, length(word)), i -> left(word, i))")).alias("prefix"))
    best = top_k_by_group(beginnings, ["prefix"], [F.col("freq").desc(), F.col("word")], max(top, 2))
    best = best.withColumn("words", F.count("*").over(Window.partitionBy("prefix")))
    alone = best.where("words = 1").groupBy("word", "freq").agg(F.min_by("prefix", F.length("prefix")).alias("prefix"))
    return best.where(F.col("words") > 1).where(F.col("rank") <= top).select("prefix", "rank", "word", "freq").union(
        alone.select("prefix", F.lit(1), "word", "freq"))


WORD_COMPLETIONS_SQL = f"""
WITH w AS (SELECT {_FOLDED_SQL} AS word, count(*) AS freq FROM words GROUP BY ALL),
b AS (SELECT word, freq, unnest(range(1, length(word) + 1)) AS size FROM w WHERE word <> ''),
p AS (SELECT *, left(word, size) AS prefix, count(*) OVER (PARTITION BY left(word, size)) AS n FROM b),
s AS (SELECT *, min(size) FILTER (n = 1) OVER (PARTITION BY word) AS shortest FROM p)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
FROM s WHERE n > 1 OR size = shortest QUALIFY rank <= 5
"""


def _with_one_edit(word: str, forms: str) -> F.Column:
    """Rows (form, place) of a word; `forms` makes those of one place, i counting from 0, and may use cut(i): the word without it."""
    cut = f"concat(left({word}, i), substr({word}, i + 2))"
    return F.expr(f"flatten(transform(sequence(0, length({word}) - 1), i -> {forms.replace('cut(i)', cut)}))")


def text_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token of the text lines that is on no list, the most listed word that is one edit away.

    Known words are indexed whole (place -1), without one character at its place, and without any
    one character (place -2). A token one edit away equals such a form after losing a
    character, swapping two, or as it is. The index keeps the best word of each form, so
    words are never compared in pairs.
    """
    known = known_words(spark, data_dir).withColumn("best", F.struct((-F.col("freq")).alias("less"), "word"))
    tokens = word_count(spark, data_dir).join(known, F.col("token") == F.col("word"), "left_anti").where(~F.col("token").rlike(r"^\p{Nd}+$"))
    known_forms = F.concat(F.array(F.struct(F.col("word").alias("form"), F.lit(-1).alias("place"))), _with_one_edit(
        "word", "array(struct(cut(i) as form, i as place), struct(cut(i) as form, -2 as place))"))
    index = known.select("best", F.inline(known_forms)).groupBy("form", "place").agg(F.min("best").alias("best"))
    swapped = "concat(left(token, i), substr(token, i + 2, 1), substr(token, i + 1, 1), substr(token, i + 3))"
    token_forms = F.concat(F.array(F.struct(F.col("token").alias("form"), F.lit(-2).alias("place"))), _with_one_edit(
        "token", f"array(struct(cut(i) as form, i as place), struct(cut(i) as form, -1 as place), struct({swapped} as form, -1 as place))"))
    # no word is one edit away from a token that is longer than all words by two characters
    longest = known.agg(F.max(F.length("word"))).scalar()
    near = tokens.where(F.length("token") <= longest + 1).select("token", F.inline(token_forms)).join(index, ["form", "place"])
    best = near.groupBy("token").agg(F.min("best").alias("best"))
    return tokens.join(best, "token", "left").select("token", "freq", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("n_on_lists"))
