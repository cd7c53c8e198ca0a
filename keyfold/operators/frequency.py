"""Frequency tables and their extremes: digits, characters, spelled letters.

Digit counting never explodes rows: each row contributes ten per-digit counts
(`length - length(replace(...))`) to one aggregate, so a scan of any size is a
single codegen'd stage plus a tiny final merge.

Spelled-name counting never spells each row. English names are built from
at most 2,998 distinct pieces (a block 1..999 at one of three positions, or
"zero"), so rows are first counted per (position, block) with a map-side
combine, and only those few counts are joined to the pieces' words and
letters, weighted by count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import numbers as N
from keyfold.functions.text import characters, count_substring, without_spaces


def frequency(df: DataFrame, token: Column | str, by: Sequence[str] = (),
              token_alias: str = "token", freq_alias: str = "freq") -> DataFrame:
    token = F.col(token) if isinstance(token, str) else token
    return (df.select(*by, token.alias(token_alias))
            .groupBy(*by, token_alias).agg(F.count(F.lit(1)).alias(freq_alias)))


def frequency_extremes(freqs: DataFrame, token: str = "token", freq: str = "freq",
                       by: Sequence[str] = ()) -> DataFrame:
    """Most and least common token with counts; ties go to the smallest token.

    Only tokens that occur (freq > 0) compete. Without `by`, the answer is one
    row, all NULL when nothing occurs.
    """
    f, t = F.col(freq), F.col(token)
    aggs = [
        F.min_by(t, F.struct(-f, t)).alias("most"),
        F.max(f).alias("most_freq"),
        F.min_by(t, F.struct(f, t)).alias("least"),
        F.min(f).alias("least_freq"),
    ]
    occurring = freqs.where(f > 0)
    return occurring.groupBy(*by).agg(*aggs) if by else occurring.agg(*aggs)


def _unpivot_counts(counts: DataFrame, by: Sequence[str], labels: Sequence[str],
                    columns: Sequence[str], token_alias: str, freq_alias: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(lbl).alias(token_alias), F.col(c).cast("bigint").alias(freq_alias))
                      for lbl, c in zip(labels, columns)])
    return counts.select(*by, F.inline(cells)).where(F.col(freq_alias) > 0)


def digit_counts_table(df: DataFrame, n: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ten columns d0..d9: digit occurrences over non-NULL n."""
    sums = [F.sum(c).alias(f"d{d}") for d, c in zip(N.DIGITS, N.digit_counts(n))]
    src = df.where(F.col(n).isNotNull())
    return src.groupBy(*by).agg(*sums) if by else src.agg(*sums)


def digit_frequency(df: DataFrame, n: str, by: Sequence[str] = (),
                    token_alias: str = "digit", freq_alias: str = "freq") -> DataFrame:
    """(by..., digit, freq) for every decimal digit that occurs in non-NULL n.

    The minus sign is not counted; each row counts, repeats included.
    """
    counts = digit_counts_table(df, n, by)
    return _unpivot_counts(counts, by, N.DIGITS, [f"d{d}" for d in N.DIGITS], token_alias, freq_alias)


def digit_char_frequency(df: DataFrame, text: str, by: Sequence[str] = (),
                         token_alias: str = "token", freq_alias: str = "freq") -> DataFrame:
    """Occurrences of the ASCII digits 0-9 anywhere in a text column."""
    src = df.where(F.col(text).isNotNull())
    sums = [F.sum(count_substring(F.col(text), d)).alias(f"d{d}") for d in N.DIGITS]
    counts = src.groupBy(*by).agg(*sums) if by else src.agg(*sums)
    return _unpivot_counts(counts, by, N.DIGITS, [f"d{d}" for d in N.DIGITS], token_alias, freq_alias)


def char_frequency(df: DataFrame, text: str, by: Sequence[str] = (),
                   token_alias: str = "token", freq_alias: str = "freq") -> DataFrame:
    """Code-point frequencies of a text column after removing ASCII spaces."""
    chars = df.select(*by, F.explode(characters(without_spaces(F.col(text)))).alias(token_alias))
    return chars.groupBy(*by, token_alias).agg(F.count(F.lit(1)).alias(freq_alias))


# --- spelled names -------------------------------------------------------------

ZERO_POSITION = -1


def spelled_pieces(spark: SparkSession) -> DataFrame:
    """The 2,998 pieces English names are made of: (pos, block, words).

    pos 0, 1, 2 are the units, thousands and millions blocks with their suffix;
    pos -1 block 0 is "zero". Built from the spelling rules, so its size is a
    constant and it is always safe to broadcast.
    """
    suffix = F.get(F.array(*[F.lit(s) for s in N.BLOCK_SUFFIXES]), F.col("pos"))
    blocks = (spark.range(1, 1000)
              .select(F.col("id").cast("int").alias("block"),
                      F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("pos"))
              .select("pos", "block",
                      F.concat_ws(" ", N.block_name(F.col("block")),
                                  F.when(F.col("pos") > 0, suffix)).alias("words")))
    zero = spark.range(1).select(F.lit(ZERO_POSITION).alias("pos"), F.lit(0).alias("block"),
                                 F.lit(N.ZERO_NAME).alias("words"))
    return blocks.unionByName(zero)


def spelled_block_counts(df: DataFrame, n: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., pos, block, cnt): how many spellable n use each name piece."""
    c = F.col(n)
    units, thousands, millions = N.blocks(c)
    pieces = F.when(
        c == 0, F.array(F.struct(F.lit(ZERO_POSITION).alias("pos"), F.lit(0).alias("block")))
    ).otherwise(F.array(*[F.struct(F.lit(p).alias("pos"), b.cast("int").alias("block"))
                          for p, b in enumerate((units, thousands, millions))]))
    return (df.where(N.spellable(c))
            .select(*by, F.inline(pieces))
            .where((F.col("block") > 0) | (F.col("pos") == ZERO_POSITION))
            .groupBy(*by, "pos", "block").agg(F.count(F.lit(1)).alias("cnt")))


def spelled_word_frequency(df: DataFrame, n: str, by: Sequence[str] = (),
                           token_alias: str = "word", freq_alias: str = "freq") -> DataFrame:
    """How often each word occurs in the English names of the spellable n."""
    spark = df.sparkSession
    piece_words = spelled_pieces(spark).select(
        "pos", "block", F.explode(F.split("words", " ")).alias(token_alias))
    counts = spelled_block_counts(df, n, by)
    return (counts.join(F.broadcast(piece_words), ["pos", "block"])
            .groupBy(*by, token_alias).agg(F.sum("cnt").alias(freq_alias)))


def spelled_letter_frequency(df: DataFrame, n: str, by: Sequence[str] = (),
                             token_alias: str = "letter", freq_alias: str = "freq") -> DataFrame:
    """Letter frequencies of the English names of the spellable n, spaces removed."""
    words = spelled_word_frequency(df, n, by, token_alias="_w", freq_alias="_f")
    return (words.select(*by, F.explode(characters("_w")).alias(token_alias), "_f")
            .groupBy(*by, token_alias).agg(F.sum("_f").alias(freq_alias)))
