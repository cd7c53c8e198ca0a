"""Column expressions for integers: decimal digits and English names.

English names follow these rules: lower case, single spaces, no hyphens or
commas; 0 is "zero" and "zero" appears nowhere else; the number is cut into
millions, thousands and units blocks of three digits, zero blocks are
skipped; a block reads "<digit> hundred" when its hundreds digit is not zero,
then "and" when it also has tens or ones, then its tens and ones. The domain
is 0 to 999,999,999; other values and NULL spell as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfold.functions.text import col_of, count_substring

DIGITS = [str(d) for d in range(10)]

# English names of 0..19; index 0 is never printed inside a block.
ONES = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
]
# English names of the tens 20, 30, ..., 90, at index 2..9.
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]

ZERO_NAME = "zero"
# Block suffixes by block position: units, thousands, millions.
BLOCK_SUFFIXES = ["", "thousand", "million"]
SPELLABLE_MAX = 999_999_999


def int_div(a: Column, b: Column | int) -> Column:
    """Exact integer division, truncating toward zero (Spark's `div`)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def decimal_text(n: Column | str) -> Column:
    """Decimal text of an integer, minus sign kept, no padding."""
    return col_of(n).cast("string")


def digit_counts(n: Column | str) -> list[Column]:
    """Ten columns: how often each digit 0-9 occurs in the decimal text of n.

    The minus sign is not a digit, so it never counts. NULL gives NULLs.
    """
    text = decimal_text(n)
    return [count_substring(text, d).alias(f"d{d}") for d in DIGITS]


def digit_length(n: Column | str) -> Column:
    """Number of decimal digits of n without the sign; 0 has one digit."""
    text = decimal_text(n)
    return F.length(text) - F.when(col_of(n) < 0, 1).otherwise(0)


def spellable(n: Column | str) -> Column:
    n = col_of(n)
    return n.isNotNull() & (n >= 0) & (n <= SPELLABLE_MAX)


def _word_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def block_name(b: Column | str) -> Column:
    """English name of a three-digit block 1..999; NULL for 0."""
    b = col_of(b)
    ones, tens = _word_array(ONES), _word_array(TENS)
    hundreds = int_div(b, 100).cast("int")
    rest = (b % 100).cast("int")
    hundred_part = F.when(hundreds > 0, F.concat(F.get(ones, hundreds), F.lit(" hundred")))
    and_part = F.when((hundreds > 0) & (rest > 0), F.lit("and"))
    rest_part = (
        F.when(rest == 0, F.lit(None).cast("string"))
        .when(rest < 20, F.get(ones, rest))
        .otherwise(
            F.concat_ws(
                " ",
                F.get(tens, int_div(rest, 10).cast("int")),
                F.when(rest % 10 > 0, F.get(ones, (rest % 10).cast("int"))),
            )
        )
    )
    return F.when(b > 0, F.concat_ws(" ", hundred_part, and_part, rest_part))


def blocks(n: Column | str) -> list[Column]:
    """The units, thousands and millions blocks of a non-negative n."""
    n = col_of(n)
    return [n % 1000, int_div(n, 1000) % 1000, int_div(n, 1_000_000)]


def spell(n: Column | str) -> Column:
    """English name of n in 0..999,999,999, else NULL."""
    n = col_of(n)
    units, thousands, millions = (b.cast("int") for b in blocks(n))

    def with_suffix(b: Column, suffix: str) -> Column:
        return F.when(b > 0, F.concat(block_name(b), F.lit(" " + suffix)))

    words = F.concat_ws(
        " ",
        with_suffix(millions, "million"),
        with_suffix(thousands, "thousand"),
        block_name(units),
    )
    return F.when(n == 0, F.lit(ZERO_NAME)).when(spellable(n), words)
