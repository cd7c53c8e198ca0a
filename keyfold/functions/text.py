"""Column expressions for text: characters, whitespace, case and Unicode form.

Everything here is a plain Column expression evaluated inside the JVM, so it
stays inside whole-stage code generation. Spark strings count Unicode code
points, so `length`, `substring` and `split(c, '')` already work per code
point, emoji outside the basic plane included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression class for the Unicode White_Space property
# (space, tab, no-break space and friends; the zero-width space is not one).
WHITE_SPACE = r"\p{IsWhite_Space}"

# A word token: a maximal run of letters, decimal digits and combining marks.
TOKEN_PATTERN = r"[\p{L}\p{Nd}\p{M}]+"

_NON_ASCII = r"[^\x00-\x7F]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_char(c: Column | str) -> Column:
    """First code point; '' for the empty string, NULL for NULL."""
    return F.substring(col_of(c), 1, 1)


def last_char(c: Column | str) -> Column:
    """Last code point; '' for the empty string, NULL for NULL."""
    return F.substring(col_of(c), -1, 1)


def code_point_length(c: Column | str) -> Column:
    return F.length(col_of(c))


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalization, done in the JVM by ICU4J (shipped with Spark).

    ASCII text is already in NFC, so only strings with a non-ASCII character
    pay for the call.
    """
    c = col_of(c)
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)
    )
    return F.when(c.rlike(_NON_ASCII), composed).otherwise(c)


def lower_full(c: Column | str) -> Column:
    """Lower case by full Unicode rules (Spark's `lower` uses the JVM's full mapping)."""
    return F.lower(col_of(c))


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode White_Space characters."""
    pattern = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
    return F.regexp_replace(col_of(c), pattern, "")


def fold_word(c: Column | str, normalize: bool = True) -> Column:
    """The folded form of a word or key: NFC, trimmed of White_Space, lower-cased."""
    c = col_of(c)
    if normalize:
        c = nfc(c)
    return lower_full(trim_white_space(c))


def split_white_space(c: Column | str) -> Column:
    """Pieces of text between runs of White_Space, without empty pieces.

    NULL text gives an empty array, so `explode` emits nothing for it.
    """
    parts = F.split(F.coalesce(col_of(c), F.lit("")), f"{WHITE_SPACE}+")
    return F.array_remove(parts, "")


def word_tokens(c: Column | str) -> Column:
    """Tokens of a line: NFC, full lower case, then runs of letters, digits and marks."""
    folded = lower_full(nfc(F.coalesce(col_of(c), F.lit(""))))
    return F.regexp_extract_all(folded, F.lit(TOKEN_PATTERN), 0)


def characters(c: Column | str) -> Column:
    """Array of code points; empty for '' and NULL."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), "")
    return F.array_remove(parts, "")


def without_spaces(c: Column | str) -> Column:
    """Remove the ASCII space character only."""
    return F.replace(col_of(c), F.lit(" "), F.lit(""))


def count_substring(c: Column | str, needle: str) -> Column:
    """Occurrences of a one-character string, without materialising an array."""
    c = col_of(c)
    return F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))


def hour_start(c: Column | str) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ, as TIMESTAMP_NTZ.

    Rebuilt from the wall-clock fields, so the session time zone (and its
    daylight-saving gaps) never shifts an hour.
    """
    c = col_of(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
