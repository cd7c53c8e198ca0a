"""Shared pieces of the answer reports: text formatting and extremes of count columns.

Answers are stored as (name, metric, value) rows with the value as text:
integers in plain decimal, means with exactly six decimals rounded half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def int_text(c: Column) -> Column:
    return c.cast(EXACT).cast("string")


def mean_text(total: Column, count: Column) -> Column:
    """total / count rounded half up to six decimals, as text; NULL for no values.

    DECIMAL(38,0) / DECIMAL(20,0) has scale 6 in Spark and rounds half up, so
    the quotient is rounded once, exactly.
    """
    quotient = total.cast(EXACT) / count.cast("decimal(20,0)")
    return F.when(count > 0, quotient.cast("decimal(38,6)").cast("string"))


def extremes_of_counts(labels: Sequence[str], counts: Sequence[Column],
                       prefix: str = "") -> list[Column]:
    """most, most_freq, least, least_freq over labelled count columns of one row.

    Ties go to the smaller label; only counts above zero compete; NULLs when
    none does.
    """
    cells = F.array(*[F.struct(F.coalesce(c, F.lit(0)).cast("bigint").alias("f"), F.lit(lbl).alias("t"))
                      for lbl, c in zip(labels, counts)])
    present = F.filter(cells, lambda x: x["f"] > 0)
    by_most = F.array_min(F.transform(present, lambda x: F.struct((-x["f"]).alias("nf"), x["t"].alias("t"))))
    by_least = F.array_min(present)
    return [
        by_most["t"].alias(f"{prefix}most"), (-by_most["nf"]).alias(f"{prefix}most_freq"),
        by_least["t"].alias(f"{prefix}least"), by_least["f"].alias(f"{prefix}least_freq"),
    ]


def answer_rows(df: DataFrame, keys: Sequence[str],
                answers: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Unpivot named answer columns of each row into (keys..., name, metric, value)."""
    cells = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(metric).alias("metric"),
                               value.cast("string").alias("value"))
                      for name, metric, value in answers])
    return df.select(*keys, F.inline(cells))


def extreme_answers(name: str, prefix: str = "") -> list[tuple[str, str, Column]]:
    return [
        (name, "most", F.col(f"{prefix}most")),
        (name, "most_freq", int_text(F.col(f"{prefix}most_freq"))),
        (name, "least", F.col(f"{prefix}least")),
        (name, "least_freq", int_text(F.col(f"{prefix}least_freq"))),
    ]
