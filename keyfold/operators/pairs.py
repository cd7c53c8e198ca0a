"""Keyed flat-map and the small pair transforms built on it.

A bag of pairs is a DataFrame with a key and a value column. A mapper that
emits zero or more pairs per record is an expression producing
`ARRAY<STRUCT<key, value>>`; `inline` flattens it inside the same stage, so a
flat-map never leaves whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_by(df: DataFrame, key: ColumnLike, value: ColumnLike,
           keep: Sequence[str] = ()) -> DataFrame:
    """Pair each record with a derived key: (kept columns..., key, value)."""
    return df.select(*keep, _c(key).alias("key"), _c(value).alias("value"))


def flat_map_pairs(df: DataFrame,
                   mapper: Callable[[Column, Column], Column],
                   key: str = "key", value: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Emit zero or more (key, value) pairs per input pair.

    `mapper(key_col, value_col)` returns an array of structs whose fields name
    the output columns. Duplicates stay; the types may change.
    """
    emitted = mapper(F.col(key), F.col(value))
    return df.select(*keep, F.inline(emitted))


def empty_pairs(key_type: str, value_type: str) -> Callable[[Column, Column], Column]:
    """A mapper that emits nothing, typed so the schema survives."""
    array_type = f"array<struct<key:{key_type},value:{value_type}>>"

    def mapper(_k: Column, _v: Column) -> Column:
        return F.array().cast(array_type)

    return mapper


def pair_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop the key and keep the values, duplicates included."""
    return df.select(value)


def map_values(df: DataFrame, fn: Callable[[Column], Column], value: str = "value",
               alias: str | None = None) -> DataFrame:
    """Replace the value by fn(value), keeping every other column."""
    return df.withColumn(alias or value, fn(F.col(value)))


def rekey(df: DataFrame, key: ColumnLike, value: ColumnLike,
          key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Replace the key and the value of every pair."""
    return df.select(_c(key).alias(key_name), _c(value).alias(value_name))


def filter_pairs(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the pairs for which the predicate is true (NULL counts as false)."""
    return df.where(predicate)


def repartition_rows(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread the same rows round-robin over exactly `num_partitions` partitions."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return df.repartition(num_partitions)


def distinct_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct combination once; NULL equals NULL. De-duplicates map-side first."""
    return df.select(*columns).distinct()
