"""Helpers shared by the training-data operators: stored intermediate tables,
code for the Python workers, and running totals over a global order."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.storage import fresh_folder

#: The characters that end a word, and a word.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: if an executor is lost, later steps read the files
    again rather than repeat the work before them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package, so that they can import it and keep
    loaded models between tasks. Once for each Spark application."""
    context = spark.sparkContext
    if getattr(context, "_keyfold_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="keyfold-package-"), "keyfold_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    context._keyfold_shipped = True


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo `divisor`; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def running_totals(df: DataFrame, order: Sequence[Column], value: str, total: str,
                   name: str = "running_totals") -> DataFrame:
    """Add `total`, the sum of `value` over all rows before this one in the global order, and `_row`, a unique number.

    The table is range-partitioned and sorted, so no task holds more than its
    share, whatever the keys. Only one sum for each partition is summed up in
    one place.
    """
    ordered = stored(df.orderBy(*order).withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), name)
    sums = ordered.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.join(F.broadcast(starts), "_part")
            .withColumn(total, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_before"))


def join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join `rows` to a stored table that has one row for each key, with common keys split.

    The column `n` of the table is the number of rows that have the key. A key with
    more than a thousandth of them is dealt into shares of that size; there are fewer than
    a thousand such keys, so their list is safe to broadcast. `rows` must come from stored files,
    so that a repeated task deals them alike.
    """
    total = table.agg(F.sum("n")).first()[0] or 1
    shares = F.ceil(F.col("n") * 1000 / total).cast("int")
    common = table.select(key, shares.alias("_shares")).where("_shares > 1")
    dealt = rows.join(F.broadcast(common), key, "left").withColumn(
        "_share", F.pmod(F.monotonically_increasing_id(), F.coalesce("_shares", F.lit(1))).cast("int")).drop("_shares")
    copies = table.withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("n")
    return dealt.join(copies, [key, "_share"], "left").drop("_share")


def as_text(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """The table and the name of its text column as strings: the column itself, or a copy named _text if it has another type."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return df, column
    return df.withColumn("_text", F.col(column).cast("string")), "_text"


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns that an operator is about to add, so that names don't clash."""
    return df.drop(*[c for c in df.columns if c in set(names)])
