"""Saving result tables: overwrite or append to a folder, then read back.

Results are written as Parquet, which stores the schema with the data, so
values and types come back unchanged. Overwrite replaces every earlier row;
append adds one more copy of the result.

Reports that are computed again and again are replaced instead: each run writes
a folder of its own, and a marker written last makes it the current one. Readers
get the earlier result until the new one is whole, and no files are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyfold import storage

MODES = ("overwrite", "append")


def write_result(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    df.write.mode(mode).parquet(path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` to `path` and return what the folder now holds."""
    write_result(df, path, mode)
    return read_result(df.sparkSession, path)


def replace_result(df: DataFrame, root: str) -> DataFrame:
    """Make `df` the current result under `root`, and return what is stored."""
    spark = df.sparkSession
    markers = storage.child_names(spark, storage.join(root, "_current"))
    number = int(markers[-1].partition("-")[0]) + 1 if markers else 1
    run = f"{number:010d}-{uuid.uuid4().hex}"
    write_result(df, storage.join(root, f"run={run}"))
    storage.touch(spark, storage.join(root, "_current", run))
    return read_result(spark, storage.join(root, f"run={run}"))


def current_result(spark: SparkSession, root: str) -> DataFrame | None:
    """The result that the last complete run left under `root`; None before the first."""
    markers = storage.child_names(spark, storage.join(root, "_current"))
    return read_result(spark, storage.join(root, f"run={markers[-1]}")) if markers else None
