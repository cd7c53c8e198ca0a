"""Declared schemas of the input tables and strict readers for them.

Every job reads its inputs through `read_table`, which compares the types in
the Parquet footers with the declared schema before any data is read, so a
mismatched feed fails fast instead of producing silently wrong casts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KV_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("k", T.StringType()),
    T.StructField("v", T.LongType()),
    T.StructField("txt", T.StringType()),
    T.StructField("emitted_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("producer", T.StringType()),
])

NUMBERS = T.StructType([
    T.StructField("num_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

WORDS = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

SWEEP_GRID = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("n_size", T.LongType()),
    T.StructField("slices", T.IntegerType()),
    T.StructField("base", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "kv_pairs": KV_PAIRS,
    "numbers": NUMBERS,
    "text_lines": TEXT_LINES,
    "words": WORDS,
    "sweep_grid": SWEEP_GRID,
}


class SchemaMismatch(TypeError):
    """A stored table does not have the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, failing on type mismatches."""
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_path(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read any Parquet folder or file with a declared schema, checked first."""
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
