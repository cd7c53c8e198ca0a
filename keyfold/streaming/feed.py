"""Reading tables as streams, and how late their rows arrive.

The stream source is Spark's file source with a declared schema: every new
Parquet file in the folder becomes input of a later micro-batch, and the
offsets in the query's checkpoint make a restart resume where it stopped.
A path to a single Parquet file streams that file alone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold import storage


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def lateness_micros(emitted: str, arrived: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(emitted), F.col(arrived))
