"""Tables that a streaming query writes once per micro-batch.

`OnceTable` takes each id once, however late or often its rows come. The table is its own
memory of ids: rows lie in folders by day, and a batch is compared only with the days that
its rows are from. So no state is held, and nothing is ever too late to be judged.

`KeyUpsertTable` is merge-on-read. Each micro-batch writes only the rows of
the keys it changed, as `delta/batch=<id>/`, then a commit marker; a batch
costs the size of its changes, not of the table. Reading takes, per key, the
row of the newest committed batch. Every `compact_every` batches the current
table is written as a snapshot `snapshot/v=<id>/`, and later reads start from
the newest committed snapshot, so reads never grow without bound.

A batch that Spark runs again after a failure carries the same rows and
overwrites its own delta folder, so restarts neither lose nor double-count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold import storage


class KeyUpsertTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType,
                 compact_every: int = 20):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def _markers(self, kind: str) -> list[int]:
        names = storage.child_names(self.spark, storage.join(self.root, "_commits", kind))
        return sorted(int(n) for n in names if n.isdigit())

    def _delta_path(self, batch_id: int) -> str:
        return storage.join(self.root, "delta", f"batch={batch_id}")

    def _snapshot_path(self, batch_id: int) -> str:
        return storage.join(self.root, "snapshot", f"v={batch_id}")

    def current(self) -> DataFrame:
        """The table as of the newest committed batch."""
        names = [f.name for f in self.schema.fields]
        snapshots = self._markers("snapshot")
        base_version = snapshots[-1] if snapshots else -1
        batches = [b for b in self._markers("delta") if b > base_version]
        parts = []
        if snapshots:
            parts.append(self.spark.read.schema(self.schema).parquet(self._snapshot_path(base_version))
                         .withColumn("_batch", F.lit(base_version)))
        for b in batches:
            parts.append(self.spark.read.schema(self.schema).parquet(self._delta_path(b))
                         .withColumn("_batch", F.lit(b)))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if len(parts) == 1:
            return rows.select(*names)
        values = [n for n in names if n not in self.keys]
        newest = F.max_by(F.struct(*values), F.col("_batch")).alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in values])

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Record the rows of the keys changed by micro-batch `batch_id`."""
        updates.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self._delta_path(batch_id))
        storage.touch(self.spark, storage.join(self.root, "_commits", "delta", str(batch_id)))
        deltas = self._markers("delta")
        snapshots = self._markers("snapshot")
        since = [b for b in deltas if b > (snapshots[-1] if snapshots else -1)]
        if len(since) >= self.compact_every:
            self.current().write.mode("overwrite").parquet(self._snapshot_path(batch_id))
            storage.touch(self.spark, storage.join(self.root, "_commits", "snapshot", str(batch_id)))


class OnceTable:
    def __init__(self, spark: SparkSession, root: str, id_col: str, time_col: str, schema: T.StructType,
                 split_by: Sequence[str] = ()):
        """Rows with equal ids must have equal times. Columns in `split_by` get folders of their own."""
        self.spark = spark
        self.root = root
        self.id_col = id_col
        self.time_col = time_col
        self.schema = schema
        self.split_by = list(split_by)

    def rows(self) -> DataFrame:
        """All rows so far."""
        if not storage.exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root).select(*self.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch whose ids are new. A batch that runs again replaces its own rows."""
        spark = batch.sparkSession
        rows = batch.withColumn("day", F.to_date(self.time_col))
        # the calendar days of one batch: a short list
        days = [r.day for r in rows.select("day").distinct().collect()]
        folders = [f for f in (storage.join(self.root, f"day={d}") for d in days) if storage.exists(spark, f)]
        new = rows.dropDuplicates([self.id_col])
        if folders:
            ids = T.StructType([self.schema[self.id_col], T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
            known = spark.read.schema(ids).option("basePath", self.root).parquet(*folders).where(F.col("batch") < batch_id)
            new = new.join(known, ["day", self.id_col], "left_anti")
        (new.select(*self.schema.names, "day", F.lit(batch_id).alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch", *self.split_by).parquet(self.root))
