"""Keyed tables kept current by merging batches, exactly once.

A `KeyedStore` is a folder with

* `delta/batch=<name>/` - each merged batch's per-key partial results;
* `snapshot/v=<version>/` - the table combined from all batches up to a
  version, written every `compact_every` merges;
* `ledger/<part>=<value>/batch=<name>/` - the ids of the rows each batch
  merged, by a coarse column (a date) first, so checking a new batch against
  the ledger lists and reads only the dates it has rows of;
* `_commits/<version>-<name>` and `_snapshots/<version>` - empty markers; a
  batch or snapshot counts only once its marker exists.

Merging a batch: drop rows whose id is already in a committed ledger entry,
aggregate the rest by key into a delta, write the delta and the ledger entry,
then the marker. The cost of a merge is the size of its batch, not of the
table. Several batches, such as the days of a first load, are merged in one pass:
each gets the same delta, ledger entry and marker as if merged by itself, in order. Reading combines the newest committed snapshot with the committed
deltas after it. A crash before the marker leaves the batch unmerged and the
rerun rewrites its folders; a batch whose marker exists is skipped, so merging
it again changes nothing. A table whose partial results may take a row twice
(a maximum, say) needs no ledger. Everything read back comes from files, so lineage
never grows with the number of batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold import storage


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, id_col: str | None, id_part_col: str | None,
                 aggregate: Callable[..., DataFrame],
                 combine: Callable[[DataFrame], DataFrame], compact_every: int = 8):
        """`aggregate` turns new rows into per-key partial results; `combine`
        re-aggregates any union of partial results (it must be associative). Without
        `id_col` no ledger is kept: taking a row twice must not change the results.
        To merge several batches at once, `aggregate` must take the names of further
        columns to group by."""
        self.spark = spark
        self.root = root
        self.id_col = id_col
        self.id_part_col = id_part_col
        self.aggregate = aggregate
        self.combine = combine
        self.compact_every = compact_every

    # --- commits ---------------------------------------------------------------------
    def _commits(self) -> list[tuple[int, str]]:
        entries = []
        for name in storage.child_names(self.spark, storage.join(self.root, "_commits")):
            version, _, batch = name.partition("-")
            if version.isdigit():
                entries.append((int(version), batch))
        return sorted(entries)

    def _snapshots(self) -> list[int]:
        names = storage.child_names(self.spark, storage.join(self.root, "_snapshots"))
        return sorted(int(n) for n in names if n.isdigit())

    def merged_batches(self) -> list[str]:
        return [batch for _, batch in self._commits()]

    def _delta_path(self, batch: str) -> str:
        return storage.join(self.root, "delta", f"batch={batch}")

    def _snapshot_path(self, version: int) -> str:
        return storage.join(self.root, "snapshot", f"v={version:010d}")

    def current(self) -> DataFrame | None:
        """The table combined from every committed batch; None before the first."""
        commits = self._commits()
        if not commits:
            return None
        snapshots = self._snapshots()
        base = snapshots[-1] if snapshots else 0
        paths = [self._snapshot_path(base)] if snapshots else []
        paths += [self._delta_path(b) for v, b in commits if v > base]
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self.combine(rows)

    def _ledger(self, batches: Sequence[str], parts: Sequence, schema: T.StructType) -> DataFrame | None:
        """Committed ledger ids of the given partitions, the only ones the batch can collide with."""
        root = storage.join(self.root, "ledger")
        named = set(storage.child_names(self.spark, root)) if batches else set()
        folders = [storage.join(root, f) for f in (f"{self.id_part_col}={p}" for p in parts) if f in named]
        if None in parts:
            folders += [storage.join(root, f) for f in named if f.endswith("=__HIVE_DEFAULT_PARTITION__")]
        if not folders:
            return None
        stored = T.StructType([schema[self.id_col], schema[self.id_part_col], T.StructField("batch", T.StringType())])
        ledger = self.spark.read.schema(stored).option("basePath", root).parquet(*folders)
        return ledger.where(F.col("batch").isin(list(batches))).select(self.id_part_col, self.id_col)

    # --- merging ---------------------------------------------------------------------
    def merge(self, batch: str | Sequence[str], rows: DataFrame) -> bool:
        """Merge one batch, or several that column `batch` of `rows` tells apart, in the order of their names.

        Batches that were merged before are left out; returns False when none is left."""
        commits = self._commits()
        merged = [b for _, b in commits]
        new = sorted({batch} if isinstance(batch, str) else set(batch))
        new = [b for b in new if b not in merged]
        if not new:
            return False
        if not isinstance(batch, str):
            if not all(re.fullmatch(r"[\w.-]+", b) for b in new):
                raise ValueError("names of batches that are merged together may have letters, digits, '_', '.' and '-' only")
            rows = rows.where(F.col("batch").isin(new))
        if self.id_col is None:
            self._write_deltas(new, rows)
        else:
            self._merge_new(new, rows, merged)
        version = commits[-1][0] if commits else 0
        for name in new:
            version += 1
            storage.touch(self.spark, storage.join(self.root, "_commits", f"{version:010d}-{name}"))
        snapshots = self._snapshots()
        if version - (snapshots[-1] if snapshots else 0) >= self.compact_every:
            self.current().write.mode("overwrite").parquet(self._snapshot_path(version))
            storage.touch(self.spark, storage.join(self.root, "_snapshots", str(version)))
        return True

    def _write_deltas(self, batches: Sequence[str], rows: DataFrame) -> None:
        def write_empty(exists: bool) -> None:
            for b in batches:
                if storage.exists(self.spark, self._delta_path(b)) == exists:
                    self.aggregate(rows.limit(0)).write.mode("overwrite").parquet(self._delta_path(b))

        if len(batches) == 1:
            self.aggregate(rows).write.mode("overwrite").parquet(self._delta_path(batches[0]))
            return
        write_empty(exists=True)  # what a merge left that crashed before its markers
        (self.aggregate(rows, "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(storage.join(self.root, "delta")))
        write_empty(exists=False)  # batches without new rows

    def _merge_new(self, batches: Sequence[str], rows: DataFrame, merged: Sequence[str]) -> None:
        """Write the deltas and the ledger entries of the rows that no batch has merged."""
        if len(batches) == 1:
            name = F.lit(batches[0])
            batch_rows = rows.dropDuplicates([self.id_col]).persist(StorageLevel.MEMORY_AND_DISK)
        else:
            name = F.col("batch")
            # an id counts for the first batch that has it; many batches may be large, so memory is left to the tasks
            place = F.row_number().over(Window.partitionBy(self.id_col).orderBy("batch"))
            batch_rows = rows.withColumn("_place", place).where("_place = 1").drop("_place").persist(StorageLevel.DISK_ONLY)
        try:
            fresh = batch_rows
            if merged:
                # the distinct partition values (dates) of the rows: a short list
                parts = [r[0] for r in batch_rows.select(self.id_part_col).distinct().collect()]
                ledger = self._ledger(merged, parts, batch_rows.schema)
                if ledger is not None:
                    # without the hint Spark would gather the ids in its driver, for every batch anew
                    fresh = batch_rows.join(ledger.hint("merge"), [self.id_part_col, self.id_col], "left_anti")
            self._write_deltas(batches, fresh)
            # a batch that is merged again after a crash replaces its own folders only
            (fresh.select(self.id_part_col, self.id_col, name.alias("batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.id_part_col, "batch").parquet(storage.join(self.root, "ledger")))
        finally:
            batch_rows.unpersist()
