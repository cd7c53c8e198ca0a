"""User functions in plain Python: a keyed flat-map and a keyed reduce.

These are the slow path, for logic no Column expression can state. Both run
in Arrow batches (`mapInArrow`), so values cross into Python as exact Python
objects (64-bit integers stay integers, NULL is None) without a per-row
serializer.

`python_reduce` combines map-side: each task folds its rows into partial
values per key (flushing every 100,000 keys), the partials are
hash-partitioned by key and sorted, and a second pass folds each run of equal
keys. A key holding a third of all rows therefore sends only one partial per
task through the shuffle, and no pass holds more than a bounded number of
keys in Python. As with any reducer without a seed or
an order, the function must be associative and commutative for the answer to
be independent of partitioning; NULL values are skipped.
"""

from __future__ import annotations

import itertools
import sys

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T


def _ship_by_value(*functions: Callable[..., Any]) -> None:
    """Send this module, and the modules of package-defined user functions, to
    the Python workers by value, so workers need not have the package installed."""
    modules = {sys.modules[__name__]}
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
            modules.add(module)
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return to_arrow_schema(schema)


def python_flat_map(df: DataFrame, fn: Callable[..., Iterable[Sequence[Any]] | None],
                    columns: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Call `fn(*row)` on the given columns of every row; it returns zero or
    more output tuples matching `schema` (closures are allowed)."""
    _ship_by_value(fn)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = _arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]
    cols = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [batch.column(c).to_pylist() for c in cols]
            emitted: list[Sequence[Any]] = []
            for row in zip(*inputs):
                produced = fn(*row)
                if produced:
                    emitted.extend(produced)
            columns_out = list(zip(*emitted)) if emitted else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(columns_out)],
                schema=arrow_schema)

    return df.select(*cols).mapInArrow(run, out_schema)


# Map-side partial results are flushed once a task holds this many keys, so a
# task's memory does not grow with the number of distinct keys it sees.
MAP_SIDE_KEYS = 100_000
OUTPUT_ROWS = 10_000


def _fold_partition(keys: Sequence[str], value: str, fn: Callable[[Any, Any], Any],
                    arrow_schema: pa.Schema, sorted_runs: bool = False
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold values per key inside one partition.

    Without `sorted_runs`, partial results are kept per key and flushed every
    MAP_SIDE_KEYS keys (a key may then be emitted more than once, which the
    final pass merges). With `sorted_runs`, the partition is sorted by key, so
    each run of equal keys is folded and emitted as soon as the key changes.
    """
    value_type = arrow_schema.field(len(keys)).type
    is_struct = pa.types.is_struct(value_type)
    names = [value_type.field(i).name for i in range(value_type.num_fields)] if is_struct else []

    def emit(items: list[tuple[tuple, Any]]) -> pa.RecordBatch:
        arrays = [pa.array([k[i] for k, _ in items], type=arrow_schema.field(i).type)
                  for i in range(len(keys))]
        values = [dict(zip(names, v)) for _, v in items] if is_struct else [v for _, v in items]
        arrays.append(pa.array(values, type=value_type))
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def values_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Any]]:
        for batch in batches:
            key_lists = [batch.column(k).to_pylist() for k in keys]
            own_keys = zip(*key_lists) if keys else itertools.repeat(())
            for key, v in zip(own_keys, batch.column(value).to_pylist()):
                if v is not None:
                    yield key, (tuple(v.values()) if is_struct else v)

    def run_unsorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, Any] = {}
        for key, v in values_of(batches):
            acc[key] = fn(acc[key], v) if key in acc else v
            if len(acc) >= MAP_SIDE_KEYS:
                yield emit(list(acc.items()))
                acc = {}
        if acc:
            yield emit(list(acc.items()))

    def run_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[tuple, Any]] = []
        current: tuple | None = None
        folded: Any = None
        for key, v in values_of(batches):
            if current is not None and key == current:
                folded = fn(folded, v)
                continue
            if current is not None:
                done.append((current, folded))
                if len(done) >= OUTPUT_ROWS:
                    yield emit(done)
                    done = []
            current, folded = key, v
        if current is not None:
            done.append((current, folded))
        if done:
            yield emit(done)

    return run_sorted if sorted_runs else run_unsorted


def python_reduce(df: DataFrame, keys: Sequence[str], value: str,
                  fn: Callable[[Any, Any], Any], result: str = "result",
                  result_type: T.DataType | None = None) -> DataFrame:
    """Reduce each key's non-NULL values with a binary Python function.

    Struct values reach the function as tuples, and it returns tuples.

    Keys with no non-NULL value give no row. `result_type` defaults to the
    value's type.
    """
    _ship_by_value(fn)
    fields = {f.name: f for f in df.schema.fields}
    rtype = result_type or fields[value].dataType
    partial_schema = T.StructType([*(fields[k] for k in keys), T.StructField(value, rtype)])
    final_schema = T.StructType([*(fields[k] for k in keys), T.StructField(result, rtype)])
    partial = df.select(*keys, value).mapInArrow(
        _fold_partition(keys, value, fn, _arrow_schema(partial_schema)), partial_schema)
    # each key's partials meet in one partition, sorted so they arrive as one run
    routed = partial.repartition(*keys).sortWithinPartitions(*keys) if keys else partial.repartition(1)
    return routed.mapInArrow(
        _fold_partition(keys, value, fn, _arrow_schema(final_schema), sorted_runs=True), final_schema)
