"""Ingest and keep-current jobs: clean the pair feed, save results, merge daily batches.

* `kv_pairs_ingest` reads the feed with its declared schema, drops replays,
  writes unusable rows (NULL key, or neither value nor text) to a quarantine
  table with a reason, and writes the clean table. Both are replaced on rerun.
  The two outputs are disjoint, so each job shuffles only its own rows.
* `result_table_write` saves a result by overwrite or append and reads it back.
* `key_totals_upsert` and `word_count_upsert` merge each calendar day of newly
  arrived rows into a stored table (see `keyfold.sinks.versioned`).
* `key_value_history` merges the same days into a history of each key's values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import storage
from keyfold.operators import aggregate as A
from keyfold.operators import frequency as Q
from keyfold.operators.order import value_periods
from keyfold.plans.lines import WORD_COUNT_SQL, text_lines, tokens_of
from keyfold.sinks.results import replace_result, save_and_reload, write_result
from keyfold.sinks.versioned import KeyedStore
from keyfold.sources.tables import KV_PAIRS, read_path, read_table

EXACT = A.EXACT


def unusable_reason(df: DataFrame) -> Column:
    return (F.when(F.col("k").isNull(), F.lit("null_key"))
            .when(F.col("v").isNull() & F.col("txt").isNull(), F.lit("no_value")))


def kv_pairs_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean pair table and the quarantine table; return the clean table."""
    raw = read_table(spark, data_dir, "kv_pairs")
    reason = unusable_reason(raw)
    target = out_dir or storage.fresh_folder(spark, "kv_pairs_ingest")
    clean = raw.where(reason.isNull()).dropDuplicates(["pair_id"])
    quarantine = (raw.where(reason.isNotNull()).dropDuplicates(["pair_id"])
                  .withColumn("reason", unusable_reason(raw)))
    write_result(clean, storage.join(target, "clean"), "overwrite")
    write_result(quarantine, storage.join(target, "quarantine"), "overwrite")
    return read_path(spark, storage.join(target, "clean"), KV_PAIRS)


KV_PAIRS_INGEST_SQL = """
SELECT DISTINCT * FROM kv_pairs WHERE k IS NOT NULL AND (v IS NOT NULL OR txt IS NOT NULL)
"""


def result_table_write(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                       out_dir: str | None = None) -> DataFrame:
    """Save rows per producer to a folder by overwrite or append; return what it holds."""
    result = (read_table(spark, data_dir, "kv_pairs")
              .groupBy("producer").agg(F.count(F.lit(1)).alias("n_rows")))
    target = out_dir or storage.fresh_folder(spark, "result_table_write")
    return save_and_reload(result, target, mode)


RESULT_TABLE_WRITE_SQL = "SELECT producer, count(*) AS n_rows FROM kv_pairs GROUP BY producer"


def _days(df: DataFrame, ts: str) -> list[dt.date]:
    # one row per calendar day present: bounded by the span of the feed
    return [r[0] for r in df.select(F.to_date(ts).alias("d")).distinct().orderBy("d").collect()]


def _day_rows(df: DataFrame, ts: str, day: dt.date, last: dt.date | None = None) -> DataFrame:
    """The rows of one day, or of all days up to `last`."""
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit(((last or day) + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    # a range on the raw column, so Parquet row-group statistics can skip data
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def _merge_days(store: KeyedStore, df: DataFrame, ts: str, merge: Callable[..., bool]) -> None:
    """Merge the calendar days of `ts` that the store lacks, in day order, reading their rows once for all days."""
    merged = set(store.merged_batches())
    days = [d for d in _days(df, ts) if d.isoformat() not in merged]
    if days:
        rows = _day_rows(df, ts, days[0], days[-1]).withColumn("batch", F.to_date(ts))
        merge(store, rows, [d.isoformat() for d in days])


def _key_totals_partial(fresh: DataFrame, *by: str) -> DataFrame:
    return fresh.groupBy(*by, "k").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.coalesce(A.exact_sum("v"), F.lit(0).cast(EXACT)).alias("v_sum"),
        F.max("emitted_at").alias("last_emitted_at"))


def _key_totals_combine(both: DataFrame) -> DataFrame:
    return both.groupBy("k").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("v_sum").cast(EXACT).alias("v_sum"),
        F.max("last_emitted_at").alias("last_emitted_at"))


def key_totals_store(spark: SparkSession, root: str) -> KeyedStore:
    """Per-key totals (k, n_pairs, v_sum, last_emitted_at), merged batch by batch."""
    return KeyedStore(spark, root, "pair_id", "emitted_date", _key_totals_partial, _key_totals_combine)


def merge_key_totals(store: KeyedStore, rows: DataFrame, batch: str | Sequence[str]) -> bool:
    """Merge one batch of pairs into the per-key totals, or several that column `batch` tells apart."""
    named = [] if isinstance(batch, str) else ["batch"]
    return store.merge(batch, rows.select("pair_id", "k", "v", "emitted_at", F.to_date("emitted_at").alias("emitted_date"), *named))


def key_totals_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each calendar day of arrived pairs, in day order, into stored per-key totals."""
    kv = read_table(spark, data_dir, "kv_pairs")
    store = key_totals_store(spark, out_dir or storage.fresh_folder(spark, "key_totals"))
    _merge_days(store, kv, "arrived_at", merge_key_totals)
    return store.current().select("k", "n_pairs", "v_sum", "last_emitted_at")


KEY_TOTALS_UPSERT_SQL = """
SELECT k, count(*) AS n_pairs, CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS v_sum,
       max(emitted_at) AS last_emitted_at
FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY k
"""


def _last_of_moment(points: DataFrame, *by: str) -> DataFrame:
    """Of a key's pairs of one moment, the one with the largest pair_id."""
    # of a struct, the maximum is found by sorting, which leaves the rows by batch: writing them needs no further sort
    last = F.max(F.struct("pair_id", "v")).alias("last")
    return points.groupBy(*by, "k", "emitted_at").agg(last).select(*by, "k", "emitted_at", "last.v", "last.pair_id")


def key_values_store(spark: SparkSession, root: str) -> KeyedStore:
    """Which value each key got at which moment, merged batch by batch.

    Every moment is kept, also those that repeat a value: a late pair may split such a period again."""
    return KeyedStore(spark, root, None, None, _last_of_moment, _last_of_moment)


def merge_key_values(store: KeyedStore, rows: DataFrame, batch: str | Sequence[str]) -> bool:
    """Merge one batch of pairs, or several that column `batch` tells apart; those without a value are left out."""
    named = [] if isinstance(batch, str) else ["batch"]
    return store.merge(batch, rows.where("v is not null").select("k", "emitted_at", "v", "pair_id", *named))


def key_value_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each calendar day of arrived pairs, in day order, and store from when to when each key had which value.

    Late pairs split, shorten or join periods. A rerun with the same `out_dir` merges only new days, and replaces the history."""
    kv = read_table(spark, data_dir, "kv_pairs")
    root = out_dir or storage.fresh_folder(spark, "key_value_history")
    store = key_values_store(spark, storage.join(root, "moments"))
    _merge_days(store, kv, "arrived_at", merge_key_values)
    moments = store.current()
    if moments is None:  # a feed without rows
        moments = kv.select("k", "emitted_at", "v")
    return replace_result(value_periods(moments, "k", "v", "emitted_at"), storage.join(root, "history"))


KEY_VALUE_HISTORY_SQL = """
WITH p AS (SELECT k, emitted_at, arg_max(v, pair_id) AS v FROM kv_pairs WHERE v IS NOT NULL GROUP BY k, emitted_at),
c AS (SELECT *, lag(v) OVER (PARTITION BY k ORDER BY emitted_at) AS before FROM p),
s AS (SELECT * FROM c WHERE before IS DISTINCT FROM v)
SELECT k, v, emitted_at AS valid_from, lead(emitted_at) OVER (PARTITION BY k ORDER BY emitted_at) AS valid_to FROM s
"""


def word_count_store(spark: SparkSession, root: str) -> KeyedStore:
    """Token counts (token, freq), merged batch by batch of lines."""
    return KeyedStore(spark, root, "line_id", "added_date",
                      lambda fresh: Q.frequency(tokens_of(fresh), "token"),
                      lambda both: both.groupBy("token").agg(F.sum("freq").alias("freq")))


def merge_word_counts(store: KeyedStore, lines: DataFrame, batch: str) -> bool:
    """Merge one batch of lines into the stored token counts."""
    return store.merge(batch, lines.select("line_id", "text", F.to_date("added_at").alias("added_date")))


def word_count_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each calendar day of added lines, in day order, into stored word counts."""
    lines = text_lines(spark, data_dir)
    store = word_count_store(spark, out_dir or storage.fresh_folder(spark, "word_counts"))
    for day in _days(lines, "added_at"):
        merge_word_counts(store, _day_rows(lines, "added_at", day), day.isoformat())
    return store.current().select("token", "freq")


WORD_COUNT_UPSERT_SQL = WORD_COUNT_SQL
