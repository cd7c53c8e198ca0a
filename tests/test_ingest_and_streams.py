"""Writes, reruns and restarts: saved results, quarantines, daily merges that
are no-ops when repeated, and streams that resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same, duck, rows_of_spark
from keyfold.operators import order
from keyfold.plans import ingest, numbers, pairs, streams
from keyfold.sinks.versioned import KeyedStore
from keyfold.sources.tables import KV_PAIRS, SchemaMismatch, read_path
from keyfold.streaming import jobs
from keyfold.streaming.jobs import StreamRun
from keyfold.streaming.tables import KeyUpsertTable, OnceTable


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="keyfold-run-")


def test_result_write_overwrite_and_append(spark, odd_dir):
    target = os.path.join(_scratch(), "result")
    once = ingest.result_table_write(spark, odd_dir, "overwrite", target)
    base = rows_of_spark(once)
    ingest.result_table_write(spark, odd_dir, "append", target)
    twice = ingest.result_table_write(spark, odd_dir, "append", target)
    assert rows_of_spark(twice) == sorted(base * 3)
    again = ingest.result_table_write(spark, odd_dir, "overwrite", target)
    assert rows_of_spark(again) == base
    assert dict(again.dtypes) == {"producer": "string", "n_rows": "bigint"}


def test_ingest_rerun_replaces_and_quarantines(spark, odd_dir):
    out = _scratch()
    first = rows_of_spark(ingest.kv_pairs_ingest(spark, odd_dir, out))
    second = rows_of_spark(ingest.kv_pairs_ingest(spark, odd_dir, out))
    assert first == second
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    raw = pairs.kv_pairs(spark, odd_dir)
    bad = raw.where("k IS NULL OR (v IS NULL AND txt IS NULL)").select("pair_id").distinct().count()
    assert quarantine.count() == bad == quarantine.select("pair_id").distinct().count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"null_key", "no_value"}


def test_numbers_quarantine_holds_the_invalid_rows(spark, odd_dir):
    out = _scratch()
    flagged = numbers.numbers_ingest_validate(spark, odd_dir, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == flagged.where("NOT valid").count() > 0


def test_declared_schema_mismatch_fails(spark):
    folder = os.path.join(_scratch(), "numbers.parquet")
    # made-up rows whose n is text instead of an integer
    spark.createDataFrame([(1, "12", "x")], "num_id bigint, n string, src string").write.parquet(folder)
    schema = T.StructType([T.StructField("num_id", T.LongType()), T.StructField("n", T.LongType())])
    with pytest.raises(SchemaMismatch):
        read_path(spark, folder, schema)


def test_daily_merge_twice_changes_nothing(spark, odd_dir):
    out = _scratch()
    kv = pairs.kv_pairs(spark, odd_dir)
    store = ingest.key_totals_store(spark, out)
    days = sorted({r.d for r in kv.select(F.to_date("arrived_at").alias("d")).distinct().collect()})
    for day in days[:3]:
        assert ingest.merge_key_totals(store, kv.where(F.to_date("arrived_at") == F.lit(day)), day.isoformat())
    before = rows_of_spark(store.current())
    assert not ingest.merge_key_totals(store, kv.where(F.to_date("arrived_at") == F.lit(days[1])),
                                       days[1].isoformat())
    assert rows_of_spark(store.current()) == before
    # the same rows under a new batch name are all known already
    assert ingest.merge_key_totals(store, kv.where(F.to_date("arrived_at") == F.lit(days[0])), "again")
    assert rows_of_spark(store.current()) == before


def test_key_totals_upsert_matches_batch(spark, odd_dir):
    assert_same(ingest.key_totals_upsert(spark, odd_dir, _scratch()), duck(odd_dir), ingest.KEY_TOTALS_UPSERT_SQL)


def test_ids_of_merged_batches_are_not_sent_to_every_task(spark):
    plans = []

    def count(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows.groupBy("k").agg(F.count("*").alias("n"))

    store = KeyedStore(spark, _scratch(), "id", "day", count, lambda both: both.groupBy("k").agg(F.sum("n").alias("n")))
    rows = spark.range(20).select("id", F.lit("2024-01-01").cast("date").alias("day"), (F.col("id") % 2).alias("k"))
    store.merge("first", rows.where("id < 12"))
    store.merge("second", rows.where("id > 5"))
    assert sorted(map(tuple, store.current().collect())) == [(0, 10), (1, 10)]
    assert "Join" in plans[1] and "Broadcast" not in plans[1]


def _split_feed(spark, data_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into `parts` files in stored order, as a feed delivering it in pieces."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    staging = _scratch()
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return _scratch(), files


def _deliver(files: list[str], folder: str) -> None:
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


STREAM_CASES = [
    ("kv_pairs", jobs.stream_kv_sum_by_key, "STREAM_KV_SUM_BY_KEY_SQL"),
    ("kv_pairs", jobs.stream_kv_windowed_counts, "STREAM_KV_WINDOWED_COUNTS_SQL"),
    ("kv_pairs", jobs.stream_kv_dedupe, "STREAM_KV_DEDUPE_SQL"),
    ("kv_pairs", jobs.stream_first_by_key, "STREAM_FIRST_BY_KEY_SQL"),
    ("kv_pairs", jobs.stream_kv_mark_collisions, "STREAM_KV_MARK_COLLISIONS_SQL"),
    ("kv_pairs", jobs.stream_late_row_quarantine, "STREAM_LATE_ROW_QUARANTINE_SQL"),
    ("text_lines", jobs.stream_word_count, "STREAM_WORD_COUNT_SQL"),
    ("numbers", jobs.stream_number_digit_frequency, "STREAM_NUMBER_DIGIT_FREQUENCY_SQL"),
]


@pytest.mark.parametrize("table, job, sql_name", STREAM_CASES, ids=[c[1].__name__ for c in STREAM_CASES])
def test_stream_resumes_after_a_stop(spark, small_dir, table, job, sql_name):
    source, files = _split_feed(spark, small_dir, table, 4)
    run = StreamRun(_scratch(), max_files_per_trigger=1)
    _deliver(files[:2], source)
    job(spark, source, run)
    _deliver(files[2:], source)
    result = job(spark, source, run)
    assert_same(result, duck(small_dir), getattr(streams, sql_name))


def test_upsert_table_keeps_newest_row_per_key_across_compactions(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = KeyUpsertTable(spark, os.path.join(_scratch(), "t"), ["k"], schema, compact_every=2)
    # made-up running counts per key, NULL key included
    batches = [[("a", 1), (None, 1)], [("b", 1)], [("a", 2)], [], [("b", 5), (None, 3)], [("c", 1)]]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), batch_id)
        expected.update(dict(rows))
        assert {r.k: r.n for r in table.current().collect()} == expected
    # a batch run again after a failure carries the same rows
    table.apply(spark.createDataFrame(batches[4], schema), 4)
    assert {r.k: r.n for r in table.current().collect()} == expected


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_kv_sum_by_key, streams.STREAM_KV_SUM_BY_KEY_SQL),
    (jobs.stream_kv_mark_collisions, streams.STREAM_KV_MARK_COLLISIONS_SQL),
    (jobs.stream_kv_windowed_counts, streams.STREAM_KV_WINDOWED_COUNTS_SQL),
    (jobs.stream_kv_dedupe, streams.STREAM_KV_DEDUPE_SQL),
    (jobs.stream_late_row_quarantine, streams.STREAM_LATE_ROW_QUARANTINE_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_streams_lose_nothing_of_a_feed_out_of_order(spark, odd_dir, job, sql):
    feed, run = os.path.join(_scratch(), "feed"), StreamRun(_scratch(), max_files_per_trigger=1)
    rows = pairs.kv_pairs(spark, odd_dir)
    part = F.pmod(F.xxhash64("k"), F.lit(4))  # the same hours in every file
    for i in (3, 0):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(feed)
    job(spark, feed, run)
    for i in (2, 1):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(feed)
    # rows without a key hash like any other
    assert_same(job(spark, feed, run), duck(odd_dir), sql)


def test_stream_keeps_pairs_of_any_age_once(spark):
    # made-up pairs: the second file holds a replay of the first, and a pair from months before, twice
    columns = "pair_id bigint, k string, v bigint, txt string, emitted_at timestamp_ntz, arrived_at timestamp_ntz, producer string"
    now, old = dt.datetime(2026, 3, 2, 12), dt.datetime(2025, 11, 1)
    first, late = (1, "a", 5, None, now, now, "p"), (2, None, None, "x", old, now, "p")
    feed, kept, sums = os.path.join(_scratch(), "feed"), StreamRun(_scratch()), StreamRun(_scratch())
    for rows in ([first], [first, late, late], [late]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(feed)
        result, totals = jobs.stream_kv_dedupe(spark, feed, kept), jobs.stream_kv_sum_by_key(spark, feed, sums)
    assert sorted(map(tuple, result.collect())) == [first, late]
    assert {tuple(r) for r in totals.collect()} == {("a", 1, 5), (None, 1, 0)}


def test_once_table_replaces_a_batch_that_runs_again(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampNTZType())])
    table, day = OnceTable(spark, os.path.join(_scratch(), "t"), "id", "at", schema), dt.datetime(2026, 3, 2)
    assert table.rows().isEmpty()
    for batch_id, ids in ((0, [1, 2]), (1, [2, 3]), (1, [2, 3]), (2, []), (3, [1])):
        table.apply(spark.createDataFrame([(i, day) for i in ids], schema), batch_id)
    assert sorted(r.id for r in table.rows().collect()) == [1, 2, 3]


def test_store_takes_an_empty_first_batch(spark, odd_dir):
    rows = pairs.kv_pairs(spark, odd_dir)
    store = ingest.key_totals_store(spark, _scratch())
    assert ingest.merge_key_totals(store, rows.limit(0), "a") and ingest.merge_key_totals(store, rows, "b")
    assert not ingest.merge_key_totals(store, rows, "b")
    assert_same(store.current().select("k", "n_pairs", "v_sum", "last_emitted_at"), duck(odd_dir), ingest.KEY_TOTALS_UPSERT_SQL)


def _pairs_of_three_days(spark, folder) -> str:
    # made-up pairs: one comes again on a later day, one day brings nothing but that, keys and values may be missing
    first, second, third = (dt.datetime(2026, 3, d, 12) for d in (2, 3, 4))
    rows = [(1, "a", 5, "x", first, first, "p"), (1, "a", 5, "x", first, first, "p"), (2, None, 7, None, first, first, "p"),
            (1, "a", 5, "x", first, second, "p"), (3, "a", None, "y", first, third, "p"), (4, "b", 2**62, "", second, third, "p")]
    spark.createDataFrame(rows, KV_PAIRS).write.parquet(os.path.join(folder, "kv_pairs.parquet"))
    return folder


def test_days_merged_together_are_stored_like_days_merged_alone(spark):
    data, out, alone = _pairs_of_three_days(spark, _scratch()), _scratch(), _scratch()
    kv, days = pairs.kv_pairs(spark, data), ["2026-03-02", "2026-03-03", "2026-03-04"]
    want = rows_of_spark(ingest.key_totals_upsert(spark, data, out))
    store = ingest.key_totals_store(spark, alone)
    for day in days:
        assert ingest.merge_key_totals(store, kv.where(F.to_date("arrived_at") == F.lit(day)), day)
    assert rows_of_spark(store.current()) == want and len(want) == 3
    assert ingest.key_totals_store(spark, out).merged_batches() == days
    for part in [*(f"delta/batch={day}" for day in days), "ledger"]:
        together, apart = (spark.read.parquet(os.path.join(root, part)) for root in (out, alone))
        assert rows_of_spark(together.select(*sorted(together.columns))) == rows_of_spark(apart.select(*sorted(apart.columns)))
    # one day was merged before; a rerun merges the others, and a further one nothing
    partly = _scratch()
    ingest.merge_key_totals(ingest.key_totals_store(spark, partly), kv.where(F.to_date("arrived_at") == F.lit(days[1])), days[1])
    for _ in range(2):
        assert rows_of_spark(ingest.key_totals_upsert(spark, data, partly)) == want


def test_days_are_merged_in_one_pass(spark, monkeypatch):
    passes = []
    merge_new = KeyedStore._merge_new
    monkeypatch.setattr(KeyedStore, "_merge_new", lambda self, batches, *rest: (passes.append(batches), merge_new(self, batches, *rest)))
    ingest.key_totals_upsert(spark, _pairs_of_three_days(spark, _scratch()), _scratch())
    assert passes == [["2026-03-02", "2026-03-03", "2026-03-04"]]


def test_merge_after_a_crash_drops_what_was_left(spark):
    data, out = _pairs_of_three_days(spark, _scratch()), _scratch()
    want = rows_of_spark(ingest.key_totals_upsert(spark, data, _scratch()))
    # the second day has no new rows, so nothing else would replace this delta, which has no marker
    left = "select 'a' k, 9L n_pairs, cast(9 as decimal(38,0)) v_sum, timestamp_ntz '2026-03-03 00:00:00' last_emitted_at"
    spark.sql(left).write.parquet(os.path.join(out, "delta", "batch=2026-03-03"))
    assert rows_of_spark(ingest.key_totals_upsert(spark, data, out)) == want


def test_history_reads_the_days_once_and_sorts_stored_rows(spark, monkeypatch):
    passes, sorted_inputs = [], []
    write, place = KeyedStore._write_deltas, order.with_sorted_positions
    monkeypatch.setattr(KeyedStore, "_write_deltas", lambda self, batches, rows: (passes.append(batches), write(self, batches, rows)))
    monkeypatch.setattr(order, "with_sorted_positions", lambda df, *rest: (sorted_inputs.append(df.storageLevel.useDisk), place(df, *rest))[1])
    data, out = _pairs_of_three_days(spark, _scratch()), _scratch()
    first, second = dt.datetime(2026, 3, 2, 12), dt.datetime(2026, 3, 3, 12)
    want = sorted([("a", 5, first, None), (None, 7, first, None), ("b", 2**62, second, None)], key=str)
    for _ in range(2):  # a rerun merges nothing
        assert sorted(map(tuple, ingest.key_value_history(spark, data, out).collect()), key=str) == want
    assert passes == [["2026-03-02", "2026-03-03", "2026-03-04"]]
    assert sorted_inputs[:2] == [False, True]  # the second sort's input comes from a join
