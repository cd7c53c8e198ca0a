"""Streaming jobs over the pair feed, the numbers and the text lines.

Every job reads its source as a stream with a declared schema, keeps its
progress and state in a checkpoint folder, and writes its results to tables
under an output folder. Run with the same folders again and it resumes from
its checkpoint: already processed files are not read again, and a micro-batch
that was cut short is replayed with the same rows and the same state.

Replays in the pair feed are identical copies of a row, so they share
`emitted_at`. Jobs that count each emission once keep the ids they have seen in
files by day of emission, and compare a micro-batch with the days of its own rows
only. No state grows with the feed, and pairs count however late they come.

`trigger_once=True` (the default) processes everything available and stops,
which is how a finite table is consumed; pass False to keep a query running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold import storage
from keyfold.functions.numbers import DIGITS, digit_counts
from keyfold.functions.text import hour_start, word_tokens
from keyfold.operators.aggregate import EXACT, exact_sum
from keyfold.sinks.versioned import KeyedStore
from keyfold.sources.tables import KV_PAIRS, NUMBERS, TEXT_LINES
from keyfold.streaming.feed import lateness_micros, read_stream
from keyfold.streaming.tables import KeyUpsertTable, OnceTable

LATE_AFTER_MICROS = 2 * 3600 * 1_000_000


@dataclass
class StreamRun:
    """Where a streaming job keeps its results and its checkpoint."""
    out_dir: str
    max_files_per_trigger: int | None = None
    trigger_once: bool = True

    @property
    def checkpoint(self) -> str:
        return storage.join(self.out_dir, "_checkpoint")

    def path(self, name: str) -> str:
        return storage.join(self.out_dir, name)


def _finish(query: StreamingQuery, run: StreamRun) -> None:
    if run.trigger_once:
        query.awaitTermination()


def _trigger(writer, run: StreamRun):
    return writer.trigger(availableNow=True) if run.trigger_once else writer


def _each_batch(rows: DataFrame, run: StreamRun, apply: Callable[[DataFrame, int], object]) -> None:
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: apply(batch, batch_id)).option("checkpointLocation", run.checkpoint)
    _finish(_trigger(writer, run).start(), run)


def _merge_pairs(spark: SparkSession, source: str, run: StreamRun, aggregate: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame], columns: Sequence[Column | str] = ("k", "v", "txt"),
                 where: Column | str = "true") -> DataFrame:
    """Per-key results over the streamed feed, each pair_id once, merged batch by batch."""
    def store(session: SparkSession) -> KeyedStore:
        return KeyedStore(session, run.path("table"), "pair_id", "emitted_date", aggregate, combine)

    pairs = read_stream(spark, source, KV_PAIRS, run.max_files_per_trigger).where(where).select(
        "pair_id", *columns, F.to_date("emitted_at").alias("emitted_date"))
    _each_batch(pairs, run, lambda batch, batch_id: store(batch.sparkSession).merge(str(batch_id), batch))
    merged = store(spark).current()
    return aggregate(spark.createDataFrame([], pairs.schema)) if merged is None else merged


def _upsert(updates: DataFrame, run: StreamRun, table: KeyUpsertTable) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: table.apply(df, batch_id))
              .option("checkpointLocation", run.checkpoint))
    query = _trigger(writer, run).start()
    _finish(query, run)
    return query


def stream_kv_sum_by_key(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Running per-key emission counts and exact value sums, replays counted once."""
    return _merge_pairs(
        spark, source, run,
        lambda new: new.groupBy("k").agg(F.count(F.lit(1)).alias("n_pairs"),
                                         F.coalesce(exact_sum("v"), F.lit(0).cast(EXACT)).alias("v_sum")),
        lambda both: both.groupBy("k").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("v_sum").cast(EXACT).alias("v_sum")))


def stream_kv_mark_collisions(spark: SparkSession, source: str, run: StreamRun,
                              marker: str = "hello") -> DataFrame:
    """Per key its only text, or the marker once a second emission arrives."""
    per_key = _merge_pairs(
        spark, source, run,
        lambda new: new.groupBy("k").agg(F.count(F.lit(1)).alias("n_pairs"), F.max("txt").alias("one")),
        lambda both: both.groupBy("k").agg(F.sum("n_pairs").alias("n_pairs"), F.max("one").alias("one")))
    return per_key.select("k", "n_pairs", F.when(F.col("n_pairs") == 1, F.col("one")).otherwise(F.lit(marker)).alias("value"))


FIRST_BY_KEY = T.StructType([T.StructField("k", T.StringType()), T.StructField("pair_id", T.LongType()),
                             T.StructField("txt", T.StringType())])


def stream_first_by_key(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Per key, the text of its earliest emitted pair, corrected when an earlier pair arrives late."""
    s = read_stream(spark, source, KV_PAIRS, run.max_files_per_trigger)
    first = s.groupBy("k").agg(F.min_by(F.struct("pair_id", "txt"), F.struct("emitted_at", "pair_id")).alias("f"))
    table = KeyUpsertTable(spark, run.path("table"), ["k"], FIRST_BY_KEY)
    _upsert(first.select("k", "f.pair_id", "f.txt"), run, table)
    return table.current()


WORD_COUNTS = T.StructType([T.StructField("token", T.StringType()), T.StructField("freq", T.LongType())])


def stream_word_count(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Running token counts over text lines."""
    s = read_stream(spark, source, TEXT_LINES, run.max_files_per_trigger)
    counts = (s.select(F.explode(word_tokens("text")).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    table = KeyUpsertTable(spark, run.path("table"), ["token"], WORD_COUNTS)
    _upsert(counts, run, table)
    return table.current()


DIGIT_COUNTS = T.StructType([T.StructField("digit", T.StringType()), T.StructField("freq", T.LongType())])


def stream_number_digit_frequency(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Running digit frequencies of the numbers: ten running sums, one state row."""
    s = read_stream(spark, source, NUMBERS, run.max_files_per_trigger)
    sums = s.where(F.col("n").isNotNull()).agg(
        *[F.sum(c).alias(f"d{d}") for d, c in zip(DIGITS, digit_counts("n"))])
    cells = F.array(*[F.struct(F.lit(d).alias("digit"), F.col(f"d{d}").cast("bigint").alias("freq"))
                      for d in DIGITS])
    rows = sums.select(F.inline(cells)).where(F.col("freq") > 0)
    table = KeyUpsertTable(spark, run.path("table"), ["digit"], DIGIT_COUNTS)
    _upsert(rows, run, table)
    return table.current()


def stream_kv_dedupe(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """The feed with every emission exactly once, appended to a Parquet table."""
    table = OnceTable(spark, run.path("table"), "pair_id", "emitted_at", KV_PAIRS)
    _each_batch(read_stream(spark, source, KV_PAIRS, run.max_files_per_trigger), run, table.apply)
    return table.rows()


ROUTED = T.StructType([T.StructField("pair_id", T.LongType()), T.StructField("k", T.StringType()),
                       T.StructField("v", T.LongType()), T.StructField("txt", T.StringType()),
                       T.StructField("emitted_at", T.TimestampNTZType()), T.StructField("arrived_at", T.TimestampNTZType()),
                       T.StructField("producer", T.StringType()), T.StructField("lateness_s", T.LongType()),
                       T.StructField("late", T.BooleanType())])


def stream_late_row_quarantine(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Route pairs arriving more than two hours after emission to a side table and
    pass on-time pairs onward; each emission once."""
    # both are folders of one table, so that each batch is written once
    table = OnceTable(spark, run.path("pairs"), "pair_id", "emitted_at", ROUTED, split_by=["late"])
    routed = read_stream(spark, source, KV_PAIRS, run.max_files_per_trigger).withColumns({
        "lateness_s": F.timestamp_diff("SECOND", F.col("emitted_at"), F.col("arrived_at")),
        "late": lateness_micros("emitted_at", "arrived_at") > LATE_AFTER_MICROS})
    _each_batch(routed, run, table.apply)
    return table.rows().where("late").select("pair_id", "k", "emitted_at", "arrived_at", "lateness_s")


def stream_kv_windowed_counts(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Emissions per key in tumbling hours of emission time, late pairs left out.

    A pair is late when it arrives more than two hours after emission, whenever
    it is delivered. Windows stay open: pairs of a later batch correct them.
    """
    return _merge_pairs(
        spark, source, run,
        lambda new: new.groupBy("window_start", "k").agg(F.count(F.lit(1)).alias("n_pairs")),
        lambda both: both.groupBy("window_start", "k").agg(F.sum("n_pairs").alias("n_pairs")),
        columns=[hour_start("emitted_at").alias("window_start"), "k"],
        where=lateness_micros("emitted_at", "arrived_at") <= LATE_AFTER_MICROS)
