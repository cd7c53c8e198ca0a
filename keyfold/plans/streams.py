"""The streaming jobs bound to the tables of a data folder.

Each function streams one table of `data_dir` through its job into a new
output folder (or `out_dir`, to resume an earlier run) and returns the final
result table once everything available has been consumed. The batch jobs that
state the same answers give the DuckDB statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold import storage
from keyfold.plans.lines import WORD_COUNT_SQL
from keyfold.plans.numbers import NUMBER_DIGIT_FREQUENCY_SQL
from keyfold.plans.pairs import KEEP_FIRST_BY_KEY_SQL
from keyfold.sources.tables import table_path
from keyfold.streaming import jobs
from keyfold.streaming.jobs import StreamRun


def _run(spark: SparkSession, name: str, out_dir: str | None) -> StreamRun:
    return StreamRun(out_dir or storage.fresh_folder(spark, name))


def stream_kv_sum_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-key emission counts and exact sums over the streamed feed, replays counted once."""
    return jobs.stream_kv_sum_by_key(spark, table_path(data_dir, "kv_pairs"),
                                     _run(spark, "stream_kv_sum_by_key", out_dir))


STREAM_KV_SUM_BY_KEY_SQL = """
SELECT k, count(*) AS n_pairs, CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS v_sum
FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY k
"""


def stream_kv_mark_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per key its only text, or the marker once a second emission arrives, over the streamed feed."""
    return jobs.stream_kv_mark_collisions(spark, table_path(data_dir, "kv_pairs"),
                                          _run(spark, "stream_kv_mark_collisions", out_dir))


STREAM_KV_MARK_COLLISIONS_SQL = """
SELECT k, count(*) AS n_pairs, CASE WHEN count(*) = 1 THEN max(txt) ELSE 'hello' END AS value
FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY k
"""


def stream_first_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per key the earliest emitted pair's id and text, corrected when an earlier pair arrives late."""
    return jobs.stream_first_by_key(spark, table_path(data_dir, "kv_pairs"),
                                    _run(spark, "stream_first_by_key", out_dir))


STREAM_FIRST_BY_KEY_SQL = KEEP_FIRST_BY_KEY_SQL


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running token counts over the text lines read as a stream."""
    return jobs.stream_word_count(spark, table_path(data_dir, "text_lines"),
                                  _run(spark, "stream_word_count", out_dir))


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def stream_number_digit_frequency(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Running digit frequencies over the numbers read as a stream."""
    return jobs.stream_number_digit_frequency(spark, table_path(data_dir, "numbers"),
                                              _run(spark, "stream_number_digit_frequency", out_dir))


STREAM_NUMBER_DIGIT_FREQUENCY_SQL = NUMBER_DIGIT_FREQUENCY_SQL


def stream_kv_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streamed feed with every emission exactly once."""
    return jobs.stream_kv_dedupe(spark, table_path(data_dir, "kv_pairs"),
                                 _run(spark, "stream_kv_dedupe", out_dir))


STREAM_KV_DEDUPE_SQL = "SELECT DISTINCT * FROM kv_pairs"


def stream_late_row_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs arriving more than two hours after emission, routed to a side table."""
    return jobs.stream_late_row_quarantine(spark, table_path(data_dir, "kv_pairs"),
                                           _run(spark, "stream_late_row_quarantine", out_dir))


STREAM_LATE_ROW_QUARANTINE_SQL = """
SELECT DISTINCT pair_id, k, emitted_at, arrived_at,
       CAST(floor(epoch_us(arrived_at - emitted_at) / 1000000) AS BIGINT) AS lateness_s
FROM kv_pairs WHERE arrived_at - emitted_at > INTERVAL 2 HOUR
"""


def stream_kv_windowed_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emissions per key per hour of emission time, late pairs left out."""
    return jobs.stream_kv_windowed_counts(spark, table_path(data_dir, "kv_pairs"),
                                          _run(spark, "stream_kv_windowed_counts", out_dir))


STREAM_KV_WINDOWED_COUNTS_SQL = """
SELECT date_trunc('hour', emitted_at) AS window_start, k, count(*) AS n_pairs
FROM (SELECT DISTINCT * FROM kv_pairs) WHERE arrived_at - emitted_at <= INTERVAL 2 HOUR GROUP BY ALL
"""

