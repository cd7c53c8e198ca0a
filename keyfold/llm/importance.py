"""Choose documents that resemble a target, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over the target, one over
all text. A document's importance weight is the ratio of its probabilities under
them. Documents are drawn without replacement in proportion to their weights by
adding Gumbel noise to the log weights and taking the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import ship_package, stored
from keyfold.llm.words import hash_words, mix, slices
from keyfold.operators.order import with_sorted_positions

BUCKETS = 10_000
#: The target model is counted over so many documents at most.
TARGET_DOCUMENTS = 20_000


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the text of each. Case counts."""
    words = hash_words(texts, lower=False)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs = text[1:] == text[:-1]
    both = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[pairs]
    return ((np.concatenate([words.hashes, both]) >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64), \
        np.concatenate([text, text[1:][pairs]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for a, b in slices(batch.column("text")):
            found, text = buckets(batch.column("text").slice(a, b - a))
            target = batch.column("target").slice(a, b - a).to_numpy(zero_copy_only=False).astype(bool)
            counts[0] += np.bincount(found, minlength=BUCKETS)
            counts[1] += np.bincount(found[target[text]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])],
                                     names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, target: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """Log ratio of target and raw probability for each bucket; `target` has the ids of example documents."""
    ship_package(docs.sparkSession)
    chosen = target.select(id_column).where(F.col(id_column).isNotNull()).distinct().orderBy(F.xxhash64(id_column)).limit(TARGET_DOCUMENTS)
    marked = docs.select(id_column, F.col(text_column).cast("string").alias("text")).join(
        F.broadcast(chosen.withColumn("_chosen", F.lit(True))), id_column, "left").select("text", F.col("_chosen").isNotNull().alias("target"))
    # one row for each bucket, however much text there is
    rows = marked.mapInArrow(_count, "bucket bigint, raw bigint, target bigint").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas().sort_values("bucket")
    if not len(rows):
        return np.zeros(BUCKETS)
    raw, wanted = rows["raw"].to_numpy(float) + 1, rows["target"].to_numpy(float) + 1
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def resample(docs: DataFrame, target: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text",
             seed: int = 1) -> DataFrame:
    """Draw a share of all documents by importance.

    Returns for each document its id, log_weight, draw (log_weight with noise) and kept. Text without words, or NULL, has the weight 1.
    The noise is a hash of id, text and seed, so runs agree. Equal rows have equal draws; all or some of them may be kept.
    """
    ratios = log_ratios(docs, target, id_column, text_column)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn(
        "noise", F.xxhash64("id", "text", F.lit(seed)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                found, text = buckets(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), batch.column("noise").slice(a, b - a),
                     pa.array(np.bincount(text, ratios[found], b - a).astype(float))], names=["id", "noise", "log_weight"])

    uniform = (F.shiftrightunsigned("noise", 11).cast("double") + 0.5) / float(1 << 53)
    weighed = stored(source.mapInArrow(weigh, f"id {source.schema['id'].dataType.simpleString()}, noise bigint, log_weight double")
                     .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    most = round(share * weighed.count())
    return with_sorted_positions(weighed, [F.col("draw").desc(), F.col("id")], "_place").select(
        F.col("id").alias(id_column), "log_weight", "draw", (F.col("_place") <= most).alias("kept"))
