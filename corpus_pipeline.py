"""From raw documents to training files: a pipeline of five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns a table. `run` stores each stage's result before the
next one starts, so a lost executor costs at most one stage. All but the last return the
columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, jobs, mixing, near_duplicates, token_files, toxicity
from keyfold.llm.tables import read, stored
from keyfold.storage import fresh_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Hide the names of all columns that no stage reads, so that none clashes with those a stage adds; give them back after it."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        hidden = [c if c in ("doc_id", "text", "source", "n_chars") else f"_column{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*hidden), data_dir).select(*hidden).toDF(*docs.columns)
    return run_stage


@keeps_columns
def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of all labels. Those without text or id are judged like others."""
    model = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return toxicity.find_toxic_text(docs, model).where("toxicity < 0.5")


@keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    NULL ids come last; of several texts with that id one is kept, and so is one
    of rows that repeat id and text. Documents without words all stay.
    """
    groups = stored(near_duplicates.near_duplicates(docs), "groups")
    keyed = docs.withColumn("_key", F.xxhash64("text"))

    def among(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
        texts = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_found")).distinct()
        return rows.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_found")), how)

    left = among(keyed, groups.where("not chosen"), "left_anti")
    repeated = groups.where("chosen and n_shingles > 0").groupBy("doc_id", "text_key").count().where("count > 1")
    if repeated.isEmpty():
        return left.drop("_key")
    once = among(left, repeated, "left_semi").dropDuplicates(["doc_id", "_key"])
    return among(left, repeated, "left_anti").union(once).drop("_key")


@keeps_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text. Those without words stay."""
    found = decontamination.find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated())


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document used again is a further row. Those without words go."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files, and return what they hold of each document."""
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(docs, path, jobs.word_tokenizer(), jobs.END_OF_DOCUMENT, by_word=True)
    return token_files.read_documents(spark, path)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
