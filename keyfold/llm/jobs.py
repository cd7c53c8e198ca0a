"""Training-data jobs over the tables documents, pages, labels, benchmark and embeddings of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import (archives, clustering, decontamination, fingerprints, importance, infilling, mixing, near_duplicates,
                         ngram_model, quality_rules, token_files, toxicity, url_filters)
from keyfold.llm.tables import id_remainder, read
from keyfold.storage import fresh_folder

HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
END_OF_DOCUMENT = 2


def word_tokenizer() -> str:
    """The tokenizer file that the token jobs use, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with sources weighted 1, 2, 3 in turn takes of each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.taken_words(mixing.mix(docs, "doc_id")).select("doc_id", "size", "source_size", "target", "taken", "source")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives with each large payload once, and list what the archives hold."""
    pages, path = read(spark, data_dir, "pages"), fresh_folder(spark, "archives")
    archives.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    page = archives.page_of("record").try_cast(kind)  # a missing id is stored as empty text
    # rows that repeat a page were written alike; the first is its response, the others revisit it
    found = archives.read_pages(spark, path).groupBy("record", "kind", "refers_to", "payload_digest", "payload_bytes").count()
    again = (F.col("kind") == "response") & (F.col("payload_bytes") >= archives.SHARED_BYTES) & (F.col("_copy") > 1)
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("count")))).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", F.when(again, "revisit").otherwise(F.col("kind")).alias("record_type"),
        F.when(again, page).otherwise(archives.page_of("refers_to").try_cast(kind)).alias("refers_to"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the learned rules keep it."""
    return quality_rules.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.find_benchmark_text(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"), "spans")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which host rule."""
    rules = [*(url_filters.host_rule(*r) for r in HOST_RULES), *url_filters.PAGE_RULES]
    return url_filters.judge(read(spark, data_dir, "pages").select("page_id", "url"), url_filters.rule_table(spark, rules)).drop("url")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled good: as large a share of all as good ones are of the labelled."""
    labels = read(spark, data_dir, "labels").where("quality is not null")
    good = labels.where("quality = 1")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    return importance.resample(read(spark, data_dir, "documents"), good, share)


def token_files_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, and read back where each lies, its length and checksum."""
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, word_tokenizer(), END_OF_DOCUMENT, by_word=True)
    return token_files.read_documents(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen a fifth of the labels."""
    docs, held_out = read(spark, data_dir, "documents").select("doc_id", "text"), id_remainder("doc_id", 5) == 0
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.find_toxic_text(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by a trigram model of nine tenths of them, beside that of single words."""
    docs, held_out = read(spark, data_dir, "documents").select("doc_id", "text"), id_remainder("doc_id", 10) == 0
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their runs of four words."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle=4).drop("text_key", "chosen")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word runs differ in four bits at most."""
    return fingerprints.fingerprint_groups(read(spark, data_dir, "documents"), shingle=4)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids."""
    return clustering.k_means(read(spark, data_dir, "embeddings"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents to fill in their middle, with digests of the result and of the text restored from it."""
    found = infilling.fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(), 256).alias("restored_sha256"))
