"""The corpus operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.llm import (exact_dedup, importance, language_id, line_dedup, packing, sharding, simhash_dedup, source_mix,
                            spelling, toxicity, url_filter, vector_dedup, warc)
from tickermood.llm.common import table
from tickermood.llm.url_examples import EXAMPLES
from tickermood.session import storage_root

#: Which hosts and paths are let in or left out, whatever the classifier says.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = source_mix.cyclic_weights(3, 1, 2)
TOKENIZER = "word_bpe_49k.json"


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from training."""
    docs = table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = language_id.train_language_model(docs.where("not held_out"))
    return language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic; a fifth of the labels is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(_fold(5) != 0)
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.withColumn("held_out", _fold(5) == 0), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and the group that links make."""
    linked = vector_dedup.link_vectors(table(spark, folder, "embeddings"), threshold=0.9)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2, ..."""
    return source_mix.mix_sizes(table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that their source repeats on many of its pages."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), end_id=1, capacity=4096)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts, of which the newest row (largest id) stays."""
    groups = exact_dedup.exact_groups(table(spark, folder, "documents"), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to leave out by their URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.train_url_model(spark.createDataFrame(EXAMPLES, "url string, blocked boolean"))
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles and the groups within four bits."""
    groups = simhash_dedup.simhash_groups(table(spark, folder, "documents"), words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' places in sixteen shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Words of five letters or more that occur three times or more, with their usual spelling."""
    found = spelling.spelling_variants(spelling.count_words(docs))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives and report what these hold."""
    archives = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    index = warc.write_pages(table(spark, folder, "pages"), archives)
    held = F.col("payload").isNotNull()
    return warc.read_pages(index).select(
        F.col("id").cast("long").alias("page_id"),
        F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(held, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's texts."""
    ranked = importance.rank_by_importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                                           share=0.25, least_words=20, seed=7)
    return ranked.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
