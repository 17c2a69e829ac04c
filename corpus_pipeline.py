"""From raw documents to packed training sequences.

``run`` applies the stages in order to the table ``documents`` of a folder.  Each stage
gets the documents that the one before has kept, written as Parquet and read again, so a
stage can be rerun alone and no stage repeats another's work.

All stages take any rows: nulls in every column, texts of any length, repeated rows, further
columns of any name, and empty tables, which stay empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.llm import language_id, line_dedup, packing, simhash_dedup, source_mix
from tickermood.llm.common import prepare, table
from tickermood.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from tickermood.session import storage_root

#: A text whose best code takes as many bits as its bytes do is in none of the languages.
BITS_PER_BYTE = 8.0
#: Bits that a text may take beyond that, so that one unusual word in a short text does no harm.
SPARE_BITS = 128


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` is filled where it is null.

    Texts that are null or have no letter are in no language, so they go.  Without any
    labelled document, all go."""
    prepare(spark)
    found = language_id.language_of(F.col("text"), language_id.train_language_model(docs), spark)
    known = docs.select(F.struct("*").alias("row"), found.alias("found")).where(
        (F.col("found.lang") != language_id.NO_LANGUAGE) & (F.col("found.bits") < BITS_PER_BYTE + SPARE_BITS / F.octet_length("row.text")))
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without their source's boilerplate lines.

    Every document stays, also one whose text is null or left empty.  A null source is one source."""
    prepare(spark)
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.

    All texts without words are copies of each other.  Rows without an id stay."""
    prepare(spark)
    return simhash_dedup.drop_near_copies(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's weight asks for.

    Rows that repeat an id share their draw; in a source without any word, none is taken."""
    prepare(spark)
    return source_mix.mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096 tokens.

    A null or empty text is its end token alone; repeated rows are packed each."""
    prepare(spark)
    return packing.pack_documents(docs, tokenizer_file(), end_id=1, capacity=4096)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents; each stage's result stays in the
    session's storage folder."""
    docs = table(spark, folder, "documents")
    base = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
