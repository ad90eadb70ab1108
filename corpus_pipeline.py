"""A training corpus from raw documents, in five stages.

Documents in no known language go, then near duplicates but for one of each class,
then documents that hold benchmark passages.  Personal data in the rest is replaced
by its kind, and each text gets its token ids.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables.  All but the last return the columns they were given.  Each row
is judged by its own text, also where its id is missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.llm import decontamination, language_id, near_duplicates, personal_data, sentencepiece_codec
from carta.llm.jobs import table, tokenizer_file
from carta.llm.row_keys import free_name, keyed
from carta.sinks.paths import run_dir

#: Texts less like every known language than this are in none of them.
LEAST_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text is in a language that labelled documents have."""
    profiles = language_id.learn(docs)
    lang, score = free_name(docs, "_lang"), free_name(docs, "_score")
    judged = language_id.identify(docs, profiles, lang=lang, score=score)
    return judged.filter((F.col(lang) != language_id.UNKNOWN) & (F.col(score) >= LEAST_SCORE)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each class of near duplicates: that with the least id, or any if none has an id."""
    row = free_name(docs, "_row")
    rows = keyed(docs, row)
    classes = near_duplicates.find(rows, row).select(F.col("doc_id").alias(row), "class_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row))
    kept = rows.select(row, "doc_id").join(classes, row).groupBy("class_id").agg(least.alias("least")).select(f"least.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop rows that hold a share of benchmark text."""
    row = free_name(docs, "_row")
    rows = keyed(docs, row)
    found = decontamination.find(rows, table(spark, root, "benchmark"), row).filter("contaminated").select(F.col("doc_id").alias(row))
    return rows.join(found, row, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in each text by its kind in angle brackets."""
    return personal_data.redact(docs)


def with_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return sentencepiece_codec.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", with_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each is written, and read again by the next."""
    folder, docs = run_dir(spark, "corpus"), table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
