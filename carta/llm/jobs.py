"""Jobs: each reads its tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_passages,
    sentencepiece_codec,
    simhash,
    token_files,
    url_filter,
)
from carta.sinks.paths import run_dir

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by the character models."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_id.learn(docs.filter(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), profiles).drop("text")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them, and return digests of both."""
    return sentencepiece_codec.round_trip(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it is kept."""
    return quality_rules.assess(table(spark, root, "documents"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to binary files and return what is read back from them."""
    folder = run_dir(spark, "token-files")
    token_files.write(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read(spark, folder)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The words of every document that lie in benchmark windows, and whether it is contaminated."""
    return decontamination.find(table(spark, root, "documents"), table(spark, root, "benchmark"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by form and by the words before it."""
    return personal_data.report(table(spark, root, "documents"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.find(table(spark, root, "documents"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_passages.find(table(spark, root, "documents")).drop("kept")


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    return simhash.find(table(spark, root, "documents"))
