"""The operators applied to the tables of a folder: each job takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import byte_substrings, decontamination
from arrears.llm import exact_duplicates as exact
from arrears.llm import fill_in_middle as middle
from arrears.llm import language_id
from arrears.llm import near_duplicates as near
from arrears.llm import packing, quality, set_join, target_resampling, token_counts, word_windows


def tokenizer_path() -> str:
    """The tokenizer of packed sequences, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the equal one that stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"), origin=F.input_file_name())


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them; ``held_out`` marks the rest."""
    held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0")
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).withColumn("held_out", held_out)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near copies."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand earlier in the corpus, in passages of 20 words."""
    return word_windows.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document covered by 200-byte strings that occur elsewhere."""
    return byte_substrings.remove_repeated_substrings(_table(spark, folder, "documents")).drop("kept")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path())


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it's good enough to keep."""
    return quality.graded_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix and put in another order, as digests."""
    return middle.fill_in_middle_digests(_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark; the others without rank."""
    return target_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_set_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of those with nearly the same runs of three words."""
    return set_join.set_groups(_table(spark, folder, "documents"))
