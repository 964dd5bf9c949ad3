"""A corpus from raw documents to packed sequences, one stored stage after the other.

1. quality: documents that are toxic or poor go.
2. exact copies: of equal texts one stays.
3. near copies: of each group one document stays.
4. decontamination: documents that contain benchmark items go.
5. packing: what is left is tokenized and packed into sequences.

All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.llm.decontamination import without_contaminated
from arrears.llm.exact_duplicates import without_exact_duplicates
from arrears.llm.jobs import tokenizer_path
from arrears.llm.near_duplicates import without_near_duplicates
from arrears.llm.packing import pack_documents
from arrears.llm.quality import accepted_documents
from arrears.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return accepted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
