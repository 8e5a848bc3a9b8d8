"""The corpus pipeline: raw documents to a mix for language-model training.

Each stage takes what the one before kept, written as Parquet and read again.  All but the last
return the columns of ``documents``; the last adds how many words the mix takes of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_overlap
from quarry.llm.mixing import mixed_sources
from quarry.llm.secrets import without_secrets
from quarry.llm.simhash import one_of_each_group
from quarry.llm.storage import stored
from quarry.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs, width=3, max_bits=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a ten-word window of a benchmark item."""
    return without_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet"), width=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the words taken of each (a multiple of its size)."""
    return mixed_sources(docs, weights=(5, 2, 1), max_epochs=3).where(F.col("taken") > 0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
