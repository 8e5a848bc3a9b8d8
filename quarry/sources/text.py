"""Readers for delimited text: headered CSV and headerless text with a multi-character
separator (such as ``user::film::rating::time`` rating dumps).

Both are single distributed scans; files are split across tasks by Spark's file source, so
a large dump is never read by one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV.  With no ``schema`` the column types are inferred (one extra pass)."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::") -> DataFrame:
    """Headerless text split on ``sep`` (several characters allowed) into the named, typed
    columns of ``schema``.  Quotes carry no meaning, so a quote inside a title stays text."""
    return (spark.read.schema(schema).option("header", "false").option("sep", sep)
            .option("quote", "").option("escape", "").csv(path))
