"""Writers for result tables and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write a result table.  Parquet by default; ``csv`` and ``json`` also work.

    By default the target must not exist yet: jobs write into fresh folders, so nothing a
    caller named is ever replaced by accident.  Pass ``mode='overwrite'`` to replace."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as stored.

    Later steps then read the written files instead of recomputing the plan, and the
    returned frame keeps the columns (and order) of ``df``, also when no row was written."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def write_report(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write several named report tables under one folder, one sub-folder each."""
    return {name: write_table(df, f"{folder.rstrip('/')}/{name}", fmt) for name, df in tables.items()}
