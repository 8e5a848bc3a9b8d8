"""Lines of a named member of archives that were unpacked when stored.

ZIP archives cannot be split, so a large one would keep a single task busy.  Unpacked members are
plain text files, which Spark reads in parallel blocks whatever their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_archive_lines(spark: SparkSession, path: str, member: str, encoding: str = "utf-8") -> DataFrame:
    """One row per line of every file below ``path`` named ``member``: (file, line_no, line),
    ``line_no`` from 0, line endings removed.  ``member`` may begin with the folders it lies in.
    Line ends must be single bytes in ``encoding``."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", member.rsplit("/", 1)[-1]).text(path)
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = files.select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
                         F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    if "/" in member:
        lines = lines.where(F.endswith("file", F.lit(f"/{member}")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("file", "block").count().select("file", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    in_block = F.row_number().over(Window.partitionBy("file", "block").orderBy("at"))
    return lines.withColumn("row", in_block).join(starts, ["file", "block"]).select(
        "file", (F.col("start") + F.col("row") - 1).alias("line_no"), "line")


def split_lines(lines: DataFrame, names: list[str], sep: str = "::") -> DataFrame:
    """Split each line on ``sep`` into exactly ``len(names)`` string columns (the last keeps
    any remainder, missing fields are '')."""
    from quarry.functions import split_fixed
    return lines.select(*[c.alias(n) for c, n in zip(split_fixed(F.col("line"), sep, len(names)), names)])
