"""Intermediate tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from quarry.session import materialize


def test_stored_rows_take_little_room(spark):
    rows = spark.range(100_000).select("id", (F.col("id") % 10).alias("digit"), F.lit("the same text in every row").alias("text"))
    stored = materialize(rows)
    assert stored.columns == rows.columns and stored.agg(F.sum("id")).first()[0] == 4_999_950_000
    assert 0 < sum(Path(unquote(urlparse(f).path)).stat().st_size for f in stored.inputFiles()) < 100_000 * 20
