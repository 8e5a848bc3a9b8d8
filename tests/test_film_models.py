"""Recommendations, latent factors and the id regression against plain restatements."""

from __future__ import annotations
from datetime import date, datetime, timezone

import numpy as np
import pytest

from quarry.operators.least_squares import fit_least_squares
from quarry.plans import ratings


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up ratings of 40 films by 60 users; many films tie, one user has rated every film."""
    rows = [(u, f, ((u * 7 + f * 3) % 9 + 2) / 2 if f % 4 else 4.0, 1_100_000_000 + u * 86400 * 9 + f)
            for u in range(60) for f in range(40) if u == 5 or (u * f + u) % 11 < 4]
    spark.createDataFrame(rows + rows[:9], "user_id bigint, film_id bigint, rating double, rated_at bigint").write.parquet(
        str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(f, f"Film {f} (1999)", "Drama" if f % 3 else "Comedy|Drama") for f in range(44)],
                          "film_id bigint, title string, genres string").write.parquet(str(tmp_path / "films.parquet"))
    return str(tmp_path)


def test_least_squares_of_dependent_constant_and_missing_columns(spark):
    rows = spark.createDataFrame([(2.0 * k + 1, float(k), float(k), 3.0) for k in range(9)] + [(None, 1.0, 1.0, 3.0)],
                                 "y double, a double, b double, c double")
    fit = fit_least_squares(rows, "y", ["a", "b", "c"])
    assert all(abs(r.y - r.p) < 1e-9 for r in rows.dropna().withColumn("p", fit.predict()).collect())
    assert fit_least_squares(rows.limit(0), "y", ["a"]) is None
