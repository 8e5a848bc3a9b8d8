"""Least squares on a few numeric columns, from one pass of centred sums."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    means: dict[str, float]
    slopes: dict[str, float]
    mean: float

    @property
    def intercept(self) -> float:
        return self.mean - sum(self.slopes[x] * self.means[x] for x in self.slopes)

    def predict(self) -> Column:
        """The fitted line, written around the means so that large values cost no digits."""
        return reduce(add, [(F.col(x) - F.lit(self.means[x])) * F.lit(b) for x, b in self.slopes.items()], F.lit(self.mean))


def fit_least_squares(train: DataFrame, y: str, xs: list[str]) -> LinearFit | None:
    """Intercept and slopes of ``y`` on ``xs`` without penalty; None where no row has all values.

    Means and centred products come from one aggregation, whatever the number of rows; only the
    system of one equation per column is solved here.  Where columns determine each other, the
    solution with the smallest slopes is taken."""
    values = train.select(*[F.col(c).cast("double").alias(c) for c in [y, *xs]]).dropna()
    products = {(a, b): F.covar_pop(a, b) for i, a in enumerate(xs) for b in [y, *xs[i:]]}
    row = values.agg(*[F.avg(c) for c in [y, *xs]], *products.values()).first()
    if row[0] is None:
        return None
    found = dict(zip(products, row[len(xs) + 1:]))
    square = np.array([[found.get((a, b), found.get((b, a))) for b in xs] for a in xs])
    scale = np.sqrt(np.where(np.diag(square) > 0, np.diag(square), 1.0))
    right = np.array([found[a, y] for a in xs])
    slopes = np.linalg.lstsq(square / np.outer(scale, scale), right / scale, rcond=1e-12)[0] / scale
    return LinearFit(dict(zip(xs, row[1:])), dict(zip(xs, slopes.tolist())), row[0])
