"""Appending tables whose columns differ, and the report built that way."""

from __future__ import annotations

import pytest

from conftest import data_dir
from quarry.plans import quality, ratings


def test_quality_report_has_a_row_per_method(spark):
    root = data_dir("sf0.001")
    rows = {(r.workload, r.method): r for r in quality.model_quality_report(spark, root).collect()}
    report = {r.method: r for r in ratings.rating_report(spark, root).collect()}
    assert len(rows) == 11 and {w for w, _ in rows} == {"rating", "forecast", "topic"}
    for method, r in report.items():
        row = rows["rating", method]
        assert (row.n, row.passing, row.loss) == (r.n_scored, r.passing, None) and row.rmse == pytest.approx(r.rmse)
    assert all(r.rmse > 0 and r.n > 0 and r.passing is None for (w, _), r in rows.items() if w == "forecast")
    assert rows["topic", "network"].accuracy > 0 and rows["topic", "network"].rmse is None
