"""Funding classes with missing parts, on cells made up for the test."""

from __future__ import annotations

import pytest

from quarry.plans import statements


@pytest.mark.parametrize("short, long, unearned", [("7", "5", 12), ("7", None, 0), (None, "5", 0), ("-9", "5", 0)])
def test_unearned_revenue_needs_both_parts(spark, tmp_path, short, long, unearned):
    cells = {"Short-term unearned revenue": short, "Long-term unearned revenue": long, "TOTAL ASSETS": "100"}
    rows = [("ABCD", "balance", 1, n, item, "Q1/2020", amount) for n, (item, amount) in enumerate(cells.items()) if amount]
    spark.createDataFrame(rows, "entity string, statement string, batch int, item_pos int, item string, period string, "
                                "amount_text string").write.parquet(str(tmp_path / "statement_cells.parquet"))
    found = {r.component: r.amount for r in statements.funding_composition(spark, str(tmp_path)).collect()}
    assert found["unearned"] == unearned and found["Other"] == 100 - unearned
