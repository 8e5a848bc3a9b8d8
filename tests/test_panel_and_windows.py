"""Golden cases for daily deltas and trailing four-row sums."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import cases
from quarry.plans.statements import _trailing


def _write_wide(spark, path, name, rows, days):
    cols = ", ".join(f"`{d}` bigint" for d in days)
    spark.createDataFrame(rows, f"province string, country string, lat double, lon double, {cols}") \
        .write.mode("overwrite").parquet(os.path.join(path, f"{name}.parquet"))


def test_deltas_are_per_series_and_keep_corrections(spark):
    path = tempfile.mkdtemp(prefix="quarry-panel-")
    days = ["d2021_01_01", "d2021_01_02", "d2021_01_03", "d2021_01_04"]
    # Province A and B of one country, plus a country-level row with null province and coordinates.
    cases_rows = [("A", "X", 1.0, 1.0, 1, 2, 2, 5), ("B", "X", 2.0, 2.0, 10, 20, 19, 30),
                  (None, "Y", None, None, 0, 3, 7, 6)]
    deaths_rows = [(None, "Y", None, None, 0, 0, 1, 1), ("A", "X", 1.0, 1.0, 0, 0, 0, 1)]
    _write_wide(spark, path, "cases_wide", cases_rows, days)
    _write_wide(spark, path, "deaths_wide", deaths_rows, days)
    panel = cases.case_panel(spark, path)
    got = {(r.province, str(r.date)): (r.new_case, r.total_death, r.new_death) for r in panel.collect()}
    assert got[("A", "2021-01-01")] == (None, 0, None)
    assert got[("A", "2021-01-02")] == (1, 0, 0)
    assert got[("B", "2021-01-02")] == (10, None, None)
    assert got[("B", "2021-01-03")] == (-1, None, None)
    assert [got[(None, f"2021-01-0{i}")][0] for i in range(1, 5)] == [None, 3, 4, -1]
    corr = {(r.province, str(r.date)) for r in cases.case_corrections(spark, path).collect()}
    assert corr == {("B", "2021-01-03"), (None, "2021-01-04")}


def test_trailing_sum_needs_four_present_rows(spark):
    vals = [1, 2, 3, 4, 5, None, 7]
    df = spark.createDataFrame([("e", i, v) for i, v in enumerate(vals)], "entity string, period int, x bigint")
    w = Window.partitionBy("entity").orderBy("period").rowsBetween(-3, 0)
    got = [r.s for r in df.select(_trailing("x", w).alias("s"), "period").orderBy("period").collect()]
    assert got == [None, None, None, 10, 14, None, None]


def test_top_countries_ties_and_bottom(spark):
    path = tempfile.mkdtemp(prefix="quarry-top-")
    days = ["d2021_01_01"]
    rows = [(None, c, 0.0, 0.0, v) for c, v in [("B", 5), ("A", 5), ("C", 1), ("D", 9)]]
    _write_wide(spark, path, "cases_wide", rows, days)
    _write_wide(spark, path, "deaths_wide", rows, days)
    got = [(r.direction, r.position, r.country) for r in cases.top_countries(spark, path, k=3).collect()]
    assert sorted(got) == sorted([("top", 1, "D"), ("top", 2, "A"), ("top", 3, "B"),
                                  ("bottom", 1, "C"), ("bottom", 2, "A"), ("bottom", 3, "B")])


def test_day_headers_in_spreadsheet_forms_attach_by_date(spark):
    path = tempfile.mkdtemp(prefix="quarry-panel-")
    # Cases use R's mangled headers, deaths the plain month/day/year ones, in another order.
    _write_wide(spark, path, "cases_wide", [("A", "X", 1.0, 1.0, 1, 3, 6)], ["X12.31.99", "X1.1.00", "X1.2.00"])
    _write_wide(spark, path, "deaths_wide", [("A", "X", 1.0, 1.0, 2, 0, 1)], ["1/2/00", "12/31/99", "1/1/00"])
    got = [(str(r.date), r.total_case, r.new_case, r.total_death, r.new_death)
           for r in cases.case_panel(spark, path).orderBy("date").collect()]
    assert got == [("1999-12-31", 1, None, 0, None), ("2000-01-01", 3, 2, 1, 1), ("2000-01-02", 6, 3, 2, 1)]
