"""Tree ensembles over dated series, and the jobs that use them."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import cases

START = dt.date(2020, 1, 1)


def test_forest_forecast_has_every_country_and_test_date(spark, sf001):
    found = cases.forest_trend_forecast(spark, sf001, trees=20).toPandas()
    linear = cases.linear_trend_forecast(spark, sf001).toPandas()
    assert set(zip(found.country, found.date)) == set(zip(linear.country, linear.date)) and len(found) == len(linear)
    assert found.predicted.notna().all()


def test_lag_forecast_reads_only_earlier_days(spark, sf001, tmp_path):
    out = str(tmp_path / "lags")
    before = cases.country_lag_forecast(spark, sf001, out=out).toPandas().set_index(["country", "date"]).sort_index()
    assert before.y_hat.notna().all()
    assert GBTRegressionModel.load(f"{out}/model").getNumTrees == 30
    last = cases.country_daily_totals(spark, sf001).filter(F.col("date") == F.lit(
        cases.backtest_split(spark, sf001).filter("split = 'train'").agg(F.max("date")).first()[0])).toPandas()
    repeated = before.index.get_level_values("country").map(last.set_index("country").total_case)
    rmse = np.sqrt(np.mean((before.y_hat - before.actual) ** 2))
    assert rmse < np.sqrt(np.mean((repeated - before.actual) ** 2)) / 2
    scores = spark.read.parquet(f"{out}/scores").toPandas().set_index("country").rmse
    assert np.isclose(np.sqrt((scores ** 2).mean()), rmse)  # all countries have as many dates

    changed = tmp_path / "tables"
    changed.mkdir()
    shutil.copy(os.path.join(sf001, "deaths_wide.parquet"), changed)
    spark.read.parquet(f"{sf001}/cases_wide.parquet").withColumn("d2021_02_10", F.col("d2021_02_10") + 90_000).write.parquet(
        str(changed / "cases_wide.parquet"))
    after = cases.country_lag_forecast(spark, str(changed)).toPandas().set_index(["country", "date"]).sort_index()
    day = dt.date(2021, 2, 10)
    same = before.index.get_level_values("date") <= day
    assert np.allclose(before.y_hat[same], after.y_hat[same]) and not np.allclose(before.y_hat[~same], after.y_hat[~same])


def test_forecast_report_writes_each_table(spark, tmp_path):
    root = data_dir("sf0.001")
    rows = {r.table_name: r for r in cases.forecast_report(spark, root, out=str(tmp_path / "report")).collect()}
    assert set(rows) == {"panel", "backtest_split", "leaderboard", "bottom_up", "intervals"}
    assert all(spark.read.parquet(r.path).count() == r.n_rows > 0 for r in rows.values())
    models = {r.model for r in spark.read.parquet(rows["leaderboard"].path).select("model").distinct().collect()}
    assert models == {"linear", "knn", "svr", "ets", "forest"}
