"""Forecasts against plain restatements of each method, and the jobs built on them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import data_dir
from quarry.plans import cases

START = dt.date(2020, 1, 1)


def planted(n=200, slope=40.0, noise=5.0, seed=1):
    rng = np.random.default_rng(seed)
    return 1000 + slope * np.arange(n) + rng.normal(0, noise, n)


def _long(spark, series):
    rows = [(name, START + dt.timedelta(days=i), None if v is None else float(v), i < n_train)
            for name, values, n_train in series for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, date date, y double, is_train boolean")


def _by_series(df, column="y_hat"):
    out = {}
    for r in df.orderBy("series", "date").collect():
        out.setdefault(r.series, []).append(r[column])
    return out


def test_global_jobs_agree_with_each_other(spark):
    root = data_dir("sf0.01")
    split = cases.backtest_split(spark, root).toPandas()
    test_dates = set(split.loc[split["split"] == "test", "date"])
    board = cases.model_backtest_leaderboard(spark, root).toPandas()
    assert set(board["model"]) == {"linear", "knn", "svr", "ets", "forest"}
    for _, g in board.groupby("model"):
        assert set(g["date"]) == test_dates
        assert g["rmse"].iloc[0] == pytest.approx(np.sqrt(((g["actual"] - g["predicted"]) ** 2).mean()))
    assert board.sort_values("rank")["rmse"].is_monotonic_increasing
    ets = board[board["model"] == "ets"].set_index("date")["predicted"]
    timeline = cases.actual_vs_predicted(spark, root).toPandas()
    predicted = timeline[timeline["kind"] == "predicted"].set_index("date")["cases"]
    assert predicted[ets.index].tolist() == pytest.approx(ets.tolist())
    both = cases.bottom_up_comparison(spark, root).toPandas().set_index("date")
    assert both["global_ets"][ets.index].tolist() == pytest.approx(ets.tolist())
    bottom = cases.country_forecast(spark, root).toPandas().groupby("date")["y_hat"].sum()
    assert both["bottom_up"][bottom.index].tolist() == pytest.approx(bottom.tolist())


def test_interval_forecast_has_one_row_per_day_ahead(spark):
    got = cases.forecast_intervals(spark, data_dir("sf0.01")).toPandas()
    assert got.groupby("horizon").size().to_dict() == {10: 10, 60: 60}
    assert ((got["lo95"] <= got["lo80"]) & (got["hi80"] <= got["hi95"])).all()


def test_country_trend_jobs_have_one_row_per_country_and_test_date(spark):
    root = data_dir("sf0.01")
    keys = {(r.country, r.date) for r in cases.linear_trend_forecast(spark, root).collect()}
    for job in (cases.knn_trend_forecast, cases.svr_trend_forecast):
        rows = job(spark, root).collect()
        assert len(rows) == len(keys) and {(r.country, r.date) for r in rows} == keys
