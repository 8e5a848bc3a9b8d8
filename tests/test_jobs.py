"""Properties of jobs whose exact output is not fixed: routed country forecasts and the
k-means site segments."""

from __future__ import annotations

import numpy as np

from conftest import data_dir
from quarry.plans import cases


def test_country_forecast_routes_and_coverage(spark):
    root = data_dir("sf0.01")
    fc = cases.country_forecast(spark, root).toPandas()
    split = cases.backtest_split(spark, root).toPandas()
    totals = cases.country_daily_totals(spark, root).toPandas()
    test_dates = set(split.loc[split["split"] == "test", "date"])
    train_dates = set(split.loc[split["split"] == "train", "date"])
    # Every country, every test date, once.
    assert set(zip(fc["country"], fc["date"])) == {(c, d) for c in totals["country"].unique() for d in test_dates}
    assert len(fc) == totals["country"].nunique() * len(test_dates)
    train = totals[totals["date"].isin(train_dates) & (totals["total_case"] > 0)]
    n_pos = train.groupby("country")["total_case"].count()
    y_max = train.groupby("country")["total_case"].max()
    for country, g in fc.groupby("country"):
        n = int(n_pos.get(country, 0))
        route = g["route"].iloc[0]
        assert (g["route"] == route).all()
        if n == 0:
            assert route == "none" and (g["y_hat"] == 0).all()
        elif n < 100:
            assert route == "short" and np.allclose(g["y_hat"], float(y_max[country]))
        else:
            assert route == "ets" and g["y_hat"].notna().all()


def test_country_forecast_scores_one_row_per_country(spark):
    root = data_dir("sf0.01")
    s = cases.country_forecast_scores(spark, root).toPandas()
    assert s["country"].is_unique
    assert (s["rmse"] + 1e-9 >= s["mean_error"].abs()).all()
