"""Cumulative case and death counts: the long daily panel, rankings, a two-month back-test
of trend and time-series models, per-country forecasts and the final interval forecast.

Inputs are two wide tables (``cases_wide``, ``deaths_wide``): four series keys, then one
cumulative count column per day.  Each wide row already holds its whole series, so daily
deltas are column arithmetic on the wide row and melting is a narrow ``inline`` with no
shuffle; deaths attach by one null-safe join over wide rows, not over the long panel.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.forecast import (
    exponential_smoothing, linear_trend, nearest_dates, smooth_series, support_vector_line)
from quarry.operators.joins import join_null_safe
from quarry.operators.trees import boosted_changes, forest_trend, lag_rows, next_values
from quarry.session import materialize, work_dir
from quarry.sources import publish, read_wide_days, write_report, write_table
from quarry.sources.tables import day_columns, header_date

SERIES_KEYS = ["province", "country", "lat", "lon"]
BACKTEST_MONTHS = 2


def validate_unique_series(df: DataFrame, table: str) -> None:
    """Fail when a series key (nulls equal) occurs twice in one wide table."""
    dup = df.groupBy(*SERIES_KEYS).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        keys = [tuple(r[k] for k in SERIES_KEYS) for r in dup]
        raise ValueError(f"{table}: series keys occur more than once, e.g. {keys}")


def case_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The panel job: validate both wide tables, write the long panel under ``out``
    (default: a fresh folder under the session's checkpoint folder), return it as written."""
    out = out or work_dir(spark, "case_panel")
    return publish(long_panel(spark, root), f"{out}/panel")


def long_panel(spark: SparkSession, root: str, validate: bool = True) -> DataFrame:
    """One row per series and day: cumulative and new cases and deaths (the plan)."""
    cases = read_wide_days(spark, root, "cases_wide")
    deaths = read_wide_days(spark, root, "deaths_wide")
    if validate:
        validate_unique_series(cases, "cases_wide")
        validate_unique_series(deaths, "deaths_wide")
    days = day_columns(cases)
    # Deaths attach by date, whatever form the other table's headers take.
    death_col = {header_date(c): c for c in day_columns(deaths)}
    d = deaths.selectExpr(*SERIES_KEYS, *[f"`{death_col[header_date(c)]}` AS `x_{i}`"
                                          for i, c in enumerate(days) if header_date(c) in death_col])
    wide = join_null_safe(cases, d, SERIES_KEYS, "left")
    position = {c: i for i, c in enumerate(days)}

    def death(c: str) -> str:
        return f"`x_{position[c]}`" if header_date(c) in death_col else "CAST(NULL AS BIGINT)"

    # One struct per day; the melt is a narrow generator over each wide row.  Written as one
    # SQL expression because hundreds of Column objects make plan construction slow.
    rows = []
    for i, c in enumerate(days):
        prev = days[i - 1] if i else None
        new_case = f"`{c}` - `{prev}`" if prev else "CAST(NULL AS BIGINT)"
        new_death = f"{death(c)} - {death(prev)}" if prev else "CAST(NULL AS BIGINT)"
        rows.append(f"struct(DATE'{header_date(c).isoformat()}' AS date, `{c}` AS total_case, "
                    f"{death(c)} AS total_death, {new_case} AS new_case, {new_death} AS new_death)")
    return wide.selectExpr(*SERIES_KEYS, f"inline(array({', '.join(rows)}))")


def case_corrections(spark: SparkSession, root: str) -> DataFrame:
    p = long_panel(spark, root)
    return (p.filter((F.col("new_case") < 0) | (F.col("new_death") < 0))
            .select(*SERIES_KEYS, "date", "new_case", "new_death"))


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    p = long_panel(spark, root)
    return p.groupBy("country", "date").agg(*[F.sum(c).alias(c) for c in
                                                ("total_case", "total_death", "new_case", "new_death")])


def global_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    p = long_panel(spark, root)
    return p.groupBy("date").agg(F.sum("total_case").alias("total_cases"),
                                 F.sum("total_death").alias("total_deaths"))


def top_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top and bottom k countries by their largest single province-day cumulative count."""
    cur = long_panel(spark, root).groupBy("country").agg(F.max("total_case").alias("current_case"))
    cur = materialize(cur)
    top = cur.orderBy(F.col("current_case").desc_nulls_last(), "country").limit(k)
    bottom = cur.orderBy(F.col("current_case").asc_nulls_last(), "country").limit(k)
    pos_top = F.row_number().over(Window.orderBy(F.col("current_case").desc_nulls_last(), "country"))
    pos_bot = F.row_number().over(Window.orderBy(F.col("current_case").asc_nulls_last(), "country"))
    return (top.select(F.lit("top").alias("direction"), pos_top.cast("int").alias("position"), "country", "current_case")
            .unionByName(bottom.select(F.lit("bottom").alias("direction"), pos_bot.cast("int").alias("position"),
                                       "country", "current_case")))


def top_country_series(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    top = top_countries(spark, root, k).filter(F.col("direction") == "top").select("country")
    totals = country_daily_totals(spark, root)
    # At most k rows: a broadcast with a proven bound.
    return totals.join(F.broadcast(top), "country").select("country", "date", "total_case")


def country_case_summary(spark: SparkSession, root: str) -> DataFrame:
    s = long_panel(spark, root).groupBy("country").agg(F.sum("total_case").alias("s"))
    q = F.percentile(F.col("s").cast("double"), [0.0, 0.25, 0.5, 0.75, 1.0])
    return s.agg(q.alias("q"), F.avg("s").alias("mean")).select(
        F.col("q")[0].alias("min"), F.col("q")[1].alias("q1"), F.col("q")[2].alias("median"),
        F.col("mean").cast("double").alias("mean"), F.col("q")[3].alias("q3"), F.col("q")[4].alias("max"))


def country_case_growth(spark: SparkSession, root: str, window_days: int = 14) -> DataFrame:
    """Per country, cumulative cases on the last date and ``window_days`` earlier and the
    doubling time over that window, ``window_days * ln 2 / ln(end / start)``: null unless
    both counts are positive and the count grew.  The speed behind the rankings."""
    totals = materialize(country_daily_totals(spark, root))
    last = totals.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "country string, start_case bigint, end_case bigint, doubling_days double")
    start = last - dt.timedelta(days=window_days)
    # Two dates per country survive the filter, which reaches the scan of the totals.
    ends = totals.filter(F.col("date").isin(F.lit(last), F.lit(start)))
    pair = ends.groupBy("country").agg(
        F.max(F.when(F.col("date") == F.lit(last), F.col("total_case"))).alias("end_case"),
        F.max(F.when(F.col("date") == F.lit(start), F.col("total_case"))).alias("start_case"))
    growth = F.when((F.col("start_case") > 0) & (F.col("end_case") > F.col("start_case")),
                    F.lit(window_days * math.log(2)) / F.log(F.col("end_case") / F.col("start_case")))
    return pair.select("country", "start_case", "end_case", growth.alias("doubling_days"))


# ---------------------------------------------------------------- back-test

def backtest_cutoff(glob: DataFrame, months: int = BACKTEST_MONTHS) -> dt.date | None:
    """Last date minus ``months`` calendar months, clamped to a shorter month's end."""
    row = glob.agg(F.add_months(F.max("date"), -months).alias("cut")).first()
    return row["cut"] if row else None


def backtest_split(spark: SparkSession, root: str) -> DataFrame:
    g = materialize(global_daily_totals(spark, root))
    cut = backtest_cutoff(g)
    return g.select("date", "total_cases",
                    F.when(F.col("date") <= F.lit(cut), "train").otherwise("test").alias("split"))


def _country_long(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(country series with is_train, global split).  Target rows are the test dates of
    the global series; a country's actual value is null on a date it lacks."""
    split = materialize(backtest_split(spark, root))
    # Countries x dates: small, and read twice below (training and target rows).
    totals = materialize(country_daily_totals(spark, root).select("country", "date", "total_case"))
    test_dates = split.filter(F.col("split") == "test").select("date")
    train = (totals.join(split.filter(F.col("split") == "train").select("date"), "date")
             .select(F.col("country").alias("series"), "date", F.col("total_case").cast("double").alias("y"),
                     F.lit(True).alias("is_train")))
    # Every (country, test date): countries x test dates is bounded by the number of series
    # times the horizon; built as a join on the test flag, the panel already holds them all.
    target = (totals.join(test_dates, "date")
              .select(F.col("country").alias("series"), "date", F.col("total_case").cast("double").alias("y"),
                      F.lit(False).alias("is_train")))
    return train.unionByName(target), split


def _with_actual(pred: DataFrame, long: DataFrame) -> DataFrame:
    actual = long.filter(~F.col("is_train")).select("series", "date", F.col("y").cast("bigint").alias("actual"))
    return pred.join(actual, ["series", "date"], "left")


def linear_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    long, _ = _country_long(spark, root)
    pred = linear_trend(long)
    return _with_actual(pred, long).select(F.col("series").alias("country"), "date", "actual",
                                           F.col("y_hat").alias("predicted"))


def knn_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    long, _ = _country_long(spark, root)
    long = materialize(long)
    return _with_actual(nearest_dates(long), long).select(
        F.col("series").alias("country"), "date", "k", "actual", F.col("y_hat").alias("predicted"))


def svr_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    long, _ = _country_long(spark, root)
    return _with_actual(support_vector_line(long), long).select(
        F.col("series").alias("country"), "date", "actual", F.col("y_hat").alias("predicted"))


def forest_trend_forecast(spark: SparkSession, root: str, trees: int = 500) -> DataFrame:
    """Cumulative cases regressed on the date by a random forest that knows the country."""
    long, _ = _country_long(spark, root)
    long = materialize(long)
    return _with_actual(forest_trend(long, trees), long).select(
        F.col("series").alias("country"), "date", "actual", F.col("y_hat").alias("predicted"))


def country_lag_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each country's cumulative cases one day ahead, by boosted trees on the days before.

    One model learns from the training dates of all countries.  A forecast reads the country's
    counts up to the day before, test dates included, and nothing later.  Writes the fitted
    ``model``, the ``forecasts`` and the ``scores`` (RMSE per country) under ``out``, by default a
    fresh folder under the session's checkpoint folder."""
    out = out or work_dir(spark, "country_lag_forecast")
    long, _ = _country_long(spark, root)
    rows = materialize(lag_rows(long.fillna(0.0, ["y"])))
    model = boosted_changes(rows.filter("is_train"))
    if model:
        model.save(f"{out}/model")
    forecasts = publish(next_values(model, rows.filter("not is_train")).select(
        F.col("series").alias("country"), "date", F.col("y").cast("bigint").alias("actual"), "y_hat"), f"{out}/forecasts")
    write_table(forecasts.groupBy("country").agg(
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("y_hat"), 2))).alias("rmse")), f"{out}/scores")
    return forecasts


def _global_long(spark: SparkSession, root: str, all_train: bool = False) -> DataFrame:
    split = backtest_split(spark, root)
    is_train = F.lit(True) if all_train else (F.col("split") == "train")
    return split.select(F.lit("global").alias("series"), "date",
                        F.col("total_cases").cast("double").alias("y"), is_train.alias("is_train"))


def ets_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Exponential smoothing of the global series over the back-test horizon (AICc choice)."""
    long = materialize(_global_long(spark, root))
    return _with_actual(exponential_smoothing(long), long).select(
        "date", "model", "actual", F.col("y_hat").alias("predicted"), "lo80", "hi80", "lo95", "hi95")


def _global_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every model's back-test predictions of the global series, long, beside actuals."""
    long = materialize(_global_long(spark, root))
    models = {"linear": linear_trend, "knn": nearest_dates, "svr": support_vector_line,
              "ets": exponential_smoothing, "forest": forest_trend}
    preds = reduce(DataFrame.unionByName, (
        fit(long).select("series", "date", F.lit(name).alias("model"), "y_hat") for name, fit in models.items()))
    return _with_actual(preds, long)


def model_backtest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of each model on the back-test dates, ranked, with its predictions beside the
    actual values (one row per model and test date)."""
    preds = materialize(_global_predictions(spark, root))
    scores = preds.groupBy("model").agg(
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("y_hat"), 2))).alias("rmse"),
        F.count("y_hat").alias("n_scored"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "model"))
                               .cast("int"))
    return preds.join(F.broadcast(ranked), "model").select(
        "rank", "model", "rmse", "n_scored", "date", "actual", F.col("y_hat").alias("predicted"))


MIN_ETS_OBS = 100


def country_forecast(spark: SparkSession, root: str, min_obs: int = MIN_ETS_OBS) -> DataFrame:
    """Per-country forecast routed by the number of positive training days: none -> 0,
    fewer than ``min_obs`` -> their maximum, otherwise exponential smoothing."""
    long, _ = _country_long(spark, root)
    long = materialize(long)
    pos = long.filter(F.col("is_train") & (F.col("y") > 0))
    stats = (long.select("series").distinct()
             .join(pos.groupBy("series").agg(F.count(F.lit(1)).alias("n_pos"), F.max("y").alias("y_max")),
                   "series", "left")
             .select("series", F.coalesce("n_pos", F.lit(0)).alias("n_pos"), "y_max"))
    route = (F.when(F.col("n_pos") == 0, "none").when(F.col("n_pos") < min_obs, "short").otherwise("ets"))
    stats = stats.withColumn("route", route)
    target = long.filter(~F.col("is_train")).select("series", "date")
    simple = (target.join(stats.filter(F.col("route") != "ets"), "series")
              .select("series", "date", "route",
                      F.when(F.col("route") == "none", F.lit(0.0)).otherwise(F.col("y_max")).alias("y_hat")))
    ets_series = stats.filter(F.col("route") == "ets").select("series")
    ets_input = (pos.join(ets_series, "series", "left_semi")
                 .unionByName(long.filter(~F.col("is_train")).join(ets_series, "series", "left_semi")))
    smoothed = exponential_smoothing(ets_input).select("series", "date", F.lit("ets").alias("route"), "y_hat")
    return simple.unionByName(smoothed).select(F.col("series").alias("country"), "date", "route", "y_hat")


def country_forecast_scores(spark: SparkSession, root: str, min_obs: int = MIN_ETS_OBS) -> DataFrame:
    """Per-country back-test error of the routed forecasts: RMSE and mean error of y_hat
    against the country's actual total on the test dates, with its route and size, so the
    countries and routes that drive the bottom-up error stand out."""
    long, _ = _country_long(spark, root)
    actual = long.filter(~F.col("is_train")).select(F.col("series").alias("country"), "date",
                                                    F.col("y").alias("actual"))
    fc = country_forecast(spark, root, min_obs).join(actual, ["country", "date"], "left")
    err = F.col("y_hat") - F.col("actual")
    return fc.groupBy("country", "route").agg(
        F.count(err).alias("n_scored"),
        F.sqrt(F.avg(F.pow(err, 2))).alias("rmse"),
        F.avg(err).alias("mean_error"),
        F.max("actual").alias("last_actual"))


def bottom_up_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Sum of per-country forecasts per test date against the actual global series and the
    direct global exponential-smoothing forecast; both RMSEs repeat on every row."""
    per_country = country_forecast(spark, root)
    bottom_up = per_country.groupBy("date").agg(F.sum("y_hat").alias("bottom_up"))
    direct = ets_forecast(spark, root).select("date", "actual", F.col("predicted").alias("global_ets"))
    joined = direct.join(bottom_up, "date", "left")
    w = Window.partitionBy()
    return joined.select(
        "date", "actual", "bottom_up", "global_ets",
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("bottom_up"), 2)).over(w)).alias("rmse_bottom_up"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("global_ets"), 2)).over(w)).alias("rmse_global"))


def forecast_intervals(spark: SparkSession, root: str, horizons: tuple[int, ...] = (10, 60)) -> DataFrame:
    """Refit exponential smoothing on every date of the global series and forecast the next
    10 and 60 days with 80% and 95% bands."""
    g = materialize(global_daily_totals(spark, root))
    last = g.agg(F.max("date")).first()[0]
    hist = g.select(F.lit("global").alias("series"), "date", F.col("total_cases").cast("double").alias("y"),
                    F.lit(True).alias("is_train"))
    future = spark.range(1, max(horizons) + 1).select(
        F.lit("global").alias("series"), F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"),
        F.lit(None).cast("double").alias("y"), F.lit(False).alias("is_train"))
    # One fit serves all horizons: a shorter one is the beginning of the longest.
    fc = exponential_smoothing(hist.unionByName(future))
    horizon = F.explode(F.array(*[F.lit(h) for h in horizons]))
    return (fc.select(horizon.alias("horizon"), "date", "model", F.col("y_hat").alias("point"),
                      "lo80", "hi80", "lo95", "hi95")
            .where(F.col("date") <= F.date_add(F.lit(last), F.col("horizon"))))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """One timeline: on training dates 'predicted' is the actual value; on test dates it is
    the exponential-smoothing forecast.  Long form: (date, kind, cases)."""
    split = backtest_split(spark, root)
    fc = ets_forecast(spark, root).select("date", F.col("predicted"))
    joined = split.join(fc, "date", "left")
    pred = F.when(F.col("split") == "train", F.col("total_cases").cast("double")).otherwise(F.col("predicted"))
    return joined.select("date", "split", F.inline(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col("total_cases").cast("double").alias("cases")),
        F.struct(F.lit("predicted").alias("kind"), pred.alias("cases")))))


def smooth_trend(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    g = global_daily_totals(spark, root)
    long = g.select(F.lit("global").alias("series"), "date", F.col("total_cases").cast("double").alias("y"))
    sm = smooth_series(long, span)
    return g.join(sm.select("date", "smoothed"), "date").select("date", "total_cases", "smoothed")


def forecast_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole forecasting job and write its report tables under ``out`` (default: a
    fresh folder under the session's checkpoint folder).  Returns one row per written table."""
    out = out or work_dir(spark, "forecast_report")
    tables = {
        "panel": long_panel(spark, root),
        "backtest_split": backtest_split(spark, root),
        "leaderboard": model_backtest_leaderboard(spark, root),
        "bottom_up": bottom_up_comparison(spark, root),
        "intervals": forecast_intervals(spark, root),
    }
    paths = write_report(tables, out)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what the jobs of the same name return, used by the tests.

CASE_PANEL_SQL = """
WITH c AS (UNPIVOT cases_wide ON COLUMNS('^d[0-9]') INTO NAME day VALUE total_case),
d AS (UNPIVOT deaths_wide ON COLUMNS('^d[0-9]') INTO NAME day VALUE total_death),
j AS (SELECT c.province, c.country, c.lat, c.lon, CAST(strptime(substr(c.day, 2), '%Y_%m_%d') AS DATE) AS date,
             CAST(c.total_case AS BIGINT) AS total_case, CAST(d.total_death AS BIGINT) AS total_death
      FROM c LEFT JOIN d ON c.province IS NOT DISTINCT FROM d.province AND c.country IS NOT DISTINCT FROM d.country
           AND c.lat IS NOT DISTINCT FROM d.lat AND c.lon IS NOT DISTINCT FROM d.lon AND c.day = d.day)
SELECT province, country, lat, lon, date, total_case, total_death,
       total_case - lag(total_case) OVER s AS new_case, total_death - lag(total_death) OVER s AS new_death
FROM j WINDOW s AS (PARTITION BY province, country, lat, lon ORDER BY date)
"""

CASE_CORRECTIONS_SQL = f"""
SELECT province, country, lat, lon, date, new_case, new_death FROM ({CASE_PANEL_SQL})
WHERE new_case < 0 OR new_death < 0
"""

COUNTRY_DAILY_TOTALS_SQL = f"""
SELECT country, date, CAST(sum(total_case) AS BIGINT) AS total_case, CAST(sum(total_death) AS BIGINT) AS total_death,
       CAST(sum(new_case) AS BIGINT) AS new_case, CAST(sum(new_death) AS BIGINT) AS new_death
FROM ({CASE_PANEL_SQL}) GROUP BY country, date
"""

GLOBAL_DAILY_TOTALS_SQL = f"""
SELECT date, CAST(sum(total_case) AS BIGINT) AS total_cases, CAST(sum(total_death) AS BIGINT) AS total_deaths
FROM ({CASE_PANEL_SQL}) GROUP BY date
"""

TOP_COUNTRIES_SQL = f"""
WITH cur AS (SELECT country, max(total_case) AS current_case FROM ({CASE_PANEL_SQL}) GROUP BY country),
t AS (SELECT 'top' AS direction, CAST(row_number() OVER (ORDER BY current_case DESC NULLS LAST, country) AS INTEGER)
             AS position, country, current_case FROM cur),
b AS (SELECT 'bottom' AS direction, CAST(row_number() OVER (ORDER BY current_case ASC NULLS LAST, country) AS INTEGER)
             AS position, country, current_case FROM cur)
SELECT * FROM t WHERE position <= 10 UNION ALL SELECT * FROM b WHERE position <= 10
"""

TOP_COUNTRY_SERIES_SQL = f"""
WITH top AS (SELECT country FROM ({TOP_COUNTRIES_SQL}) WHERE direction = 'top')
SELECT country, date, total_case FROM ({COUNTRY_DAILY_TOTALS_SQL}) WHERE country IN (SELECT country FROM top)
"""

COUNTRY_CASE_SUMMARY_SQL = f"""
WITH s AS (SELECT country, CAST(sum(total_case) AS DOUBLE) AS s FROM ({CASE_PANEL_SQL}) GROUP BY country)
SELECT min(s) AS min, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median, avg(s) AS mean,
       quantile_cont(s, 0.75) AS q3, max(s) AS max
FROM s
"""

BACKTEST_SPLIT_SQL = f"""
WITH g AS ({GLOBAL_DAILY_TOTALS_SQL}), cut AS (SELECT CAST(max(date) - INTERVAL 2 MONTH AS DATE) AS cutoff FROM g)
SELECT date, total_cases, CASE WHEN date <= cutoff THEN 'train' ELSE 'test' END AS split FROM g, cut
"""

LINEAR_TREND_FORECAST_SQL = f"""
WITH split AS ({BACKTEST_SPLIT_SQL}),
t AS (SELECT c.country, c.date, c.total_case, s.split, CAST(c.date - DATE '1970-01-01' AS DOUBLE) AS x
      FROM ({COUNTRY_DAILY_TOTALS_SQL}) c JOIN split s USING (date)),
fit AS (SELECT country, regr_slope(total_case, x) AS b, regr_intercept(total_case, x) AS a, count(*) AS n
        FROM t WHERE split = 'train' AND total_case IS NOT NULL GROUP BY country)
SELECT t.country, t.date, t.total_case AS actual, CASE WHEN fit.n >= 2 THEN fit.a + fit.b * t.x END AS predicted
FROM t LEFT JOIN fit USING (country) WHERE t.split = 'test'
"""

COUNTRY_CASE_GROWTH_SQL = f"""
WITH t AS ({COUNTRY_DAILY_TOTALS_SQL}), l AS (SELECT max(date) AS last FROM t),
p AS (SELECT country, max(CASE WHEN date = last THEN total_case END) AS end_case,
             max(CASE WHEN date = CAST(last - INTERVAL 14 DAY AS DATE) THEN total_case END) AS start_case
      FROM t, l GROUP BY country)
SELECT country, start_case, end_case,
       CASE WHEN start_case > 0 AND end_case > start_case THEN 14 * ln(2) / ln(end_case / start_case) END
           AS doubling_days
FROM p
"""
