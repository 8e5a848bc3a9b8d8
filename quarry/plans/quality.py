"""One table with the quality of every model after a full rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.unions import union_evolving
from quarry.plans import cases, ratings, topics
from quarry.session import work_dir
from quarry.sources import publish

COLUMNS = {"workload": "string", "method": "string", "n": "bigint", "rmse": "double", "loss": "double",
           "accuracy": "double", "passing": "boolean"}


def model_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rating, forecasting and topic models side by side: ``workload``, ``method``, rows scored
    (``n``) and the figures that the workload has; others are null.

    The rating rows are those of the hold-out report.  Each forecasting method is scored over all
    countries and test dates that have an actual value.  Written under ``out``, by default a fresh
    folder under the session's checkpoint folder."""
    rating = ratings.rating_report(spark, root).select(
        F.lit("rating").alias("workload"), "method", F.col("n_scored").alias("n"), "rmse", "passing")
    actual = cases.country_daily_totals(spark, root).select("country", "date", F.col("total_case").alias("actual"))
    routed = cases.country_forecast(spark, root).join(actual, ["country", "date"], "left").withColumnRenamed("y_hat", "predicted")
    forecasts = {"linear": cases.linear_trend_forecast(spark, root), "knn": cases.knn_trend_forecast(spark, root),
                 "svr": cases.svr_trend_forecast(spark, root), "routed": routed}
    error = F.col("actual") - F.col("predicted")
    scored = {method: forecast.agg(F.count(error).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")).select(
        F.lit("forecast").alias("workload"), F.lit(method).alias("method"), "n", "rmse") for method, forecast in forecasts.items()}
    topic = topics.topic_metrics(spark, root).select(
        F.lit("topic").alias("workload"), F.lit("network").alias("method"), F.col("n").cast("bigint").alias("n"),
        F.col("loss").cast("double").alias("loss"), F.col("accuracy").cast("double").alias("accuracy"))
    rows = union_evolving({"rating report": rating, **scored, "topic metrics": topic})
    return publish(rows.select(*COLUMNS), f"{out or work_dir(spark, 'model_quality_report')}/report")
