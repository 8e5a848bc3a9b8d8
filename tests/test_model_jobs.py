"""Splits, models and counts whose results no SQL states: checked by their defining properties."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarry.plans import ratings, topics
from quarry.sources.sinks import publish


def test_rating_holdout_is_a_tenth_of_each_stratum_and_warm(spark, sf001):
    split = ratings.rating_holdout_split(spark, sf001).toPandas()
    assert split["stratum"].nunique() > 1
    for _, rows in split.groupby("stratum"):
        assert 0 < rows["in_test"].sum() <= math.ceil(0.1 * len(rows))
    train, test = split[~split["in_test"]], split[split["in_test"]]
    assert set(test["film_id"]) <= set(train["film_id"]) and set(test["user_id"]) <= set(train["user_id"])


def test_lambda_sweep_has_one_best_of_86(spark, sf001):
    rows = ratings.lambda_sweep(spark, sf001).toPandas()
    assert len(rows) == 86 and rows["best"].sum() == 1
    assert rows.loc[rows["best"], "rmse"].iloc[0] == rows["rmse"].min()


def test_factor_regression_beats_the_mean_and_never_stops_early(spark, sf001):
    found = ratings.factor_regression(spark, sf001).first()
    mean = ratings.rating_report(spark, sf001).filter("method = 'mean'").first()
    assert found.rmse < mean.rmse
    with pytest.raises(RuntimeError, match="did not converge"):
        ratings.factor_regression(spark, sf001, max_iter=1)


def test_activity_on_a_bin_edge_goes_up(spark, tmp_path):
    counts = {1: 4, 2: 27, 3: 50}  # 46 apart: 23 above the least is exactly the lower bound of bin 16
    rows = [(user, film, 3.0, 1_000_000_000 + film) for user, n in counts.items() for film in range(n)]
    spark.createDataFrame(rows, "user_id bigint, film_id bigint, rating double, rated_at bigint").write.parquet(str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(k, f"Film {k} (1999)", "Drama") for k in range(50)], "film_id bigint, title string, genres string").write.parquet(
        str(tmp_path / "films.parquet"))
    bins = {r.bin: r.n_users for r in ratings.user_activity_histogram(spark, str(tmp_path)).collect()}
    assert {b for b, n in bins.items() if n} == {1, 16, 30} and len(bins) == 30


def test_publish_keeps_an_empty_partitioned_table(spark, tmp_path):
    empty = spark.createDataFrame([], "a int, year int")
    stored = publish(empty, str(tmp_path / "table"), partition_by=["year"])
    assert stored.columns == ["a", "year"] and stored.count() == 0


def test_topic_split_and_classifier(spark, sf001):
    split = topics.topic_split(spark, sf001).toPandas()
    assert split["in_test"].sum() == math.ceil(0.2 * len(split))
    metrics = topics.topic_metrics(spark, sf001).first()
    assert metrics.n == split["in_test"].sum()
    assert metrics.accuracy > split.loc[split["in_test"], "label"].value_counts(normalize=True).iloc[0] + 0.1


def test_document_word_ids_match_a_plain_count(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    words = {k: re.findall(r"[^\W_]+", t.lower()) for k, t in texts.items()}
    ranked = sorted(Counter(w for ws in words.values() for w in ws).items(), key=lambda x: (-x[1], x[0]))
    ids = {w: rank + 3 for rank, (w, _) in enumerate(ranked, 1) if rank + 3 < 1000}
    found = topics.document_word_ids(spark, sf001).collect()
    assert {r.doc_id: r.word_ids for r in found} == {k: [1, *(ids.get(w, 2) for w in ws)] for k, ws in words.items()}
    assert all(r.n_oov == r.word_ids.count(2) for r in found)
