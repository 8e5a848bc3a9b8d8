"""The streaming per-film job equals the batch result, across a restart and late repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quarry.sources.schemas import FILMS, RATINGS
from quarry.streaming.film_ratings import film_rating_results, start_film_rating_stream


def test_restart_neither_loses_nor_double_counts(spark):
    base = tempfile.mkdtemp(prefix="quarry-stream-")
    films = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", "Comedy")], FILMS)
    first = [(1, 1, 4.0, 1000), (2, 1, 3.0, 2000), (3, 2, 5.0, 500), (4, 9, 4.0, 100), (5, 1, None, 10)]
    # Second file: an exact repeat of an earlier row, a late row and an off-scale rating.
    second = [(1, 1, 4.0, 1000), (6, 2, 1.0, 100), (7, 2, 2.2, 300)]
    spark.createDataFrame(first, RATINGS).coalesce(1).write.parquet(f"{base}/in/part=1")
    for q in start_film_rating_stream(spark, f"{base}/in", films, f"{base}/state"):
        q.awaitTermination()
    spark.createDataFrame(second, RATINGS).coalesce(1).write.parquet(f"{base}/in/part=2")
    for q in start_film_rating_stream(spark, f"{base}/in", films, f"{base}/state"):
        q.awaitTermination()
    got = {r.film_id: (r.n, r.mean_rating) for r in film_rating_results(spark, f"{base}/state").collect()}
    assert got == {1: (2, 3.5), 2: (2, 3.0)}
    bad = spark.read.parquet(f"{base}/state/quarantine").select("reason").collect()
    assert sorted(r.reason for r in bad) == ["null rating", "rating off the half-star scale", "unknown film_id"]
    last = {r.film_id: r.last_rated_at for r in film_rating_results(spark, f"{base}/state")
            .select("film_id", F.unix_timestamp("last_rated_at").alias("last_rated_at")).collect()}
    assert last == {1: 2000, 2: 500}


def test_replayed_batch_changes_nothing(spark):
    from quarry.streaming.film_ratings import write_updates

    state = tempfile.mkdtemp(prefix="quarry-upsert-")
    schema = "film_id bigint, n bigint, rating_sum double, last_rated_at timestamp"
    b0 = spark.createDataFrame([(1, 2, 6.0, None), (2, 1, 5.0, None)], schema)
    b1 = spark.createDataFrame([(1, 3, 9.0, None)], schema)
    write_updates(b0, 0, state)
    write_updates(b1, 1, state)
    # A restart replays the last batch whose commit was not recorded.
    write_updates(b1, 1, state)
    got = {r.film_id: (r.n, r.mean_rating) for r in film_rating_results(spark, state).collect()}
    assert got == {1: (3, 3.0), 2: (1, 5.0)}


def test_snapshot_keeps_results_and_later_batches_apply(spark):
    from quarry.streaming.film_ratings import snapshot_film_results, write_updates

    state = tempfile.mkdtemp(prefix="quarry-snapshot-")
    schema = "film_id bigint, n bigint, rating_sum double, last_rated_at timestamp"
    write_updates(spark.createDataFrame([(1, 2, 6.0, None), (2, 1, 5.0, None)], schema), 0, state)
    write_updates(spark.createDataFrame([(1, 3, 9.0, None)], schema), 1, state)
    before = {r.film_id: (r.n, r.mean_rating) for r in film_rating_results(spark, state).collect()}
    assert snapshot_film_results(spark, state) == 1
    assert {r.film_id: (r.n, r.mean_rating) for r in film_rating_results(spark, state).collect()} == before
    write_updates(spark.createDataFrame([(2, 2, 7.0, None)], schema), 2, state)
    after = {r.film_id: (r.n, r.mean_rating) for r in film_rating_results(spark, state).collect()}
    assert after == {1: (3, 3.0), 2: (2, 3.5)}


def test_repeats_in_later_batches_count_once_also_without_user(spark):
    from quarry.streaming.film_ratings import count_batch

    state = tempfile.mkdtemp(prefix="quarry-batches-")
    rows = [(None, 1, 4.0, 1000), (1, 1, 2.0, 5000), (1, 1, 2.0, 5000)]
    count_batch(spark.createDataFrame(rows, RATINGS), 0, state)
    later = spark.createDataFrame(rows[:2] + [(2, 1, 3.0, 900)], RATINGS)
    count_batch(later, 1, state)
    count_batch(later, 1, state)  # replayed after a restart
    assert [(r.n, r.mean_rating) for r in film_rating_results(spark, state).collect()] == [(3, 3.0)]
