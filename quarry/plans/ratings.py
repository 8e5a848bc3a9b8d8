"""Film rating jobs: clean facts, profiles, the additive effects model, its hold-out
evaluation and the regularisation sweep.

Every job takes ``(spark, root)`` where ``root`` holds ``ratings.parquet`` and
``films.parquet``.  The clean fact table is the shared input of all later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nearest_sunday
from quarry.operators.effects import (effect_rows, fit_effects, fit_two_way_least_squares, predict_slots,
                                      prefix_rmse, rmse_by_slot)
from quarry.operators.joins import sized_broadcast
from quarry.operators.splits import exact_hash_draw, quantile_strata, warm_holdout
from quarry.session import materialize, work_dir
from quarry.sources import publish, read_table, write_table

# The valid star values: half stars from 0.5 to 5.0.
STAR_VALUES = [k / 2 for k in range(1, 11)]
# Hold-out RMSE a model must beat (strictly) to pass.
RMSE_TARGET = 0.86490
FACTORS = ["film_id", "user_id", "genres", "week"]
FACTOR_NAMES = {"film_id": "film", "user_id": "user", "genres": "genres", "week": "week"}
ROW_KEY = ["user_id", "film_id", "rating", "rated_at_s"]
SPLIT_SEED = 1
INNER_SPLIT_SEED = 2


def checked_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw rating rows joined to their film, with a ``reason`` for invalid rows."""
    ratings = read_table(spark, root, "ratings").distinct()
    films = read_table(spark, root, "films").select("film_id", "title", "genres", F.lit(True).alias("__known"))
    joined = ratings.join(sized_broadcast(films), "film_id", "left")
    return joined.withColumn("reason", _reason()).drop("__known")


def _reason():
    return (F.when(F.col("rating").isNull(), "null rating")
            .when(~F.col("rating").isin(*STAR_VALUES), "rating off the half-star scale")
            .when(F.col("rated_at").isNull(), "null rated_at")
            .when(F.col("__known").isNull(), "unknown film_id"))


def _invalid(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("user_id", "film_id", "rating", "rated_at", "reason")


def ratings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invalid rating rows with the reason each was set aside."""
    return _invalid(checked_ratings(spark, root))


def _valid_with_seconds(checked: DataFrame) -> DataFrame:
    c = checked.filter(F.col("reason").isNull())
    return c.select("user_id", "film_id", "rating",
                    F.timestamp_seconds("rated_at").alias("rated_at"),
                    "title", "genres", nearest_sunday(F.col("rated_at")).alias("week"),
                    F.col("rated_at").alias("rated_at_s"))


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated ratings enriched with film title, genres and rating week (the
    plan, not written; the profiles and models build on it)."""
    return _valid_with_seconds(checked_ratings(spark, root)).drop("rated_at_s")


CLEAN_COLUMNS = ["user_id", "film_id", "rating", "rated_at", "title", "genres", "week"]


def ratings_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaning job: write the clean fact table (partitioned by rating year) and the
    quarantine table under ``out`` (default: a fresh folder under the session's checkpoint
    folder), and return the clean table as written.  Rows are checked once for both tables,
    and gathered by year so that each year gets few files; titles and genres join them after that."""
    out = out or work_dir(spark, "ratings_clean")
    films = read_table(spark, root, "films").select("film_id", "title", "genres")
    known = films.select("film_id").distinct().withColumn("__known", F.lit(True))
    checked = materialize(read_table(spark, root, "ratings").distinct().join(sized_broadcast(known), "film_id", "left")
                          .withColumn("reason", _reason()).drop("__known"))
    write_table(_invalid(checked), f"{out}/quarantine")
    by_year = checked.filter(F.col("reason").isNull()).withColumn(
        "year", F.year(nearest_sunday(F.col("rated_at")))).hint("rebalance", F.col("year"))
    clean = _valid_with_seconds(by_year.join(sized_broadcast(films), "film_id")).drop("rated_at_s")
    return publish(clean.withColumn("year", F.year("week")), f"{out}/clean", partition_by=["year"]).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- profiles

def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    c = clean_ratings(spark, root)
    return c.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("film_id").alias("n_films"),
        F.count_distinct("genres").alias("n_genres"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    c = clean_ratings(spark, root)
    counts = c.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def _with_ties_rank(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly larger ``value``) is <= k.

    The k-th largest value is found with a top-k (no global sort of all groups), then every
    row at or above it is kept, so boundary ties all survive."""
    counts = materialize(counts)
    kth = counts.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).first()[0]
    if kth is None:
        return counts.withColumn("rank", F.lit(None).cast("int")).limit(0)
    top = counts.filter(F.col(value) >= F.lit(kth))
    # Rank the at most k distinct values, not the rows: any number of rows may tie.
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.groupBy(value).agg(F.count(F.lit(1)).alias("__n")).select(
        value, (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), value)


def most_rated_films(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    c = clean_ratings(spark, root)
    counts = c.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.first("title").alias("title"))
    return _with_ties_rank(counts, "n_ratings", k).select("film_id", "title", "n_ratings", "rank")


def most_active_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    c = clean_ratings(spark, root)
    counts = c.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return _with_ties_rank(counts, "n_ratings", k).select("user_id", "n_ratings", "mean_rating", "rank")


def user_activity_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] of ratings per user; the last bin includes max."""
    per_user = materialize(clean_ratings(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("c")))
    lo, hi = (int(x or 0) for x in per_user.agg(F.min("c"), F.max("c")).first())
    w = (hi - lo) / bins
    # In whole numbers, so that a count on a bin's lower bound never falls below it.
    b = F.expr(f"least((c - {lo}) * {bins} div {hi - lo} + 1, {bins})") if hi > lo else F.lit(1)
    counts = per_user.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_users"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")))


def genre_mean_se(spark: SparkSession, root: str, min_n: int = 1000) -> DataFrame:
    c = clean_ratings(spark, root)
    g = (c.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
                                 F.stddev_samp("rating").alias("sd"))
         .filter(F.col("n") >= min_n))
    se = F.col("sd") / F.sqrt(F.col("n"))
    return (g.withColumn("se", se)
            .select("genres", "n", "mean", "se",
                    (F.col("mean") - 2 * F.col("se")).alias("lower"),
                    (F.col("mean") + 2 * F.col("se")).alias("upper"))
            .withColumn("rank", F.row_number().over(Window.orderBy("mean", "genres")).cast("int")))


def single_genre_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each rating counted once under every distinct genre of its film.

    Genres are split per film (a small table) and joined back, so the fact table is only
    widened by the genres each film really lists."""
    c = clean_ratings(spark, root)
    per_film = c.groupBy("film_id", "genres").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    exploded = per_film.select(F.explode(F.array_distinct(F.split("genres", "\\|", -1))).alias("genre"), "n", "s")
    return exploded.groupBy("genre").agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean"))


def weekly_rating_mean(spark: SparkSession, root: str) -> DataFrame:
    c = clean_ratings(spark, root)
    return c.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def rating_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share for every raw column of ratings and films, in one pass each."""
    parts = []
    for name in ("ratings", "films"):
        df = read_table(spark, root, name)
        aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        wide = df.agg(*aggs)
        long = wide.unpivot("__rows", df.columns, "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("n_null").cast("bigint").alias("n_null"),
                                 (F.col("n_null") / F.col("__rows")).alias("share")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- effects model

def rating_effects(spark: SparkSession, root: str, lam: float = 5.0) -> DataFrame:
    clean = materialize(clean_ratings(spark, root).select("rating", *FACTORS))
    model = fit_effects(clean, "rating", FACTORS, [lam])
    return effect_rows(model, 0, total_rows=clean.count(), names=FACTOR_NAMES)


def rating_predict(spark: SparkSession, root: str, lam: float = 5.0) -> DataFrame:
    clean = materialize(clean_ratings(spark, root))
    model = fit_effects(clean, "rating", FACTORS, [lam])
    scored = predict_slots(model, clean, how="left")
    pred = F.col("__pred")[0]
    return scored.select("user_id", "film_id", "rated_at", "rating", pred.alias("pred"),
                         (F.col("rating") - pred).alias("error"))


def rating_effect_shrinkage(spark: SparkSession, root: str, lam: float = 5.0) -> DataFrame:
    """How much regularisation moves each level: the unregularised (lam 0) and the ``lam``
    effect of every factor level side by side, with its n and the difference.  Both come
    from one fit with two slots on all clean ratings, so sparse levels (small n) show the
    largest pull towards zero."""
    clean = materialize(clean_ratings(spark, root).select("rating", *FACTORS))
    model = fit_effects(clean, "rating", FACTORS, [0.0, lam])
    plain = effect_rows(model, 0, names=FACTOR_NAMES).filter(F.col("factor") != "mean")
    shrunk = effect_rows(model, 1, names=FACTOR_NAMES).filter(F.col("factor") != "mean")
    return (plain.withColumnRenamed("effect", "effect_plain")
            .join(shrunk.select("factor", "level", F.col("effect").alias("effect_regularised")), ["factor", "level"])
            .select("factor", "level", "n", "effect_plain", "effect_regularised",
                    (F.col("effect_regularised") - F.col("effect_plain")).alias("shift")))


def weekly_effect_series(spark: SparkSession, root: str, lam: float = 5.0) -> DataFrame:
    """The fitted week effects (``lam``, after film, user and genres) as a dated series
    beside the number and mean of ratings that week: the time effect the model keeps once
    the other factors are accounted for."""
    clean = materialize(clean_ratings(spark, root).select("rating", *FACTORS))
    model = fit_effects(clean, "rating", FACTORS, [lam])
    weekly = clean.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    effect = model.tables["week"].select("week", F.col("effect")[0].alias("week_effect"))
    return weekly.join(effect, "week", "left").select("week", "n", "mean", "week_effect")


def genre_effect_ranking(spark: SparkSession, root: str, lam: float = 5.0, min_n: int = 1000) -> DataFrame:
    """Genre combinations with at least ``min_n`` ratings ranked by their fitted ``lam``
    effect (what the genres add once film and user are accounted for), beside their raw mean
    rating and its rank: separates taste for a genre from the films that carry it."""
    clean = materialize(clean_ratings(spark, root).select("rating", *FACTORS))
    model = fit_effects(clean, "rating", FACTORS, [lam])
    raw = clean.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    eff = model.tables["genres"].select("genres", F.col("effect")[0].alias("effect"))
    kept = raw.filter(F.col("n") >= min_n).join(eff, "genres")
    return kept.select(
        "genres", "n", "mean", "effect",
        F.row_number().over(Window.orderBy(F.col("effect").desc(), "genres")).cast("int").alias("effect_rank"),
        F.row_number().over(Window.orderBy(F.col("mean").desc(), "genres")).cast("int").alias("mean_rank"))


def _holdout(df: DataFrame, seed: int, fraction: float = 0.1) -> DataFrame:
    strat = quantile_strata(df, "rating")
    drawn = exact_hash_draw(strat, fraction, ROW_KEY, seed, stratum_col="stratum")
    return warm_holdout(drawn, "drawn", ["user_id", "film_id"]).drop("drawn")


def holdout_facts(spark: SparkSession, root: str, genres: bool = True) -> DataFrame:
    """Clean ratings with ``in_test``, the split that every hold-out evaluation shares.

    Only whole rating rows are stored, with the film's ``genres`` where asked for; the time and the
    week are worked out from the seconds wherever they are read."""
    valid = checked_ratings(spark, root).filter(F.col("reason").isNull()).withColumnRenamed("rated_at", "rated_at_s")
    clean = materialize(valid.select(*ROW_KEY, *["genres"] * genres))
    return materialize(_holdout(clean, SPLIT_SEED)).withColumns({
        "rated_at": F.timestamp_seconds("rated_at_s"), "week": nearest_sunday(F.col("rated_at_s"))})


def rating_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 10% hold-out by rating quartile, cold test rows moved back to training."""
    split = holdout_facts(spark, root, genres=False)
    return split.select("user_id", "film_id", "rating", "rated_at", "stratum", "in_test")


LADDER = ["film", "film+user", "film+user+genres", "film+user+genres+week"]


def rating_report(spark: SparkSession, root: str, out: str | None = None, lam: float = 5.0) -> DataFrame:
    """The evaluation job: write the six-row hold-out report under ``out`` (default: a fresh
    folder under the session's checkpoint folder) and return it as written."""
    out = out or work_dir(spark, "rating_report")
    return publish(holdout_report(spark, root, lam), f"{out}/report")


def holdout_report(spark: SparkSession, root: str, lam: float = 5.0) -> DataFrame:
    """Hold-out RMSE of the mean, the four nested unregularised models and the lam model.

    One fit with two slots (lam 0 and ``lam``) yields all six: the nested models are prefixes
    of the lam-0 fit because each effect only sees the residual of the earlier ones."""
    split = holdout_facts(spark, root)
    train = split.filter(~F.col("in_test"))
    test = split.filter(F.col("in_test"))
    model = fit_effects(train, "rating", FACTORS, [0.0, lam])
    rows = []
    mean_row = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(model.mu), 2))).alias("rmse"),
                        F.count(F.lit(1)).alias("n_scored"))
    rows.append(mean_row.select(F.lit("mean").alias("method"), "rmse", "n_scored",
                                F.lit(0).cast("bigint").alias("n_missing")))
    # All nested models and both slots scored in one pass over the test rows.
    m = materialize(prefix_rmse(model, test, "rating"))
    slots = [(name, k, 0) for k, name in enumerate(LADDER, start=1)] + [("regularised", len(FACTORS), 1)]
    for name, k, i in slots:
        rows.append(m.select(F.lit(name).alias("method"), F.col(f"rmse_{k}_{i}").alias("rmse"),
                             F.col(f"n_{k}_{i}").alias("n_scored"), F.col(f"miss_{k}_{i}").alias("n_missing")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passing", F.col("rmse") < F.lit(RMSE_TARGET))


def sweep_grid() -> list[float]:
    """-0.5 to 8.0 by 0.1, built from integers (86 values)."""
    return [k / 10 for k in range(-5, 81)]


def lambda_sweep(spark: SparkSession, root: str) -> DataFrame:
    """RMSE for each lam on an inner hold-out of the training rows; ``best`` marks the arg-min."""
    split = holdout_facts(spark, root)
    train = split.filter(~F.col("in_test")).drop("in_test", "stratum", "rated_at")
    inner = materialize(_holdout(train, INNER_SPLIT_SEED))
    lams = sweep_grid()
    model = fit_effects(inner.filter(~F.col("in_test")), "rating", FACTORS, lams)
    scored = predict_slots(model, inner.filter(F.col("in_test")), how="inner")
    m = rmse_by_slot(scored, "rating", len(lams))
    stack = F.array(*[F.struct(F.lit(lam).alias("lam"), F.col(f"rmse_{i}").alias("rmse"),
                               F.col(f"n_{i}").alias("n_scored")) for i, lam in enumerate(lams)])
    long = m.select(F.inline(stack))
    best = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "lam")) == 1
    return long.withColumn("best", best)


def user_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per user and calendar year (UTC), with the number and share of half-star ones."""
    half = F.count_if(F.col("rating") % 1 != 0)
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int")))  # in any session time zone
    counts = clean_ratings(spark, root).groupBy("user_id", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n"), half.alias("n_half"))
    return counts.withColumn("half_share", F.col("n_half") / F.col("n"))


def factor_regression(spark: SparkSession, root: str, max_iter: int = 500) -> DataFrame:
    """Least squares on one-hot film and user indicators (no regularisation), scored on the
    hold-out.

    The normal equations of the indicator model are solved by conjugate gradients whose steps
    are mean residuals per film and user, instead of a solver over an indicator matrix, so it
    runs as grouped aggregations at any number of films and users.  Test rows with a film or
    user unseen in training are counted as missing, as in the report."""
    split = holdout_facts(spark, root, genres=False)
    train = split.filter(~F.col("in_test"))
    test = split.filter(F.col("in_test"))
    model = fit_two_way_least_squares(train, "rating", ["film_id", "user_id"], max_iter=max_iter)
    m = rmse_by_slot(predict_slots(model, test, how="left"), "rating", 1)
    return m.select(F.lit("one-hot film+user least squares").alias("method"), F.col("rmse_0").alias("rmse"),
                    F.col("n_0").alias("n_scored"), F.col("miss_0").alias("n_missing"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in plain SQL what the job of the same name returns; the tests run it
# over the same tables and compare.

CLEAN_RATINGS_SQL = """
SELECT d.user_id, d.film_id, d.rating, to_timestamp(d.rated_at) AS rated_at, f.title, f.genres,
       DATE '1970-01-04' + CAST(floor((d.rated_at + 43200) / 604800.0) * 7 AS INTEGER) AS week
FROM (SELECT DISTINCT user_id, film_id, rating, rated_at FROM ratings) d
JOIN films f ON f.film_id = d.film_id
WHERE d.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND d.rated_at IS NOT NULL
"""

RATINGS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT d.user_id, d.film_id, d.rating, d.rated_at,
         CASE WHEN d.rating IS NULL THEN 'null rating'
              WHEN d.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating off the half-star scale'
              WHEN d.rated_at IS NULL THEN 'null rated_at'
              WHEN f.film_id IS NULL THEN 'unknown film_id' END AS reason
  FROM (SELECT DISTINCT user_id, film_id, rating, rated_at FROM ratings) d
  LEFT JOIN films f ON f.film_id = d.film_id)
WHERE reason IS NOT NULL
"""

RATING_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT film_id) AS n_films,
       count(DISTINCT genres) AS n_genres, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM clean
"""

RATING_VALUE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY rating
"""

MOST_RATED_FILMS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
c AS (SELECT film_id, count(*) AS n FROM clean GROUP BY film_id),
r AS (SELECT film_id, n, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT r.film_id, f.title, r.n AS n_ratings, CAST(r.rk AS INTEGER) AS rank
FROM r JOIN films f ON f.film_id = r.film_id WHERE r.rk <= 100
"""

MOST_ACTIVE_USERS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
c AS (SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM clean GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT user_id, n AS n_ratings, mean_rating, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 100
"""

USER_ACTIVITY_BY_YEAR_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT user_id, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n, count(*) FILTER (rating % 1 <> 0) AS n_half,
       count(*) FILTER (rating % 1 <> 0) / count(*) AS half_share
FROM clean GROUP BY ALL
"""

USER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
c AS (SELECT user_id, count(*) AS c FROM clean GROUP BY user_id),
s AS (SELECT CAST(min(c) AS DOUBLE) AS lo, CAST(max(c) AS DOUBLE) AS hi, (max(c) - min(c)) / 30.0 AS w FROM c),
b AS (SELECT CASE WHEN s.w = 0 THEN 1
             ELSE CAST(least((c.c - CAST(s.lo AS BIGINT)) * 30 // CAST(s.hi - s.lo AS BIGINT) + 1, 30) AS INTEGER) END AS bin
      FROM c, s),
spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT spine.bin, s.lo + (spine.bin - 1) * s.w AS lower, s.lo + spine.bin * s.w AS upper,
       CAST(count(b.bin) AS BIGINT) AS n_users
FROM spine CROSS JOIN s LEFT JOIN b ON b.bin = spine.bin
GROUP BY spine.bin, s.lo, s.w
"""

GENRE_MEAN_SE_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
g AS (SELECT genres, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM clean GROUP BY genres HAVING count(*) >= 1000)
SELECT genres, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean, genres) AS INTEGER) AS rank
FROM g
"""

SINGLE_GENRE_MEAN_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
e AS (SELECT rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM clean)
SELECT genre, count(*) AS n, avg(rating) AS mean FROM e GROUP BY genre
"""

WEEKLY_RATING_MEAN_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT week, count(*) AS n, avg(rating) AS mean FROM clean GROUP BY week
"""

RATING_NULL_PROFILE_SQL = """
SELECT 'ratings' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_null,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS share FROM ratings
UNION ALL SELECT 'ratings', 'film_id', count(*) FILTER (WHERE film_id IS NULL),
       count(*) FILTER (WHERE film_id IS NULL) / count(*) FROM ratings
UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL),
       count(*) FILTER (WHERE rating IS NULL) / count(*) FROM ratings
UNION ALL SELECT 'ratings', 'rated_at', count(*) FILTER (WHERE rated_at IS NULL),
       count(*) FILTER (WHERE rated_at IS NULL) / count(*) FROM ratings
UNION ALL SELECT 'films', 'film_id', count(*) FILTER (WHERE film_id IS NULL),
       count(*) FILTER (WHERE film_id IS NULL) / count(*) FROM films
UNION ALL SELECT 'films', 'title', count(*) FILTER (WHERE title IS NULL),
       count(*) FILTER (WHERE title IS NULL) / count(*) FROM films
UNION ALL SELECT 'films', 'genres', count(*) FILTER (WHERE genres IS NULL),
       count(*) FILTER (WHERE genres IS NULL) / count(*) FROM films
"""

def effects_cte_sql(lam: float) -> str:
    """Sequential effects with one lam: film, then user, genres and week on the residual."""
    return f"""
clean AS ({CLEAN_RATINGS_SQL}),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM clean),
bf AS (SELECT film_id, count(*) AS n, sum(rating - mu) / (count(*) + {lam}) AS e FROM clean, m GROUP BY film_id),
bu AS (SELECT c.user_id, count(*) AS n, sum(c.rating - m.mu - bf.e) / (count(*) + {lam}) AS e
       FROM clean c JOIN bf USING (film_id), m GROUP BY c.user_id),
bg AS (SELECT c.genres, count(*) AS n, sum(c.rating - m.mu - bf.e - bu.e) / (count(*) + {lam}) AS e
       FROM clean c JOIN bf USING (film_id) JOIN bu USING (user_id), m GROUP BY c.genres),
bw AS (SELECT c.week, count(*) AS n, sum(c.rating - m.mu - bf.e - bu.e - bg.e) / (count(*) + {lam}) AS e
       FROM clean c JOIN bf USING (film_id) JOIN bu USING (user_id) JOIN bg USING (genres), m GROUP BY c.week)
"""


def effect_rows_sql(lam: float) -> str:
    return f"""
WITH {effects_cte_sql(lam)}
SELECT 'film' AS factor, CAST(film_id AS VARCHAR) AS level, n, e AS effect FROM bf
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, e FROM bu
UNION ALL SELECT 'genres', genres, n, e FROM bg
UNION ALL SELECT 'week', strftime(week, '%Y-%m-%d'), n, e FROM bw
UNION ALL SELECT 'mean', NULL, n, mu FROM m
"""


EFFECTS_CTE_SQL = effects_cte_sql(5.0)

RATING_EFFECTS_SQL = effect_rows_sql(5.0)

RATING_EFFECT_SHRINKAGE_SQL = f"""
SELECT p.factor, p.level, p.n, p.effect AS effect_plain, r.effect AS effect_regularised, r.effect - p.effect AS shift
FROM ({effect_rows_sql(0.0)}) p JOIN ({effect_rows_sql(5.0)}) r USING (factor, level)
WHERE p.factor <> 'mean'
"""

WEEKLY_EFFECT_SERIES_SQL = f"""
WITH {EFFECTS_CTE_SQL},
wk AS (SELECT week, count(*) AS n, avg(rating) AS mean FROM clean GROUP BY week)
SELECT wk.week, wk.n, wk.mean, bw.e AS week_effect FROM wk LEFT JOIN bw USING (week)
"""

RATING_PREDICT_SQL = f"""
WITH {EFFECTS_CTE_SQL}
SELECT c.user_id, c.film_id, c.rated_at, c.rating, m.mu + bf.e + bu.e + bg.e + bw.e AS pred,
       c.rating - (m.mu + bf.e + bu.e + bg.e + bw.e) AS error
FROM clean c JOIN bf USING (film_id) JOIN bu USING (user_id) JOIN bg USING (genres) JOIN bw USING (week), m
"""

GENRE_EFFECT_RANKING_SQL = f"""
WITH {EFFECTS_CTE_SQL},
raw AS (SELECT genres, count(*) AS n, avg(rating) AS mean FROM clean GROUP BY genres HAVING count(*) >= 1000)
SELECT raw.genres, raw.n, raw.mean, bg.e AS effect,
       CAST(row_number() OVER (ORDER BY bg.e DESC, raw.genres) AS INTEGER) AS effect_rank,
       CAST(row_number() OVER (ORDER BY raw.mean DESC, raw.genres) AS INTEGER) AS mean_rank
FROM raw JOIN bg USING (genres)
"""
