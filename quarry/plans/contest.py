"""Contest leaderboard: stored result pages to a private-versus-public score comparison,
a flat member list and contest-wide figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources import publish, read_table


def teams(spark: SparkSession, root: str) -> DataFrame:
    """All result rows, overlapping pages de-duplicated (exact repeats count once)."""
    return read_table(spark, root, "contest_teams").distinct()


def team_score_comparison(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The comparison job: write the private-versus-public table under ``out`` (default: a
    fresh folder under the session's checkpoint folder) and return it as written."""
    out = out or work_dir(spark, "team_score_comparison")
    return publish(score_comparison(spark, root), f"{out}/comparison")


def score_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Teams with both scores: private minus public score, its direction and rank change."""
    t = teams(spark, root).filter(F.col("public_score").isNotNull() & F.col("private_score").isNotNull())
    gap = F.col("private_score") - F.col("public_score")
    direction = F.when(gap > 0, "up").when(gap < 0, "down").otherwise("same")
    return t.select("id", "name", "rank", "public_rank", "public_score", "private_score", gap.alias("gap"),
                    direction.alias("direction"), (F.col("public_rank") - F.col("rank")).cast("int").alias("rank_change"))


def team_members(spark: SparkSession, root: str) -> DataFrame:
    t = teams(spark, root)
    return t.select(F.col("id").alias("team_id"), F.posexplode("members").alias("member_pos", "m")).select(
        "team_id", F.col("member_pos").cast("int"), F.col("m.id").alias("member_id"),
        F.col("m.username").alias("username"), F.col("m.user.avatar").alias("avatar"))


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    t = teams(spark, root)
    both = F.col("public_score").isNotNull() & F.col("private_score").isNotNull()
    return t.agg(
        F.count_distinct("id").alias("n_teams"),
        F.sum(F.when(F.col("members").isNull(), 0).otherwise(F.size("members"))).cast("bigint").alias("n_members"),
        F.count_distinct(F.when(F.col("num_submissions") > 0, F.col("id"))).alias("n_active"),
        F.avg("public_score").alias("mean_public"),
        F.avg("private_score").alias("mean_private"),
        F.corr(F.when(both, F.col("public_score")), F.when(both, F.col("private_score"))).alias("corr"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TEAM_SCORE_COMPARISON_SQL = """
SELECT id, name, rank, public_rank, public_score, private_score, private_score - public_score AS gap,
       CASE WHEN private_score > public_score THEN 'up' WHEN private_score < public_score THEN 'down' ELSE 'same' END
           AS direction,
       CAST(public_rank - rank AS INTEGER) AS rank_change
FROM (SELECT DISTINCT * FROM contest_teams) WHERE public_score IS NOT NULL AND private_score IS NOT NULL
"""

TEAM_MEMBERS_SQL = """
WITH e AS (SELECT id AS team_id, unnest(members) AS m, CAST(generate_subscripts(members, 1) - 1 AS INTEGER) AS member_pos
           FROM (SELECT DISTINCT * FROM contest_teams))
SELECT team_id, member_pos, m.id AS member_id, m.username AS username, m."user".avatar AS avatar FROM e
"""

TEAM_SUMMARY_SQL = """
SELECT count(DISTINCT id) AS n_teams, CAST(sum(coalesce(len(members), 0)) AS BIGINT) AS n_members,
       count(DISTINCT CASE WHEN num_submissions > 0 THEN id END) AS n_active,
       avg(public_score) AS mean_public, avg(private_score) AS mean_private,
       corr(public_score, private_score) AS corr
FROM (SELECT DISTINCT * FROM contest_teams)
"""
