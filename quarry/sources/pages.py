"""Stored JSON result pages of a paged API (one JSON document per line), read in one scan.

A page looks like ``{"offset": 0, "data": {"contest": {"teams": {"nodes": [...]}}}}``.
Every page of a folder is read by a single ``spark.read.json`` with a declared schema and the
node arrays are exploded with their positions, so paging never becomes a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import TEAM_MEMBER

# Node fields as the API names them -> column names of the contest_teams table.
TEAM_NODE_FIELDS = [
    ("id", "id", T.StringType()),
    ("name", "name", T.StringType()),
    ("rank", "rank", T.IntegerType()),
    ("publicRank", "public_rank", T.IntegerType()),
    ("lastWeekRank", "last_week_rank", T.IntegerType()),
    ("publicScore", "public_score", T.DoubleType()),
    ("privateScore", "private_score", T.DoubleType()),
    ("numSubmissions", "num_submissions", T.IntegerType()),
    ("lastSubmissionAt", "last_submission_at", T.StringType()),
    ("members", "members", T.ArrayType(TEAM_MEMBER)),
]

TEAM_NODE = T.StructType([T.StructField(api, dtype) for api, _, dtype in TEAM_NODE_FIELDS])

TEAM_PAGE = T.StructType([
    T.StructField("offset", T.IntegerType()),
    T.StructField("data", T.StructType([T.StructField("contest", T.StructType([
        T.StructField("teams", T.StructType([T.StructField("nodes", T.ArrayType(TEAM_NODE))]))]))])),
])


def read_team_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per team node: page offset, position in the page, then the node fields."""
    pages = spark.read.schema(TEAM_PAGE).json(path)
    nodes = pages.select(F.col("offset").alias("page_offset"),
                         F.posexplode("data.contest.teams.nodes").alias("node_pos", "node"))
    return nodes.select("page_offset", F.col("node_pos").cast("int"),
                        *[F.col(f"node.{api}").alias(col) for api, col, _ in TEAM_NODE_FIELDS])


def write_team_pages(teams: DataFrame, path: str) -> str:
    """Render a contest_teams table back into JSON result pages (one page per offset) in a
    new folder ``path``."""
    node = F.struct(*[F.col(col).alias(api) for api, col, _ in TEAM_NODE_FIELDS])
    pages = (teams.groupBy("page_offset")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("node_pos"), node.alias("node")))).alias("nodes"))
             .select(F.col("page_offset").alias("offset"),
                     F.struct(F.struct(F.struct(F.transform("nodes", lambda x: x["node"]).alias("nodes"))
                                       .alias("teams")).alias("contest")).alias("data")))
    pages.write.json(path)
    return path
