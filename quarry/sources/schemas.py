"""Declared schemas of the stored input tables.

Readers pass these to ``spark.read.schema(...)`` so a job never depends on inference and a
column of the wrong type fails at read time instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

FILMS = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

STATEMENT_CELLS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("amount_text", T.StringType()),
])

VENUES = T.StructType([
    T.StructField("venue_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("address", T.StringType()),
    ])),
])

POSTAL_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
])

POSTAL_COORDS = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TEAM_MEMBER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("avatar", T.StringType())])),
])

CONTEST_TEAMS = T.StructType([
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("public_rank", T.IntegerType()),
    T.StructField("last_week_rank", T.IntegerType()),
    T.StructField("public_score", T.DoubleType()),
    T.StructField("private_score", T.DoubleType()),
    T.StructField("num_submissions", T.IntegerType()),
    T.StructField("last_submission_at", T.StringType()),
    T.StructField("members", T.ArrayType(TEAM_MEMBER)),
])

TOPIC_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("word_ids", T.ArrayType(T.IntegerType())),
    T.StructField("label", T.IntegerType()),
])

# Leading identifier columns of the wide cumulative tables; every other column is one day.
WIDE_SERIES_KEYS = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

DECLARED = {
    "ratings": RATINGS,
    "films": FILMS,
    "statement_cells": STATEMENT_CELLS,
    "venues": VENUES,
    "postal_rows": POSTAL_ROWS,
    "postal_coords": POSTAL_COORDS,
    "contest_teams": CONTEST_TEAMS,
    "topic_docs": TOPIC_DOCS,
}
