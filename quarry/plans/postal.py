"""Postal directory: scraped table rows to one geocoded row per postcode and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rtrim_text, scrub_tokens
from quarry.session import work_dir
from quarry.sources import publish, read_table, write_table
from quarry.sources.html_tables import html_table_rows, table_columns

UNASSIGNED = "Not assigned"
# Tokens removed from merged neighbourhood lists: the unassigned marker, an empty-cell
# placeholder and the empty string.
DROPPED_TOKENS = ("Not assigned", "None", "")


# Header labels of the stored postal-code table pages -> column names.
PAGE_COLUMNS = {"Postcode": "postcode", "Borough": "borough", "Neighbourhood": "neighbourhood"}


def postal_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Stored pages (page_id, html) to the rows of their first table, in the layout of the
    ``postal_rows`` table: (page_id, row_pos, postcode, borough, neighbourhood)."""
    return table_columns(html_table_rows(pages), PAGE_COLUMNS)


def _merged(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "postal_rows").distinct()
    cells = rows.select("page_id", "row_pos", rtrim_text(F.col("postcode")).alias("postcode"),
                        rtrim_text(F.col("borough")).alias("borough"),
                        rtrim_text(F.col("neighbourhood")).alias("neighbourhood"))
    cells = cells.filter(F.col("borough") != UNASSIGNED)
    merged = cells.groupBy("postcode", "borough").agg(
        F.expr("listagg(neighbourhood, ',') WITHIN GROUP (ORDER BY page_id, row_pos)").alias("joined"))
    scrubbed = scrub_tokens(F.col("joined"), DROPPED_TOKENS)
    return merged.select("postcode", "borough",
                         F.when(scrubbed == "", F.col("borough")).otherwise(scrubbed).alias("neighbourhood"))


def postal_directory(spark: SparkSession, root: str, needle: str | None = None,
                     out: str | None = None) -> DataFrame:
    """The directory job: write the postcodes that lack coordinates (the report of what the
    directory drops) and the geocoded directory under ``out`` (default: a fresh folder under
    the session's checkpoint folder); return the directory as written."""
    out = out or work_dir(spark, "postal_directory")
    write_table(postal_missing_coords(spark, root), f"{out}/missing_coords")
    return publish(geocoded_directory(spark, root, needle), f"{out}/directory")


def geocoded_directory(spark: SparkSession, root: str, needle: str | None = None) -> DataFrame:
    """Directory rows with coordinates; ``needle`` keeps boroughs containing it."""
    merged = _merged(spark, root)
    coords = read_table(spark, root, "postal_coords")
    out = merged.join(coords, "postcode", "inner")
    if needle is not None:
        out = out.filter(F.col("borough").contains(needle))
    return out.select("postcode", "borough", "neighbourhood", "latitude", "longitude")


def postal_missing_coords(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes of the directory that have no coordinates (dropped from it)."""
    merged = _merged(spark, root)
    coords = read_table(spark, root, "postal_coords")
    return merged.join(coords, "postcode", "left_anti").select("postcode", "borough")


# Reference SQL (DuckDB) stating what postal_directory returns with no borough filter.
POSTAL_DIRECTORY_SQL = """
WITH c AS (SELECT DISTINCT page_id, row_pos, regexp_replace(postcode, '\\s+$', '') AS postcode,
                  regexp_replace(borough, '\\s+$', '') AS borough,
                  regexp_replace(neighbourhood, '\\s+$', '') AS neighbourhood FROM postal_rows),
m AS (SELECT postcode, borough, string_agg(neighbourhood, ',' ORDER BY page_id, row_pos) AS joined
      FROM c WHERE borough <> 'Not assigned' GROUP BY postcode, borough),
s AS (SELECT postcode, borough,
             array_to_string(list_filter(string_split(joined, ','), lambda t: t NOT IN ('Not assigned', 'None', '')), ',')
             AS nb FROM m)
SELECT s.postcode, s.borough, CASE WHEN s.nb = '' THEN s.borough ELSE s.nb END AS neighbourhood,
       k.latitude, k.longitude
FROM s JOIN postal_coords k ON k.postcode = s.postcode
"""

# Reference SQL (DuckDB) for postal_missing_coords: merged directory rows whose postcode has
# no coordinates.
POSTAL_MISSING_COORDS_SQL = """
WITH c AS (SELECT DISTINCT page_id, row_pos, regexp_replace(postcode, '\\s+$', '') AS postcode,
                  regexp_replace(borough, '\\s+$', '') AS borough,
                  regexp_replace(neighbourhood, '\\s+$', '') AS neighbourhood FROM postal_rows),
m AS (SELECT postcode, borough, string_agg(neighbourhood, ',' ORDER BY page_id, row_pos) AS joined
      FROM c WHERE borough <> 'Not assigned' GROUP BY postcode, borough),
s AS (SELECT postcode, borough,
             array_to_string(list_filter(string_split(joined, ','), lambda t: t NOT IN ('Not assigned', 'None', '')), ',')
             AS nb FROM m)
SELECT s.postcode, s.borough FROM s ANTI JOIN postal_coords k ON k.postcode = s.postcode
"""
