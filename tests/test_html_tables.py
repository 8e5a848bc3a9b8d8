"""Stored HTML pages: the first table's rows come back exactly as they were written."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans.postal import postal_rows_from_pages
from quarry.sources import read_table
from quarry.functions import period_key
from quarry.sources.html_tables import html_statement_cells, parse_first_table


def _escape(c):
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def test_postal_pages_round_trip(spark):
    rows = read_table(spark, data_dir("odd"), "postal_rows").distinct()
    tr = F.concat(F.lit("<tr><td>"), _escape(F.col("postcode")), F.lit("</td><td>"), _escape(F.col("borough")),
                  F.lit("</td><td>"), _escape(F.col("neighbourhood")), F.lit("</td></tr>\n"))
    pages = (rows.groupBy("page_id")
             .agg(F.sort_array(F.collect_list(F.struct("row_pos", tr.alias("tr")))).alias("r"))
             .select("page_id", F.concat(
                 F.lit("<html><body><p>Intro</p><table class='wikitable'>\n"
                       "<tr><th>Postcode</th><th>Borough</th><th>Neighbourhood\n</th></tr>\n"),
                 F.array_join(F.transform("r", lambda x: x["tr"]), ""),
                 F.lit("</table><table><tr><td>other</td></tr></table></body></html>")).alias("html")))
    back = postal_rows_from_pages(pages)
    pos = (F.dense_rank().over(Window.partitionBy("page_id").orderBy("row_pos")) - 1).cast("int")
    want = sorted(tuple(r) for r in rows.select("page_id", pos.alias("row_pos"), "postcode", "borough",
                                                 "neighbourhood").collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want


def test_first_table_only_and_full_cell_text():
    html = ("<table><tr><th>A</th><th>B</th></tr><tr><td>x <b>bold</b></td><td>&amp; y</td></tr></table>"
            "<table><tr><td>second</td></tr></table>")
    assert parse_first_table(html) == (["A", "B"], [["x bold", "& y"]])
    assert parse_first_table("<p>none</p>") == (None, [])


def test_statement_grid_pages_round_trip(spark):
    cells = (read_table(spark, data_dir("sf0.01"), "statement_cells").filter(F.col("statement") == "balance")
             .distinct())
    pages_of = (cells.select("entity", "batch").distinct()
                .withColumn("page_id", F.row_number().over(Window.orderBy("entity", "batch")).cast("bigint")))
    periods = (cells.groupBy("entity", "batch")
               .agg(F.array_sort(F.collect_set(F.struct(period_key(F.col("period")).alias("k"), "period"))).alias("p"))
               .select("entity", "batch", F.transform("p", lambda x: x["period"]).alias("periods")))
    slotted = cells.join(periods, ["entity", "batch"]).withColumn(
        "slot", F.array_position("periods", F.col("period")).cast("int"))
    div = lambda c: F.concat(F.lit("<td><div>"), _escape(c), F.lit("</div></td>"))
    row = F.concat(F.lit("<tr>"), div(F.first("item")),
                   *[div(F.coalesce(F.max(F.when(F.col("slot") == s, F.col("amount_text"))), F.lit("")))
                     for s in range(1, 6)], F.lit("</tr>"))
    rows = slotted.groupBy("entity", "batch", "item_pos").agg(row.alias("tr"), F.first("periods").alias("periods"))
    head = F.concat(F.lit("<tr><td>Item</td>"),
                    F.array_join(F.transform("periods", lambda p: F.concat(F.lit("<td><b>"), p, F.lit("</b></td>"))), ""),
                    F.lit("</tr>"))
    pages = (rows.groupBy("entity", "batch")
             .agg(F.array_sort(F.collect_list(F.struct("item_pos", "tr"))).alias("r"), F.first(head).alias("head"))
             .join(pages_of, ["entity", "batch"])
             .select("page_id", F.concat(F.lit("<form><table>"), "head",
                                         F.array_join(F.transform("r", lambda x: x["tr"]), ""),
                                         F.lit("</table></form>")).alias("html")))
    back = html_statement_cells(pages).join(pages_of, "page_id")
    dense = (F.dense_rank().over(Window.partitionBy("entity", "batch").orderBy("item_pos")) - 1).cast("int")
    want = cells.withColumn("item_pos", dense)
    cols = ["entity", "batch", "item_pos", "period", "amount_text"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    labels = want.groupBy("entity", "batch", "item_pos").agg(F.collect_set("item").alias("labels"))
    assert back.join(labels, ["entity", "batch", "item_pos"]).filter(~F.array_contains("labels", F.col("item"))).count() == 0
