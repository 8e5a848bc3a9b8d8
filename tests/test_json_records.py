"""Records inside stored JSON documents come back exactly as they were written."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.functions import period_key
from quarry.sources import read_table
from quarry.sources.json_records import SLOTS, json_statement_facts, read_venue_pages


def _canon(rows):
    return sorted(repr(tuple(r)) for r in rows)


def test_venue_pages_round_trip(spark, tmp_path):
    venues = read_table(spark, data_dir("odd"), "venues")
    record = F.struct(F.col("venue_id").alias("id"), "name", "categories", "location")
    pages = (venues.withColumn("page", F.pmod(F.xxhash64("venue_id", "name"), F.lit(7)))
             .groupBy("page").agg(F.collect_list(record).alias("venues"))
             .select(F.to_json(F.struct(F.struct("venues").alias("response"))).alias("value")))
    path = str(tmp_path / "venue_pages")
    pages.write.text(path)
    back = read_venue_pages(spark, path)
    assert back.columns == venues.columns
    assert _canon(back.collect()) == _canon(venues.collect())


def test_income_documents_round_trip(spark):
    cells = (read_table(spark, data_dir("sf0.01"), "statement_cells").filter(F.col("statement") == "income")
             .distinct())
    periods = (cells.groupBy("entity", "batch")
               .agg(F.array_sort(F.collect_set(F.struct(period_key(F.col("period")).alias("k"), "period"))).alias("p"))
               .select("entity", "batch", F.transform("p", lambda x: x["period"]).alias("periods")))
    slotted = cells.join(periods, ["entity", "batch"]).withColumn(
        "slot", F.array_position("periods", F.col("period")).cast("int"))
    item = F.struct(F.first("item").alias("itemName"),
                    *[F.get(F.first("periods"), s - 1).alias(f"strFiscalDate{s}") for s in range(1, SLOTS + 1)],
                    *[F.max(F.when(F.col("slot") == s, F.col("amount_text"))).alias(f"strNumericValue{s}")
                      for s in range(1, SLOTS + 1)])
    items = slotted.groupBy("entity", "batch", "item_pos").agg(item.alias("it"))
    docs = (items.groupBy("entity", "batch")
            .agg(F.array_sort(F.collect_list(F.struct("item_pos", "it"))).alias("items"))
            .select("entity", "batch", F.to_json(F.struct(F.struct(
                F.transform("items", lambda x: x["it"]).alias("financeInfoList")).alias("model"))).alias("json")))
    back = json_statement_facts(docs)
    # Items sit at consecutive list positions; the table's item_pos may skip numbers.
    dense = (F.dense_rank().over(Window.partitionBy("entity", "batch").orderBy("item_pos")) - 1).cast("int")
    cells = cells.withColumn("item_pos", dense)
    cols = ["entity", "batch", "statement", "item_pos", "period", "amount_text"]
    assert _canon(back.select(*cols).collect()) == _canon(cells.select(*cols).collect())
    # A document holds one label per item; the table may spell it differently per period.
    labels = cells.groupBy("entity", "batch", "item_pos").agg(F.collect_set("item").alias("labels"))
    bad = back.join(labels, ["entity", "batch", "item_pos"]).filter(~F.array_contains("labels", F.col("item")))
    assert bad.count() == 0


def test_income_slots_pair_by_number_across_a_blank_date(spark):
    doc = {"model": {"financeInfoList": [
        {"itemName": "Net revenue", "strFiscalDate1": "Q1/2019", "strFiscalDate2": "", "strFiscalDate3": "Q3/2019",
         "strNumericValue1": "10", "strNumericValue2": "20", "strNumericValue3": "30"},
        {"itemName": "Gross profit", "strNumericValue1": "1", "strNumericValue3": "3"}]}}
    docs = spark.createDataFrame([("ABCD", 1, json.dumps(doc))], "entity string, batch int, json string")
    got = sorted((r.item, r.period, r.amount_text) for r in json_statement_facts(docs).collect())
    assert got == [("Gross profit", "Q1/2019", "1"), ("Gross profit", "Q3/2019", "3"),
                   ("Net revenue", "Q1/2019", "10"), ("Net revenue", "Q3/2019", "30")]
