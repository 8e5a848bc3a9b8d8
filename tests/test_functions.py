"""Golden cases for the Column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import (clamp_lower, clean_text, haversine_m, nearest_sunday, parse_amount, period_key,
                              rtrim_text, safe_ratio, scrub_tokens)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_nearest_sunday_rounds_half_week_up(spark):
    def epoch(ts):
        return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    rows = [(epoch(dt.datetime(2021, 1, 6, 11, 59, 59)),), (epoch(dt.datetime(2021, 1, 6, 12, 0, 0)),),
            (epoch(dt.datetime(2021, 1, 3, 0, 0, 0)),), (0,), (-1,)]
    got = one(spark, nearest_sunday(F.col("s")), rows, "s bigint")
    assert got == [dt.date(2021, 1, 3), dt.date(2021, 1, 10), dt.date(2021, 1, 3), dt.date(1970, 1, 4),
                   dt.date(1970, 1, 4)]


def test_parse_amount(spark):
    rows = [("-1,234",), ("",), ("  5,000 \n",), ("(12)",), ("1.5",), (None,)]
    assert one(spark, parse_amount(F.col("a")), rows, "a string") == [-1234, 0, 5000, None, None, None]


def test_period_key(spark):
    rows = [("Q3/2019",), ("2019",), ("Q4/2014",)]
    assert one(spark, period_key(F.col("p")), rows, "p string") == ["2019Q3", "2019", "2014Q4"]


def test_clean_and_rtrim_text(spark):
    rows = [(" Inventories\n",), ("Cash and cash \r\n",), ("\tTOTAL ASSETS  ",)]
    assert one(spark, clean_text(F.col("t")), rows, "t string") == ["Inventories", "Cashand cash", "TOTAL ASSETS"]
    assert one(spark, rtrim_text(F.col("t")), [("A \n",), (" B",)], "t string") == ["A", " B"]


def test_scrub_tokens_keeps_order_and_repeats(spark):
    rows = [("A,None,,A",), ("Not assigned",), ("B, C,B",)]
    assert one(spark, scrub_tokens(F.col("t")), rows, "t string") == ["A,A", "", "B, C,B"]


def test_haversine_radius_edge(spark):
    rows = [(21.0, 105.8, 21.008, 105.8), (21.0, 105.8, 21.009, 105.8)]
    got = one(spark, haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows,
              "a double, b double, c double, d double")
    assert got[0] == pytest.approx(889.6, abs=0.1)
    assert got[1] == pytest.approx(1000.8, abs=0.1)


def test_safe_ratio_and_clamp(spark):
    rows = [(10, 4), (1, 0), (None, 2), (-3, 1)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = df.select(safe_ratio(F.col("a"), F.col("b"), 100.0).alias("r"), clamp_lower(F.col("a")).alias("c")).collect()
    assert [r.r for r in got] == [250.0, None, None, -300.0]
    assert [r.c for r in got] == [10, 1, None, 0]


def test_encode_top_words_matches_a_plain_count(spark):
    from collections import Counter

    from quarry.plans.topics import encode_top_words

    # Made-up token lists, with ties in frequency, an empty document and a missing one.
    docs = [(1, ["b", "a", "c", "a"]), (2, ["c", "b", "d", "e", "a"]), (3, []), (4, None), (5, ["e", "zz"])]
    df = spark.createDataFrame(docs, "doc_id bigint, tokens array<string>")
    got = {r.doc_id: list(r.word_ids) for r in encode_top_words(df, num_words=6).collect()}
    freq = Counter(w for _, t in docs for w in (t or []))
    ranked = sorted(freq, key=lambda w: (-freq[w], w))
    ids = {w: i + 4 for i, w in enumerate(ranked)}
    want = {d: [1] + [ids[w] if ids[w] < 6 else 2 for w in (t or [])] for d, t in docs}
    assert got == want
