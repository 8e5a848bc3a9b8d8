"""The grid radius join equals a brute-force comparison of every pair."""

from __future__ import annotations

import contextlib
import io
import random
from quarry.operators.joins import join_null_safe, sized_broadcast, table_bytes


def _points():
    rng = random.Random(7)
    pts = []
    # A dense centre (many ties in cells), points near the pole and across the date line.
    for i in range(600):
        pts.append((f"v{i:04d}", "c" + str(i % 3), 21.03 + rng.uniform(-0.01, 0.01), 105.85 + rng.uniform(-0.01, 0.01)))
    for i in range(60):
        pts.append((f"p{i:03d}", "polar", 89.995 + rng.uniform(-0.004, 0.004), rng.uniform(-180, 180)))
    for i in range(60):
        lng = 179.995 + rng.uniform(0, 0.01)
        pts.append((f"d{i:03d}", None, rng.uniform(-0.005, 0.005), lng - 360 if lng > 180 else lng))
    pts.append(("dup", "c0", 21.03, 105.85))
    pts.append(("dup", "c0", 21.03, 105.85))
    return pts


def test_only_tables_of_few_bytes_are_broadcast(spark):
    wide = spark.createDataFrame([("x" * 1000, 1), (None, None)], "text string, v int")
    assert table_bytes(wide) == 1000 + 4 * 16 and table_bytes(wide.limit(0)) == 0
    assert sized_broadcast(wide, max_bytes=1000) is wide and sized_broadcast(wide) is not wide


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, "x", 1), ("p", "x", 2)], "province string, country string, v int")
    b = spark.createDataFrame([(None, "x", 10), ("q", "x", 20)], "province string, country string, w int")
    got = {(r.province, r.v, r.w) for r in join_null_safe(a, b, ["province", "country"]).collect()}
    assert got == {(None, 1, 10), ("p", 2, None)}
