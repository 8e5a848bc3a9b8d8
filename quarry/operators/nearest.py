"""Exact nearest neighbour on the globe at any distance, without comparing all pairs."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import haversine_m
from quarry.session import materialize

AXIS_BITS = 20  # cells of about 12 m
STEP_BITS = 2
CROWD = 4  # targets a cell may hold on average where the search stops
AXES = ("x", "y", "z")


def _cell(bits: int) -> Column:
    """The cube that a point of the unit sphere lies in, its side being 2 / 2**bits, as one number."""
    index = [F.least(F.floor((F.col(axis) + 1) * 2.0 ** (bits - 1)), F.lit(2 ** bits - 1)).cast("bigint") for axis in AXES]
    return F.shiftleft(index[0], 2 * AXIS_BITS).bitwiseOR(F.shiftleft(index[1], AXIS_BITS)).bitwiseOR(index[2])


def _centre(cell: Column, bits: int) -> list[Column]:
    mask = (1 << AXIS_BITS) - 1
    index = (F.shiftright(cell, 2 * AXIS_BITS), F.shiftright(cell, AXIS_BITS).bitwiseAND(mask), cell.bitwiseAND(mask))
    return [(i + 0.5) * 2.0 ** (1 - bits) - 1 for i in index]


def _apart(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(reduce(add, [(p - q) * (p - q) for p, q in zip(a, b)]))


def _positions(df: DataFrame, lat: str, lng: str) -> DataFrame:
    p, l = F.radians(lat), F.radians(lng)
    return df.withColumns({"x": F.cos(p) * F.cos(l), "y": F.cos(p) * F.sin(l), "z": F.sin(p)})


def nearest_target(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For every distinct position of ``points`` (``lat``, ``lng``) the nearest of ``targets``
    (``target_id``, ``target_lat``, ``target_lng``): its id and the distance in metres.

    Both sides are sorted into cubes around the globe, each level with smaller ones.  Of the pairs
    of a cube with points and a cube with targets, only those are split further that can still hold
    the nearest target of some point: a cube is out when all of it is farther away than some
    target is from all of the points.  That leaves a bounded number of neighbouring cubes for each
    cube with points, however far or dense the targets are, and the exact distance decides among
    the targets in them.  Equal distances go to the smallest id.  Without targets the result is empty.
    """
    here = materialize(_positions(points.select("lat", "lng").distinct(), "lat", "lng"))
    there = materialize(_positions(targets.groupBy("target_lat", "target_lng").agg(
        F.min("target_id").alias("target_id")), "target_lat", "target_lng"))
    steps = range(STEP_BITS, AXIS_BITS + 1, STEP_BITS)
    n, *held = there.agg(F.count(F.lit(1)), *[F.approx_count_distinct(_cell(bits)) for bits in steps]).first()
    last = next((bits for bits, cells in zip(steps, held) if n <= CROWD * cells), AXIS_BITS)
    pairs = here.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("point_cell"), F.lit(0).cast("bigint").alias("target_cell"))
    for bits in range(STEP_BITS, last + 1, STEP_BITS):
        above = _cell(bits - STEP_BITS) if bits > STEP_BITS else F.lit(0).cast("bigint")
        inner = here.select(above.alias("point_cell"), _cell(bits).alias("point_part")).distinct()
        outer = there.groupBy(above.alias("target_cell"), _cell(bits).alias("target_part")).agg(
            F.min(F.struct(*AXES)).alias("some"))
        half = math.sqrt(3) * 2.0 ** -bits  # from a cube's centre to its corners
        centre = _centre(F.col("point_part"), bits)
        reach = _apart(centre, [F.col(f"some.{axis}") for axis in AXES]) + half
        split = pairs.join(inner, "point_cell").join(outer, "target_cell").select(
            "point_part", "target_part", _apart(centre, _centre(F.col("target_part"), bits)).alias("apart"),
            F.min(reach).over(Window.partitionBy("point_part")).alias("reach"))
        pairs = materialize(split.filter(F.col("apart") - 2 * half <= F.col("reach") + 1e-9).select(
            F.col("point_part").alias("point_cell"), F.col("target_part").alias("target_cell")))
    # Gathered per cube, so that each point is moved once and not once for every target it is compared with.
    near = pairs.join(there.select(F.struct("target_id", "target_lat", "target_lng").alias("target"), _cell(last).alias("target_cell")),
                      "target_cell").groupBy("point_cell").agg(F.collect_list("target").alias("targets"))
    best = F.array_min(F.transform("targets", lambda t: F.struct(
        haversine_m(F.col("lat"), F.col("lng"), t.target_lat, t.target_lng).alias("distance_m"), t.target_id.alias("target_id"))))
    return here.select("lat", "lng", _cell(last).alias("point_cell")).join(near, "point_cell").select(
        "lat", "lng", best.alias("best")).select("lat", "lng", "best.target_id", "best.distance_m")
