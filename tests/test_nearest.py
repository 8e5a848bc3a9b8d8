"""The nearest-target search against a comparison with every target."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.operators.nearest import nearest_target


def metres(lat, lng, lats, lngs):
    lat, lng, lats, lngs = (np.radians(v) for v in (lat, lng, lats, lngs))
    a = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.minimum(1, np.sqrt(a)))


@pytest.mark.parametrize("n_targets", [1, 7, 900])
def test_nearest_equals_brute_force_everywhere(spark, n_targets):
    rng = random.Random(n_targets)
    spots = [lambda: (rng.gauss(21.03, 0.01), rng.gauss(105.85, 0.01)), lambda: (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
             lambda: (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)), lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))]
    targets = [(f"t{k:04d}", *spots[0 if k % 10 else k % 4]()) for k in range(n_targets)]
    targets += [("t9999", *targets[0][1:])]  # shares a position: the smaller id wins
    points = [spots[k % 4]() for k in range(200)] + [targets[0][1:]] * 2 + [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0)]
    found = nearest_target(spark.createDataFrame(points, "lat double, lng double"), spark.createDataFrame(
        targets, "target_id string, target_lat double, target_lng double")).collect()
    assert len(found) == len(set(points))
    ids, lats, lngs = (np.array(column) for column in zip(*targets))
    for r in found:
        distances = metres(r.lat, r.lng, lats, lngs)
        assert r.distance_m == pytest.approx(distances.min(), rel=1e-9, abs=1e-6)
        assert r.target_id in ids[distances <= distances.min() + 1e-6]
    own = next(r for r in found if (r.lat, r.lng) == targets[0][1:])
    assert (own.target_id, own.distance_m) == ("t0000", 0.0)


def test_points_are_not_repeated_for_every_target_near_them(spark):
    points = spark.createDataFrame([(21.0 + i / 1e4, 105.8) for i in range(5)], "lat double, lng double")
    targets = spark.createDataFrame([(f"t{i:02d}", 21.0 + i / 1e4, 105.8001) for i in range(40)],
                                    "target_id string, target_lat double, target_lng double")
    found = nearest_target(points, targets)
    assert "Aggregate [lat" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.target_id for r in found.orderBy("lat").collect()] == [f"t{i:02d}" for i in range(5)]
