"""Detours measured against other drivers only, on routes that few drivers share."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from farebox.operators.vehicle_log import driver_detours


def test_own_trips_never_change_the_usual_distance(spark):
    rng = random.Random(5)
    trips = []
    for i in range(900):
        driver = rng.choice([None, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6])
        trips.append((driver, rng.choice([7, 7, 7, 8, None]), rng.choice([9, 9, 7]), float(rng.choice([0, 1, 2, 2, 3, 5, 9, 20]))))
    routes = defaultdict(list)
    for driver, a, b, miles in trips:
        if driver is not None and a is not None:
            routes[a, b].append((driver, miles))
    want = defaultdict(lambda: [0, 0, 0.0])
    for own in routes.values():
        for driver, miles in own:
            others = sorted(m for d, m in own if d != driver)
            usual = others[math.ceil(len(others) / 2) - 1] if len(others) >= 5 else 0
            if usual > 0:
                long = miles > 2 * usual
                want[driver][0] += 1
                want[driver][1] += long
                want[driver][2] += (miles - usual) * long
    log = spark.createDataFrame(trips, "driver_id bigint, PULocationID bigint, DOLocationID bigint, trip_distance double")
    got = {r.driver_id: [r.judged_trips, r.detours, r.extra_miles] for r in driver_detours(log).collect()}
    assert got == dict(want) and len(got) == 6
