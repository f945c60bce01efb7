"""Shared rides equal a walk along each route, however busy it is."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from farebox.operators.ride_sharing import shared_rides

SCHEMA = (
    "taxi_type string, pu_location_id bigint, do_location_id bigint, pickup_ts timestamp_ntz,"
    " passenger_count int, trip_distance double"
)


def walk(trips, wait, seats):
    """Rides, one trip after the other."""
    made, latest = Counter(), {}
    for kind, a, b, at, riders, miles in sorted(trips, key=lambda t: (t[3], max(t[4] or 1, 1), t[5])):
        riders, ride = max(riders or 1, 1), latest.get((kind, a, b))
        if not ride or at - ride["at"] > timedelta(minutes=wait) or ride["riders"] + riders > seats:
            ride = latest[kind, a, b] = {"at": at, "riders": 0, "longest": 0.0}
            made[kind, at.hour, "rides"] += 1
        ride["riders"] += riders
        made[kind, ride["at"].hour, "trips"] += 1
        made[kind, ride["at"].hour, "alone"] += miles
        made[kind, ride["at"].hour, "shared"] += max(miles - ride["longest"], 0)
        ride["longest"] = max(miles, ride["longest"])
    return made


@pytest.mark.parametrize("riders", [[1], [1, 2, 3, None, 0, 6]], ids=["alone", "mixed"])
@pytest.mark.parametrize("wait,seats", [(10, 4), (60, 3), (0, 2)])
def test_a_busy_route_is_walked_exactly(spark, riders, wait, seats):
    """One route has most trips, a few a minute for six hours without a gap, so
    that no hour starts afresh; many trips are equal in every way."""
    rng = random.Random(7)
    start = datetime(2023, 5, 1, 20)
    trips = [
        ("yellow_taxi", 1 if i % 8 else i % 5, 2, start + timedelta(minutes=rng.randrange(360)), rng.choice(riders), float(rng.randrange(1, 4)))
        for i in range(1500)
    ]
    want = walk(trips, wait, seats)
    got = shared_rides(spark.createDataFrame(trips, SCHEMA), wait, seats).collect()
    assert {r.hour for r in got} == {hour for _, hour, _ in want}
    for r in got:
        values = (r.trips, r.rides, r.miles_alone, r.miles_shared)
        assert values == tuple(want[r.taxi_type, r.hour, k] for k in ("trips", "rides", "alone", "shared"))


def test_hours_are_linked_in_as_many_tasks_as_set(spark, capsys):
    """Left to Spark, which goes by their size when compressed, the hours of large
    tables would come to few tasks."""
    trip = ("yellow_taxi", 1, 2, datetime(2023, 5, 1), 1, 1.0)
    shared_rides(spark.createDataFrame([trip], SCHEMA)).explain()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert f", {parts}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_limits_are_checked(spark):
    with pytest.raises(ValueError):
        shared_rides(spark.createDataFrame([], SCHEMA), max_wait_minutes=90)
    assert shared_rides(spark.createDataFrame([], SCHEMA)).count() == 0
