"""Operator-level checks on small rows built here, including odd rows."""

from __future__ import annotations

import contextlib
import io
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.functions import discrete_rank, month_name, parse_trip_time, weekday_name
from farebox.operators.cleanse import cleanse_trips, quarantine_trips
from farebox.operators.enrich import enrich_trips
from farebox.operators.filters import filter_by_label, filter_short_expensive
from farebox.operators.metrics import borough_counts, percentage, solo_share
from farebox.operators.quantiles import exact_quantiles, label_by_fences
from farebox.operators.ranking import peak_month, top_boroughs
from farebox.plans.reports import fare_per_mile_rows, short_expensive_by_weekday
from farebox.sources.raw import scan_trips_csv
from farebox.sources.zones import load_zone_lookup
from tests.compare import assert_same_rows

# A small dirty CSV: rows 1-5 sit on the edges of the short-expensive filter,
# row 6 has no pickup zone, rows 7 and 10 have fares between -1 and 0 or
# distances under a mile, row 8 ends before it starts, row 9 is from another
# year, and rows 11-14 must always be dropped.
DIRTY_CSV = """taxi_type,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,passenger_count,trip_distance,fare_amount
yellow_taxi,2023-01-01 00:00:00,2023-01-01 00:09:00,1,2,1.0,0.5,60.0
yellow_taxi,2023-01-07 23:59:59,2023-01-08 00:10:00,2,1,2.0,0.0,50.5
yellow_taxi,2023-01-08 00:00:00,2023-01-08 00:05:00,1,1,1.0,0.5,60.0
yellow_taxi,2023-01-03 08:00:00,2023-01-03 08:05:00,1,3,,1.0,70.0
yellow_taxi,2023-01-03 09:00:00,2023-01-03 09:05:00,1,3,1.0,0.4,50.0
yellow_taxi,2023-03-05 10:00:00,2023-03-05 10:20:00,999,1,1.0,4.0,20.0
yellow_taxi,2023-03-06 10:00:00,2023-03-06 10:05:00,1,2,3.0,0.5,10.0
yellow_taxi,2023-03-07 10:00:00,2023-03-07 09:00:00,3,2,0.0,0.0,3.0
yellow_taxi,2022-03-01 10:00:00,2022-03-01 10:10:00,2,2,1.0,2.0,9.0
yellow_taxi,2023-02-01 10:00:00,2023-02-01 10:10:00,1,2,1.0,2.0,-0.5
yellow_taxi,2023-02-01 11:00:00,2023-02-01 11:10:00,1,2,1.0,2.0,-7.0
yellow_taxi,2023-02-30 10:00:00,2023-03-01 10:10:00,1,2,1.0,2.0,9.0
yellow_taxi,2023-02-02 10:00:00,,1,2,1.0,2.0,9.0
yellow_taxi,2023-02-03 10:00:00,2023-02-03 10:10:00,1,2,1.0,abc,9.0
"""

CSV_SCHEMA = (
    "taxi_type string, tpep_pickup_datetime string, tpep_dropoff_datetime string, PULocationID bigint,"
    " DOLocationID bigint, passenger_count double, trip_distance double, fare_amount double"
)


def _dirty(spark):
    folder = tempfile.mkdtemp(prefix="dirty-")
    path = os.path.join(folder, "yellow.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return scan_trips_csv(spark, path, spark.createDataFrame([], CSV_SCHEMA).schema)


def _zones(spark):
    raw = spark.createDataFrame(
        [(1, "Manhattan", "A", "Core"), (2, "Queens", "B", "Outer"), (3, "Unknown", None, None)],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )
    return load_zone_lookup(raw)


def test_dirty_csv_cleanses_in_both_modes(spark):
    raw = _dirty(spark)
    assert cleanse_trips(raw).count() == 9
    assert cleanse_trips(raw, truncate=True).count() == 10
    reasons = {r.reason for r in quarantine_trips(raw).collect()}
    assert reasons == {"bad_pickup", "bad_dropoff", "bad_distance", "bad_fare"}
    assert cleanse_trips(raw).count() + quarantine_trips(raw).count() == raw.count()


def test_dirty_csv_pickups_short_expensive_and_fare_per_mile(spark):
    trips = cleanse_trips(_dirty(spark))
    counts = borough_counts(trips, _zones(spark), roles=("pickup",))
    got = {r.borough: r.trips for r in counts.collect()}
    assert got == {"Manhattan": 5, "Queens": 2, "Unknown": 1, None: 1}
    weekdays = short_expensive_by_weekday(trips).collect()
    assert sorted((r.day_of_week, r.day_name, r.trips) for r in weekdays) == [(1, "Sunday", 1), (7, "Saturday", 1)]
    march = fare_per_mile_rows(trips).collect()
    assert len(march) == 2 and math.isclose(march[0].avg_fare_per_mile, 12.5)
    march_t = fare_per_mile_rows(cleanse_trips(_dirty(spark), truncate=True), truncate=True).collect()
    assert len(march_t) == 1 and math.isclose(march_t[0].avg_fare_per_mile, 5.0)


def test_dirty_csv_solo_share_and_months(spark):
    trips = cleanse_trips(_dirty(spark))
    row = solo_share(trips).collect()[0]
    assert (row.solo_trips, row.total_trips, row.solo_pct) == (5, 9, 55.56)
    row = solo_share(cleanse_trips(_dirty(spark), truncate=True)).collect()[0]
    assert (row.solo_trips, row.total_trips, row.solo_pct) == (6, 10, 60.0)


def test_short_expensive_edges(spark):
    trips = cleanse_trips(_dirty(spark))
    picked = filter_short_expensive(trips).select("pickup_ts").collect()
    assert len(picked) == 2  # 1 January 00:00 and 7 January 23:59:59; 8 January is out


def test_time_parsing_rejects_impossible_and_foreign_forms(spark):
    # Made-up time texts, valid and invalid.
    texts = [
        (" 2023-02-24 17:25:57  ", True),
        ("2023-02-30 10:00:00", False),
        ("2023-01-01 24:00:00", False),
        ("2023-13-01 00:00:00", False),
        ("2023-01-01 00:00:00 EST", False),
        ("2023/01/01 00:00:00", False),
        ("01-05-2023 10:11", False),
        ("2023-01-01T00:00:00", False),
        ("", False),
        ("N/A", False),
        (None, False),
    ]
    df = spark.createDataFrame(texts, "t string, ok boolean")
    got = df.select(parse_trip_time("t").isNotNull().alias("parsed"), "ok").collect()
    assert all(r.parsed == r.ok for r in got)


def test_anomaly_golden_series(spark):
    # Thirty daily counts with known fences 95399 and 124375.
    counts = [
        122151, 117852, 116954, 99330, 102484, 120140, 122796, 118686, 114179, 111601,
        96177, 106265, 116749, 121704, 126816, 110323, 105105, 91349, 85579, 107277,
        115339, 120531, 113509, 108193, 93648, 99080, 108548, 105063, 104311, 94250,
    ]
    df = spark.createDataFrame([("m", d + 1, c) for d, c in enumerate(counts)], "g string, day int, trips long")
    got = {r.day: (r.anomaly, r.q_lo, r.q_hi) for r in label_by_fences(df, ["g"]).collect()}
    assert got[1][1:] == (106265, 113509)
    assert [d for d, v in got.items() if v[0] == "High"] == [15]
    assert sorted(d for d, v in got.items() if v[0] == "Low") == [18, 19, 25, 30]
    assert got[11][0] == "Normal"


def test_top_five_golden_pair(spark):
    counts = {
        "Manhattan": 19596373, "Queens": 2156255, "Brooklyn": 153844, "Bronx": 34636,
        "Unknown": 251027, "EWR": 3022, "Staten Island": 2033,
    }
    df = spark.createDataFrame(
        [("yellow_taxi", "pickup", b, c) for b, c in counts.items()], "taxi_type string, role string, borough string, trips long"
    )
    got = [(r.rank, r.borough) for r in top_boroughs(df).orderBy("rank").collect()]
    assert got == [(1, "Manhattan"), (2, "Queens"), (3, "Unknown"), (4, "Brooklyn"), (5, "Bronx")]


def test_top_boroughs_ties_and_null_last(spark):
    df = spark.createDataFrame(
        [("g", "pickup", "B", 5), ("g", "pickup", "A", 5), ("g", "pickup", None, 5), ("g", "pickup", "C", 1)],
        "taxi_type string, role string, borough string, trips long",
    )
    got = [(r.rank, r.borough) for r in top_boroughs(df, k=3).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B"), (3, None)]


def test_peak_month_ties_to_smaller_month(spark):
    df = spark.createDataFrame([("g", 3, 10), ("g", 1, 10), ("g", 2, 4)], "taxi_type string, month int, trips long")
    assert [(r.month, r.trips) for r in peak_month(df).collect()] == [(1, 10)]


def test_exact_quantiles_match_brute_force_on_a_skewed_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 400)) / 7) for _ in range(20000)]
    rows += [("cold", float(rng.random())) for _ in range(37)]
    rows += [("one", 2.5), ("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.01, 0.5, 0.9, 0.99, 1.0)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"], accuracy=500).collect()}
    for g in ("hot", "cold", "one"):
        vals = sorted(v for k, v in rows if k == g and v is not None and not math.isnan(v))
        n = len(vals)
        assert got[g].n == n
        for p, name in zip(probs, "abcde"):
            want = vals[math.ceil(round(p * n, 9)) - 1]
            assert getattr(got[g], name) == want, (g, p)


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_exact_quantiles_of_awkward_values(spark, most):
    """Infinite, tiny, huge, signed and equal values; a null group; a sketch too
    coarse to find the range; ranges too many to broadcast."""
    rng = random.Random(4)
    groups = {
        "wide": [10.0 ** rng.uniform(-300, 300) * rng.choice([-1, 1]) for _ in range(3000)],
        "ends": [-math.inf] * 5 + [math.inf] * 5 + [0.0, 1.0],
        "close": [1.0 + i * 2**-52 for i in range(500)],
        "equal": [7.25] * 900,
        None: [float(i) for i in range(999)] + [1e18],
        "none": [],
    }
    rows = [(g, v) for g, own in groups.items() for v in own] + [("none", None), ("none", math.nan)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    probs, names = (0.001, 0.25, 0.5, 0.75, 1.0), ["a", "b", "c", "d", "e"]
    got = exact_quantiles(
        df, ["g"], "v", probs, names, accuracy=2, extra_aggs=[F.count(F.lit(1)).alias("rows")], broadcast_max_rows=most
    )
    want = []
    for g, own in groups.items():
        own = sorted(own)
        picks = [own[math.ceil(round(p * len(own), 9)) - 1] if own else None for p in probs]
        want.append((g, len(own), len(own) or 2, *picks))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))


def test_discrete_rank_is_exact(spark):
    df = spark.createDataFrame([(5,), (30,), (25,)], "n long")
    got = [r.r for r in df.select(discrete_rank(0.6, "n").alias("r")).collect()]
    assert got == [3, 18, 15]


def test_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 9), (2, 3), (0, 4), (1, 0)], "a long, b long")
    got = [r.p for r in df.select(percentage("a", "b", digits=2).alias("p")).collect()]
    assert got == [12.5, 55.56, 66.67, 0.0, None]


def test_names(spark):
    df = spark.createDataFrame([(1, "2023-01-01")], "m int, d string")
    row = df.select(month_name("m").alias("mn"), weekday_name(F.to_date("d")).alias("wd")).collect()[0]
    assert (row.mn, row.wd) == ("January", "Sunday")


def test_filter_by_label_is_exact(spark):
    df = spark.createDataFrame([("High",), ("high",), ("Low",), ("Normal",)], "anomaly string")
    assert sorted(r.anomaly for r in filter_by_label(df).collect()) == ["High", "Low"]


def test_enrichment_keeps_rows_and_broadcasts(spark):
    trips = cleanse_trips(_dirty(spark))
    enriched = enrich_trips(trips, _zones(spark))
    assert enriched.count() == trips.count()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        enriched.explain()
    assert buf.getvalue().count("BroadcastHashJoin") == 2
    assert_same_rows(
        [tuple(r) for r in enriched.select("pickup_borough").distinct().collect()],
        [("Manhattan",), ("Queens",), ("Unknown",), (None,)],
    )


def test_raw_pickup_prefilter_keeps_every_row_in_range(spark):
    from datetime import date

    from farebox.operators.cleanse import raw_pickup_may_fall_in

    # Made-up raw pickup texts around the edges of June 2023.
    texts = [
        "2023-06-01 00:00:00", "2023-06-30 23:59:59", " 2023-06-15 12:00:00  ", "\t2023-06-02 01:00:00",
        "2023-05-31 23:59:59", "2023-07-01 00:00:00", "N/A", "#VALUE!", "", None, "2023-06-31 10:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "raw_pickup string")
    ts = parse_trip_time("raw_pickup")
    in_june = ts.isNotNull() & (ts >= F.lit("2023-06-01").cast("timestamp_ntz")) & (ts < F.lit("2023-07-01").cast("timestamp_ntz"))
    rows = df.select(
        "raw_pickup", F.coalesce(in_june, F.lit(False)).alias("want"),
        F.coalesce(raw_pickup_may_fall_in(date(2023, 6, 1), date(2023, 7, 1)), F.lit(False)).alias("kept"),
    ).collect()
    assert all(r.kept for r in rows if r.want)
    assert sum(r.want for r in rows) == 4
    assert not any(r.kept for r in rows if r.raw_pickup in ("2023-05-31 23:59:59", "2023-07-01 00:00:00", "N/A"))


def test_group_statistics_keep_null_keys(spark):
    rows = [(None, 1.0), (None, 2.0), (None, 3.0), ("A", 5.0), ("A", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.med) for r in exact_quantiles(df, ["g"], "v", (0.5,), ("med",)).collect()}
    assert got == {None: (3, 2.0), "A": (2, 5.0)}
    counts = spark.createDataFrame([(None, d, c) for d, c in enumerate([5, 5, 5, 5, 40])], "g string, day int, trips long")
    labels = {r.day: r.anomaly for r in label_by_fences(counts, ["g"]).collect()}
    assert labels[4] == "High" and len(labels) == 5


def test_copy_groups_are_exact(spark):
    from farebox.operators.dedup import copy_groups, deduplicate_raw

    nan = float("nan")
    # Made-up raw rows: exact copies, a NaN copy, a null copy, a signed-zero
    # copy, and rows that differ in one column.
    rows = [
        ("a", 1.0, None), ("a", 1.0, None), ("a", 1.0, None),
        ("b", nan, "x"), ("b", nan, "x"),
        ("c", 0.0, "z"), ("c", -0.0, "z"),
        ("d", 2.0, "y"), ("d", 2.5, "y"),
    ]
    df = spark.createDataFrame(rows, "k string, v double, t string")
    got = sorted((r.k, r.copies) for r in copy_groups(df).collect())
    assert got == [("a", 3), ("b", 2), ("c", 2)]
    assert deduplicate_raw(df).count() == 5
    assert sorted(r.k for r in deduplicate_raw(df).collect()) == ["a", "b", "c", "d", "d"]


def test_solo_filter_and_share_agree(spark):
    from farebox.operators.filters import filter_solo

    trips = cleanse_trips(_dirty(spark))
    share = solo_share(trips).collect()[0]
    assert filter_solo(trips).count() == share.solo_trips


def test_odd_passenger_counts_do_not_fail_cleansing(spark):
    # Made-up raw rows with a NaN and an absurd passenger count.
    rows = [
        ("yellow_taxi", "2023-01-01 00:00:00", "2023-01-01 00:10:00", 1, 2, float("nan"), 1.0, 5.0),
        ("yellow_taxi", "2023-01-01 00:00:00", "2023-01-01 00:10:00", 1, 2, 1e12, 1.0, 5.0),
        ("yellow_taxi", "2023-01-01 00:00:00", "2023-01-01 00:10:00", 1, 2, 3.0, 1.0, 5.0),
    ]
    df = spark.createDataFrame(rows, CSV_SCHEMA)
    got = sorted((r.passenger_count is None, r.passenger_count) for r in cleanse_trips(df).collect())
    assert got == [(False, 3), (True, None), (True, None)]
