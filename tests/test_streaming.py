"""Streaming jobs give the batch answer, whatever the arrival steps and
restarts.

Each test cuts the raw tables into several files, lets them arrive one step
at a time and restarts the stream from its checkpoint after every step.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from farebox.operators.cleanse import cleanse_trips, quarantine_trips
from farebox.operators.quantiles import label_by_fences
from farebox.operators.metrics import daily_counts
from farebox.operators.vehicle_log import clean_log
from farebox.plans.common import raw_fleets, zones
from farebox.schema import CLEAN_TRIP_SCHEMA, QUARANTINE_SCHEMA
from farebox.sources.raw import read_vehicle_log
from farebox.streaming import jobs
from farebox.streaming.sinks import read_latest, read_table, run_to_completion
from tests.compare import assert_same_rows

STEPS = 3


def _arrive(root, parts, step):
    """Write step ``step``'s file of each fleet into the arrival folders."""
    for fleet, pieces in parts.items():
        folder = os.path.join(root, fleet)
        pieces[step].coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part{step}"))


def _flat_paths(root):
    # A folder of step folders: the stream reads every file below it.
    return {f: os.path.join(root, f, "*") for f in ("yellow_taxi", "green_taxi")}


def _run_steps(root, parts, run_once):
    for step in range(STEPS):
        _arrive(root, parts, step)
        run_once()
        run_once()  # a restart with nothing new must change nothing


def test_ingest_and_quarantine_are_exactly_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-split-")
    raws = raw_fleets(spark, sf0001)
    parts = {f: r.randomSplit([1.0] * STEPS, seed=11) for f, r in zip(("yellow_taxi", "green_taxi"), raws)}
    clean_t, bad_t = os.path.join(root, "clean"), os.path.join(root, "bad")
    def once():
        for q in jobs.split_stream(spark, _flat_paths(root), clean_t, bad_t):
            run_to_completion(q)

    _run_steps(root, parts, once)
    got_clean = read_table(spark, clean_t, CLEAN_TRIP_SCHEMA).collect()
    got_bad = read_table(spark, bad_t, QUARANTINE_SCHEMA).collect()
    assert_same_rows(got_clean, cleanse_trips(*raws).collect())
    assert_same_rows(got_bad, quarantine_trips(*raws).collect())
    assert len(got_clean) + len(got_bad) == sum(r.count() for r in raws)


def test_running_totals_and_hourly_counts_match_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-agg-")
    raws = raw_fleets(spark, sf0001)
    parts = {f: r.randomSplit([1.0] * STEPS, seed=5) for f, r in zip(("yellow_taxi", "green_taxi"), raws)}
    totals_t, hourly_t = os.path.join(root, "totals"), os.path.join(root, "hourly")
    paths = _flat_paths(root)

    def once():
        from farebox.streaming.sinks import append_updates, run_to_completion

        clean = jobs.clean_stream(spark, paths)
        run_to_completion(append_updates(jobs.running_fleet_totals_stream(clean), totals_t, totals_t + "_ck"))
        clean = jobs.clean_stream(spark, paths)
        run_to_completion(append_updates(jobs.hourly_zone_counts_stream(clean), hourly_t, hourly_t + "_ck"))

    _run_steps(root, parts, once)
    batch = cleanse_trips(*raws)
    want_totals = batch.groupBy("taxi_type").agg(
        F.count(F.lit(1)), F.count_if(F.col("passenger_count") == 1), F.sum("fare_amount")
    ).collect()
    got_totals = read_latest(spark, totals_t, ["taxi_type"], ["trips", "solo_trips", "fare_total"], jobs.TOTALS_SCHEMA).collect()
    assert_same_rows(got_totals, want_totals)
    want_hourly = batch.groupBy(
        "taxi_type", "pu_location_id", F.window("pickup_ts", "1 hour").start.alias("w")
    ).count().collect()
    got_hourly = read_latest(
        spark, hourly_t, ["taxi_type", "pu_location_id", "window_start"], ["trips"], jobs.HOURLY_SCHEMA
    ).collect()
    assert_same_rows(got_hourly, want_hourly)


def test_anomaly_alerts_follow_late_trips(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-alerts-")
    raws = raw_fleets(spark, sf0001)
    parts = {f: r.randomSplit([1.0] * STEPS, seed=3) for f, r in zip(("yellow_taxi", "green_taxi"), raws)}
    daily_t, alert_t = os.path.join(root, "daily"), os.path.join(root, "alerts")
    paths = _flat_paths(root)

    def once():
        from farebox.streaming.sinks import append_updates, run_to_completion

        agg = jobs.daily_counts_stream(jobs.clean_stream(spark, paths))
        run_to_completion(
            append_updates(
                agg, daily_t, daily_t + "_ck",
                after_batch=jobs.relabel_months(spark, daily_t, alert_t),
                partition_by=("year", "month"),
            )
        )

    _run_steps(root, parts, once)
    daily = daily_counts(cleanse_trips(*raws)).withColumns(
        {"year": F.year("pickup_date"), "month": F.month("pickup_date")}
    )
    want = label_by_fences(daily, ["taxi_type", "year", "month"], "trips").select(
        "taxi_type", "pickup_date", "trips", "q_lo", "q_hi", "anomaly"
    ).collect()
    got = read_latest(
        spark, alert_t, ["taxi_type", "pickup_date"], ["trips", "q_lo", "q_hi", "anomaly"], jobs.ALERT_SCHEMA
    ).collect()
    assert_same_rows(got, want)


def test_sliding_windows_count_each_trip_three_times(spark, sf0001):
    got = jobs.stream_sliding_borough_volume(spark, sf0001)
    total = got.agg(F.sum("trips")).collect()[0][0]
    clean = cleanse_trips(*raw_fleets(spark, sf0001)).count()
    assert total == 3 * clean
    lookup = zones(spark, sf0001)
    batch = cleanse_trips(*raw_fleets(spark, sf0001)).join(
        lookup.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough")),
        "pu_location_id",
        "left",
    )
    want = batch.groupBy(
        "taxi_type", "pickup_borough", F.window("pickup_ts", "30 minutes", "10 minutes").start.alias("w")
    ).count().collect()
    assert_same_rows(got.collect(), want)


def test_late_audit_flags_an_out_of_order_row(spark):
    # Made-up arrivals: the third row's pickup is two hours before the second's.
    rows = [
        ("yellow_taxi", "f", 0, "2023-05-01 10:00:00", 1),
        ("yellow_taxi", "f", 1, "2023-05-01 12:00:00", 1),
        ("yellow_taxi", "f", 2, "2023-05-01 10:00:00", 2),
        ("yellow_taxi", "f", 3, "2027-01-01 00:00:00", 3),
        ("yellow_taxi", "f", 4, "2023-05-01 11:30:00", 4),
    ]
    df = spark.createDataFrame(rows, "taxi_type string, arrival_file string, arrival_row long, t string, pu_location_id long")
    df = df.withColumn("pickup_ts", F.col("t").cast("timestamp_ntz"))
    marks = spark.createDataFrame([], jobs.MARK_SCHEMA)
    late = jobs.flag_late_rows(df, marks, 60.0, (2023, 2023), block_rows=2).collect()
    assert [(r.arrival_row, r.minutes_late) for r in late] == [(2, 120.0)]


def test_watermarked_hourly_counts_match_batch_when_nothing_is_late(spark, sf0001):
    from farebox.streaming.sinks import append_updates
    from farebox.streaming.sources import table_paths

    root = tempfile.mkdtemp(prefix="stream-wm-")
    out = os.path.join(root, "hourly")
    # One arrival step: nothing can arrive after the watermark passes it.
    clean = jobs.clean_stream(spark, table_paths(sf0001), max_files_per_trigger=None)
    run_to_completion(append_updates(jobs.hourly_zone_counts_stream(clean, late_wait="9999 days"), out, out + "_ck"))
    got = read_latest(spark, out, ["taxi_type", "pu_location_id", "window_start"], ["trips"], jobs.HOURLY_SCHEMA)
    want = cleanse_trips(*raw_fleets(spark, sf0001)).groupBy(
        "taxi_type", "pu_location_id", F.window("pickup_ts", "1 hour").start.alias("w")
    ).count()
    assert_same_rows(got.collect(), want.collect())


def test_vehicle_positions_do_not_depend_on_arrival(spark, odd_dir):
    """The log arrives latest trips first, and one part arrives twice."""
    root = tempfile.mkdtemp(prefix="stream-vehicles-")
    log = read_vehicle_log(spark, odd_dir)
    late, early = log.filter("pickup_datetime >= '2023-06'"), log.filter("NOT (pickup_datetime >= '2023-06')")
    table = os.path.join(root, "positions")
    for step, part in enumerate((late, early, early)):
        part.coalesce(2).write.parquet(os.path.join(root, "log", f"part{step}"))
        for _ in range(2):
            run_to_completion(jobs.track_vehicles(spark, os.path.join(root, "log", "*"), table))
    got = jobs.vehicle_positions(spark, table).collect()

    want = {}
    for r in clean_log(log).filter("year(pickup_ts) = 2023").collect():
        driver = float("-inf") if r.driver_id is None else -r.driver_id
        key = (r.pickup_ts, r.dropoff_ts, -r.DOLocationID, driver)
        if r.vehicle_id not in want or key > want[r.vehicle_id][0]:
            want[r.vehicle_id] = (key, (r.vehicle_id, r.driver_id, r.DOLocationID, r.dropoff_ts))
    assert len(got) > 10
    assert_same_rows(got, [row for _, row in want.values()])
