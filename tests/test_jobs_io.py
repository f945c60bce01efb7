"""Jobs that write: the report run, the saved-result round trip, monthly
reloads, ingest tables and de-duplication."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.operators.cleanse import cleanse_trips
from farebox.plans import ingest, quality, reports
from farebox.plans.common import clean_trips, raw_fleets
from farebox.sources.results import publish_run
from tests.compare import assert_same_rows

RESULTS = {
    "yellow_pickup", "yellow_dropoff", "green_pickup", "green_dropoff",
    "yellow_pickup_top5", "yellow_dropoff_top5", "green_pickup_top5", "green_dropoff_top5",
    "yellow_filtered_trip_counts", "yellow_june_2023_anomalies", "yellow_march_2023_fare_per_mile",
    "most_popular_months",
}


def test_report_run_writes_twelve_results_and_refuses_to_overwrite(spark, sf0001):
    root = tempfile.mkdtemp(prefix="runs-")
    got = {r.result_name: r.rows for r in reports.trip_report_run(spark, sf0001, root=root, run_id="r1").collect()}
    assert set(got) == RESULTS
    june = reports.daily_volume_anomalies(spark, sf0001).count()
    assert got["yellow_june_2023_anomalies"] == june
    back = spark.read.json(f"{root}/r1/yellow_pickup")
    assert back.agg(F.sum("trips")).collect()[0][0] == clean_trips(spark, sf0001, fleets=("yellow_taxi",)).count()
    with pytest.raises(FileExistsError):
        publish_run({"another_result": back}, root, "r1")


def test_saved_anomalies_read_back_unchanged(spark, sf0001):
    assert_same_rows(
        reports.read_saved_results(spark, sf0001).collect(),
        reports.daily_volume_anomalies(spark, sf0001).collect(),
    )


def test_monthly_reload_does_not_double(spark, sf0001):
    got = ingest.reload_month_idempotent(spark, sf0001)
    want = clean_trips(spark, sf0001).filter(F.year("pickup_ts") == 2023).withColumn("pickup_month", F.month("pickup_ts"))
    assert_same_rows(got.collect(), want.collect())


def test_ingest_table_equals_clean_plan(spark, sf0001):
    assert_same_rows(ingest.ingest_clean_trips(spark, sf0001).collect(), clean_trips(spark, sf0001).collect())


def test_truncated_cleansing_contains_default(spark, sf0001):
    loose = ingest.ingest_clean_trips_truncated(spark, sf0001)
    strict = clean_trips(spark, sf0001)
    assert strict.exceptAll(loose).count() == 0


def test_deduplication_removes_exactly_the_extra_copies(spark, sf0001):
    deduped = ingest.deduplicate_trips(spark, sf0001)
    full = clean_trips(spark, sf0001)
    # Extra copies among passing rows: passing rows minus passing distinct rows.
    extra = sum(cleanse_trips(raw).count() - cleanse_trips(raw.dropDuplicates()).count() for raw in raw_fleets(spark, sf0001))
    assert full.count() - deduped.count() == extra
    assert deduped.exceptAll(full).count() == 0


def test_quality_report_copies_law(spark, sf0001):
    report = {(r.taxi_type, r.check): r.rows for r in quality.data_quality_report(spark, sf0001).collect()}
    groups = quality.duplicate_trip_groups(spark, sf0001).groupBy("taxi_type").agg(
        F.sum(F.col("copies") - 1).alias("extra")
    ).collect()
    for g in groups:
        assert report[(g.taxi_type, "extra_copies")] == g.extra


def test_report_results_match_the_standalone_jobs(spark, sf001):
    got = {r.result_name: r.rows for r in reports.trip_report_run(spark, sf001).collect()}
    counts = reports.borough_trip_counts(spark, sf001)
    top = reports.top_boroughs(spark, sf001)
    for fleet, prefix in (("yellow_taxi", "yellow"), ("green_taxi", "green")):
        for role in ("pickup", "dropoff"):
            sel = (F.col("taxi_type") == fleet) & (F.col("role") == role)
            assert got[f"{prefix}_{role}"] == counts.filter(sel).count()
            assert got[f"{prefix}_{role}_top5"] == top.filter(sel).count()
    assert got["yellow_filtered_trip_counts"] == reports.short_expensive_trips_by_weekday(spark, sf001).count()
    assert got["yellow_june_2023_anomalies"] == reports.daily_volume_anomalies(spark, sf001).count()
    assert got["yellow_march_2023_fare_per_mile"] == reports.fare_per_mile_report(spark, sf001).count()
    assert got["most_popular_months"] == reports.peak_month_per_fleet(spark, sf001).count()


def test_cleansing_is_idempotent(spark, sf0001):
    from farebox.functions import parse_trip_time
    from farebox.operators.cleanse import filter_non_negative

    clean = clean_trips(spark, sf0001)
    again = filter_non_negative(clean).filter(
        parse_trip_time(F.date_format("pickup_ts", "yyyy-MM-dd HH:mm:ss")).isNotNull()
        & parse_trip_time(F.date_format("dropoff_ts", "yyyy-MM-dd HH:mm:ss")).isNotNull()
    )
    assert again.count() == clean.count()
