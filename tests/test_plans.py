"""Physical plans: what the optimizer must do for these jobs to scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from farebox.operators.quantiles import narrow_ranges
from farebox.plans import calendar, fares, ingest, models, quality, reports, routes
from farebox.plans.common import clean_trips
from farebox.plans.ingest import write_table
from farebox.plans.reports import fare_per_mile_rows
from farebox.schema import CLEAN_COLUMNS
from farebox.sources.workspace import work_dir

JOBS = [
    reports.top_boroughs,
    reports.daily_volume_anomalies,
    reports.fare_per_mile_report,
    reports.short_expensive_trips_by_weekday,
    reports.preview_enriched_rows,
    calendar.monthly_anomaly_scan,
    fares.fare_per_mile_exact_quantiles,
    fares.trip_duration_stats,
    quality.data_quality_report,
    routes.top_zone_routes,
]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_zone_joins_are_broadcast_and_scans_pruned(spark, sf0001):
    text = plan_text(ingest.enrich_trips_with_zones(spark, sf0001), "simple")
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    # Only the columns the job needs are read from the raw trips.
    assert "tip_amount" not in text and "total_amount" not in text


def test_top_k_is_trimmed_before_the_shuffle(spark, sf0001):
    text = plan_text(reports.preview_enriched_rows(spark, sf0001), "simple")
    assert text.count("WindowGroupLimit") == 2


def test_month_filter_reaches_the_clean_table_scan(spark, sf0001):
    path = work_dir(spark, "plan_clean")
    write_table(clean_trips(spark, sf0001), path, ("taxi_type",))
    trips = spark.read.parquet(path).select(*CLEAN_COLUMNS)
    text = plan_text(fare_per_mile_rows(trips))
    assert "PartitionFilters: [isnotnull(taxi_type" in text
    assert "GreaterThanOrEqual(pickup_ts,2023-03-01T00:00)" in text
    assert "LessThan(pickup_ts,2023-04-01T00:00)" in text


@pytest.mark.parametrize(
    "job",
    [reports.borough_trip_counts, routes.top_zone_routes, routes.zone_hourly_peaks, quality.duplicate_trip_groups,
     calendar.zone_daily_anomalies],
    ids=lambda j: j.__name__,
)
def test_hot_keys_are_combined_before_the_shuffle(spark, sf0001, job):
    """A pickup zone, route or copy group holding a large share of all rows
    is reduced inside each input task: every trip-level aggregation has a
    partial step below its exchange."""
    text = plan_text(job(spark, sf0001), "simple")
    partial = [line for line in text.splitlines() if "partial_count" in line]
    assert partial
    assert all("HashAggregate" in line for line in partial)


def test_month_reports_read_only_their_month_folders(spark, sf0001):
    from farebox.plans.ingest import write_clean_table

    path = work_dir(spark, "plan_clean_by_month")
    write_clean_table(clean_trips(spark, sf0001), path)
    trips = spark.read.parquet(path).select(*CLEAN_COLUMNS, "pickup_year", "pickup_month")
    text = plan_text(fare_per_mile_rows(trips))
    assert "PartitionFilters: [" in text and "pickup_year" in text.split("PartitionFilters: [")[1].split("]")[0]
    got = fare_per_mile_rows(trips).collect()
    want = fare_per_mile_rows(clean_trips(spark, sf0001)).collect()
    assert sorted(r.fare_per_mile for r in got) == sorted(r.fare_per_mile for r in want)


def test_quantiles_shuffle_counts_and_not_trips(spark):
    values = spark.range(1000).selectExpr("id % 3 AS g", "id / 7 AS _v").checkpoint()
    ranges = values.selectExpr("g", "0 AS i", "5L AS rank", "0D AS lo", "9D AS hi").distinct()
    text = plan_text(narrow_ranges(values, ranges, ["g"], few=True), "simple")
    assert "BroadcastHashJoin" in text
    lines = [line for line in text.splitlines() if "HashAggregate" in line or " Exchange" in line or "Join" in line]
    trips = lines[: next(i for i, line in enumerate(lines) if "Join" in line)]
    # From the rows up, the first thing after the join is their counting.
    assert "partial_count" in trips[-1] and "Exchange" in trips[-2]


@pytest.mark.parametrize(
    "job",
    [reports.solo_trip_share, reports.daily_volume_anomalies, models.fare_linear_fit, fares.monthly_fleet_summary,
     fares.monthly_revenue_statement, quality.vendor_rejection_rates, quality.out_of_period_trips, ingest.ingest_clean_trips_truncated],
    ids=lambda j: j.__name__,
)
def test_times_are_parsed_once_per_raw_row(spark, sf0001, job):
    """Both times of a row, or one: filters and columns use what was parsed."""
    text = plan_text(job(spark, sf0001), "simple")
    assert 0 < text.count("regexp_extract(") <= 2 * text.count("Generate inline") <= 2 * text.count("FileScan parquet")


def test_duration_estimates_read_each_raw_table_twice(spark, sf0001):
    past = models.estimate_durations
    seen = []

    def counted(*frames):
        seen.extend(plan_text(f, "simple").count("FileScan parquet") for f in frames)
        out = past(*frames)
        seen.append(plan_text(out, "simple").count("FileScan parquet"))
        return out

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "estimate_durations", counted)
        models.trip_duration_estimates(spark, sf0001)
    assert seen == [2, 2, 2]  # once to learn, and once for the trips to come


def test_zones_are_joined_to_counts(spark, sf0001):
    lines = plan_text(reports.borough_trip_counts(spark, sf0001), "simple").splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    assert sum("HashAggregate" in line for line in lines[join:]) == 4
