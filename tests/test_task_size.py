"""Tasks read a bounded part of a trip table, however large the table is."""

from __future__ import annotations

import os

import pytest

from farebox.plans import fares, ingest, quality, reports, vehicles
from farebox.schema import ZONE_RAW_SCHEMA
from farebox.sources import raw


def test_small_tasks_read_every_row_once(spark, tmp_path):
    path, before = f"{tmp_path}/zones", dict(spark.conf.getAll)
    rows = [(i, f"borough {i * 7919 % 5003}", None if i % 3 else "zone", "x") for i in range(5000)]
    zones = spark.createDataFrame(rows, ZONE_RAW_SCHEMA).repartition(6)
    zones.write.parquet(path)
    small = raw.read_in_small_tasks(spark, path, ZONE_RAW_SCHEMA, task_bytes=8192)
    assert small.rdd.getNumPartitions() >= 12 > spark.read.parquet(path).rdd.getNumPartitions()
    assert small.schema == ZONE_RAW_SCHEMA
    assert sorted(small.collect(), key=lambda r: r.LocationID) == [tuple(r) for r in rows]
    # What follows runs with the settings of the session that asked.
    assert small.groupBy("Zone").count().sparkSession._jsparkSession.equals(spark._jsparkSession)
    assert dict(spark.conf.getAll) == before


@pytest.mark.parametrize("size, count", [("134217728b", 128 << 20), ("16m", 16 << 20), ("2 MB", None), ("4096", 4096), ("1gb", 1 << 30)])
def test_sizes_are_read_as_settings_have_them(size, count):
    assert raw._byte_count(size) == (2 << 20 if count is None else count)


@pytest.mark.parametrize("job", [
    ingest.deduplicate_trips,
    fares.monthly_revenue_statement,
    reports.preview_enriched_rows,
    vehicles.shared_ride_potential,
    quality.duplicate_trip_groups,
    quality.data_quality_report,
], ids=lambda j: j.__name__)
def test_jobs_that_hold_records_read_in_small_tasks(spark, sf0001, monkeypatch, job):
    read, real = [], raw.read_in_small_tasks
    monkeypatch.setattr(raw, "read_in_small_tasks", lambda s, uri, schema: read.append(os.path.basename(uri)) or real(s, uri, schema))
    job(spark, sf0001)
    assert {"yellow_trips.parquet", "green_trips.parquet"} <= set(read)
