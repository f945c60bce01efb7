"""Jobs on inputs without a clean trip, and streams beside similarly named files."""

from __future__ import annotations

import shutil

from farebox.functions.expressions import is_valid_amount
from farebox.plans.ingest import ingest_clean_trips
from farebox.plans.reports import trip_report_run
from farebox.streaming.sources import read_trip_stream


def test_no_clean_trip(spark, sf0001, tmp_path):
    for name in ("yellow_trips", "green_trips"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    shutil.copy(f"{sf0001}/taxi_zones.parquet", f"{tmp_path}/taxi_zones.parquet")
    assert ingest_clean_trips(spark, str(tmp_path)).count() == 0
    assert len(trip_report_run(spark, str(tmp_path)).collect()) == 12


def test_stream_reads_only_its_table(spark, sf0001, tmp_path):
    for name in ("yellow_trips.parquet", "yellow_trips.parquet.old.parquet"):
        shutil.copy(f"{sf0001}/yellow_trips.parquet", tmp_path / name)
    stream = read_trip_stream(spark, f"{tmp_path}/yellow_trips.parquet", "yellow_taxi")
    query = stream.writeStream.format("memory").queryName("one_table").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_table").count() == spark.read.parquet(f"{sf0001}/yellow_trips.parquet").count()


def test_text_amounts(spark):
    rows = spark.createDataFrame([("1.5",), ("abc",), ("-1",), (None,)], "x string")
    assert [r[0] for r in rows.select(is_valid_amount("x")).collect()] == [True, False, False, False]
