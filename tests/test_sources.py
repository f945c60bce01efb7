"""Readers and writers on small files written here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.operators.cleanse import cast_columns, cleanse_trips, normalize_fleet
from farebox.plans import fares, quality, reports, vehicles
from farebox.schema import YELLOW_RAW_SCHEMA
from farebox.sources.raw import TripTables, scan_trips_csv
from farebox.sources.results import publish_run, scan_json_array, scan_json_results
from tests.compare import assert_same_rows

SCHEMA = StructType(
    [StructField("date", StringType()), StructField("count", LongType()), StructField("anomaly", StringType())]
)


def test_csv_columns_are_matched_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,count,anomaly\n2023-06-01,5,Normal\n")
    (tmp_path / "b [1] é.csv").write_text("COUNT, Date,more,anomaly\n6.0,2023-06-02,x,Low\nno,2023-06-03,,\n")
    (tmp_path / "c.csv").write_text("anomaly,date\nHigh,2023-06-04\n")
    (tmp_path / "empty.csv").write_text("")
    want = [("2023-06-01", 5, "Normal"), ("2023-06-02", 6, "Low"), ("2023-06-03", None, None), ("2023-06-04", None, "High")]
    got = scan_trips_csv(spark, str(tmp_path), SCHEMA)
    assert got.schema == SCHEMA and sorted(tuple(r) for r in got.collect()) == want
    assert sorted(c.lower() for c in scan_trips_csv(spark, str(tmp_path)).columns) == ["anomaly", "count", "date", "more"]
    with pytest.raises(ValueError, match="c.csv has no column"):
        scan_trips_csv(spark, str(tmp_path), SCHEMA, required=["count"])


def test_a_folder_without_csv_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert scan_trips_csv(spark, str(tmp_path), SCHEMA).collect() == []


def test_jobs_take_csv_tables_from_places_of_their_own(spark, sf0001, tmp_path):
    """Each fleet's trips in a folder of its own, in files that differ in the order
    of their columns and the letter case of their names."""
    places = {}
    for table in ("yellow_trips", "green_trips", "vehicle_trips"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        places[table] = str(tmp_path / "elsewhere" / table)
        columns = rows.columns
        for part, order in enumerate((columns, columns[::-1], [c.upper() for c in columns[3:] + columns[:3]])):
            some = rows.where(F.pmod(F.xxhash64("PULocationID", "trip_distance"), F.lit(3)) == part).select(*[F.col(c).alias(c) for c in order])
            some.write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(places[table])
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet").coalesce(1)
    zones.write.options(header=True, escape='"').csv(str(tmp_path / "taxi_zones.csv"))
    source = TripTables(str(tmp_path), "csv", places)
    for job in (reports.top_boroughs, quality.data_quality_report, fares.payment_mix_by_month, vehicles.driver_shifts):
        assert_same_rows(job(spark, source).collect(), job(spark, sf0001).collect())
    with pytest.raises(ValueError):
        TripTables(places={"yellow": "x"})


def test_csv_without_schema_reads_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n1.0,x\n")
    df = scan_trips_csv(spark, path)
    assert [f.dataType for f in df.schema.fields] == [StringType(), StringType()]
    assert cast_columns(df, {"a": "double"}).collect()[0]["a"] == 1.0


def test_json_array_and_lines_read_back(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    rows = [{"date": "2023-06-01", "count": 5, "anomaly": "Normal"}, {"date": "2023-06-02", "count": None, "anomaly": "Low"}]
    path = os.path.join(folder, "array.json")
    with open(path, "w") as fh:
        fh.write(json.dumps(rows))
    got = scan_json_array(spark, path, SCHEMA).collect()
    assert [tuple(r) for r in got] == [("2023-06-01", 5, "Normal"), ("2023-06-02", None, "Low")]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    paths = publish_run({"june": df}, os.path.join(folder, "runs"), "r1")
    back = scan_json_results(spark, paths["june"], SCHEMA).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in got)
    text = ""
    for name in os.listdir(paths["june"]):
        if name.startswith("part-"):
            with open(os.path.join(paths["june"], name)) as fh:
                text += fh.read()
    assert '"count":null' in text  # null fields are written out


def test_unknown_fleet_layout_raises_and_empty_stays_empty(spark):
    with pytest.raises(ValueError):
        normalize_fleet(spark.createDataFrame([], "taxi_type string, pickup string"))
    empty = spark.createDataFrame([], YELLOW_RAW_SCHEMA)
    assert cleanse_trips(empty).count() == 0


def test_path_exists_sees_files_and_empty_folders(spark):
    from farebox.sources.results import path_exists

    folder = tempfile.mkdtemp(prefix="exists-")
    assert path_exists(spark, folder)  # an empty folder exists
    missing = os.path.join(folder, "not-there")
    assert not path_exists(spark, missing)
    spark.createDataFrame([(1,)], "a int").write.parquet(missing)
    assert path_exists(spark, missing)


def test_csv_archive(spark, tmp_path):
    """Made-up files: two for one fleet, with text amounts and a quoted lookup."""
    from farebox.plans.ingest import load_csv_archive

    (tmp_path / "cabs").mkdir()
    head = "taxi_type,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,fare_amount\n"
    times = "2023-01-05 10:00:00,2023-01-05 10:20:00"
    (tmp_path / "cabs" / "a.csv").write_text(head + f"yellow_taxi,{times},1.0,2.123456789012345,1,2,9.5\n")
    (tmp_path / "cabs" / "b.csv").write_text(head + f"yellow_taxi,{times},,far,1,2,9.5\nyellow_taxi,{times},,3,2,9,0\n")
    zones = 'LocationID,Borough,Zone,service_zone\n1,North," A ""B"", C\nD ",\n2,South,"",N/A\n'
    (tmp_path / "lookup.csv").write_text(zones)
    got = load_csv_archive(spark, [str(tmp_path / "cabs")], str(tmp_path / "lookup.csv")).orderBy("trip_distance").collect()
    assert [(r.passenger_count, r.trip_distance) for r in got] == [(1, 2.123456789012345), (None, 3.0)]
    assert got[0].pickup_zone == ' A "B", C\nD ' and got[0].pickup_service_zone is None
    assert got[0].dropoff_zone == "" and got[1].dropoff_zone is None
