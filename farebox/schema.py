"""Declared schemas for the raw inputs and the clean trip table.

Raw trip records arrive with their times as text and money and distance as
floating point.  Reading them with a declared schema (instead of inferring
one) costs no extra pass over the data and makes a renamed or retyped source
column fail loudly at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

YELLOW = "yellow_taxi"
GREEN = "green_taxi"
FLEETS = (YELLOW, GREEN)


def _fields(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "timestamp_ntz": TimestampNTZType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, types[kind], True))
    return StructType(out)


# Raw yellow-fleet records, columns in file order.
YELLOW_RAW_SCHEMA = _fields(
    "taxi_type string, VendorID bigint, tpep_pickup_datetime string,"
    " tpep_dropoff_datetime string, passenger_count double, trip_distance double,"
    " RatecodeID double, store_and_fwd_flag string, PULocationID bigint,"
    " DOLocationID bigint, payment_type bigint, fare_amount double, extra double,"
    " mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double,"
    " congestion_surcharge double, airport_fee double"
)

# Raw green-fleet records, columns in file order: lpep_ times, no airport_fee,
# plus ehail_fee and trip_type.
GREEN_RAW_SCHEMA = _fields(
    "taxi_type string, VendorID bigint, lpep_pickup_datetime string,"
    " lpep_dropoff_datetime string, store_and_fwd_flag string, RatecodeID double,"
    " PULocationID bigint, DOLocationID bigint, passenger_count double,"
    " trip_distance double, fare_amount double, extra double, mta_tax double,"
    " tip_amount double, tolls_amount double, ehail_fee double,"
    " improvement_surcharge double, total_amount double, payment_type bigint,"
    " trip_type bigint, congestion_surcharge double"
)

RAW_SCHEMAS = {YELLOW: YELLOW_RAW_SCHEMA, GREEN: GREEN_RAW_SCHEMA}

# The trip log of single vehicles, columns in file order.
VEHICLE_LOG_SCHEMA = _fields(
    "vehicle_id bigint, driver_id bigint, taxi_type string, pickup_datetime string,"
    " dropoff_datetime string, PULocationID bigint, DOLocationID bigint,"
    " trip_distance double, payment_type bigint, fare_amount double, tip_amount double"
)

# The zone lookup as published.
ZONE_RAW_SCHEMA = _fields(
    "LocationID bigint, Borough string, Zone string, service_zone string"
)

# The zone lookup under the names the trip jobs join on.
ZONE_SCHEMA = _fields(
    "location_id bigint, borough string, zone string, service_zone string"
)

# Fleet-specific time column names, mapped to the common raw names.
TIME_COLUMNS = {
    YELLOW: ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    GREEN: ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# One typed row per validated trip.
CLEAN_TRIP_SCHEMA = _fields(
    "taxi_type string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,"
    " pu_location_id bigint, do_location_id bigint, passenger_count int,"
    " trip_distance double, fare_amount double"
)
CLEAN_COLUMNS = tuple(CLEAN_TRIP_SCHEMA.fieldNames())

ZONE_ROLE_COLUMNS = (
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
)
ENRICHED_COLUMNS = CLEAN_COLUMNS + ZONE_ROLE_COLUMNS

QUARANTINE_SCHEMA = _fields(
    "taxi_type string, raw_pickup string, raw_dropoff string,"
    " trip_distance double, fare_amount double, reason string"
)

# All rows of a published trip report as one table.
REPORT_ROWS_SCHEMA = _fields(
    "result_name string, taxi_type string, borough string, rank int, day_of_week int,"
    " date string, anomaly string, month int, trips bigint, fare_per_mile double,"
    " avg_fare_per_mile double"
)
