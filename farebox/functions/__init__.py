"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from farebox.functions.expressions import (
    classify_anomaly,
    day_of_week,
    discrete_rank,
    duration_minutes,
    fare_per_mile,
    is_valid_amount,
    month_name,
    outlier_fences,
    parse_trip_time,
    pickup_date,
    touches_service_zone,
    weekday_name,
    year_month,
)

__all__ = [
    "classify_anomaly",
    "day_of_week",
    "discrete_rank",
    "duration_minutes",
    "fare_per_mile",
    "is_valid_amount",
    "month_name",
    "outlier_fences",
    "parse_trip_time",
    "pickup_date",
    "touches_service_zone",
    "weekday_name",
    "year_month",
]
