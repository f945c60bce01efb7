"""The zone dimension: location id to borough, zone and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_zone_lookup(raw_zones: DataFrame) -> DataFrame:
    """Expose the lookup under the names the trip jobs join on.

    Values are copied character for character: no trimming or case change,
    'Unknown' and 'N/A' stay ordinary values and nulls stay null.
    """
    return raw_zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )
