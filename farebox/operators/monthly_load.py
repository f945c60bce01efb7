"""Idempotent month-by-month loads into a month-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.filters import filter_year_month


def month_partition(path: str, year: int, month: int) -> str:
    """Folder of one month inside a table partitioned by pickup year and month."""
    return f"{path.rstrip('/')}/pickup_year={year}/pickup_month={month}"


def load_month(trips: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one month of the table at ``path`` with the trips picked up in it.

    Spark writes the month beside the table and puts it in place of the old one
    when all tasks are done, so a load that fails leaves the old month as it
    was.  Other months are untouched, and loading the same month twice leaves
    one copy.  A month without trips is replaced by a folder without rows.
    """
    rows = filter_year_month(trips, year, month)
    if rows.isEmpty():
        rows.write.mode("overwrite").parquet(month_partition(path, year, month))
        return
    keyed = rows.withColumns({"pickup_year": F.lit(year), "pickup_month": F.lit(month)})
    writer = keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("pickup_year", "pickup_month").parquet(path)
