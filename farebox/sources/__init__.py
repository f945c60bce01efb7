"""Readers and writers: raw trip files, the zone lookup, published results."""

from farebox.sources.raw import TripTables, read_raw_trips, scan_trips, scan_trips_csv, scan_zone_lookup, trip_table_path
from farebox.sources.results import (
    path_exists,
    publish_run,
    published_row_counts,
    scan_json_array,
    scan_json_results,
    sink_json,
)
from farebox.sources.workspace import work_dir
from farebox.sources.zones import load_zone_lookup

__all__ = [
    "TripTables",
    "load_zone_lookup",
    "path_exists",
    "publish_run",
    "published_row_counts",
    "read_raw_trips",
    "scan_json_array",
    "scan_json_results",
    "scan_trips",
    "scan_trips_csv",
    "scan_zone_lookup",
    "sink_json",
    "trip_table_path",
    "work_dir",
]
