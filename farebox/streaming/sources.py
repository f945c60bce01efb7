"""Raw trip streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.cleanse import normalize_fleet, union_fleets
from farebox.schema import FLEETS, RAW_SCHEMAS, VEHICLE_LOG_SCHEMA
from farebox.sources.raw import tables_in, trip_table_path

GLOB_CHARS = set("*?[{")


def stream_glob(path: str) -> str:
    """A glob matching ``path`` whether it is one file or a folder of files.

    A file stream source needs a folder or a glob; a bare file path is
    rejected, so the last letter is put in brackets: a glob that matches
    only this name.
    """
    if GLOB_CHARS & set(path):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_trip_stream(
    spark: SparkSession, path: str, fleet: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A fleet's raw records as a file stream, read with the declared schema,
    plus ``arrival_file`` and ``arrival_row`` (the row's position in its file)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[fleet])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from pyspark.sql import functions as F

    return reader.parquet(stream_glob(path)).withColumns(
        {
            "arrival_file": F.col("_metadata.file_path"),
            "arrival_row": F.col("_metadata.row_index"),
        }
    )


def unified_trip_stream(
    spark: SparkSession,
    paths: dict[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records of several fleets as one stream with common column names.

    ``paths`` maps each fleet to the file or folder its records arrive in.
    """
    streams = [
        normalize_fleet(read_trip_stream(spark, p, fleet, max_files_per_trigger)) for fleet, p in paths.items()
    ]
    return union_fleets(*streams)


def read_vehicle_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw trip log of single vehicles as a file stream with a declared schema."""
    reader = spark.readStream.schema(VEHICLE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def table_paths(source_dir: str, fleets=FLEETS) -> dict[str, str]:
    """Where each fleet's raw records arrive (``vehicles``: the vehicle log)."""
    if tables_in(source_dir).fmt != "parquet":
        raise ValueError("streams read Parquet files")
    return {f: trip_table_path(source_dir, f) for f in fleets}
