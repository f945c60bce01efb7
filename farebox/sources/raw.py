"""Raw trip record sources.

Trip files are read with a declared schema: there is no inference pass, the
reader only decodes the columns a plan asks for, and filters on typed columns
reach the Parquet row-group statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from farebox.schema import RAW_SCHEMAS, TIME_COLUMNS, VEHICLE_LOG_SCHEMA, ZONE_RAW_SCHEMA

TABLE_NAMES = {"yellow_taxi": "yellow_trips", "green_taxi": "green_trips", "zones": "taxi_zones", "vehicles": "vehicle_trips"}

# Quotes inside a quoted text are doubled.  Only a field without quotes is null:
# with the default null text, an empty one, quoted empty texts would be null too.
CSV_TEXT = {"header": True, "escape": '"', "nullValue": "\0"}

#: Bytes of Parquet files that one task reads.  Trip records take about 15 times as
#: much in memory, where tasks that sort them or look for copies hold all they read.
TASK_BYTES = 8 << 20

# A trip file without one of these is not one; charges have come and gone over the years.
TRIP_COLUMNS = ("PULocationID", "DOLocationID", "trip_distance", "fare_amount")


@dataclass(frozen=True)
class TripTables:
    """Where the raw tables lie.  Every job takes one in place of a folder.

    ``places`` gives tables (``yellow_trips``, ``green_trips``, ``taxi_zones``,
    ``vehicle_trips``) a location of their own, a file or a folder of files; the
    others are ``folder``/name.``fmt``.  ``fmt`` is ``parquet`` or ``csv``.
    """

    folder: str = "."
    fmt: str = "parquet"
    places: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        unknown = set(self.places) - set(TABLE_NAMES.values())
        if unknown:
            raise ValueError(f"no such tables: {sorted(unknown)}; there are {sorted(TABLE_NAMES.values())}")
        if self.fmt not in ("parquet", "csv"):
            raise ValueError(f"trip tables are parquet or csv, not {self.fmt}")


def tables_in(source: str | TripTables) -> TripTables:
    """``source`` itself, or the Parquet tables of a folder."""
    return source if isinstance(source, TripTables) else TripTables(source)


def trip_table_path(source: str | TripTables, fleet: str) -> str:
    """Path of a fleet's raw trip table (or of the zone lookup, ``fleet='zones'``,
    and the vehicle log, ``fleet='vehicles'``)."""
    tables, name = tables_in(source), TABLE_NAMES[fleet]
    return tables.places.get(name) or f"{tables.folder.rstrip('/')}/{name}.{tables.fmt}"


def _byte_count(size: str) -> int:
    """The bytes of a size as Spark's settings have it, such as 128m or 134217728b."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)b?\s*", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def read_in_small_tasks(spark: SparkSession, uri: str, schema: StructType, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read Parquet files so that no task gets much more than ``task_bytes`` of them,
    however large the table is.

    That bound is a setting of the session that reads, so the files are read by a
    session of their own with the settings of ``spark``, which stay as they are.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if _byte_count(spark.conf.get(name)) <= task_bytes:
        return spark.read.schema(schema).parquet(uri)
    reading = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if reading.conf.isModifiable(key):
            reading.conf.set(key, value)
    reading.conf.set(name, task_bytes)
    # A union belongs to the session of its first table, here one without rows.
    none = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).filter(F.lit(False))
    return none.union(reading.read.schema(schema).parquet(uri))


def scan_trips(
    spark: SparkSession, uri: str, schema: StructType, fmt: str = "parquet", required: Iterable[str] = ()
) -> DataFrame:
    """Read trip records in ``fmt`` with a declared schema."""
    if fmt == "csv":
        return scan_trips_csv(spark, uri, schema, required)
    if fmt == "parquet":
        return read_in_small_tasks(spark, uri, schema)
    return spark.read.schema(schema).format(fmt).load(uri)


def _converted(name: str, kind: DataType) -> Column:
    text = F.col(name)
    if isinstance(kind, StringType):
        return text.alias(name)
    number = F.trim(text).try_cast("double") if isinstance(kind, IntegralType) else F.trim(text)
    return number.try_cast(kind).alias(name)  # 161.0 is a whole number too


def scan_trips_csv(
    spark: SparkSession, uri: str, schema: StructType | None = None, required: Iterable[str] = ()
) -> DataFrame:
    """Read CSV trip files, each with a header row, from any Hadoop URI.

    Columns are matched by the names in each file's own header, ignoring letter
    case and spaces around them, so files may order their columns differently.
    With a schema, the result has its columns: values that do not convert are null,
    and so is a column that a file lacks, unless it is ``required``; other columns
    are left out.  Without one, every column is read as text and the cleansing casts
    take over.

    Only the first line of each file is read to plan the scan, and files with one
    order of columns are scanned together.
    """
    reader = spark.read.options(**CSV_TEXT)
    # Listed names are encoded, and a name's own brackets are no pattern.
    files = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in spark.read.text(uri).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))
    known = {f.name.lower(): f.name for s in (*RAW_SCHEMAS.values(), schema or StructType()) for f in s}
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:  # an empty file has none
            names = tuple(known.get(c.strip().lower(), c.strip()) for c in header)
            missing = set(required) - set(names)
            if missing:
                raise ValueError(f"{file} has no column {sorted(missing)}")
            layouts.setdefault(names, []).append(file)
    parts = []
    for names, own in layouts.items():
        text = StructType()
        for name in names:
            text = text.add(name, StringType())
        rows = reader.schema(text).csv(own)
        if schema is not None:
            there = {name.lower() for name in names}
            rows = rows.select(
                *[
                    _converted(f.name, f.dataType) if f.name.lower() in there else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in schema
                ]
            )
        parts.append(rows)
    if not parts:
        return spark.createDataFrame([], schema or StructType())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_raw_trips(spark: SparkSession, source: str | TripTables, fleet: str) -> DataFrame:
    """A fleet's raw trip table."""
    return scan_trips(
        spark, trip_table_path(source, fleet), RAW_SCHEMAS[fleet], tables_in(source).fmt, (*TIME_COLUMNS[fleet], *TRIP_COLUMNS)
    )


def read_raw_zones(spark: SparkSession, source: str | TripTables) -> DataFrame:
    """The raw zone lookup (``LocationID, Borough, Zone, service_zone``)."""
    return scan_zone_lookup(spark, trip_table_path(source, "zones"), tables_in(source).fmt)


def scan_zone_lookup(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw zone lookup with a declared schema, from Parquet or from a CSV
    file with a header.  Quoted texts of a CSV may hold commas, doubled quotes and
    line breaks."""
    reader = spark.read.schema(ZONE_RAW_SCHEMA)
    if fmt == "csv":
        reader = reader.options(**CSV_TEXT, enforceSchema=False, multiLine=True)
    return reader.format(fmt).load(uri)


def read_vehicle_log(spark: SparkSession, source: str | TripTables) -> DataFrame:
    """The raw trip log of single vehicles."""
    return scan_trips(
        spark,
        trip_table_path(source, "vehicles"),
        VEHICLE_LOG_SCHEMA,
        tables_in(source).fmt,
        ("vehicle_id", "pickup_datetime", "dropoff_datetime", *TRIP_COLUMNS),
    )
