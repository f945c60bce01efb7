"""Streaming jobs: restartable ingest, quarantine, windowed counts, running
totals, anomaly alerts that follow late trips, and a late-arrival audit.

Each job takes the folder the raw tables arrive in and runs its stream with
an ``availableNow`` trigger, which processes everything present and stops;
scheduled again, it resumes from its checkpoint.  The jobs below run twice in
a row to exercise that restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, DateType, DoubleType

from farebox.operators.cleanse import cleanse_normalized, reject_reason, with_trip_times
from farebox.operators.enrich import small_side
from farebox.operators.quantiles import label_by_fences
from farebox.operators.vehicle_log import checked_log
from farebox.plans.common import zones
from farebox.schema import CLEAN_TRIP_SCHEMA, QUARANTINE_SCHEMA
from farebox.sources.workspace import work_dir
from farebox.streaming.sinks import append_files, append_updates, read_latest, read_table, run_to_completion
from farebox.streaming.sources import read_vehicle_stream, table_paths, unified_trip_stream

RUNS = 2  # a first run and a restart from the checkpoint


def _schema(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


# ---------------------------------------------------------------- ingest


FILES_PER_TRIGGER = 100


def clean_stream(
    spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Validated clean trips of all fleets as a stream, at most
    ``max_files_per_trigger`` new files per fleet in one micro-batch."""
    return cleanse_normalized(unified_trip_stream(spark, paths, max_files_per_trigger))


def ingest_stream(
    spark: SparkSession, paths: dict[str, str], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append newly arrived clean trips to ``table``; exactly once across
    restarts.  Returns the started query (see ``append_files`` for
    ``trigger``)."""
    return append_files(clean_stream(spark, paths), table, checkpoint, trigger=trigger)


def stream_ingest_trips_restartable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest both fleets' raw records as streams into a clean-trips table,
    stopping and restarting once; returns the table."""
    table = work_dir(spark, "stream_clean_trips")
    for _ in range(RUNS):
        run_to_completion(ingest_stream(spark, table_paths(source_dir), table, table + "_checkpoint"))
    return read_table(spark, table, CLEAN_TRIP_SCHEMA)


def quarantine_stream(
    spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Rejected raw rows with the first reason they failed, as a stream."""
    raw = with_trip_times(unified_trip_stream(spark, paths, max_files_per_trigger))
    return raw.select(
        "taxi_type",
        "raw_pickup",
        "raw_dropoff",
        F.col("trip_distance").cast("double"),
        F.col("fare_amount").cast("double"),
        reject_reason().alias("reason"),
    ).filter(F.col("reason").isNotNull())


def split_stream(
    spark: SparkSession, paths: dict[str, str], clean_table: str, quarantine_table: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Send clean rows to the trips table and rejected rows to the quarantine
    table.  The two sinks apply complementary tests to the same rows, so every
    row lands in exactly one; each sink has its own exactly-once checkpoint.
    Returns both started queries."""
    clean_q = append_files(clean_stream(spark, paths), clean_table, clean_table + "_checkpoint", trigger=trigger)
    bad_q = append_files(
        quarantine_stream(spark, paths), quarantine_table, quarantine_table + "_checkpoint", trigger=trigger
    )
    return [clean_q, bad_q]


def stream_quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate streamed raw records into a clean table and a quarantine
    table; returns the quarantine table."""
    clean_table = work_dir(spark, "stream_split_clean")
    bad_table = work_dir(spark, "stream_split_quarantine")
    for _ in range(RUNS):
        for q in split_stream(spark, table_paths(source_dir), clean_table, bad_table):
            run_to_completion(q)
    return read_table(spark, bad_table, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- aggregations

HOURLY_SCHEMA = _schema(
    [("taxi_type", StringType()), ("pu_location_id", LongType()), ("window_start", TimestampNTZType()),
     ("trips", LongType()), ("batch_id", LongType())]
)


EPOCH = "1970-01-01 00:00:00"


def event_time(ts: str = "pickup_ts") -> Column:
    """A zone-free wall-clock time as the instant it would be in UTC.

    Watermarks need instants; reading the wall clock as UTC keeps every hour
    exactly one hour long (no daylight-saving gaps or repeats)."""
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))
    return F.timestamp_seconds(seconds)


def wall_clock(instant: Column) -> Column:
    """The inverse of :func:`event_time`: an instant back to wall-clock time."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(EPOCH).cast("timestamp_ntz"))


def _windowed(clean: DataFrame, keys: list[str], duration: str, slide: str | None, late_wait: str | None) -> DataFrame:
    """Trips per key and pickup window.

    Without ``late_wait`` there is no watermark: a trip counts however late it
    arrives, so the state keeps every window seen (a RocksDB state store suits
    long histories).  With ``late_wait`` (such as ``"2 hours"``) Spark drops
    the state of windows older than the latest pickup minus that wait, and
    trips arriving later than that are not counted: bounded state for live
    monitoring, at the price of completeness.
    """
    if late_wait is None:
        window = F.window("pickup_ts", duration, slide) if slide else F.window("pickup_ts", duration)
        grouped = clean.groupBy(*keys, window.alias("w"))
        start = F.col("w.start")
    else:
        timed = clean.withColumn("_event", event_time()).withWatermark("_event", late_wait)
        window = F.window("_event", duration, slide) if slide else F.window("_event", duration)
        grouped = timed.groupBy(*keys, window.alias("w"))
        start = wall_clock(F.col("w.start"))
    return grouped.agg(F.count(F.lit(1)).alias("trips")).select(*keys, start.alias("window_start"), "trips")


def hourly_zone_counts_stream(clean: DataFrame, late_wait: str | None = None) -> DataFrame:
    """Trips per fleet, pickup zone and fixed pickup hour."""
    return _windowed(clean, ["taxi_type", "pu_location_id"], "1 hour", None, late_wait)


def stream_hourly_zone_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously count clean trips per fleet, pickup zone and hour."""
    table = work_dir(spark, "stream_hourly_zone_counts")
    for _ in range(RUNS):
        agg = hourly_zone_counts_stream(clean_stream(spark, table_paths(source_dir)))
        run_to_completion(append_updates(agg, table, table + "_checkpoint"))
    return read_latest(spark, table, ["taxi_type", "pu_location_id", "window_start"], ["trips"], HOURLY_SCHEMA)


SLIDING_SCHEMA = _schema(
    [("taxi_type", StringType()), ("pickup_borough", StringType()), ("window_start", TimestampNTZType()),
     ("trips", LongType()), ("batch_id", LongType())]
)


def sliding_borough_volume_stream(
    clean: DataFrame, zone_lookup: DataFrame, late_wait: str | None = None
) -> DataFrame:
    """Pickups per fleet and borough in 30-minute windows sliding every 10
    minutes; the static lookup is broadcast when its size is proven small."""
    lookup = small_side(
        zone_lookup.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    )
    with_borough = clean.join(lookup, "pu_location_id", "left")
    return _windowed(with_borough, ["taxi_type", "pickup_borough"], "30 minutes", "10 minutes", late_wait)


def stream_sliding_borough_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming pickup volume per borough in sliding 30-minute windows."""
    table = work_dir(spark, "stream_sliding_borough_volume")
    lookup = zones(spark, source_dir)
    for _ in range(RUNS):
        agg = sliding_borough_volume_stream(clean_stream(spark, table_paths(source_dir)), lookup)
        run_to_completion(append_updates(agg, table, table + "_checkpoint"))
    return read_latest(spark, table, ["taxi_type", "pickup_borough", "window_start"], ["trips"], SLIDING_SCHEMA)


TOTALS_SCHEMA = _schema(
    [("taxi_type", StringType()), ("trips", LongType()), ("solo_trips", LongType()),
     ("fare_total", DoubleType()), ("batch_id", LongType())]
)


def running_fleet_totals_stream(clean: DataFrame) -> DataFrame:
    """Running totals per fleet of trips, solo trips and fares."""
    return clean.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("passenger_count") == F.lit(1)).alias("solo_trips"),
        F.sum("fare_amount").alias("fare_total"),
    )


def stream_running_fleet_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep running totals per fleet while records stream in."""
    table = work_dir(spark, "stream_running_fleet_totals")
    for _ in range(RUNS):
        agg = running_fleet_totals_stream(clean_stream(spark, table_paths(source_dir)))
        run_to_completion(append_updates(agg, table, table + "_checkpoint"))
    return read_latest(spark, table, ["taxi_type"], ["trips", "solo_trips", "fare_total"], TOTALS_SCHEMA)


# ---------------------------------------------------------------- anomaly alerts

DAILY_SCHEMA = _schema(
    [("taxi_type", StringType()), ("pickup_date", DateType()), ("trips", LongType()), ("batch_id", LongType()),
     ("year", LongType()), ("month", LongType())]
)
ALERT_SCHEMA = _schema(
    [("taxi_type", StringType()), ("pickup_date", DateType()), ("trips", LongType()), ("q_lo", LongType()),
     ("q_hi", LongType()), ("anomaly", StringType()), ("batch_id", LongType())]
)


def relabel_months(spark: SparkSession, daily_table: str, alert_table: str):
    """A batch callback: relabel every month the batch touched, from the
    current daily counts of those months, and append the labels."""

    def relabel(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("taxi_type", "year", "month").distinct()
        daily = read_table(spark, daily_table, DAILY_SCHEMA).join(touched, ["taxi_type", "year", "month"], "left_semi")
        current = (
            daily.groupBy("taxi_type", "pickup_date", "year", "month")
            .agg(F.max_by("trips", "batch_id").alias("trips"))
        )
        labelled = label_by_fences(current, ["taxi_type", "year", "month"], "trips")
        labelled.select(
            "taxi_type", "pickup_date", "trips", F.col("q_lo").cast("long"), F.col("q_hi").cast("long"), "anomaly",
            F.lit(batch_id).cast("long").alias("batch_id"),
        ).write.mode("append").parquet(alert_table)

    return relabel


def daily_counts_stream(clean: DataFrame) -> DataFrame:
    """Trips per fleet and pickup date, with the date's year and month."""
    return clean.groupBy("taxi_type", F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    ).withColumns({"year": F.year("pickup_date").cast("long"), "month": F.month("pickup_date").cast("long")})


def stream_daily_anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label days High, Low or Normal per fleet and month from streamed trips;
    every batch relabels the months its trips changed, late trips included."""
    daily_table = work_dir(spark, "stream_daily_counts")
    alert_table = work_dir(spark, "stream_anomaly_alerts")
    for _ in range(RUNS):
        agg = daily_counts_stream(clean_stream(spark, table_paths(source_dir)))
        q = append_updates(
            agg, daily_table, daily_table + "_checkpoint",
            after_batch=relabel_months(spark, daily_table, alert_table),
            partition_by=("year", "month"),
        )
        run_to_completion(q)
    return read_latest(
        spark, alert_table, ["taxi_type", "pickup_date"], ["trips", "q_lo", "q_hi", "anomaly"], ALERT_SCHEMA
    )


# ---------------------------------------------------------------- late arrivals

LATE_SCHEMA = _schema(
    [("taxi_type", StringType()), ("pickup_ts", TimestampNTZType()), ("pu_location_id", LongType()),
     ("batch_id", LongType()), ("arrival_file", StringType()), ("arrival_row", LongType()), ("seen_max_pickup_ts", TimestampNTZType()),
     ("minutes_late", DoubleType())]
)
MARK_SCHEMA = _schema([("taxi_type", StringType()), ("batch_id", LongType()), ("max_pickup_ts", TimestampNTZType())])


def flag_late_rows(
    rows: DataFrame,
    prior_marks: DataFrame,
    allowed_minutes: float,
    mark_years: tuple[int, int] | None = None,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Rows whose pickup lies more than ``allowed_minutes`` before the latest
    pickup that arrived earlier (earlier batches, earlier files, or earlier
    rows of the same file).

    With ``mark_years = (first, last)``, only pickups in those years advance
    the mark, so one clock error dated years ahead does not make every later
    arrival look late.

    The running maximum in arrival order is computed without putting a file
    in one task: rows are cut into blocks of ``block_rows`` by their position
    in the file, block maxima are prefix-maxed over the small block table, and
    only a block's own rows are ordered together.
    """
    blocks = rows.withColumn("_block", F.floor(F.col("arrival_row") / F.lit(block_rows)))
    if mark_years is None:
        blocks = blocks.withColumn("_mark", F.col("pickup_ts"))
    else:
        in_years = F.year("pickup_ts").between(mark_years[0], mark_years[1])
        blocks = blocks.withColumn("_mark", F.when(in_years, F.col("pickup_ts")))
    block_max = blocks.groupBy("taxi_type", "arrival_file", "_block").agg(F.max("_mark").alias("_bmax"))
    before = Window.partitionBy("taxi_type").orderBy("arrival_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select("taxi_type", "arrival_file", "_block", F.max("_bmax").over(before).alias("_prefix"))
    in_block = Window.partitionBy("taxi_type", "arrival_file", "_block").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = prior_marks.groupBy("taxi_type").agg(F.max("max_pickup_ts").alias("_prior"))
    seen = (
        blocks.withColumn("_inblock", F.max("_mark").over(in_block))
        .join(block_prefix, ["taxi_type", "arrival_file", "_block"], "left")
        .join(prior, "taxi_type", "left")
        .withColumn("seen_max_pickup_ts", F.greatest("_inblock", "_prefix", "_prior"))
    )
    minutes = F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("seen_max_pickup_ts")).cast("double") / F.lit(60.0)
    return seen.withColumn("minutes_late", minutes).filter(F.col("minutes_late") > F.lit(allowed_minutes))


def audit_late_arrivals(
    spark: SparkSession,
    paths: dict[str, str],
    table: str,
    allowed_minutes: float = 60.0,
    mark_years: tuple[int, int] | None = None,
) -> None:
    """Stream clean trips and append every late-arriving one to ``table``,
    keeping each batch's latest pickup per fleet as the mark later batches
    compare with."""
    marks = table + "_marks"

    def audit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for the late trips and again for the marks
        prior = read_table(spark, marks, MARK_SCHEMA).filter(F.col("batch_id") < F.lit(batch_id))
        late = flag_late_rows(batch, prior, allowed_minutes, mark_years)
        late.select(
            "taxi_type", "pickup_ts", "pu_location_id", F.lit(batch_id).cast("long").alias("batch_id"),
            "arrival_file", "arrival_row", "seen_max_pickup_ts", "minutes_late",
        ).write.mode("append").parquet(table)
        marked = batch if mark_years is None else batch.filter(F.year("pickup_ts").between(*mark_years))
        marked.groupBy("taxi_type").agg(F.max("pickup_ts").alias("max_pickup_ts")).select(
            "taxi_type", F.lit(batch_id).cast("long").alias("batch_id"), "max_pickup_ts"
        ).write.mode("append").parquet(marks)
        batch.unpersist()

    clean = cleanse_normalized(
        unified_trip_stream(spark, paths, max_files_per_trigger=FILES_PER_TRIGGER),
        extra=("arrival_file", "arrival_row"),
    )
    q = (
        clean.writeStream.option("checkpointLocation", table + "_checkpoint")
        .foreachBatch(audit)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)


def stream_late_trip_audit(
    spark: SparkSession, source_dir: str, allowed_minutes: float = 60.0, year: int = 2023
) -> DataFrame:
    """Flag streamed trips that arrive more than ``allowed_minutes`` after a
    trip with a later pickup in the reporting ``year``, with how late they are.

    The distribution of ``minutes_late`` is what a window's late-data wait
    (its watermark delay) should be tuned against."""
    table = work_dir(spark, "stream_late_trip_audit")
    for _ in range(RUNS):
        audit_late_arrivals(spark, table_paths(source_dir), table, allowed_minutes, (year, year))
    # A replayed batch appends its rows again; identical rows collapse here.
    return read_table(spark, table, LATE_SCHEMA).dropDuplicates()


# ---------------------------------------------------------------- vehicle positions

POSITION_SCHEMA = _schema(
    [("vehicle_id", LongType()), ("driver_id", LongType()), ("location_id", LongType()),
     ("free_since", TimestampNTZType()), ("batch_id", LongType())]
)


def vehicle_positions_stream(log: DataFrame, year: int = 2023) -> DataFrame:
    """Where each vehicle last became free, since when and with which driver.

    The state is one trip per vehicle: that with the latest pickup in ``year``
    (clocks may be years off), then the latest drop-off, the smallest zone id and
    the smallest driver id, null last.  So neither the order in which trips arrive
    nor repeated records matter."""
    trip = F.struct("pickup_ts", "dropoff_ts", (-F.col("DOLocationID")).alias("zone"), (-F.col("driver_id")).alias("driver"))
    latest = log.filter(F.year("pickup_ts") == year).groupBy("vehicle_id").agg(F.max(trip).alias("trip"))
    return latest.select(
        "vehicle_id",
        (-F.col("trip.driver")).alias("driver_id"),
        (-F.col("trip.zone")).alias("location_id"),
        F.col("trip.dropoff_ts").alias("free_since"),
    )


def track_vehicles(spark: SparkSession, path: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every change of a vehicle's position to ``table``, from the log
    files that arrive at ``path``; a restart goes on from the checkpoint."""
    log = checked_log(read_vehicle_stream(spark, path, FILES_PER_TRIGGER))
    return append_updates(vehicle_positions_stream(log), table, table + "_checkpoint", trigger=trigger)


def vehicle_positions(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every vehicle in a table of :func:`track_vehicles`."""
    return read_latest(spark, table, ["vehicle_id"], ["driver_id", "location_id", "free_since"], POSITION_SCHEMA)


def stream_vehicle_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """A live board of where each vehicle last became free, while its trips
    stream in out of order."""
    table = work_dir(spark, "stream_vehicle_positions")
    for _ in range(RUNS):
        run_to_completion(track_vehicles(spark, table_paths(source_dir, ["vehicles"])["vehicles"], table))
    return vehicle_positions(spark, table)
