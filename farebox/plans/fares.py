"""Fares, tips, distances, durations and passengers, per fleet, borough and
month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import duration_minutes, fare_per_mile, touches_service_zone, year_month
from farebox.operators.cleanse import normalize_fleet, union_fleets, with_parsed_times
from farebox.operators.dedup import deduplicate_raw
from farebox.operators.filters import filter_positive_distance
from farebox.operators.metrics import percentage, share_of_group, solo_share
from farebox.operators.quantiles import exact_quantiles
from farebox.plans.common import clean_trips, enriched_trips, raw_fleets

CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def month_keys() -> tuple:
    """Pickup year and month as grouping columns."""
    year, month = year_month("pickup_ts")
    return year.alias("year"), month.alias("month")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("pickup_ts"), "month": F.month("pickup_ts")})


def fare_per_mile_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare per mile (a mean of ratios) per fleet, pickup borough and
    month, over trips with a positive distance."""
    trips = filter_positive_distance(enriched_trips(spark, source_dir))
    return trips.groupBy("taxi_type", "pickup_borough", *month_keys()).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(fare_per_mile()).alias("avg_fare_per_mile")
    )


def fare_per_mile_exact_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact discrete median, 90th and 99th percentile of fare per mile per
    fleet and month, computed without gathering a month in one task."""
    trips = _with_month(filter_positive_distance(clean_trips(spark, source_dir)))
    # The quantiles read their input more than once; a checkpoint of these four
    # narrow columns spares parsing the raw trips again.
    ratios = trips.select("taxi_type", "year", "month", fare_per_mile().alias("r")).checkpoint(eager=True)
    return exact_quantiles(ratios, ["taxi_type", "year", "month"], "r", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def fare_totals_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered fare totals and mean fare per fleet, pickup borough and month."""
    trips = enriched_trips(spark, source_dir)
    return (
        trips.groupBy("taxi_type", "pickup_borough", *month_keys())
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"))
        .withColumn("avg_fare", F.col("fare_total") / F.col("trips"))
    )


def tip_share_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tipping per fleet and payment type over validated trips: tipped trips,
    tip total and tips as a percentage of fares."""
    trips = clean_trips(spark, source_dir, extra=("payment_type", "tip_amount"))
    agg = trips.groupBy("taxi_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > F.lit(0.0)).alias("tipped_trips"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("fare_amount").alias("_fares"),
    )
    pct = F.when(F.col("_fares") != F.lit(0.0), F.col("tip_total") * F.lit(100.0) / F.col("_fares"))
    return agg.select("taxi_type", "payment_type", "trips", "tipped_trips", "tip_total", pct.alias("tip_pct"))


def trip_distance_histogram(spark: SparkSession, source_dir: str, last_bucket: int = 30) -> DataFrame:
    """Trips per fleet in one-mile distance buckets, distances of
    ``last_bucket`` miles or more in the final bucket, with shares."""
    d = F.col("trip_distance")
    bucket = F.when(d >= F.lit(float(last_bucket)), F.lit(last_bucket)).otherwise(F.floor(d)).cast("int")
    counts = clean_trips(spark, source_dir).groupBy("taxi_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return share_of_group(counts, "trips", ["taxi_type"])


def trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and month: all trips, backwards and zero-length trips, and
    the mean and exact discrete median of the positive durations in minutes."""
    trips = _with_month(clean_trips(spark, source_dir)).withColumn("d", duration_minutes())
    keys = ["taxi_type", "year", "month"]
    # Read more than once below; a checkpoint of these narrow columns spares
    # parsing the raw trips again.
    positive = trips.select(*keys, F.when(F.col("d") > F.lit(0.0), F.col("d")).alias("pos"), "d").checkpoint(
        eager=True
    )
    counts = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("d") < F.lit(0.0)).alias("n_negative"),
        F.count_if(F.col("d") == F.lit(0.0)).alias("n_zero"),
        F.avg("pos").alias("mean_minutes"),
    ]
    stats = exact_quantiles(positive, keys, "pos", (0.5,), ("median_minutes",), count_name="m", extra_aggs=counts)
    return stats.select(*keys, "n", "n_negative", "n_zero", "mean_minutes", "median_minutes")


def passenger_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet and recorded passenger count (null its own row), with
    each count's share of the fleet."""
    counts = clean_trips(spark, source_dir).groupBy("taxi_type", "passenger_count").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return share_of_group(counts, "trips", ["taxi_type"])


def solo_share_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of one-passenger trips per fleet, pickup borough and month."""
    trips = _with_month(enriched_trips(spark, source_dir))
    return solo_share(trips, by=("taxi_type", "pickup_borough", "year", "month"))


def airport_trip_share(spark: SparkSession, source_dir: str, service_zone: str = "Airports") -> DataFrame:
    """Share of trips per fleet and month that start or end in an airport
    service zone (matched exactly)."""
    trips = enriched_trips(spark, source_dir)
    agg = trips.groupBy("taxi_type", *month_keys()).agg(
        F.count_if(touches_service_zone(service_zone)).alias("airport_trips"), F.count(F.lit(1)).alias("total_trips")
    )
    return agg.withColumn("airport_pct", percentage("airport_trips", "total_trips", digits=2))


def monthly_fleet_summary(spark: SparkSession, source_dir: str, service_zone: str = "Airports") -> DataFrame:
    """The monthly dashboard in one pass: per fleet and pickup month, trips,
    fare total, mean fare per mile (trips with positive distance), solo share
    and airport share (both rounded to two places)."""
    trips = enriched_trips(spark, source_dir)
    agg = trips.groupBy("taxi_type", *month_keys()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg(F.when(F.col("trip_distance") > F.lit(0.0), fare_per_mile())).alias("avg_fare_per_mile"),
        F.count_if(F.col("passenger_count") == F.lit(1)).alias("_solo"),
        F.count_if(touches_service_zone(service_zone)).alias("_airport"),
    )
    return agg.select(
        "taxi_type",
        "year",
        "month",
        "trips",
        "fare_total",
        "avg_fare_per_mile",
        percentage("_solo", "trips", digits=2).alias("solo_pct"),
        percentage("_airport", "trips", digits=2).alias("airport_pct"),
    )


def congestion_surcharge_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion surcharge per fleet, pickup zone and month over validated
    trips: trips, trips charged (surcharge above zero), their share and the
    surcharge total (null surcharges ignored), to check that the charge follows
    the charging area."""
    trips = clean_trips(spark, source_dir, extra=("congestion_surcharge",))
    agg = trips.groupBy("taxi_type", "pu_location_id", *month_keys()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("congestion_surcharge") > F.lit(0.0)).alias("charged_trips"),
        F.sum("congestion_surcharge").alias("surcharge_total"),
    )
    return agg.select(
        "taxi_type",
        "pu_location_id",
        "year",
        "month",
        "trips",
        "charged_trips",
        percentage("charged_trips", "trips").alias("charged_pct"),
        "surcharge_total",
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fares per fleet, month and payment type over validated trips,
    with each type's share of the fleet's trips that month: the move from cash
    to card, and where disputes and no-charge trips cluster."""
    trips = clean_trips(spark, source_dir, extra=("payment_type",))
    agg = trips.groupBy("taxi_type", *month_keys(), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total")
    )
    return share_of_group(agg, "trips", ["taxi_type", "year", "month"])


def revenue_statement(raw: DataFrame) -> DataFrame:
    """Charges of one fleet per month, refunds subtracting, over all different
    raw records with a valid pickup time.

    A null or NaN amount counts as 0, and so does a charge that the fleet does
    not levy; that charge's column is null.  ``unbalanced`` counts records whose
    total differs from the sum of their charges by half a cent or more."""
    records = with_parsed_times(normalize_fleet(deduplicate_raw(raw)), pickup_ts="raw_pickup")
    levied = [c for c in CHARGES if c in raw.columns]
    amounts = {c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in (*levied, "total_amount")}
    difference = F.abs(amounts["total_amount"] - sum((amounts[c] for c in levied), F.lit(0.0)))
    sums = {c: F.round(F.sum(a), 2) for c, a in amounts.items()}
    return (
        records.filter(F.col("pickup_ts").isNotNull())
        .groupBy("taxi_type", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(amounts["total_amount"] < 0).alias("refunds"),
            *[sums.get(c, F.lit(None).cast("double")).alias(c) for c in (*CHARGES, "total_amount")],
            # Amounts are whole cents; rounding takes off what binary sums add.
            F.count_if(F.round(difference, 6) >= 0.005).alias("unbalanced"),
        )
    )


def monthly_revenue_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each fleet took per month, charge by charge with refunds netted,
    and how many records do not add up to their total."""
    return union_fleets(*[revenue_statement(r) for r in raw_fleets(spark, source_dir)])
