"""Models over trips: the fitted tariff and the fares that depart from it, a
tip classifier, zone demand-profile clusters and a daily volume forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import duration_minutes
from farebox.operators.enrich import join_on_keys, join_pickup_zone, small_side
from farebox.operators.filters import filter_year
from farebox.operators.metrics import daily_counts
from farebox.operators.regression import large_residuals, linear_fit
from farebox.plans.common import clean_trips, zones
from farebox.schema import CLEAN_COLUMNS


# The tariff is learnt from trips picked up in 2023.
TRAINING_DATES = (date(2023, 1, 1), date(2024, 1, 1))


def tariff_training_rows(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Trips fit to learn the tariff from: pickup in ``year``, 0 < distance <=
    100 miles, fare > 0, 0 < duration <= 180 minutes; adds ``duration``."""
    rows = filter_year(trips, year).withColumn("duration", duration_minutes())
    keep = (
        (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= 100)
        & (F.col("fare_amount") > 0)
        & (F.col("duration") > 0)
        & (F.col("duration") <= 180)
    )
    return rows.filter(keep)


def fare_fit(training: DataFrame) -> DataFrame:
    """Per fleet OLS of fare on distance and duration."""
    return linear_fit(training, ["taxi_type"], "fare_amount", "trip_distance", "duration")


def fare_linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metered tariff as the data shows it: fare as a linear function of
    distance and duration per fleet, with the fit's r2."""
    fit = fare_fit(tariff_training_rows(clean_trips(spark, source_dir, pickup_dates=TRAINING_DATES)))
    return fit.select(
        "taxi_type",
        "intercept",
        F.col("b1").alias("per_mile"),
        F.col("b2").alias("per_minute"),
        "n_train",
        "r2",
    )


def fare_outliers_from_fit(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    """Training trips whose fare departs from the fleet's fitted tariff by
    more than ``k`` root-mean-square residuals: meter faults or negotiated
    fares."""
    training = tariff_training_rows(clean_trips(spark, source_dir, pickup_dates=TRAINING_DATES))
    fit = fare_fit(training)
    flagged = large_residuals(training, fit, ["taxi_type"], "fare_amount", "trip_distance", "duration", k)
    return flagged.select(*CLEAN_COLUMNS, F.col("expected").alias("expected_fare"), "residual")


# ---------------------------------------------------------------- tip classifier


def _split(df: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A reproducible train/test split by a hash of each row's content."""
    h = F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])) % F.lit(1000)
    cut = F.lit(int(test_share * 1000))
    return df.filter(h >= cut), df.filter(h < cut)


def _auc(scored: DataFrame, by: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve per group from a histogram of scores:
    ``bins`` score buckets per group, cumulated over the (small) bucket table
    with a trapezoid rule, so no group's rows are ever sorted together."""
    hist = scored.groupBy(by, F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).alias("b")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    w = Window.partitionBy(by).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumns({"tp": F.sum("pos").over(w), "fp": F.sum("neg").over(w)})
    cum = cum.withColumns({"tp0": F.col("tp") - F.col("pos"), "fp0": F.col("fp") - F.col("neg")})
    area = cum.groupBy(by).agg(
        F.sum(F.col("neg") * (F.col("tp") + F.col("tp0")) / F.lit(2.0)).alias("a"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return area.select(by, F.try_divide(F.col("a"), F.col("P") * F.col("N")).alias("auc"))


def predict_tips(card: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Every held-out card-paid trip with its label (1: tipped), the predicted
    probability of a tip and the prediction.

    ``card`` needs the clean trip columns, ``pickup_borough`` and
    ``tip_amount``.  A logistic regression (Spark ML, distributed training)
    learns from the other trips, a reproducible share of 1 - ``test_share``.
    Without both tipped and untipped trips to learn from there are no rows.
    """
    rows = card.select(
        "taxi_type",
        "pickup_ts",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        F.coalesce("pickup_borough", F.lit("(none)")).alias("borough"),
        duration_minutes().alias("duration"),
        F.hour("pickup_ts").cast("double").alias("hour"),
        F.when(F.col("tip_amount") > 0, 1).otherwise(0).alias("label"),
    )
    train, test = _split(rows, test_share)
    shown = ["taxi_type", "pickup_ts", "pu_location_id", "do_location_id", "trip_distance", "duration", "label"]
    if train.select("label").distinct().count() < 2:
        return test.select(*shown, F.lit(None).cast("double").alias("tip_probability"), F.lit(None).cast("int").alias("predicted")).limit(0)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["borough", "taxi_type"], outputCols=["b_i", "t_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["b_i", "t_i", "hour"], outputCols=["b_v", "t_v", "h_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["trip_distance", "duration", "b_v", "t_v", "h_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )
    scored = pipeline.fit(train).transform(test)
    return scored.select(
        *shown, vector_to_array("probability")[1].alias("tip_probability"), F.col("prediction").cast("int").alias("predicted")
    )


def tip_scores(predictions: DataFrame) -> DataFrame:
    """Per fleet: held-out rows, the tipped share, accuracy, the accuracy of
    always guessing the more frequent class, and AUC."""
    summary = predictions.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("tipped_share"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    summary = summary.withColumn("majority_accuracy", F.greatest("tipped_share", F.lit(1.0) - F.col("tipped_share")))
    scores = predictions.select("taxi_type", "label", F.col("tip_probability").alias("p"))
    return summary.join(_auc(scores, "taxi_type"), "taxi_type", "left")


def tip_classifier(spark: SparkSession, source_dir: str, test_share: float = 0.2) -> DataFrame:
    """Predict whether a card-paid trip is tipped from its distance, duration,
    hour and pickup borough: one row per held-out trip."""
    trips = clean_trips(spark, source_dir, extra=("payment_type", "tip_amount"))
    card = join_pickup_zone(trips.filter(F.col("payment_type") == F.lit(1)), zones(spark, source_dir))
    return predict_tips(card, test_share)


# ---------------------------------------------------------------- trip durations


def estimate_durations(past: DataFrame, coming: DataFrame, min_trips: int = 20) -> DataFrame:
    """``coming`` with ``estimated_minutes``, learnt from the trips of ``past``
    (with ``minutes``): the median duration of trips about as long.

    Distances are grouped in steps of an eighth on a logarithmic scale.  The
    median is that of the fleet's trips of such a length at that hour, if there
    are ``min_trips`` of them, else at any hour, else of the fleet, else of all.
    The medians fill a small table (hours times steps), whatever the input.
    """

    def keyed(trips: DataFrame) -> DataFrame:
        step = F.floor(F.log("trip_distance") * 8).cast("int")
        return trips.withColumns({"_step": F.greatest(step, F.lit(-24)), "_hour": F.hour("pickup_ts")})

    keys = ["taxi_type", "_step", "_hour"]
    enough = F.count(F.lit(1)) >= F.when(F.grouping_id() < 3, min_trips).otherwise(1)
    medians = (
        keyed(past)
        .select(*keys, "minutes")
        .rollup(*keys)
        .agg(F.grouping_id().alias("_left_out"), F.when(enough, F.percentile_approx("minutes", 0.5, 1000)).alias("_median"))
        .filter(F.col("_median").isNotNull())
        .checkpoint()
    )
    estimated = keyed(coming)
    names = []
    for level in range(len(keys), -1, -1):
        names.append(f"_median{level}")
        own = medians.filter(F.col("_left_out") == 2 ** (len(keys) - level) - 1)
        own = small_side(own.select(*keys[:level], F.col("_median").alias(names[-1])))
        # Without keys there is one row at most.
        estimated = join_on_keys(estimated, own, keys[:level], "left") if level else estimated.join(own, how="left")
    estimate = F.coalesce(*names)
    return estimated.withColumn("estimated_minutes", estimate).filter(estimate.isNotNull()).drop(*names, "_step", "_hour")


def trip_duration_estimates(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Estimate how long each December trip takes from what is known at its
    start, having learnt from the trips of January to November."""
    trips = clean_trips(spark, source_dir, pickup_dates=(date(year, 1, 1), date(year + 1, 1, 1)))
    usual = (
        filter_year(trips, year)
        .withColumn("minutes", duration_minutes())
        .filter((F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
        .filter((F.col("minutes") > 0) & (F.col("minutes") <= 180))
    )
    december = F.month("pickup_ts") == 12
    return estimate_durations(usual.filter(~december), usual.filter(december)).select(
        "taxi_type", "pickup_ts", "pu_location_id", "do_location_id", "trip_distance", "minutes", "estimated_minutes"
    )


# ---------------------------------------------------------------- zone clusters


def zone_profile_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster pickup zones by their 24-hour demand profile (share of the
    zone's trips in each hour), with k-means weighted by trip count so thin
    zones count less.  Reports each zone's cluster, trips and peak hour."""
    hours = list(range(24))
    counts = (
        clean_trips(spark, source_dir)
        .withColumn("hour_of_day", F.hour("pickup_ts"))
        .groupBy("pu_location_id")
        .pivot("hour_of_day", hours)
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    total = sum((F.col(str(h)) for h in hours), F.lit(0))
    profile = counts.withColumn("total_trips", total.cast("long")).select(
        "pu_location_id",
        "total_trips",
        *[(F.col(str(h)) / F.col("total_trips")).alias(f"h{h}") for h in hours],
        F.array(*[F.col(str(h)) for h in hours]).alias("_counts"),
    )
    vec = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="features").transform(profile)
    model = KMeans(k=k, seed=seed, featuresCol="features", weightCol="total_trips", predictionCol="cluster").fit(
        vec.withColumn("total_trips", F.col("total_trips").cast("double"))
    )
    out = model.transform(vec.withColumn("total_trips", F.col("total_trips").cast("double")))
    peak = F.array_position(F.col("_counts"), F.array_max("_counts")) - F.lit(1)
    return out.select(
        "pu_location_id",
        F.col("cluster").cast("int"),
        F.col("total_trips").cast("long"),
        peak.cast("int").alias("peak_hour"),
    )


# ---------------------------------------------------------------- forecast


def weekday_forecast(daily: DataFrame, last_day: date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Trips expected on each of the ``horizon`` days after ``last_day``, for every
    fleet in ``daily`` (taxi_type, pickup_date, trips): the mean count of the same
    weekday over the ``weeks`` weeks up to ``last_day``.  Absent days count zero."""
    ahead = F.sequence(F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(horizon)))
    days = daily.select("taxi_type").distinct().select("taxi_type", F.explode(ahead).alias("date"))
    recent = daily.filter((F.col("pickup_date") > last_day - timedelta(7 * weeks)) & (F.col("pickup_date") <= last_day))
    usual = recent.groupBy("taxi_type", F.dayofweek("pickup_date").alias("_weekday")).agg(F.sum("trips").alias("_trips"))
    return (
        days.withColumn("_weekday", F.dayofweek("date"))
        .join(usual, ["taxi_type", "_weekday"], "left")
        .select("taxi_type", "date", (F.coalesce("_trips", F.lit(0)) / F.lit(float(weeks))).alias("forecast_trips"))
    )


def forecast_error(daily: DataFrame, last_day: date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """How far :func:`weekday_forecast` is off per fleet: the mean absolute
    percentage error of the last ``horizon`` days up to ``last_day``, forecast from
    the weeks before them.  Days without trips are left out."""
    seen = daily.select("taxi_type", F.col("pickup_date").alias("date"), "trips").filter(F.col("trips") > 0)
    both = weekday_forecast(daily, last_day - timedelta(horizon), horizon, weeks).join(seen, ["taxi_type", "date"])
    off = F.abs(F.col("forecast_trips") - F.col("trips")) / F.col("trips") * F.lit(100.0)
    return both.groupBy("taxi_type").agg(F.avg(off).alias("error_pct"))


def daily_volume_forecast(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Forecast each fleet's daily clean trips for the week after ``year``.  Trips
    picked up in other years are late reports or clock errors and count for nothing."""
    trips = clean_trips(spark, source_dir, pickup_dates=(date(year, 1, 1), date(year + 1, 1, 1)))
    return weekday_forecast(daily_counts(filter_year(trips, year)), date(year, 12, 31))
